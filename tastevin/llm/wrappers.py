"""Site templates as union-free regular expressions (Crescenzi, Mecca and Merialdo, 2001).

A wrapper is a sequence of terms: text, an element containing a nested sequence, or a group. A single
page is a wrapper that matches only itself. Two wrappers are generalised by aligning their token
streams. On a text mismatch, the term becomes a slot. On a tag mismatch, unmatched terms become a
repeated group if they repeat their neighbours, and optional otherwise. The same rules apply to
sequences of any length.
"""

import json
import zlib
from collections.abc import Callable, Iterator, Sequence, Set
from functools import reduce
from itertools import accumulate, pairwise
from operator import add
from typing import NamedTuple

import numpy as np

TEXT = "#"
MAX_TERMS = 2_000
_MAX_GROUP_LENGTH = 3
_SIMILARITY_THRESHOLD = 0.6
# These two settings trade run time against memory and setup cost without affecting the alignment.
_SCORES_IN_MEMORY = 1 << 23
_FEW_PEERS = 8


class Term(NamedTuple):
    """A node in a wrapper tree, with statistics from the pages seen so far.

    ``symbol`` is ``#`` for text, ``tag.class`` for an element and the members' symbols in
    parentheses for a group. ``text`` is the hash of the node's text and ``story`` the hash of the
    article it appeared with; each becomes None once two distinct values are seen. ``blocks`` holds
    the indices of the matching text blocks in the page being extracted.
    """

    symbol: str
    children: tuple = ()
    optional: bool = False
    repeated: bool = False
    pages: int = 1
    instances: int = 1
    chars: int = 0
    link_chars: int = 0
    text: int | None = None
    story: int | None = None
    blocks: tuple = ()

    @property
    def tag(self) -> str:
        """The element's tag name."""
        return self.symbol.partition(".")[0]

    def walk(self) -> Iterator["Term"]:
        """Yield this term and all its descendants."""
        stack = [self]
        while stack:
            yield (term := stack.pop())
            stack.extend(term.children)

    def expression(self) -> str:
        """Format the term as a string, with ``#`` for a slot and ``=`` for constant text."""
        inner = " ".join(child.expression() for child in self.children)
        if self.symbol == TEXT:
            body = TEXT if self.text is None else "="
        else:
            body = f"({inner})" if _is_group(self) else f"{self.symbol}[{inner}]"
        return body + ("", "?", "+", "*")[self.optional + 2 * self.repeated]


def make_element(symbol: str, children: Sequence[Term]) -> Term:
    """Build a parent term for ``children``, aggregating their statistics."""
    return Term(
        symbol,
        tuple(children),
        pages=max((child.pages for child in children), default=1),
        chars=sum(child.chars for child in children),
        link_chars=sum(child.link_chars for child in children),
    )


def make_repetition(instances: Sequence[Term]) -> Term:
    """Merge adjacent terms with the same symbol into one repeated term that matches them all."""
    while len(instances) > 1:
        merged = [_merge(*pair, max) for pair in zip(instances[::2], instances[1::2])]
        instances = [*merged, *instances[2 * len(merged) :]]
    return instances[0]._replace(repeated=True)


def generalise(one: Term, other: Term) -> Term:
    """Merge two wrappers into one that matches the pages of both."""
    return _merge(one, other, add)


def prune_wrapper(wrapper: Term, max_terms: int = MAX_TERMS) -> Term:
    """Prune a wrapper to the terms found on every page, plus ``max_terms`` others.

    The site's constant texts have priority for half of this budget. Other terms are ranked by page
    count, with ties going to those containing text not yet seen to vary, then to shallower ones.
    A retained group keeps all its members, as it would otherwise match a different repetition.
    Pruned terms are restored when a page that contains them is merged in.
    """
    if sum(term.pages < wrapper.pages for term in wrapper.walk()) <= max_terms:
        return wrapper
    ranks, constant_paths = {}, set()

    def rank_subtree(term: Term, path: tuple) -> tuple[int, bool]:
        """Rank each term no lower than its descendants, so retained terms keep their ancestors."""
        child_stats = [
            rank_subtree(child, (*path, i)) for i, child in enumerate(term.children)
        ]
        pages = max([term.pages, *(pages for pages, _ in child_stats)])
        has_fixed_text = term.text is not None or any(fixed for _, fixed in child_stats)
        if term.text is not None and term.story is None:
            constant_paths.update(path[: depth + 1] for depth in range(len(path)))
        if pages < wrapper.pages:
            ranks[path] = -pages, not has_fixed_text, len(path), path
        return pages, has_fixed_text

    rank_subtree(wrapper, ())
    ranked = sorted(ranks, key=ranks.get)
    reserved = set(
        [path for path in ranked if path in constant_paths][: max_terms // 2]
    )
    pruned = set(
        [path for path in ranked if path not in reserved][max_terms - len(reserved) :]
    )

    def prune_subtree(term: Term, path: tuple) -> Term:
        children = ((child, (*path, i)) for i, child in enumerate(term.children))
        retained = [
            prune_subtree(child, child_path)
            for child, child_path in children
            if _is_group(term) or child_path not in pruned
        ]
        return term._replace(children=tuple(retained))

    return prune_subtree(wrapper, ())


def pack(wrapper: Term) -> bytes:
    """Serialize a wrapper to compressed JSON."""
    return zlib.compress(json.dumps(wrapper, separators=(",", ":")).encode(), 1)


def unpack(packed: bytes) -> Term:
    """Deserialize a wrapper produced by ``pack``."""

    def parse_term(fields: list) -> Term:
        symbol, children, *attributes, blocks = fields
        return Term(
            symbol, tuple(map(parse_term, children)), *attributes, tuple(blocks)
        )

    return parse_term(json.loads(zlib.decompress(packed)))


def _merge(
    one: Term, other: Term, merge_page_counts: Callable[[int, int], int]
) -> Term:
    return Term(
        one.symbol,
        (
            _align(one.children, other.children, merge_page_counts)
            if one.symbol != TEXT
            else ()
        ),
        one.optional or other.optional,
        one.repeated or other.repeated,
        merge_page_counts(one.pages, other.pages),
        one.instances + other.instances,
        one.chars + other.chars,
        one.link_chars + other.link_chars,
        one.text if one.text == other.text else None,
        one.story if one.story == other.story else None,
        one.blocks + other.blocks,
    )


def _align(
    left: Sequence[Term], right: Sequence[Term], merge_page_counts: Callable
) -> tuple:
    if _symbols(left) != _symbols(right):
        left, right = _collapse_matching_runs(left, right), _collapse_matching_runs(
            right, left
        )
    if _symbols(left) == _symbols(right):
        return tuple(
            [_merge(one, other, merge_page_counts) for one, other in zip(left, right)]
        )
    pairs = _find_best_alignment(left, right)
    terms = [
        _merge(*pair, merge_page_counts) if all(pair) else pair[0] or pair[1]
        for pair in pairs
    ]
    return tuple(_resolve_unmatched_terms(terms, [not all(pair) for pair in pairs]))


def _find_best_alignment(left: Sequence[Term], right: Sequence[Term]) -> list[tuple]:
    """Return the highest-scoring sequence alignment of equal symbols, with None marking gaps."""
    positions: dict[str, list[int]] = {}
    for i, other in enumerate(right):
        positions.setdefault(other.symbol, []).append(i)
    batch_scorers = {
        symbol: (
            np.array(indices),
            _make_similarity_scorer([right[i] for i in indices]),
        )
        for symbol, indices in positions.items()
        if len(indices) > _FEW_PEERS
    }

    def next_row(prev_row: np.ndarray, one: Term) -> np.ndarray:
        row = prev_row.copy()
        if one.symbol in batch_scorers:
            indices, scorer = batch_scorers[one.symbol]
            row[1:][indices] = np.maximum(
                prev_row[1:][indices], prev_row[indices] + 1 + scorer(one)
            )
        else:
            for i in positions.get(one.symbol, ()):
                row[i + 1] = max(
                    prev_row[i + 1], prev_row[i] + 1 + _similarity(one, right[i])
                )
        return np.maximum.accumulate(row)

    pairs, j = [], len(right)
    rows = _iter_score_rows_reversed(np.zeros(j + 1), left, next_row)
    for one, (prev_row, row) in zip(reversed(left), rows):
        while j and row[j] == row[j - 1]:
            pairs.append((None, right[j := j - 1]))
        pairs.append((one, None if row[j] == prev_row[j] else right[j := j - 1]))
    return [(None, other) for other in right[:j]] + pairs[::-1]


def _iter_score_rows_reversed(
    first_row: np.ndarray, terms: Sequence[Term], next_row: Callable
) -> Iterator:
    """Yield the score rows before and after each term in reverse, recomputing to limit memory."""
    if (mid := len(terms) // 2) and len(terms) * len(first_row) > _SCORES_IN_MEMORY:
        yield from _iter_score_rows_reversed(
            reduce(next_row, terms[:mid], first_row), terms[mid:], next_row
        )
        yield from _iter_score_rows_reversed(first_row, terms[:mid], next_row)
    else:
        yield from reversed(
            list(pairwise(accumulate(terms, next_row, initial=first_row)))
        )


def _resolve_unmatched_terms(
    terms: list[Term], is_unmatched: list[bool]
) -> Iterator[Term]:
    """Merge unmatched terms into the neighbours they repeat, or else mark them optional."""
    pos, run_ends = 0, {}
    while pos < len(terms):
        for width in range(1, _MAX_GROUP_LENGTH + 1):
            pattern = terms[pos : pos + width]
            end = run_ends.get((width, pos % width), 0)
            # Rescan a run with no unmatched unit only if the pattern matches beyond its end.
            if not _matches(terms, max(end, pos + width), pattern):
                continue
            units = _units(terms, pos, pattern)
            starts = range(pos, pos + len(units) * width, width)
            unit_unmatched = [
                all(is_unmatched[start : start + width]) for start in starts
            ]
            if len(units) > 1 and any(unit_unmatched):
                yield make_repetition(units)._replace(optional=all(unit_unmatched))
                pos = starts.stop
                break
            run_ends[width, pos % width] = starts.stop
        else:
            yield (
                terms[pos]._replace(optional=True) if is_unmatched[pos] else terms[pos]
            )
            pos += 1


def _collapse_matching_runs(
    terms: Sequence[Term], other_terms: Sequence[Term]
) -> list[Term]:
    """Collapse each run in ``terms`` that matches a repeated term in ``other_terms``."""
    patterns = [
        term.children if _is_group(term) else [term]
        for term in other_terms
        if term.repeated
    ]
    patterns_by_prefix: dict[tuple, list] = {}
    for pattern in sorted(patterns, key=len, reverse=True):
        patterns_by_prefix.setdefault(tuple(_symbols(pattern) * 2)[:2], []).append(
            pattern
        )
    collapsed = []
    pos = 0
    symbols = tuple(_symbols(terms))
    while pos < len(terms):
        for pattern in patterns_by_prefix.get(symbols[pos : pos + 2], ()):
            units = _units(terms, pos, pattern)
            if len(units) * len(pattern) > 1:
                collapsed.append(make_repetition(units))
                pos += len(units) * len(pattern)
                break
        else:
            collapsed.append(terms[pos])
            pos += 1
    return collapsed


def _units(terms: Sequence[Term], pos: int, pattern: Sequence[Term]) -> list[Term]:
    """Return the consecutive matches of ``pattern`` starting at ``pos``, one term per match."""
    units, width = [], len(pattern)
    while width and _matches(terms, pos, pattern):
        unit = terms[pos : pos + width]
        units.append(
            make_element(f"({' '.join(_symbols(unit))})", unit)
            if width > 1
            else unit[0]
        )
        pos += width
    return units


def _matches(terms: Sequence[Term], pos: int, pattern: Sequence[Term]) -> bool:
    unit = terms[pos : pos + len(pattern)]
    return (
        _symbols(unit) == _symbols(pattern)
        and min(map(_similarity, unit, pattern)) >= _SIMILARITY_THRESHOLD
    )


def _similarity(one: Term, other: Term) -> float:
    """Score the similarity of two terms from 0 to 1 by child symbols, link density and length."""
    (symbols, density, size), (other_symbols, other_density, other_size) = (
        _similarity_features(one),
        _similarity_features(other),
    )
    size_ratio = min(size, other_size) / max(size, other_size)
    return (
        _smoothed_jaccard(symbols, other_symbols)
        * (1 - abs(density - other_density))
        * size_ratio
    )


def _make_similarity_scorer(candidates: Sequence[Term]) -> Callable[[Term], np.ndarray]:
    """Build a vectorised ``_similarity`` that scores one term against all ``candidates``."""
    symbol_sets, *numeric_features = zip(*map(_similarity_features, candidates))
    densities, sizes = np.array(numeric_features)
    distinct_sets: dict[Set[str], int] = {}
    set_ids = np.array(
        [
            distinct_sets.setdefault(symbols, len(distinct_sets))
            for symbols in symbol_sets
        ]
    )

    def compute_similarities(one: Term) -> np.ndarray:
        symbols, density, size = _similarity_features(one)
        jaccard = np.array(
            [_smoothed_jaccard(symbols, other) for other in distinct_sets]
        )[set_ids]
        size_ratios = np.minimum(size, sizes) / np.maximum(size, sizes)
        return jaccard * (1 - np.abs(density - densities)) * size_ratios

    return compute_similarities


def _similarity_features(term: Term) -> tuple[Set[str], float, float]:
    size = (term.chars / term.instances + 1) ** 0.15
    return frozenset(_symbols(term.children)), term.link_chars / (term.chars + 1), size


def _smoothed_jaccard(one: Set[str], other: Set[str]) -> float:
    return (len(one & other) + 0.1) / (len(one | other) + 0.1)


def _symbols(terms: Sequence[Term]) -> list[str]:
    return [term.symbol for term in terms]


def _is_group(term: Term) -> bool:
    return term.symbol.startswith("(")
