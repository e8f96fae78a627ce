"""Encode batches of text as NumPy symbol arrays for operators that run inside Arrow UDFs.

An alphabet is a lookup table from code point to symbol. Symbol 0 is the word separator.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19
_WORDS_PER_BATCH = 1 << 14
_HASH_BASE = 0x9E3779B97F4A7C15


def whitespace_alphabet() -> np.ndarray:
    """Build an alphabet that splits on ASCII whitespace and lowercases only A to Z."""
    symbols = np.arange(1, sys.maxunicode + 2, dtype=np.uint32)
    symbols[ord("A") : ord("Z") + 1] += ord("a") - ord("A")
    symbols[list(b" \t\n\v\f\r")] = 0
    return symbols


def letter_alphabet(digits: bool = False) -> np.ndarray:
    """Build an alphabet of lowercased Unicode letters and optional digits, splitting on the rest."""
    symbols = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = symbols.view("U1")
    is_word_char = (
        np.strings.isalnum(characters) if digits else np.strings.isalpha(characters)
    )
    uppercase = np.flatnonzero(np.strings.isupper(characters))
    symbols[uppercase] = [
        ord(chr(code_point).lower()[0]) for code_point in uppercase.tolist()
    ]
    return symbols * is_word_char


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def segment_bounds(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``sizes``."""
    bounds = segment_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``, returning 0 for empty segments."""
    non_empty = bounds[1:] > bounds[:-1]
    sums = np.zeros(len(non_empty))
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty])
    return sums


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield row slices covering about ``chunk_bytes`` of text each, to bound working memory."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    chunk_starts = np.flatnonzero(
        np.diff(ends // chunk_bytes + np.arange(len(ends)) // 4096, prepend=-1)
    )
    return (slice(*pair) for pair in pairwise([*chunk_starts.tolist(), len(texts)]))


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode texts to strings, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    raw = texts.cast(pa.large_binary()).to_pylist()
    return [text.decode(errors="replace") if text else "" for text in raw]


def encode_symbols(
    texts: pa.Array, alphabet: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one symbol per code point, with a separator after each text, and the text bounds."""
    strings = decode_texts(texts)
    code_points = np.frombuffer(" ".join([*strings, ""]).encode("utf-32-le"), np.uint32)
    return alphabet.take(code_points), segment_bounds(
        [len(text) + 1 for text in strings]
    )


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. Text ``i`` spans words ``bounds[i]`` up to ``bounds[i + 1]``."""

    symbols: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, alphabet: np.ndarray) -> "Words":
        """Tokenize texts on the alphabet's separators."""
        symbols, text_starts = encode_symbols(texts, alphabet)
        word_boundaries = np.flatnonzero(np.diff(symbols != 0, prepend=False))
        starts, ends = word_boundaries.reshape(-1, 2).T.copy()
        return cls(
            symbols, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    def hashes(self, prefix_lengths: Sequence[int] = ()) -> np.ndarray:
        """Return 64-bit hashes: one row for the full words, then one row per prefix length."""
        hashes = np.empty((1 + len(prefix_lengths), len(self.starts)), np.uint64)
        for batch_start in range(0, len(self.starts), _WORDS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WORDS_PER_BATCH)
            offset = self.starts[batch_start]
            starts, ends = self.starts[batch] - offset, self.ends[batch] - offset
            # Polynomial rolling hash: prefix sums give any substring's hash with one subtraction.
            sums = _powers(_HASH_BASE, ends[-1] + 1)
            sums[1:] *= self.symbols[offset : offset + ends[-1]]
            np.cumsum(sums, out=sums)
            start_sums = sums[starts]
            inverse_powers = _powers(pow(_HASH_BASE, -1, 1 << 64), ends[-1])[starts]
            for row, stops in enumerate(
                [ends, *(np.minimum(ends, starts + n) for n in prefix_lengths)]
            ):
                hashes[row, batch] = mix64(
                    (sums[stops] - start_sums) * inverse_powers + np.uint64(row)
                )
        return hashes

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct ``width``-word shingle hashes and their bounds.

        Texts shorter than ``width`` words produce one shingle, or none if they have no words.
        """
        word_hashes = self.hashes()[0]
        n_words = np.diff(self.bounds)
        counts = np.maximum(n_words - width + 1, n_words > 0)
        starts = concat_ranges(self.bounds[:-1], counts)
        stops = np.repeat(self.bounds[1:], counts)
        shingles = np.zeros(len(starts), np.uint64)
        for offset in range(width):
            indices = starts + offset
            shingles = shingles * np.uint64(_HASH_BASE) + word_hashes.take(
                indices, mode="clip"
            ) * (indices < stops)
        return distinct_per_segment(mix64(shingles), segment_bounds(counts))


def distinct_per_segment(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment, returning the values and their new bounds."""
    values = values.copy()
    for start, stop in pairwise(bounds.tolist()):
        values[start:stop].sort()
    is_new = np.ones(len(values) + 1, bool)
    is_new[1:-1] = values[1:] != values[:-1]
    is_new[bounds] = True
    unique_indices = np.flatnonzero(is_new[:-1])
    return values[unique_indices], np.searchsorted(unique_indices, bounds)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
