"""Extract the main text of web pages using a wrapper (site template) inferred for each host.

The wrapper is built from all of a host's pages and captures what a single page cannot: which text
is boilerplate, which slots hold link or comment lists, and where the main content usually appears,
even on pages with little text.
"""

import zlib
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    zeroifnull,
)

from tastevin.llm.markup import ASIDE, HEADINGS, PROSE_TAGS, parse_page
from tastevin.llm.records import map_records
from tastevin.llm.urls import extract_host
from tastevin.llm.wrappers import TEXT, Term, generalise, pack, prune_wrapper, unpack
from tastevin.runtime import materialize

# Maximum number of tasks that generalise one host's page layouts before the final merge.
SALT_BUCKETS = 512
BROADCAST_BYTES = 64 << 20
_MAX_BUFFERED_LAYOUTS = 300
_PARTIAL_WRAPPER_SCHEMA = "host string, lane bigint, turn bigint, wrapper binary"
_LINK_DENSITY_THRESHOLD = 0.7


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer a serialized ``wrapper`` per ``host`` from pages with a URL host and non-null ``html``.

    Pages with the same layout are merged map-side, in any order. Distinct layouts are then aligned
    in hash order, so the wrapper does not depend on partitioning.
    """
    valid_pages = _select_pages_with_host(pages).filter(
        (col("host") != "") & col("html").isNotNull()
    )
    by_bucket = _merge_partial_wrappers(
        map_records(
            valid_pages.select("host", "html"), _merge_layouts, _PARTIAL_WRAPPER_SCHEMA
        )
    )
    by_host = _merge_partial_wrappers(by_bucket.withColumn("lane", lit(0)))
    return materialize(by_host.select("host", "wrapper"))


def extract_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` for each row, with blocks in page order.

    ``wrappers`` may come from another crawl; by default they are inferred from ``pages``.
    Extraction falls back to the page's own markup when it has no wrapper (e.g. its URL is null) and
    for any parts the wrapper does not cover. Null HTML or a page with no article yields an empty
    string. Pages are never truncated, duplicate rows are preserved and other columns are ignored.
    """
    wrappers = infer_wrappers(pages) if wrappers is None else wrappers
    total_bytes = F.sum(length("wrapper") + octet_length("host"))
    if wrappers.agg(zeroifnull(total_bytes)).first()[0] <= BROADCAST_BYTES:
        wrappers = broadcast(wrappers)
    joined = (
        _select_pages_with_host(pages, "page_id", "url")
        .join(wrappers, "host", "left")
        .drop("host")
    )
    return map_records(
        joined, _extract_partition, "page_id bigint, url string, text string"
    )


def main_text(html: str | None, wrapper: Term | None = None) -> str:
    """Extract the article text from a single page."""
    page, blocks = parse_page(html, numbered=True)
    content = _prune_to_page_content(
        page if wrapper is None else generalise(wrapper, page)
    )
    return (
        " ".join(blocks[i] for i in sorted(_find_article_blocks(content)))
        if content
        else ""
    )


def _select_pages_with_host(pages: DataFrame, *extra_cols: str) -> DataFrame:
    sanitized = pages.withColumns(
        {name: make_valid_utf8(name) for name in ("url", "html")}
    )
    return sanitized.select(*extra_cols, extract_host("url").alias("host"), "html")


def _merge_layouts(pages: Iterator[dict]) -> Iterator[dict]:
    layouts: dict[tuple[str, int], Term] = {}

    def flush() -> Iterator[dict]:
        while layouts:
            (host, layout_hash), wrapper = layouts.popitem()
            yield {
                "host": host,
                "lane": layout_hash % SALT_BUCKETS,
                "turn": layout_hash,
                "wrapper": pack(wrapper),
            }

    for row in pages:
        page, _ = parse_page(row["html"])
        key = row["host"], zlib.crc32(page.expression().encode())
        layouts[key] = generalise(layouts[key], page) if key in layouts else page
        if len(layouts) >= _MAX_BUFFERED_LAYOUTS:
            yield from flush()
    yield from flush()


def _merge_partial_wrappers(partials: DataFrame) -> DataFrame:
    """Merge partial wrappers into one per host and salt bucket (``lane``).

    Only the accumulated wrapper and the next one are held in memory.
    """

    def merge_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for (host, bucket), bucket_rows in groupby(rows, itemgetter("host", "lane")):
            ordered_wrappers = (
                reduce(generalise, (unpack(row["wrapper"]) for row in group))
                for _, group in groupby(bucket_rows, itemgetter("turn"))
            )
            wrapper = reduce(
                lambda acc, x: prune_wrapper(generalise(acc, x)), ordered_wrappers
            )
            yield {
                "host": host,
                "lane": bucket,
                "turn": bucket,
                "wrapper": pack(wrapper),
            }

    sorted_partials = partials.repartition("host", "lane").sortWithinPartitions(
        "host", "lane", "turn"
    )
    return map_records(sorted_partials, merge_partition, _PARTIAL_WRAPPER_SCHEMA)


def _extract_partition(pages: Iterator[dict]) -> Iterator[dict]:
    cached_unpack = lru_cache(maxsize=128)(unpack)
    for row in pages:
        text = main_text(row["html"], row["wrapper"] and cached_unpack(row["wrapper"]))
        yield {"page_id": row["page_id"], "url": row["url"], "text": text}


def _prune_to_page_content(term: Term, in_article: bool = False) -> Term | None:
    """Prune a term to the nodes present on the page, removing boilerplate sections.

    A header keeps its title if it is inside an article or if the title varies across pages.
    """
    children = term.children
    if term.symbol.endswith(ASIDE):
        h1_nodes = (
            node for child in children for node in child.walk() if node.tag == "h1"
        )
        titles = h1_nodes if "header" in term.symbol else ()
        children = [
            title for title in titles if in_article or _has_variable_text(title)
        ]
    in_article = in_article or term.tag == "article"
    children = tuple(
        pruned
        for child in children
        if (pruned := _prune_to_page_content(child, in_article))
    )
    return term._replace(children=children) if children or term.blocks else None


def _find_article_blocks(region: Term) -> set[int]:
    """Return block indices for the smallest element containing the article, plus its headline."""
    headlines: list[int] = []
    while (main_child := _find_main_child(region)) is not None:
        for sibling in region.children[: region.children.index(main_child)]:
            titles = (
                term
                for term in sibling.walk()
                if term.tag == "h1" and _content_weight(term)
            )
            headlines += [
                block for title in titles for block in _iter_content_blocks(title)
            ]
        region = main_child
    if any(term.tag == "h1" for term in region.walk()):
        headlines = []
    return {*sorted(headlines)[-1:], *_iter_content_blocks(region)}


def _find_main_child(region: Term) -> Term | None:
    """Return the child containing the whole article, if any. Weight ties go to the first child."""
    if region.tag == "article":
        return None
    semantic_children = [
        child
        for child in region.children
        if any(term.tag in ("article", "main") for term in child.walk())
    ]
    candidate = max(semantic_children or region.children, key=_content_weight)
    if semantic_children and 10 * _content_weight(candidate) >= _content_weight(region):
        return candidate
    if semantic_children and any(
        term.tag in ("h1", "main") for term in candidate.walk()
    ):
        return candidate
    candidate = max(region.children, key=_content_weight)
    prose_weight = sum(
        _content_weight(child) for child in region.children if child.tag in ("p", "pre")
    )
    is_dominant = _content_weight(candidate) > max(
        0.4 * _content_weight(region), 4 * prose_weight
    )
    return (
        candidate
        if is_dominant and not candidate.repeated and candidate.tag not in PROSE_TAGS
        else None
    )


def _content_weight(term: Term) -> float:
    """Return a term's average non-link content length per page, or per record for a record list."""
    if term.symbol == TEXT:
        return (
            0.0
            if _is_boilerplate(term)
            else (term.chars - term.link_chars) / term.pages
        )
    weight = sum(map(_content_weight, term.children))
    return weight * term.pages / term.instances if _is_record_list(term) else weight


def _iter_content_blocks(
    term: Term, beside_prose: bool = False, in_heading: bool = False
) -> Iterator[int]:
    """Yield a term's block indices, skipping boilerplate and record lists next to paragraphs."""
    if term.symbol == TEXT:
        yield from term.blocks if in_heading or not _is_boilerplate(term) else ()
    elif not (beside_prose and _is_record_list(term)):
        beside_prose |= any(
            child.tag == "p" and child.repeated for child in term.children
        )
        for child in term.children:
            yield from _iter_content_blocks(
                child, beside_prose, in_heading or term.tag in HEADINGS
            )


def _has_variable_text(term: Term) -> bool:
    return any(node.symbol == TEXT and node.text is None for node in term.walk())


def _is_boilerplate(term: Term) -> bool:
    """Check whether a text term is constant across different articles or is mostly links."""
    is_constant = term.text is not None and term.story is None
    return is_constant or term.link_chars > _LINK_DENSITY_THRESHOLD * term.chars


def _is_record_list(term: Term) -> bool:
    """Check whether a term is a repeated multi-field container, such as comments or teasers."""
    if not term.repeated or term.tag not in ("div", "article"):
        return False
    nodes = list(term.walk())
    return sum(node.symbol == TEXT for node in nodes) > 1 and all(
        node.tag != "h2" for node in nodes
    )
