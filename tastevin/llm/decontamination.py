"""Find benchmark passages in documents with a prefix-filtered set join in native Spark functions.

Each window of a benchmark item is a set of shingles with offsets. Any passage that contains enough
of them must contain one of the rarest few (the prefix), so only those are joined to the document
shingles. Each match determines a candidate start position for the window. Length and position
filters prune candidates where the window cannot fit, and the rest are verified word by word.

Documents are scanned twice, once to count shingles and once to match. Their text is never shuffled.
"""

import math
import string
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    asc_nulls_first,
    broadcast,
    ceil,
    col,
    collect_set,
    concat_ws,
    equal_null,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from tastevin.llm.expressions import bind, or_empty
from tastevin.llm.lookups import materialize_lookup
from tastevin.runtime import materialize

# Words consist of ASCII letters, ASCII digits and any non-ASCII characters.
_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
# Match documents in overlapping chunks, so that no row holds the full text of a long document.
_CHUNK_WORDS = 256
# Estimated overhead per broadcast row, excluding its words and item ids.
_ROW_BYTES = 256


def tokenize(text: Column | str) -> Column:
    """Split text into words, lowercasing ASCII letters only. Null yields an empty array."""
    replacements = string.ascii_lowercase + " " * len(_SEPARATORS)
    normalized = translate(
        or_empty(text), string.ascii_uppercase + _SEPARATORS, replacements
    )
    return array_remove(split(normalized, " "), "")


@dataclass(frozen=True)
class Decontaminator:
    """Searches documents for sliding windows of ``window_words`` words from benchmark items.

    A shorter item forms a single window. A window matches when at least a ``containment`` fraction
    of its shingles (``shingle_words`` words each) appear at the expected offsets; 1 requires an
    exact match. The benchmark is broadcast in batches of about ``broadcast_bytes``. Each batch
    needs its own document scans, but batching does not affect the result.
    """

    window_words: int = 10
    shingle_words: int = 3
    containment: float = 1.0
    broadcast_bytes: int = 128 << 20

    def __post_init__(self):
        if not (
            1 <= self.shingle_words <= self.window_words and 0 < self.containment <= 1
        ):
            raise ValueError(
                "Shingles must fit in a window and containment must lie in (0, 1]"
            )

    def overlaps(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Find overlaps between documents (``doc_id``, ``text``) and items (``item_id``, ``text``).

        Returns ``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` (words covered by any match),
        ``spans`` (those words as ranges, end exclusive) and the sorted ``item_ids``.

        There is one row per distinct id and text, and a null id is treated like any other id. Null
        and empty texts have no words in either input. An item with a null id still matches but is
        omitted from ``item_ids``. Duplicate items count once, an empty benchmark matches nothing,
        texts are never truncated and other columns are ignored.
        """
        windows = materialize(self._windows(benchmark))
        row_bytes = (
            octet_length(concat_ws(" ", "window")) + 8 * size("item_ids") + _ROW_BYTES
        )
        n_bytes, widths = windows.agg(
            F.sum(row_bytes * self._prefix_size()), collect_set("width")
        ).first()
        n_batches = max(math.ceil((n_bytes or 0) / self.broadcast_bytes), 1)
        shingles = self._document_shingles(
            documents, sorted(widths) or [self.shingle_words]
        )
        batches = (
            windows.filter(pmod(F.hash("window"), n_batches) == i)
            for i in range(n_batches)
        )
        occurrences = (
            self._occurrences(shingles, self._prefixes(batch, shingles))
            for batch in batches
        )
        return _aggregate_by_document(reduce(DataFrame.union, occurrences))

    def drop_contaminated(
        self, documents: DataFrame, benchmark: DataFrame
    ) -> DataFrame:
        """Return the rows that match no benchmark window, preserving all columns and duplicates."""
        contaminated = self.overlaps(documents, benchmark).filter("n_hit > 0")
        contaminated = materialize_lookup(
            contaminated.select("doc_id", "text_hash")
        ).alias("hit")
        same_id = equal_null("document.doc_id", "hit.doc_id")
        same_text = xxhash64("document.text") == col("hit.text_hash")
        return documents.alias("document").join(
            contaminated, same_id & same_text, "left_anti"
        )

    def _windows(self, benchmark: DataFrame) -> DataFrame:
        """Return each distinct ``window`` with its ``item_ids`` and shingle ``width``."""

        def build_windows(words: Column) -> Column:
            last_start = greatest(size(words) - self.window_words + 1, lit(1))
            starts = sequence(lit(1), last_start)
            return transform(
                starts, lambda start: F.slice(words, start, self.window_words)
            )

        window = explode(bind(tokenize("text"), build_windows)).alias("window")
        return (
            benchmark.select("item_id", window)
            .filter(size("window") > 0)
            .groupBy("window")
            .agg(sort_array(collect_set("item_id")).alias("item_ids"))
            .withColumn("width", least(size("window"), lit(self.shingle_words)))
            .withColumn("n_shingles", size("window") - col("width") + 1)
        )

    def _needed(self) -> Column:
        return ceil(F.round(col("n_shingles") * self.containment, 9)).cast("int")

    def _prefix_size(self) -> Column:
        return col("n_shingles") - self._needed() + 1

    def _shingle(self, words_col: str, start_col: str) -> Column:
        """Hash the ``width`` words starting at the position in ``start_col``."""
        tokens = (
            when(col("width") > offset, get(words_col, col(start_col) + offset))
            for offset in range(self.shingle_words)
        )
        return xxhash64("width", *tokens)

    def _document_shingles(self, documents: DataFrame, widths: list[int]) -> DataFrame:
        """Return one ``shingle`` per width and word position.

        ``at`` is the position within the chunk (``stretch``), which starts at word ``origin``.
        """

        def split_into_chunks(words: Column) -> Column:
            def build_chunk(start: Column) -> Column:
                chunk = F.slice(words, start + 1, _CHUNK_WORDS + self.window_words - 1)
                return struct(
                    size(words).alias("n_words"),
                    start.alias("origin"),
                    chunk.alias("stretch"),
                )

            return transform(
                sequence(lit(0), size(words), lit(_CHUNK_WORDS)), build_chunk
            )

        chunks = inline(bind(tokenize("text"), split_into_chunks))
        return (
            documents.select("doc_id", "text", xxhash64("text").alias("text_hash"))
            .select("doc_id", "text_hash", chunks)
            .select("*", posexplode_outer("stretch").alias("at", "word"))
            .withColumn("width", explode(lit(widths)) if widths[1:] else lit(widths[0]))
            .withColumn("shingle", self._shingle("stretch", "at"))
            .drop("word", "width")
        )

    def _prefixes(self, windows: DataFrame, shingles: DataFrame) -> DataFrame:
        """Return ``key`` and ``offset`` for each window's rarest shingles, by corpus frequency."""
        offsets = explode(sequence(lit(0), col("n_shingles") - 1))
        window_shingles = windows.withColumn("offset", offsets)
        window_shingles = window_shingles.withColumn(
            "key", self._shingle("window", "offset")
        )
        frequencies = (
            shingles.filter(col("at") < _CHUNK_WORDS)
            .select(col("shingle").alias("key"))
            .join(
                broadcast(window_shingles.select("key").distinct()), "key", "left_semi"
            )
            .groupBy("key")
            .count()
        )
        rank_spec = Window.partitionBy("window").orderBy(
            asc_nulls_first("count"), "key", "offset"
        )
        ranked = window_shingles.join(frequencies, "key", "left")
        ranked = ranked.withColumn("rank", row_number().over(rank_spec))
        return ranked.filter(col("rank") <= self._prefix_size()).select(
            "key", "offset", "window", "width", "n_shingles", "item_ids"
        )

    def _occurrences(self, shingles: DataFrame, prefixes: DataFrame) -> DataFrame:
        """Return a row per candidate, at least one per document. Only matches have a ``span``."""
        start = col("at") - col("offset")
        length = size("window")
        in_bounds = start.between(0, _CHUNK_WORDS - 1) & (
            start + length <= size("stretch")
        )
        same_key = col("shingle") == col("key")
        joined = shingles.join(broadcast(prefixes), same_key & in_bounds, "left")
        candidates = joined.filter("key IS NOT NULL OR origin + coalesce(at, 0) = 0")

        # Verify after the join to keep the loop over all words small enough to be JIT-compiled.
        def shingle_matches(pos: Column) -> Column:
            return F.slice("window", pos, "width") == F.slice(
                "stretch", start + pos, "width"
            )

        n_matched = size(F.filter(sequence(lit(1), "n_shingles"), shingle_matches))
        span_start = col("origin") + start
        span = struct(
            span_start.alias("first"), (span_start + length - 1).alias("last")
        )
        is_match = col("key").isNotNull() & (n_matched >= self._needed())
        return candidates.select(
            *("doc_id", "text_hash", "n_words"),
            when(is_match, col("item_ids")).alias("item_ids"),
            when(is_match, span).alias("span"),
        )


def _aggregate_by_document(occurrences: DataFrame) -> DataFrame:
    span_positions = transform(
        collect_set("span"), lambda span: sequence(span.first, span.last)
    )
    aggregated = occurrences.groupBy("doc_id", "text_hash", "n_words").agg(
        _sorted_union(span_positions).alias("hit"),
        _sorted_union(collect_set("item_ids")).alias("item_ids"),
    )
    hit_positions = col("hit")
    starts = F.filter(
        hit_positions, lambda pos, i: ~get(hit_positions, i - 1).eqNullSafe(pos - 1)
    )
    ends = F.filter(
        hit_positions, lambda pos, i: ~get(hit_positions, i + 1).eqNullSafe(pos + 1)
    )
    spans = zip_with(
        starts,
        ends,
        lambda start, end: struct(start.alias("start"), (end + 1).alias("end")),
    )
    return aggregated.select(
        "doc_id",
        "text_hash",
        col("n_words").cast("bigint"),
        size(hit_positions).cast("bigint").alias("n_hit"),
        spans.alias("spans"),
        "item_ids",
    )


def _sorted_union(arrays: Column) -> Column:
    return sort_array(array_distinct(flatten(arrays)))
