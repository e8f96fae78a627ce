"""Interpolated Kneser-Ney character models, one per language (Chen and Goodman, 1998).

An n-gram is packed into 64 bits, 16 per symbol, with the last symbol in the lowest bits. A shift
drops the last symbol to get the context, and a mask drops the first symbol to back off. All
counting is done in Spark; only the fitted models are collected to the driver.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from tastevin.llm.lookups import coalesce_by_cores, prepare_aggregate_lookup
from tastevin.llm.symbols import (
    letter_alphabet,
    iter_text_chunks,
    mix64,
    segment_sums,
    encode_symbols,
)
from tastevin.runtime import materialize, create_small_table

NGRAM_ORDER = 4
CHUNK_BYTES = 1 << 20
_SYMBOL_BITS = 16


def model_alphabet() -> np.ndarray:
    """Map letters to 16-bit symbols. Rare letters beyond that share the unused surrogate range."""
    symbols = letter_alphabet()
    return np.where(symbols >> _SYMBOL_BITS, 0xD800 + symbols % 0x800, symbols).astype(
        np.uint16
    )


def extract_ngrams(
    texts: pa.Array, alphabet: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each letter and word end, and the offsets of the texts."""
    symbols, offsets = encode_symbols(texts, alphabet)
    keep_indices = np.flatnonzero(symbols | np.roll(symbols, 1))
    symbols = symbols[keep_indices].astype(np.uint64)
    offsets = np.searchsorted(keep_indices, offsets)
    ngrams = symbols.copy()
    for lag in range(1, NGRAM_ORDER):
        ngrams[lag:] |= symbols[:-lag] << (_SYMBOL_BITS * lag)
    for length in range(1, NGRAM_ORDER):
        prefix_ends = offsets[:-1] + length - 1
        ngrams[prefix_ends[prefix_ends < offsets[1:]]] &= _mask(length)
    return ngrams, offsets


@dataclass(frozen=True)
class HashArray:
    """A lookup table sorted by key hash and queried by binary search."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "HashArray":
        """Build a table from distinct keys in any order."""
        hashes = mix64(keys)
        order = np.argsort(hashes)
        return cls(hashes[order], values[order].astype(np.float32))

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        """Look up values by key hash, returning ``default`` for missing keys."""
        if not len(self.hashes):
            return np.full(len(hashes), default)
        indices = np.searchsorted(self.hashes, hashes).clip(max=len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities and context backoff weights per order, unigrams first."""

    discounted: Sequence[HashArray]
    left_over: Sequence[HashArray]


def cross_entropies(
    models: Sequence[CharacterModel], ngrams: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return cross-entropies in nats per symbol, with a row per text and a column per model."""
    encoded = pa.array(ngrams).dictionary_encode()
    neg_log_probs = -np.log(ngram_probabilities(models, encoded.dictionary.to_numpy()))
    indices = encoded.indices.to_numpy().astype(np.intp)
    totals = np.array([segment_sums(row[indices], offsets) for row in neg_log_probs])
    return (
        totals.reshape(len(models), len(offsets) - 1).T
        / np.diff(offsets).clip(min=1)[:, None]
    )


def ngram_probabilities(
    models: Sequence[CharacterModel], ngrams: np.ndarray, length: int = NGRAM_ORDER
) -> np.ndarray:
    """Return P(last symbol | context) for each n-gram, with a row per model."""
    if not length:
        return np.full((len(models), len(ngrams)), 2.0**-_SYMBOL_BITS)
    suffixes, suffix_indices = np.unique(
        ngrams & _mask(length - 1), return_inverse=True
    )
    contexts, context_indices = np.unique(
        mix64(ngrams >> _SYMBOL_BITS), return_inverse=True
    )
    hashes, hash_indices = np.unique(mix64(ngrams), return_inverse=True)
    probs = ngram_probabilities(models, suffixes, length - 1).take(
        suffix_indices, axis=1
    )
    for model, row in zip(models, probs):
        row *= model.left_over[length - 1].get(contexts, 1.0)[context_indices]
        row += model.discounted[length - 1].get(hashes, 0.0)[hash_indices]
    return probs


def fit_models(examples: DataFrame, max_ngrams: int) -> dict[str, CharacterModel]:
    """Fit one model per ``lang`` on every ``text``, keeping at most ``max_ngrams`` n-grams overall.

    A language over its equal share has its rarest n-grams pruned, moving their mass to lower
    orders. Each order has its own cutoff, as counts are not comparable; higher orders go first.
    """
    counts = _count_ngrams(examples)
    sizes: dict[str, list[int]] = {}
    for lang, length, size in counts.groupBy("lang", "length").count().collect():
        sizes.setdefault(lang, [0] * NGRAM_ORDER)[length - 1] = size

    n1, n2 = (count_if(col("count") == n) for n in (1, 2))
    discount = (n1 + 1) / (n1 + 2 * n2 + 2)
    discounts = counts.groupBy("lang", "length").agg(discount.alias("discount"))
    counts = counts.withColumn("context", shiftrightunsigned("gram", _SYMBOL_BITS))
    totals = counts.groupBy("lang", "length", "context").agg(
        F.sum("count").alias("total")
    )
    ngram_table = (
        _prune_ngrams(counts, sizes, max_ngrams)
        .join(
            prepare_aggregate_lookup(discounts, NGRAM_ORDER * len(sizes)),
            ["lang", "length"],
        )
        .join(prepare_aggregate_lookup(totals), ["lang", "length", "context"])
        .selectExpr("lang", "length", "gram", "(count - discount) / total AS chance")
        .toArrow()
        .sort_by("gram")
    )
    languages = sorted(ngram_table["lang"].unique().to_pylist())
    return {
        lang: _build_model(ngram_table.filter(pc.equal(ngram_table["lang"], lang)))
        for lang in languages
    }


def _prune_ngrams(
    counts: DataFrame, sizes: dict[str, list[int]], max_ngrams: int
) -> DataFrame:
    """Keep the most frequent n-grams within the budget for each language and order."""
    if all(sum(lang_sizes) * len(sizes) <= max_ngrams for lang_sizes in sizes.values()):
        return counts
    keys = ["lang", "length"]
    rows = [
        (lang, length, budget)
        for lang, lang_sizes in sizes.items()
        for length, budget in enumerate(
            _allocate_ngram_budget(lang_sizes, max_ngrams // len(sizes)), 1
        )
    ]
    budgets = create_small_table(
        counts.sparkSession, rows, "lang string, length int, room bigint"
    )
    running_total = F.sum("n_grams").over(
        Window.partitionBy(keys).orderBy(desc("floor"))
    )
    cutoffs = (
        counts.groupBy(*keys, col("count").alias("floor"))
        .agg(count("*").alias("n_grams"))
        .join(prepare_aggregate_lookup(budgets, len(rows)), keys)
        .withColumn("spare", col("room") - running_total + col("n_grams"))
        .filter("spare BETWEEN 1 AND n_grams")
    )
    with_cutoffs = counts.join(
        prepare_aggregate_lookup(materialize(cutoffs), len(rows)), keys
    )
    # Lower-order counts are bounded by the alphabet size, so a whole order may tie at the cutoff.
    tie_rank = row_number().over(
        Window.partitionBy(keys).orderBy(xxhash64("gram"), "gram")
    )
    tied = (
        with_cutoffs.filter("count = floor")
        .withColumn("turn", tie_rank)
        .filter("turn <= spare")
    )
    return with_cutoffs.filter("count > floor").union(tied.drop("turn"))


def _allocate_ngram_budget(sizes: Sequence[int], total_budget: int) -> list[int]:
    """Split a budget across orders, trimming the highest first but none below an equal share."""
    budgets = list(sizes)
    for i in reversed(range(NGRAM_ORDER)):
        other_total = sum(budgets) - budgets[i]
        budgets[i] = min(
            budgets[i], max(total_budget - other_total, total_budget // NGRAM_ORDER)
        )
    return budgets


def _count_ngrams(examples: DataFrame) -> DataFrame:
    """Compute raw counts for the highest order and continuation counts for lower orders."""
    partial_counts = examples.select("lang", "text").mapInArrow(
        _count_batches, "lang string, gram bigint, count bigint"
    )
    counts = coalesce_by_cores(
        materialize(
            partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
        )
    )
    counts_by_order = [counts.withColumn("length", lit(NGRAM_ORDER))]
    for length in range(NGRAM_ORDER - 1, 0, -1):
        counts = counts.groupBy(
            "lang", col("gram").bitwiseAND(_mask(length)).alias("gram")
        ).count()
        counts_by_order.append(counts.withColumn("length", lit(length)))
    return coalesce_by_cores(materialize(reduce(DataFrame.union, counts_by_order)))


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    alphabet = model_alphabet()
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for chunk in iter_text_chunks(texts, 2 * CHUNK_BYTES):
                counts = pc.value_counts(
                    extract_ngrams(texts[chunk], alphabet)[0].view(np.int64)
                )
                columns = [pa.repeat(lang, len(counts)), *counts.flatten()]
                yield pa.record_batch(columns, ["lang", "gram", "count"])


def _build_model(ngram_table: pa.Table) -> CharacterModel:
    lengths, ngrams, probs = (
        ngram_table[name].to_numpy() for name in ("length", "gram", "chance")
    )
    discounted, backoff_weights = [], []
    for length in range(1, NGRAM_ORDER + 1):
        order_mask = lengths == length
        order_ngrams = ngrams.view(np.uint64)[order_mask]
        order_probs = probs[order_mask]
        contexts, context_indices = np.unique(
            order_ngrams >> _SYMBOL_BITS, return_inverse=True
        )
        assigned_mass = np.bincount(context_indices, order_probs)
        discounted.append(HashArray.of(order_ngrams, order_probs))
        backoff_weights.append(
            HashArray.of(contexts, (1.0 - assigned_mass).clip(min=1e-15))
        )
    return CharacterModel(discounted, backoff_weights)


def _mask(length: int) -> int:
    return (1 << _SYMBOL_BITS * length) - 1
