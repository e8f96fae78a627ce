"""Stratified splits and folds of exact size.

Rows are ordered by a seeded hash of ``row_id``. Results are therefore independent of the input
partitioning and the cluster, and recomputing a partition is deterministic.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit, row_number

from tastevin.functions.power import signed_log
from tastevin.operators.ordering import cumulative_window
from tastevin.runtime import create_small_table

SEED = 42
# The hash prefix is parsed as an integer (``place``) that approximates the row's sort position.
HASH_DIGITS, PLACE_DIGITS = 32, 15
# Hash prefixes are counted in bins whose width is their distance from the expected cutoff divided
# by this value. This gives fewer than 90,000 bins per class.
BIN_FINENESS = 1024
# Bins with at most this many rows may have their full hashes collected to the driver.
LISTED_HASHES = 65_536
# Fold positions are computed within hash buckets: 4,096 per class, or 65,536 above this row count.
FINE_BUCKETS_THRESHOLD = 2**32


@dataclass(frozen=True)
class Split:
    """Rows with a ``split`` column, and the counts of classes 0 and 1 in each split."""

    rows: DataFrame
    train_sizes: tuple[int, int]
    test_sizes: tuple[int, int]

    @property
    def train(self) -> DataFrame:
        """The training rows."""
        return self.rows.filter("split = 'train'")

    @property
    def test(self) -> DataFrame:
        """The held-out test rows."""
        return self.rows.filter("split = 'test'")

    def summary(self) -> DataFrame:
        """Return four rows with the count and percentage of each class within each split."""
        rows = [
            (split, label, n, sum(sizes), 100 * n / sum(sizes) if sum(sizes) else None)
            for split, sizes in (("train", self.train_sizes), ("test", self.test_sizes))
            for label, n in enumerate(sizes)
        ]
        schema = "split string, label int, n bigint, n_split bigint, pct double"
        return create_small_table(self.rows.sparkSession, rows, schema)


def random_sort_key(salt: str, seed: int) -> str:
    """Return SQL for a seeded random sort key. Each salt gives an independent ordering."""
    return f"md5(concat('{seed}:{salt}:', string(row_id)))"


def split_rows(rows: DataFrame, test_share: float = 0.25, seed: int = SEED) -> Split:
    """Hold out ``test_share`` of the rows, rounded up, as a test set stratified by label.

    The rows are never sorted or shuffled. A histogram of the hashes, finest near the expected
    cutoff, locates each class's last training hash in one or two scans, even for a trillion rows.
    Rows are then assigned by comparison with that hash, so ``rows`` must not change between scans.
    """
    if not 0 < test_share < 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")
    sort_key = random_sort_key("split", seed)
    keys = rows.selectExpr("label", f"{sort_key} AS key").selectExpr(
        "*", f"bigint(conv(left(key, {PLACE_DIGITS}), 16, 10)) AS place"
    )
    histograms = _build_histograms(
        keys, _bin_id_expr(int((1 - test_share) * 16**PLACE_DIGITS))
    )
    class_sizes = [sum(bin_.size for bin_ in histogram) for histogram in histograms]
    train_sizes = allocate_train_counts(class_sizes, test_share)
    cutoffs = _keys_at_ranks(keys, histograms, train_sizes)
    split_expr = f"if({sort_key} <= if(label = 0, '{cutoffs[0]}', '{cutoffs[1]}'), 'train', 'test')"
    test_sizes = (class_sizes[0] - train_sizes[0], class_sizes[1] - train_sizes[1])
    return Split(rows.withColumn("split", expr(split_expr)), train_sizes, test_sizes)


def allocate_train_counts(
    class_sizes: Sequence[int], test_share: float
) -> tuple[int, int]:
    """Allocate training rows per class by the largest remainder method. Ties go to class 0."""
    total = sum(class_sizes)
    if not total:
        return 0, 0
    n_train = total - math.ceil(total * Fraction(str(test_share)))
    n_train_neg, remainder = divmod(class_sizes[0] * n_train, total)
    n_train_neg += 2 * remainder >= total
    return n_train_neg, n_train - n_train_neg


def with_fold_position(
    rows: DataFrame, class_sizes: Sequence[int], seed: int = SEED
) -> DataFrame:
    """Add ``position``, the zero-based row index in a seeded ordering with class 0 first.

    ``position % k`` assigns the rows to ``k`` folds whose sizes differ by at most one, overall and
    within each class.
    """
    prefix_len = 4 if sum(class_sizes) > FINE_BUCKETS_THRESHOLD else 3
    keyed = rows.selectExpr("*", f"{random_sort_key('fold', seed)} AS _key").selectExpr(
        "*", f"left(_key, {prefix_len}) AS _bucket"
    )
    n_before = F.sum("count").over(cumulative_window(["label"], "_bucket")) - col(
        "count"
    )
    offsets = (
        keyed.groupBy("_bucket", "label")
        .count()
        .select(
            "_bucket",
            "label",
            (n_before + col("label") * lit(class_sizes[0])).alias("_at"),
        )
    )
    row_num = row_number().over(
        Window.partitionBy("_bucket", "label").orderBy("_key", "row_id")
    )
    # The offsets table has at most 2 * 16^4 rows, so it is safe to broadcast.
    return (
        keyed.join(broadcast(offsets), ["_bucket", "label"])
        .withColumn("position", col("_at") + row_num - 1)
        .drop("_key", "_bucket", "_at")
    )


class _Bin(NamedTuple):
    """A histogram bin over a contiguous hash range. A single-hash bin uses the hash as its name."""

    name: int | str
    first_place: int
    last_place: int
    size: int

    @property
    def last_key(self) -> str:
        """An inclusive upper bound on this bin's hashes, below every hash in later bins."""
        if isinstance(self.name, str):
            return self.name
        return f"{self.last_place:0{PLACE_DIGITS}x}".ljust(HASH_DIGITS, "f")


def _bin_id_expr(expected_cutoff: int | str) -> str:
    return f"floor({BIN_FINENESS} * {signed_log(f'place - {expected_cutoff}')})"


def _build_histograms(keys: DataFrame, bin_expr: str) -> list[list[_Bin]]:
    """Return each class's bins in hash order, grouping rows by the SQL expression ``bin_expr``."""
    grouped = keys.groupBy("label", expr(bin_expr).alias("name"))
    table = (
        grouped.agg(F.min("place"), F.max("place"), count("*"))
        .toArrow()
        .sort_by("name")
    )
    histograms = [[], []]
    for label, *bin_fields in zip(*(column.to_pylist() for column in table.columns)):
        if label not in (0, 1) or None in bin_fields:
            raise ValueError("Every row needs a row_id and a label of 0 or 1")
        histograms[label].append(_Bin(*bin_fields))
    return histograms


def _keys_at_ranks(
    keys: DataFrame, histograms: list, ranks: Sequence[int]
) -> list[str]:
    """Find the inclusive hash cutoff at each class's rank, subdividing its bin as needed."""
    while True:
        bins, ranks = zip(*map(_locate_rank, histograms, ranks))
        if ranks == tuple(bin_.size for bin_ in bins):
            return [bin_.last_key for bin_ in bins]
        if any(bin_.size > 1 and isinstance(bin_.name, str) for bin_ in bins):
            raise ValueError("row_id must be unique")
        lower = f"if(label = 0, {bins[0].first_place}L, {bins[1].first_place}L)"
        upper = f"if(label = 0, {bins[0].last_place}L, {bins[1].last_place}L)"
        oversized_bins = [bin_ for bin_ in bins if bin_.size > LISTED_HASHES]
        can_subdivide = any(
            bin_.first_place < bin_.last_place for bin_ in oversized_bins
        )
        bin_expr = (
            _bin_id_expr(f"({lower} + {upper}) DIV 2") if can_subdivide else "key"
        )
        histograms = _build_histograms(
            keys.filter(f"place BETWEEN {lower} AND {upper}"), bin_expr
        )


def _locate_rank(histogram: list[_Bin], rank: int) -> tuple[_Bin, int]:
    """Return the bin containing a 1-based rank and the rank within it (empty bin for rank 0)."""
    for bin_ in histogram:
        if 0 < rank <= bin_.size:
            return bin_, rank
        rank -= bin_.size
    return _Bin("", 0, -1, 0), 0
