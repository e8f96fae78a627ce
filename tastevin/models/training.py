"""Training sets and cached shards for iterative model fitting.

All iterative models follow the same map-reduce pattern: broadcast the parameters, compute a partial
result per shard, and sum the results. All candidates and folds of a search can be updated in the
same pass, so a search needs only as many Spark jobs as its slowest single fit.
"""

import gc
import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cache, cached_property, partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tastevin.functions.arrays import to_matrix
from tastevin.functions.numeric import all_finite, to_double_array
from tastevin.operators.sampling import SEED, with_fold_position
from tastevin.runtime import cached, materialize

# Approximate maximum number of feature values per shard (128 MiB).
SHARD_VALUES = 2**24
# Below that limit the shard count grows as sqrt(rows / SHARD_GROWTH_ROWS), so more data increases
# both parallelism and the work each shard does between aggregations.
SHARD_GROWTH_ROWS = 5000
# Shards are bundled into partitions and pre-aggregated, provided at least MIN_BUNDLES partitions
# remain and none exceeds BUNDLE_VALUES feature values.
MIN_BUNDLES = 32
BUNDLE_VALUES = 2**22
# Shard results are tree-aggregated on the executors with this fan-in until they fit the collect
# limit. A fit may take hundreds of passes, so the limit is 1 MiB per pass, or else a single total.
SUM_FAN_IN = 64
MAX_COLLECTED_VALUES = 2**17
MAX_COLLECTED_SHARDS = 1024
# Results with more values than this use a smaller fan-in to bound aggregation memory.
LARGE_RESULT_VALUES = 2**15
LARGE_FAN_IN = 16

_PACKED_SHARD_SCHEMA = (
    "shard int, lane int, points binary, labels binary, positions binary"
)
_RESULT_SCHEMA = "task int, shard int, dtype string, result binary"


class Fold(NamedTuple):
    """Fold ``index`` of ``count`` cross-validation folds."""

    index: int
    count: int


class Shard(NamedTuple):
    """An executor-side subset of the training rows: features, labels and fold-order positions."""

    number: int
    points: np.ndarray
    labels: np.ndarray
    positions: np.ndarray

    def take(self, indexer: slice | np.ndarray) -> "Shard":
        """Return a shard containing only the selected rows."""
        return Shard(
            self.number,
            self.points[indexer],
            self.labels[indexer],
            self.positions[indexer],
        )

    def chunks(self, size: int = 768) -> Iterator["Shard"]:
        """Split the rows into chunks whose intermediate matrices fit in the CPU cache."""
        return (
            self.take(slice(start, start + size))
            for start in range(0, len(self.labels), size)
        )

    def outside(self, fold: Fold | None) -> np.ndarray:
        """Return a boolean mask of the training rows when ``fold`` is held out."""
        if fold is None:
            return np.ones(len(self.labels), bool)
        return self.positions % fold.count != fold.index

    def hits(self, decision_fn: Callable[[np.ndarray], np.ndarray]) -> int:
        """Count correct predictions, treating a positive decision value as class 1."""
        return sum(
            int(((decision_fn(chunk.points) > 0) == chunk.labels).sum())
            for chunk in self.chunks()
        )


@dataclass(frozen=True)
class Shards:
    """Cached training rows, packed as one block per shard and grouped into ``bundles`` partitions.

    With fewer shards than cores, each shard is replicated ``lanes`` times and the tasks are split
    across the replicas.
    """

    blocks: DataFrame
    count: int
    lanes: int
    bundles: int

    @property
    def cores(self) -> int:
        """The number of partitions that can be processed in parallel."""
        return self.blocks.sparkSession.sparkContext.defaultParallelism

    def coalesced(self, n_partitions: float) -> "Shards":
        """Coalesce to ``n_partitions``, rounded up to a multiple of the core count.

        Each bundle is still summed separately, so totals remain bitwise identical.
        """
        target = self.cores * math.ceil(n_partitions / self.cores)
        return (
            replace(self, blocks=self.blocks.coalesce(target))
            if target < self.bundles
            else self
        )

    def total(
        self,
        map_fn: Callable,
        tasks: Sequence,
        result_size: int,
        finalize_fn: Callable | None = None,
    ) -> list[np.ndarray]:
        """Sum the per-task results of ``map_fn(shard, tasks)`` over all shards in one pass.

        Tasks hold model parameters, and each shard returns about ``result_size`` values; neither
        grows with the row count. If given, ``finalize_fn(task, sums)`` runs on the executors and its
        result replaces each total.
        """
        sc = self.blocks.sparkSession.sparkContext
        shared = sc.broadcast(cloudpickle.dumps((map_fn, finalize_fn, list(tasks))))
        collect_limit = max(
            1, min(MAX_COLLECTED_SHARDS, MAX_COLLECTED_VALUES // result_size)
        )
        fan_in = (
            LARGE_FAN_IN
            if result_size > LARGE_RESULT_VALUES * len(tasks)
            else SUM_FAN_IN
        )

        def reduce_results(
            results_df: DataFrame, n_groups: int, finalize_broadcast: Broadcast | None
        ) -> DataFrame:
            n_partitions = min(
                n_groups * len(tasks), max(4 * n_groups, sc.defaultParallelism)
            )
            return (
                results_df.selectExpr(
                    "task", f"shard % {n_groups} AS shard", "dtype", "result"
                )
                .selectExpr(
                    "*", f"int((shard * {len(tasks)}L + task) % {n_partitions}) AS slot"
                )
                .repartitionById(n_partitions, "slot")
                .groupBy("task", "shard", "slot")
                .applyInArrow(
                    lambda group: _sum_results(group, finalize_broadcast),
                    _RESULT_SCHEMA,
                )
            )

        try:
            n_groups = self.bundles
            process_partition = partial(_process_blocks, shared, self.lanes, n_groups)
            results_df = self.blocks.mapInArrow(process_partition, _RESULT_SCHEMA)
            while n_groups > (fan_in if finalize_fn else collect_limit):
                n_groups = math.ceil(n_groups / fan_in)
                results_df = reduce_results(results_df, n_groups, None)
            table = (
                reduce_results(results_df, 1, shared) if finalize_fn else results_df
            ).toArrow()
        finally:
            shared.destroy()
        sums = [np.float64(0)] * len(tasks)
        for row_index in np.argsort(table["shard"], kind="stable"):
            task, dtype = (table[name][row_index].as_py() for name in ("task", "dtype"))
            sums[task] += np.frombuffer(table["result"][row_index].as_buffer(), dtype)
        return sums

    def accuracies(self, deciders: Sequence[tuple[Callable, Fold]]) -> np.ndarray:
        """Return the accuracy of each decision function on its held-out fold."""
        n_correct, n_rows = np.transpose(
            self.total(_count_held_out_correct, deciders, 2 * len(deciders))
        )
        return n_correct / n_rows


@dataclass(frozen=True)
class TrainingSet:
    """Labelled rows with no missing ``features``, and the row counts of classes 0 and 1."""

    rows: DataFrame
    features: Sequence[str]
    class_sizes: tuple[int, int]
    seed: int = SEED
    has_positions: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, features: Sequence[str], seed: int = SEED
    ) -> "TrainingSet":
        """Build a training set by validating and counting rows that did not come from a split."""
        has_finite_features = all_finite(features)
        total, *sizes = df.selectExpr(
            "count(*)",
            *(
                f"count_if({has_finite_features} AND label = {label})"
                for label in (0, 1)
            ),
        ).first()
        if sum(sizes) < total:
            raise ValueError(
                f"{total - sum(sizes)} training rows lack a feature or a 0/1 label"
            )
        return cls(df, features, tuple(sizes), seed)

    @property
    def size(self) -> int:
        """The number of rows."""
        return sum(self.class_sizes)

    @property
    def points(self) -> DataFrame:
        """``row_id``, ``label`` and the features as the array column ``point``."""
        return self.rows.selectExpr(
            "row_id", "label", f"{to_double_array(self.features)} AS point"
        )

    @cached_property
    def ordered(self) -> DataFrame:
        """The points with their fold-order ``position``, computed unless ``has_positions`` is set."""
        df = self.rows
        if not self.has_positions:
            df = materialize(with_fold_position(df, self.class_sizes, self.seed))
        return df.selectExpr(
            "row_id", "label", f"{to_double_array(self.features)} AS point", "position"
        )

    def require_both_classes(self) -> None:
        """Raise ``ValueError`` if either class has no rows."""
        if not all(self.class_sizes):
            raise ValueError(
                f"The training rows lack class {self.class_sizes.index(0)}"
            )

    def folds(self, count: int, both_classes: bool = True) -> list[Fold]:
        """Return all folds, checking that none is empty and, by default, every fit has both classes."""
        if both_classes:
            self.require_both_classes()
        if count < 2:
            raise ValueError("Cross-validation needs at least two folds")
        if self.size < count:
            raise ValueError(
                f"A fold is empty: {self.size} training rows cannot fill {count}"
            )
        if both_classes and 1 in self.class_sizes:
            raise ValueError(
                f"A fit lacks class {self.class_sizes.index(1)}, which has one row"
            )
        return [Fold(index, count) for index in range(count)]

    @contextmanager
    def shards(
        self,
        n_tasks: int,
        with_folds: bool = True,
        count: int | None = None,
        stride: int = 1,
    ) -> Iterator[Shards]:
        """Hash-partition the rows into cached shards for up to ``n_tasks`` fits per pass.

        Shard assignment depends only on the rows and the seed, so neither cluster size nor executor
        loss affects the fit. Models whose results depend on the number of shards pass an explicit
        ``count``. ``stride`` samples about one in ``stride`` rows, for warm starts.
        """
        n_rows = self.size // stride
        count = count or max(
            2 ** math.ceil(math.log2(max(1, n_rows / SHARD_GROWTH_ROWS)) / 2),
            math.ceil(n_rows * len(self.features) / SHARD_VALUES),
        )
        bundle_capacity = BUNDLE_VALUES * count // max(1, n_rows * len(self.features))
        bundles = math.ceil(count / max(1, min(bundle_capacity, count // MIN_BUNDLES)))
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        lanes = max(1, min(n_tasks, cores // bundles))
        df = self.ordered if with_folds else self.points.withColumn("position", lit(0))
        if stride > 1:
            df = df.filter(
                f"pmod(xxhash64('start', {self.seed}, row_id), {stride}) = 0"
            )
        # Identical plans share a cache entry, which the first fit to finish would unpersist for all.
        pack_fn = partial(_pack_shards, owner=uuid.uuid4().hex)
        blocks_df = (
            df.selectExpr(
                "*",
                f"int(pmod(xxhash64({self.seed}, row_id), {count})) AS shard",
                f"explode(sequence(0, {lanes - 1})) AS lane",
            )
            .repartitionById(
                bundles * lanes, expr(f"shard % {bundles} * {lanes} + lane")
            )
            .sortWithinPartitions("shard", "row_id")
            .mapInArrow(pack_fn, _PACKED_SHARD_SCHEMA)
        )
        with cached(blocks_df):
            yield Shards(blocks_df, count, lanes, bundles)


def _pack_shards(
    batches: Iterator[pa.RecordBatch], owner: str
) -> Iterator[pa.RecordBatch]:
    """Serialise each shard of a sorted partition as one row of raw arrays, reused by every pass.

    ``owner`` only makes the query plan distinct from those of other fits on the same rows.
    """
    if not (batches := list(batches)):
        return
    bundle = pa.Table.from_batches(batches)
    _, starts, sizes = np.unique(bundle["shard"], return_index=True, return_counts=True)
    for rows in map(bundle.slice, starts, sizes):
        yield pa.record_batch(
            {
                "shard": rows["shard"][:1].combine_chunks(),
                "lane": rows["lane"][:1].combine_chunks(),
                "points": [to_matrix(rows["point"]).tobytes()],
                "labels": [rows["label"].to_numpy().astype(np.int8).tobytes()],
                "positions": [rows["position"].to_numpy().astype(np.int64).tobytes()],
            }
        )


def _process_blocks(
    shared: Broadcast, lanes: int, bundles: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    _freeze_loaded_modules()
    map_fn, _, tasks = cloudpickle.loads(shared.value)
    blocks = (block for batch in batches for block in batch.to_pylist())
    for bundle, bundle_blocks in groupby(
        blocks, lambda block: block["shard"] % bundles
    ):
        sums = {}
        for block in bundle_blocks:
            start, stop = (
                len(tasks) * (block["lane"] + offset) // lanes for offset in (0, 1)
            )
            for task, result in enumerate(
                map_fn(_unpack_shard(block), tasks[start:stop]), start
            ):
                sums[task] = (
                    np.add(sums[task], result, dtype=np.float64)
                    if task in sums
                    else result
                )
        for task, total in sums.items():
            yield _result_row(task, bundle, total)


def _unpack_shard(block: dict) -> Shard:
    labels = np.frombuffer(block["labels"], np.int8)
    points = np.frombuffer(block["points"]).reshape(len(labels), -1)
    return Shard(
        block["shard"], points, labels, np.frombuffer(block["positions"], np.int64)
    )


@cache
def _freeze_loaded_modules() -> None:
    """Exclude already loaded objects from post-task garbage collection, once per worker.

    Scanning the objects of all imported modules can take longer than the task itself.
    """
    gc.collect()
    gc.freeze()


def _sum_results(group: pa.Table, finalize_broadcast: Broadcast | None) -> pa.Table:
    task = group["task"][0].as_py()
    shard = group["shard"][0].as_py()
    # Sort so that the floating-point sum does not depend on shuffle order.
    dtype = group["dtype"][0].as_py()
    results = sorted(group["result"].to_pylist())
    total = sum((np.frombuffer(result, dtype) for result in results), np.float64(0))
    if finalize_broadcast:
        _, finalize_fn, tasks = cloudpickle.loads(finalize_broadcast.value)
        total = finalize_fn(tasks[task], total)
    return pa.table(_result_row(task, shard, total))


def _result_row(task: int, shard: int, result: Sequence[float]) -> pa.RecordBatch:
    """Serialise a result in its original dtype; sums are always computed in double precision."""
    result = np.asarray(result)
    return pa.record_batch(
        {
            "task": pa.array([task], pa.int32()),
            "shard": pa.array([shard], pa.int32()),
            "dtype": [result.dtype.str],
            "result": [result.tobytes()],
        }
    )


def _count_held_out_correct(
    shard: Shard, deciders: Sequence[tuple[Callable, Fold]]
) -> Iterator[tuple]:
    for decision_fn, fold in deciders:
        held_out = shard.take(~shard.outside(fold))
        yield held_out.hits(decision_fn), len(held_out.labels)
