"""An exact k-nearest-neighbour join that needs no cross join or broadcast of either side.

1. Keep the k lowest ids among stored rows with identical points, since only those can be
   neighbours. This reduces a large group of duplicates to k rows on the map side.
2. Partition space into cells with equal stored point counts, and each cell into small blocks.
3. Find each query's top k matches in its home cell. The farthest sets its search radius.
4. Route the query to the other cells within that radius, then merge all its matches.

The steps are the same for any input size, and only one row per query is materialized between them.
Cells are large so that each query is shuffled to few of them; within a cell, it scans only the
blocks within its radius.

The unit of work is a *tile*: a slice of a cell's queries paired with a slice of its stored points.
Skewed cells get more slices, so task size is bounded for any data distribution. In very high
dimensions a radius overlaps most cells; the join stays exact and its tasks bounded, but it prunes
little.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, explode, expr, lit, row_number, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastevin.functions.arrays import to_matrix
from tastevin.operators.neighbors.cells import Cells, depth_for
from tastevin.operators.neighbors.tile import METRICS, Tile
from tastevin.runtime import broadcast_if_small, materialize

# Minimum number of queries that justifies the setup cost of a tile.
MIN_TILE_QUERIES = 512
# Tile cost varies, so give each core several tiles, provided they keep the target query count.
TILES_PER_CORE = 6
TARGET_TILE_QUERIES = 2**15
# Approximate number of neighbours searched for per batch, which bounds task memory for any k.
SEARCHED_NEIGHBORS = 2**18
# Maximum tasks per stage. With more tiles than this, tasks process several tiles each.
MOST_TASKS = 200_000

_QUERY_SCHEMA = "row_id bigint, label int, fold int, metric string"
_MATCHES_SCHEMA = f"{_QUERY_SCHEMA}, neighbors array<struct<distance: double, row_id: bigint, label: int>>"
_SEARCH_SCHEMA = "point array<double>, radius double, cell int"
_QUERY_COLUMNS = ["row_id", "label", "fold", "metric"]
_STORED_COLUMNS = ["row_id", "label", "fold", "point"]


class _SpatialIndex(NamedTuple):
    """The cell and block trees, the stored points with their ``cell``, and per-cell counts."""

    cells: Cells
    blocks: Cells
    points: DataFrame
    sizes: np.ndarray


@dataclass(frozen=True)
class NeighborJoin:
    """Finds the ``k`` nearest stored points of each query, under each of the ``metrics``.

    A ``reach`` below 1 trades exactness for speed: a query then skips the cells beyond that
    fraction of its radius. It still gets k neighbours with their true distances. Space is
    partitioned into at least ``least_cells`` cells, or more if they would exceed ``cell_points``.
    Cells are subdivided into blocks of up to about ``block_points``, which affect only performance.
    """

    k: int
    metrics: Sequence[str] = ("euclidean",)
    reach: float = 1.0
    cell_points: int = 2**18
    least_cells: int = 8
    tile_queries: int = 2**19
    block_points: int = 2**9

    def __post_init__(self) -> None:
        if self.k < 1 or not set(self.metrics) <= set(METRICS):
            raise ValueError(
                f"Needs k >= 1 and metrics among {sorted(METRICS)}: {self}"
            )

    def run(self, queries: DataFrame, stored: DataFrame) -> DataFrame:
        """Return one row per query and metric, with ``neighbors`` sorted by distance, then id.

        Both sides have ``row_id``, a finite ``point`` and ``label`` (optional for queries). If
        both have a ``fold``, rows of the same fold do not match.
        """
        index = self._space(stored)
        home_matches = self._at_home(queries, index)
        # Count routed queries without their points, which are replicated only for the shuffle.
        sizes = _cell_sizes(
            self._onward(home_matches, index.cells, ["row_id"]), index.cells.count
        )
        routed_queries = self._onward(
            home_matches, index.cells, [*_QUERY_COLUMNS, "point", "radius"]
        )
        tile_inputs = self._sliced(routed_queries, sizes, index, one_slice=False)
        routed_matches = self._on_tiles(
            *tile_inputs, index, self._match, _MATCHES_SCHEMA
        )
        nonempty_matches = home_matches.select(*routed_matches.columns).where(
            "size(neighbors) > 0"
        )
        return self._merged(nonempty_matches.union(routed_matches))

    def visits(self, queries: DataFrame, stored: DataFrame) -> DataFrame:
        """Return a row per additional ``cell`` a query would be routed to, to measure join cost."""
        index = self._space(stored)
        return self._onward(
            self._at_home(queries, index), index.cells, ["row_id", "metric"]
        )

    def _space(self, stored: DataFrame) -> _SpatialIndex:
        points = materialize(
            self._without_surplus_copies(_conform_to_tile_schema(stored, -2))
        )
        n_points = points.count()
        depth = max(
            depth_for(n_points, self.cell_points), depth_for(self.least_cells, 1)
        )
        cells = Cells.of_table(points, n_points, depth)
        blocks = cells.refined(points, n_points, depth_for(n_points, self.block_points))
        points = points.withColumn("cell", cells.column())
        return _SpatialIndex(cells, blocks, points, _cell_sizes(points, cells.count))

    def _at_home(self, queries: DataFrame, index: _SpatialIndex) -> DataFrame:
        """Find each query's matches in its home cell, and the radius to search for closer ones."""
        located = materialize(
            _conform_to_tile_schema(queries, -1).withColumn(
                "cell", index.cells.column()
            )
        )
        exploded = located.withColumn("metric", explode(lit(list(self.metrics))))
        tile_inputs = self._sliced(
            exploded, _cell_sizes(exploded, index.cells.count), index, one_slice=True
        )
        schema = f"{_MATCHES_SCHEMA}, {_SEARCH_SCHEMA}"
        return materialize(
            self._on_tiles(*tile_inputs, index, self._match_at_home, schema)
        )

    def _onward(
        self, home_matches: DataFrame, cells: Cells, columns: list[str]
    ) -> DataFrame:
        """Replicate each query's ``columns`` for every unsearched ``cell`` within its radius."""

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, metric in (
                (batch, metric) for batch in batches for metric in self.metrics
            ):
                if len(query_batch := batch.filter(pc.equal(batch["metric"], metric))):
                    searched_cells = query_batch["cell"].to_numpy()
                    payload = query_batch.select(columns)
                    points = to_matrix(query_batch["point"])
                    radii = query_batch["radius"].to_numpy()
                    for cell, in_range in cells.within(
                        points, self.reach * radii, METRICS[metric]
                    ):
                        rows = payload.take(in_range[searched_cells[in_range] != cell])
                        yield rows.append_column(
                            "cell", pa.repeat(np.int32(cell), len(rows))
                        )

        return home_matches.drop("neighbors").mapInArrow(
            route, home_matches.select(*columns, "cell").schema
        )

    def _without_surplus_copies(self, stored: DataFrame) -> DataFrame:
        dedup_window = Window.partitionBy(xxhash64("point"), "point", "fold").orderBy(
            "row_id"
        )
        ranked = stored.withColumn("copy", row_number().over(dedup_window))
        return ranked.where(col("copy") <= self.k).drop("copy")

    def _queries_per_tile(self, queries: DataFrame, n_queries: int) -> int:
        cores = queries.sparkSession.sparkContext.defaultParallelism
        per_core = max(MIN_TILE_QUERIES, math.ceil(n_queries / cores))
        return min(
            self.tile_queries,
            per_core,
            max(TARGET_TILE_QUERIES, per_core // TILES_PER_CORE),
        )

    def _sliced(
        self,
        queries: DataFrame,
        query_sizes: np.ndarray,
        index: _SpatialIndex,
        one_slice: bool,
    ) -> tuple[DataFrame, DataFrame, int]:
        """Return both sides with their cell's slice counts and first tile id, and the tile count.

        An oversized cell has several ``parts``. With ``one_slice`` only the first is used.
        """
        query_slices = -(
            -query_sizes // self._queries_per_tile(queries, query_sizes.sum())
        )
        parts = np.maximum(1, -(-index.sizes // (2 * self.cell_points)))
        stored_slices = np.ones_like(parts) if one_slice else parts
        tile_counts = query_slices * stored_slices
        layout = {
            "cell": np.arange(len(tile_counts), dtype=np.int32),
            "first_tile": tile_counts.cumsum() - tile_counts,
            "query_slices": query_slices,
            "stored_slices": stored_slices,
            "parts": parts,
        }
        layout_df = queries.sparkSession.createDataFrame(
            pa.table(layout).filter(tile_counts > 0)
        )
        layout_df = broadcast_if_small(layout_df, len(tile_counts))
        stored = index.points.join(layout_df, "cell")
        stored = stored.where("pmod(hash(row_id), parts) < stored_slices")
        return queries.join(layout_df, "cell"), stored, max(1, int(tile_counts.sum()))

    def _match_at_home(
        self, tile: Tile, query_batch: pa.RecordBatch, power: int
    ) -> pa.RecordBatch:
        """Return each query with its matches, radius and fully searched ``cell`` (-1 if none)."""
        neighbors, radii = _find_nearest_neighbors(tile, query_batch, power)
        searched_cells = query_batch["cell"]
        # One part of an oversized cell gives a valid radius, but the cell must be searched again.
        if query_batch["parts"][0].as_py() > 1:
            neighbors, searched_cells = pa.nulls(
                len(neighbors), neighbors.type
            ), pa.repeat(np.int32(-1), len(neighbors))
        results = {
            "neighbors": neighbors,
            "point": query_batch["point"],
            "radius": radii,
            "cell": searched_cells,
        }
        return pa.record_batch(
            {name: query_batch[name] for name in _QUERY_COLUMNS} | results
        )

    def _match(
        self, tile: Tile, query_batch: pa.RecordBatch, power: int
    ) -> pa.RecordBatch:
        """Return the top matches within one tile, dropping queries that have none."""
        neighbors, _ = _find_nearest_neighbors(tile, query_batch, power)
        matches = query_batch.select(_QUERY_COLUMNS).append_column(
            "neighbors", neighbors
        )
        return matches.filter(pc.greater(neighbors.value_lengths(), 0))

    def _on_tiles(
        self,
        queries: DataFrame,
        stored: DataFrame,
        n_tiles: int,
        index: _SpatialIndex,
        match_fn: Callable,
        schema: str,
    ) -> DataFrame:
        """Apply ``match_fn`` per metric to every pair of a cell's query and stored slices."""
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        blocks, depth = index.blocks, index.cells.depth
        batch_size = math.ceil(SEARCHED_NEIGHBORS / self.k)

        def process_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for (_, cell), tile_batches in groupby(
                _split_batches_by_key(batches),
                partial(_first_row_key, ["tile", "cell"]),
            ):
                tile = None
                for (metric,), metric_batches in groupby(
                    tile_batches, partial(_first_row_key, ["metric"])
                ):
                    if metric is None:
                        points = pa.concat_batches(
                            [batch.select(_STORED_COLUMNS) for batch in metric_batches]
                        )
                        tile = Tile(points, self.k, blocks.inside(cell, depth))
                        continue
                    for query_batch in _rebatch(metric_batches, batch_size):
                        tile = tile or Tile(query_batch[:0], self.k)
                        yield match_fn(tile, query_batch, METRICS[metric]).cast(
                            arrow_schema
                        )
            # Workers are reused across tasks, so free memory or idle ones retain their largest tile.
            tile = points = query_batch = None
            pa.default_memory_pool().release_unused()

        salt_expr = "pmod(hash(row_id), {0}_slices) AS {0}_slice"
        replicate_expr = "explode(sequence(0, {0}_slices - 1)) AS {0}_slice"
        rows = queries.selectExpr(
            "*", salt_expr.format("query"), replicate_expr.format("stored")
        ).unionByName(
            stored.selectExpr(
                "*", salt_expr.format("stored"), replicate_expr.format("query")
            ),
            allowMissingColumns=True,
        )
        routing_columns = [
            name for name in ("radius", "cell", "parts") if name in rows.columns
        ]
        columns = (*_QUERY_COLUMNS, "point", *routing_columns)
        n_tasks = min(n_tiles, MOST_TASKS)
        # Tiles are small but compute-heavy, so assign them to partitions round-robin, not by hash.
        # Stored points have a null metric and sort first, so the queries can then be streamed.
        return (
            rows.selectExpr(
                *columns, "first_tile + query_slice * stored_slices + stored_slice tile"
            )
            .repartitionById(n_tasks, expr(f"int(tile % {n_tasks})"))
            .sortWithinPartitions("tile", "metric")
            .mapInArrow(process_tiles, schema)
        )

    def _merged(self, matches: DataFrame) -> DataFrame:
        """Merge partial neighbour lists into the top k for each query and metric.

        Only the k lists with the closest first entries can contribute, so at most k^2 neighbours
        are collected per query.
        """
        rank_window = Window.partitionBy("row_id", "metric").orderBy(
            col("neighbors")[0]
        )
        top_k_expr = f"slice(sort_array(flatten(collect_list(neighbors))), 1, {self.k}) AS neighbors"
        return (
            matches.withColumn("place", row_number().over(rank_window))
            .where(col("place") <= self.k)
            .groupBy(*_QUERY_COLUMNS)
            .agg(expr(top_k_expr))
        )


def _conform_to_tile_schema(rows: DataFrame, default_fold: int) -> DataFrame:
    """Cast to the tile schema. ``default_fold`` differs per side, so it never excludes a match."""
    label = "label" if "label" in rows.columns else "NULL"
    fold = "fold" if "fold" in rows.columns else default_fold
    return rows.selectExpr(
        "bigint(row_id) AS row_id",
        f"int({label}) AS label",
        f"int({fold}) AS fold",
        "CAST(point AS array<double>) AS point",
    )


def _cell_sizes(rows: DataFrame, n_cells: int) -> np.ndarray:
    counts = rows.groupBy("cell").count().toArrow()
    sizes = np.zeros(n_cells, np.int64)
    sizes[counts["cell"].to_numpy()] = counts["count"]
    return sizes


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split sorted batches wherever the tile or the metric changes."""
    for batch in filter(len, batches):
        keys = (batch["tile"], batch["metric"].fill_null(""))
        ends = {
            end for key in keys for end in pc.run_end_encode(key).run_ends.to_pylist()
        }
        yield from (batch[start:end] for start, end in pairwise([0, *sorted(ends)]))


def _first_row_key(names: Sequence[str], rows: pa.RecordBatch) -> tuple:
    return tuple(rows[name][0].as_py() for name in names)


def _rebatch(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of ``batch_size``. The last batch may be smaller."""
    buffer = []
    for batch in batches:
        while (remaining := batch_size - sum(map(len, buffer))) <= len(batch):
            full_batch = pa.concat_batches([*buffer, batch[:remaining]])
            buffer = []
            batch = batch[remaining:]
            yield full_batch
        if len(batch):
            buffer.append(batch)
    if buffer:
        yield pa.concat_batches(buffer)


def _find_nearest_neighbors(
    tile: Tile, query_batch: pa.RecordBatch, power: int
) -> tuple[pa.Array, np.ndarray]:
    """Return each query's neighbour list and an upper bound on its k-th neighbour's distance.

    Queries are deduplicated by point and fold before searching.
    """
    points = to_matrix(query_batch["point"])
    folds = query_batch["fold"].to_numpy()
    keys = np.column_stack([points, folds])
    key_bytes = keys.view(f"V{keys[0].nbytes}").ravel()
    _, unique_idx, inverse_idx = np.unique(
        key_bytes, return_index=True, return_inverse=True
    )
    search_args = (points[unique_idx], folds[unique_idx], power)
    has_radius = "radius" in query_batch.column_names
    radii = (
        query_batch["radius"].to_numpy()[unique_idx]
        if has_radius
        else tile.radii(*search_args)
    )
    pairs = tile.nearest(*search_args, radii, loose=not has_radius)
    entries = pa.StructArray.from_arrays(
        [pairs.distance, tile.ids[pairs.stored], tile.labels[pairs.stored]],
        ["distance", "row_id", "label"],
    )
    offsets = np.searchsorted(pairs.query, np.arange(len(unique_idx) + 1))
    return (
        pa.ListArray.from_arrays(offsets, entries).take(inverse_idx),
        radii[inverse_idx],
    )
