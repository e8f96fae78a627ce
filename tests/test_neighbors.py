from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from tastevin.operators.neighbors import METRICS, NeighborJoin, cells, tile
from tastevin.runtime import create_small_table
from tests import brute
from tests.support import get_physical_plan
from tests.support import settings as session_settings

SCHEMA = "row_id bigint, label int, point array<double>"
RANDOM = np.random.default_rng(11)
POINT_CLOUDS = {
    "smooth": RANDOM.normal(size=(900, 5)),
    "a third are copies": np.vstack([RANDOM.normal(size=(600, 3)), np.ones((300, 3))]),
    "a third are near copies": np.vstack(
        [RANDOM.normal(size=(600, 3)), RANDOM.normal(1, 1e-9, (300, 3))]
    ),
    "grid with many ties": RANDOM.integers(0, 4, (900, 4)).astype(float),
    "wild outliers": RANDOM.standard_cauchy((900, 3)) ** 7,
    "no good cut": np.eye(70)[RANDOM.integers(0, 70, 900)]
    * RANDOM.integers(1, 9, (900, 1)),
    "sparse": RANDOM.normal(size=(900, 40)) * (RANDOM.random((900, 40)) < 0.04),
}
PARTITION_CONFIGS = {
    "few cells": {},
    "many cells": {"cell_points": 40, "tile_queries": 200},
}


def table(spark, points, ids):
    return create_small_table(spark, zip(ids, ids % 2, points.tolist()), SCHEMA)


def assert_exact_neighbors(matches, queries, stored, ids, k):
    assert len(matches) == len(queries) * len(METRICS)
    expected = {
        metric: brute.nearest(queries, stored, ids, k, metric) for metric in METRICS
    }
    for match in matches:
        indices, distances = (array[match.row_id] for array in expected[match.metric])
        assert [neighbor.row_id for neighbor in match.neighbors] == ids[
            indices
        ].tolist()
        assert [neighbor.label for neighbor in match.neighbors] == (
            ids[indices] % 2
        ).tolist()
        np.testing.assert_allclose(
            [neighbor.distance for neighbor in match.neighbors], distances, 1e-12
        )


@pytest.mark.parametrize("layout", PARTITION_CONFIGS)
@pytest.mark.parametrize("cloud", POINT_CLOUDS)
def test_join_matches_brute_force(spark, cloud, layout):
    rng = np.random.default_rng(0)
    queries, stored = np.split(rng.permutation(POINT_CLOUDS[cloud]), [200])
    ids = rng.permutation(len(stored)) * 1001 - 2**60
    join = NeighborJoin(5, list(METRICS), **PARTITION_CONFIGS[layout])
    matches_df = join.run(
        table(spark, queries, np.arange(200)), table(spark, stored, ids)
    )
    assert "Cartesian" not in get_physical_plan(
        matches_df
    ) and "NestedLoop" not in get_physical_plan(matches_df)
    assert_exact_neighbors(matches_df.collect(), queries, stored, ids, 5)


@pytest.mark.parametrize("cell_points", [2, 100])
def test_fewer_stored_points_than_k(spark, cell_points):
    queries = POINT_CLOUDS["smooth"][:9]
    stored = POINT_CLOUDS["smooth"][9:16]
    ids = np.arange(7)
    join = NeighborJoin(10, list(METRICS), cell_points=cell_points)
    query_df = table(spark, queries, np.arange(9))
    stored_df = table(spark, stored, ids)
    assert_exact_neighbors(
        join.run(query_df, stored_df).collect(), queries, stored, ids, 10
    )
    assert join.run(query_df, stored_df.limit(0)).count() == 0
    assert join.run(query_df.limit(0), stored_df).count() == 0


def test_multi_pass_partitioning_balances_cells_and_prunes_search(spark, monkeypatch):
    monkeypatch.setattr(cells, "LEVELS_PER_PASS", 2)
    points = np.random.default_rng(2).lognormal(size=(6400, 3))
    spatial_index = cells.Cells.of_table(table(spark, points, np.arange(6400)), 6400, 5)
    cell_sizes = np.bincount(spatial_index.locate(points), minlength=32)
    assert 120 < cell_sizes.min() and cell_sizes.max() < 300
    n_visits = sum(
        len(indices)
        for _, indices in spatial_index.within(points, np.full(6400, 0.1), 2)
    )
    assert n_visits < 3 * len(points)


def test_sparse_points_are_split_across_cells():
    sparse = POINT_CLOUDS["sparse"]
    assert np.bincount(
        cells.Cells.of_matrix(sparse, 11).locate(sparse)
    ).max() < 0.8 * len(sparse)


@settings(max_examples=150, deadline=None)
@given(
    arrays(
        float,
        st.tuples(st.integers(8, 60), st.integers(1, 5)),
        elements=st.floats(-1e100, 1e100, allow_subnormal=False)
        | st.integers(-3, 3).map(float),
    ),
    st.sampled_from(list(METRICS)),
)
def test_low_precision_prefilter_has_no_false_negatives(points, metric):
    points = points * (np.abs(points) > 1e-100)
    queries, stored = points[:4], points[4:]
    ids = np.arange(len(stored))
    folds = np.full(4, -1)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tile, "BLOCK_POINTS", 8)
        patch.setattr(tile, "PENDING_PAIRS", 10)
        rows = pa.table(
            {"point": stored.tolist(), "row_id": ids, "label": ids, "fold": ids}
        )
        search = tile.Tile(rows, 3)
        power = METRICS[metric]
        pairs = search.nearest(
            queries, folds, power, search.radii(queries, folds, power)
        )
    expected, _ = brute.nearest(queries, stored, ids, 3, metric)
    assert search.ids[pairs.stored].tolist() == expected.ravel().tolist()


@pytest.mark.parametrize("metric", METRICS)
@pytest.mark.parametrize("cloud", POINT_CLOUDS)
def test_tile_search_is_exact_without_rebuilding_spatial_index(
    monkeypatch, cloud, metric
):
    monkeypatch.delattr(cells.Cells, "of_matrix")
    monkeypatch.setattr(tile, "BLOCK_POINTS", 64)
    queries, stored = np.split(
        np.random.default_rng(0).permutation(POINT_CLOUDS[cloud]), [200]
    )
    ids = np.arange(len(stored))
    folds = np.full(200, -1)
    rows = pa.table(
        {"point": stored.tolist(), "row_id": ids, "label": ids, "fold": ids}
    )
    search = tile.Tile(rows, 5)
    power = METRICS[metric]
    pairs = search.nearest(queries, folds, power, search.radii(queries, folds, power))
    expected, _ = brute.nearest(queries, stored, ids, 5, metric)
    assert pairs.stored.tolist() == expected.ravel().tolist()


@pytest.mark.parametrize("metric", METRICS)
@pytest.mark.parametrize("cloud", POINT_CLOUDS)
def test_tile_search_is_exact_with_block_index(cloud, metric):
    queries, stored = np.split(
        np.random.default_rng(0).permutation(POINT_CLOUDS[cloud]), [200]
    )
    ids = np.arange(len(stored))[::-1]
    folds = np.full(200, -1)
    rows = pa.table(
        {"point": stored.tolist(), "row_id": ids, "label": ids, "fold": ids}
    )
    search = tile.Tile(rows, 5, cells.Cells.of_matrix(stored, 6))
    power = METRICS[metric]
    pairs = search.nearest(queries, folds, power, search.radii(queries, folds, power))
    expected, _ = brute.nearest(queries, stored, ids, 5, metric)
    assert pairs.stored.tolist() == expected.ravel().tolist()


@pytest.mark.parametrize("metric", METRICS)
def test_query_scans_small_fraction_of_large_cell(monkeypatch, metric):
    def spy_close_pairs(screen, queries, radii, close_pairs=tile._Screen.close_pairs):
        pair_counts.append(len(queries) * screen.terms.shape[1])
        return close_pairs(screen, queries, radii)

    monkeypatch.setattr(tile._Screen, "close_pairs", spy_close_pairs)
    queries, stored = np.split(np.random.default_rng(3).normal(size=(20_200, 4)), [200])
    ids = np.arange(len(stored))
    folds = np.full(200, -1)
    pair_counts = []
    rows = pa.table(
        {"point": stored.tolist(), "row_id": ids, "label": ids, "fold": ids}
    )
    search = tile.Tile(rows, 5, cells.Cells.of_matrix(stored, 8))
    power = METRICS[metric]
    search.nearest(queries, folds, power, search.radii(queries, folds, power))
    assert sum(pair_counts) < 0.05 * len(queries) * len(stored)


def test_manhattan_search_prunes_more_blocks_than_bounding_boxes_alone(monkeypatch):
    def spy_close_pairs(screen, queries, radii, close_pairs=tile._Screen.close_pairs):
        query_counts.append(len(queries))
        return close_pairs(screen, queries, radii)

    rng = np.random.default_rng(3)
    points = rng.normal(size=(30_100, 11)) @ rng.normal(size=(11, 11))
    queries, stored = np.split(points, [100])
    ids = np.arange(len(stored))
    folds = np.full(100, -1)
    query_counts = []
    rows = pa.table(
        {"point": stored.tolist(), "row_id": ids, "label": ids, "fold": ids}
    )
    search = tile.Tile(rows, 5, cells.Cells.of_matrix(stored, 9))
    radii = search.radii(queries, folds, 1)
    n_bbox_hits = sum(
        len(indices) for _, indices in search.blocks.within(queries, radii, 1)
    )
    monkeypatch.setattr(tile._Screen, "close_pairs", spy_close_pairs)
    pairs = search.nearest(queries, folds, 1, radii)
    expected, _ = brute.nearest(queries, stored, ids, 5, "manhattan")
    assert pairs.stored.tolist() == expected.ravel().tolist()
    assert sum(query_counts) < 0.5 * n_bbox_hits


@pytest.mark.parametrize("metric", METRICS)
def test_query_scans_each_block_at_most_once(monkeypatch, metric):
    def spy_close_pairs(screen, queries, radii, close_pairs=tile._Screen.close_pairs):
        scans.extend((id(screen), query.tobytes()) for query in queries)
        return close_pairs(screen, queries, radii)

    monkeypatch.setattr(tile._Screen, "close_pairs", spy_close_pairs)
    queries, stored = np.split(np.random.default_rng(3).normal(size=(3050, 6)), [50])
    ids = np.arange(len(stored))
    folds = np.full(50, -1)
    scans = []
    rows = pa.table(
        {"point": stored.tolist(), "row_id": ids, "label": ids, "fold": ids}
    )
    search = tile.Tile(rows, 5, cells.Cells.of_matrix(stored, 5))
    power = METRICS[metric]
    pairs = search.nearest(queries, folds, power, search.radii(queries, folds, power))
    expected, _ = brute.nearest(queries, stored, ids, 5, metric)
    assert pairs.stored.tolist() == expected.ravel().tolist()
    assert len(scans) == len(set(scans))


def test_block_bounds_are_shared_across_metrics():
    ids = np.arange(len(POINT_CLOUDS["smooth"]))
    rows = pa.table(
        {
            "point": POINT_CLOUDS["smooth"].tolist(),
            "row_id": ids,
            "label": ids,
            "fold": ids,
        }
    )
    search = tile.Tile(rows, 5)
    assert search._parts(0, 1)[0][1] is search._parts(0, 2)[0][1]


@pytest.mark.parametrize("scale", [1e-120, 1.0, 1e120])
def test_bounds_check_includes_point_exactly_at_radius(scale):
    rng = np.random.default_rng(3)
    stored = scale * rng.uniform(-1, 1, (200, 11))
    queries = scale * rng.choice([-1.0, 1.0], (500, 11))
    radii = np.abs(queries[:, None] - stored).sum(axis=-1).min(axis=1)
    bounds = tile._Outline(stored)
    indices = np.arange(500)
    assert len(bounds.reached_by(queries.T, radii, indices, 1)) == 500
    assert len(bounds.reached_by(queries.T, 0.999 * radii, indices, 1)) == 0


def test_blocks_subdivide_their_cells():
    points = POINT_CLOUDS["smooth"]
    blocks = cells.Cells.of_matrix(points, 5)
    cell_ids = cells.Cells.of_matrix(points, 2).locate(points)
    for cell in range(4):
        cell_points = points[cell_ids == cell]
        assert (
            8 * cell + blocks.inside(cell, 2).locate(cell_points)
            == blocks.locate(cell_points)
        ).all()


def test_join_is_exact_with_small_blocks_and_many_tiles_per_task(spark, monkeypatch):
    monkeypatch.setattr("tastevin.operators.neighbors.join.MOST_TASKS", 3)
    queries, stored = np.split(POINT_CLOUDS["smooth"], [200])
    ids = np.arange(len(stored))
    join = NeighborJoin(5, list(METRICS), tile_queries=150, block_points=8)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    ):
        matches = join.run(
            table(spark, queries, ids[:200]), table(spark, stored, ids)
        ).collect()
    assert_exact_neighbors(matches, queries, stored, ids, 5)


def test_task_processes_queries_in_bounded_batches(spark, monkeypatch):
    class MemoryLimitedJoin(NeighborJoin):
        def _match(self, search, query_batch, power):
            if len(query_batch) * self.k > 50:
                raise MemoryError(f"{len(query_batch)} queries at once")
            return NeighborJoin._match(self, search, query_batch, power)

    monkeypatch.setattr("tastevin.operators.neighbors.join.SEARCHED_NEIGHBORS", 50)
    queries, stored = np.split(POINT_CLOUDS["smooth"], [200])
    ids = np.arange(len(stored))
    query_df = table(spark, queries, ids[:200])
    stored_df = table(spark, stored, ids)
    assert_exact_neighbors(
        MemoryLimitedJoin(5, list(METRICS)).run(query_df, stored_df).collect(),
        queries,
        stored,
        ids,
        5,
    )


def test_large_search_uses_multiple_tiles_per_core(spark):
    n_cores = spark.sparkContext.defaultParallelism
    join = NeighborJoin(19)
    assert join._queries_per_tile(spark.range(0), 240_000 * n_cores) == 40_000
    assert join._queries_per_tile(spark.range(0), 1000 * n_cores) == 1000


def test_approximate_search_has_high_recall_and_exact_distances(spark):
    queries, stored = np.split(np.random.default_rng(4).normal(size=(8300, 11)), [300])
    ids = np.arange(len(stored))
    join = NeighborJoin(19, reach=0.55, cell_points=128)
    query_df = table(spark, queries, ids[:300])
    stored_df = table(spark, stored, ids)
    matches = sorted(join.run(query_df, stored_df).collect())
    neighbors = np.array([match.neighbors for match in matches])
    distances = neighbors[..., 0]
    indices = neighbors[..., 1].astype(int)
    np.testing.assert_allclose(
        distances, np.linalg.norm(stored[indices] - queries[:, None], axis=2)
    )
    assert all(len(set(row)) == 19 for row in indices)
    exact_distances = brute.nearest(queries, stored, ids, 19, "euclidean")[1]
    assert 0.9 < np.mean(distances <= exact_distances[:, -1:] + 1e-9) < 1
    exact_join = replace(join, reach=1.0)
    assert (
        join.visits(query_df, stored_df).count()
        < 0.6 * exact_join.visits(query_df, stored_df).count()
    )
