"""Helpers for building small inputs and comparing results."""

import csv
import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq

from tastevin.models.training import TrainingSet
from tastevin.runtime import create_small_table
from tastevin.sources.catalog import SCHEMAS

NAN, INF = float("nan"), float("inf")


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring it on exit."""
    previous = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def write_table(spark, data_dir, name, rows, part="part-0") -> str:
    """Write the given rows to a catalog table as one Parquet part file."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_small_table(spark, rows, SCHEMAS[name]).toArrow(),
        table_dir / f"{part}.parquet",
    )
    return str(data_dir)


def make_labelled_points(spark, points, labels):
    """Return a DataFrame of ``row_id``, ``label``, ``x0``, ``x1``, ... and the feature names."""
    features = [f"x{i}" for i in range(np.shape(points)[1])]
    rows = [(i, int(labels[i]), *map(float, point)) for i, point in enumerate(points)]
    schema = "row_id bigint, label int, " + ", ".join(
        f"{name} double" for name in features
    )
    return create_small_table(spark, rows, schema), features


def make_training_set(spark, points, labels) -> TrainingSet:
    """Build a ``TrainingSet`` from points and labels."""
    return TrainingSet.of(*make_labelled_points(spark, points, labels))


def make_circles(n_rows, seed=0):
    """Generate two noisy concentric circles (not linearly separable), with class 1 inside."""
    rng = np.random.default_rng(seed)
    labels = np.arange(n_rows) % 2
    angles = rng.uniform(0, 2 * np.pi, n_rows)
    radii = rng.normal(3 - 2 * labels, 0.2)
    return np.column_stack([radii * np.cos(angles), radii * np.sin(angles)]), labels


def run_sql(data_dir, query):
    """Run a DuckDB query over the tables in a directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.sql(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def collect_sorted(df) -> list[tuple]:
    """Collect a DataFrame as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def read_report(report_dir) -> list[list[str]]:
    """Read the rows of a report, which must consist of exactly one CSV file."""
    (csv_path,) = Path(report_dir).glob("*.csv")
    with csv_path.open(encoding="utf-8", newline="") as stream:
        return list(csv.reader(stream))


def simulate_executor_loss(spark):
    """Drop all shuffle outputs and cached blocks to simulate losing every executor."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(jsc.getPersistentRDDs().keySet()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def get_physical_plan(df) -> str:
    """Return the physical plan of a DataFrame as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_rows_equal(actual, expected, tolerance=1e-9):
    """Assert that a DataFrame or rows match ``expected`` in any order, within a float tolerance."""
    actual = actual.collect() if hasattr(actual, "collect") else actual
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for left, right in zip(actual, expected):
        assert _close(left, right, tolerance), f"{left} != {right}"


def assert_matches_sql(df, data_dir, query):
    """Assert that a DataFrame has the same column names, types and rows as a DuckDB query."""
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_rows_equal(
        *([row.values() for row in table.to_pylist()] for table in (actual, expected))
    )


def _sort_key(row):
    exact = [
        (value is None, value) for value in row if not isinstance(value, float | None)
    ]
    return repr(exact), [f"{value:.6e}" for value in row if isinstance(value, float)]


def _close(left, right, tolerance) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(
            _close(*pair, tolerance) for pair in zip(left, right)
        )
    if isinstance(left, float) and right is not None:
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right
