"""Row numbers and running totals that avoid shuffling a whole group into one task.

A window partitioned by group runs in a single task, however large the group is. This module splits
each group into *runs* of consecutive sorted rows. Windows are evaluated within each run, and only
one summary row per run is combined across the group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from tastevin.runtime import materialize

RUN_ROWS = 2**16


def with_global_index(
    rows: DataFrame, order: Sequence[Column | str], index_col: str
) -> DataFrame:
    """Add a contiguous, zero-based row index in the given order."""
    ordered = materialize(
        rows.orderBy(*order).withColumns(
            {"_part": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        ordered.groupBy("_part").agg(F.min("_serial"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1]["_part"] + 1 if partition_stats else 1)
    n_preceding = 0
    for partition_id, min_id, n_rows in partition_stats:
        offsets[partition_id] = n_preceding - min_id
        n_preceding += n_rows
    row_index = expr(
        f"_serial + array({', '.join(f'{offset}L' for offset in offsets)})[_part]"
    )
    return ordered.select(row_index.alias(index_col), "*").drop("_part", "_serial")


def with_sorted_runs(
    rows: DataFrame, group_cols: Sequence[str], order: Column
) -> DataFrame:
    """Add ``run``, a key for up to RUN_ROWS consecutive rows of a group, sorted by ``order``.

    Runs come from Spark's distributed sort, so they are balanced regardless of group sizes or
    value skew. Aggregate ties first, or a run boundary may split them. The sort samples its range
    boundaries: materialize the result before using it twice in one plan.
    """
    chunk_id = expr(f"monotonically_increasing_id() DIV {RUN_ROWS} AS _stretch")
    return rows.orderBy(*group_cols, order).withColumn(
        "run", struct(chunk_id, *group_cols)
    )


def cumulative_window(partition_cols: Sequence[str], order: Column | str) -> WindowSpec:
    """Return a window spanning the partition's first row through the current row."""
    window = Window.partitionBy(*partition_cols).orderBy(order)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def compute_run_offsets(
    summaries: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Replace each value column of per-run summaries with ``<col>_before`` and ``<col>_total``.

    These are its sums over the group's preceding runs and over all of the group's runs.
    """
    columns = {}
    for value_col in value_cols:
        columns[f"{value_col}_before"] = F.sum(value_col).over(
            cumulative_window(group_cols, "run")
        ) - col(value_col)
        columns[f"{value_col}_total"] = F.sum(value_col).over(
            Window.partitionBy(*group_cols)
        )
    return summaries.withColumns(columns).drop(*value_cols)


def with_running_total(
    runs: DataFrame, group_cols: Sequence[str], order: Column, value_col: str
) -> DataFrame:
    """Add ``<value_col>_so_far`` and ``<value_col>_total`` per group to rows that have a ``run``."""
    summaries = runs.groupBy(*group_cols, "run").agg(F.sum(value_col).alias(value_col))
    offsets = compute_run_offsets(summaries, group_cols, [value_col]).drop(*group_cols)
    running_total = col(f"{value_col}_before") + F.sum(value_col).over(
        cumulative_window(["run"], order)
    )
    return (
        runs.join(offsets, "run")
        .withColumn(f"{value_col}_so_far", running_total)
        .drop("run", f"{value_col}_before")
    )


def with_rank(
    summary: DataFrame, group_cols: Sequence[str], *order: Column | str
) -> DataFrame:
    """Add a one-based ``rank`` to a summary with one row per feature, model or candidate."""
    return summary.withColumn(
        "rank", row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    )
