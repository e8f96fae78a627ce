"""Helpers that prepare lookup tables (one row per key) for joins with skewed data."""

from pyspark.sql import DataFrame

from tastevin.runtime import materialize

BROADCAST_ROWS = 1_000_000
_TASKS_PER_CORE = 2


def prepare_aggregate_lookup(
    aggregate_df: DataFrame, max_rows: float = float("inf")
) -> DataFrame:
    """Broadcast a narrow aggregate if its upper bound ``max_rows`` is small, else rebalance it.

    AQE splits skewed partitions only if both sides are shuffled for the join. An aggregate on the
    join key would otherwise skip that shuffle.
    """
    return aggregate_df.hint("broadcast" if max_rows <= BROADCAST_ROWS else "rebalance")


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a narrow table of unknown size and add a broadcast hint if it is small."""
    lookup_df = coalesce_by_cores(materialize(df))
    return (
        lookup_df.hint("broadcast")
        if lookup_df.count() <= BROADCAST_ROWS
        else lookup_df
    )


def coalesce_by_cores(df: DataFrame) -> DataFrame:
    """Coalesce a checkpoint to a few partitions per core to avoid one task per small file."""
    return df.coalesce(
        _TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    )
