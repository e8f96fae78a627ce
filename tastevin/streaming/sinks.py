"""Idempotent Parquet sinks for Structured Streaming: replaying a micro-batch has no effect."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    xxhash64,
)
from pyspark.sql.types import StructType

from tastevin.runtime import cached, default_settings, create_small_table
from tastevin.sources.outputs import Outputs

# Keep state on executor disks, and checkpoint only the changelog for each batch.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def catch_up(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    outputs: Outputs,
    mode: str = "append",
    settings: dict[str, str] | None = None,
) -> None:
    """Process all input available since the last checkpoint in ``outputs``, then stop.

    After a failure, the uncommitted batch is replayed with the same rows and batch ID, so
    ``write_batch`` must be idempotent. ``settings`` apply to this stream unless they are already
    set on the session.
    """

    def materialize_and_write(batch_df: DataFrame, batch_id: int) -> None:
        # State is committed only if the whole batch is computed, and the writer may read just part.
        with cached(batch_df):
            batch_df.count()
            write_batch(batch_df, batch_id)

    with default_settings(outputs.spark, settings or {}):
        query = (
            stream_df.writeStream.outputMode(mode)
            .foreachBatch(write_batch if mode == "append" else materialize_and_write)
            .option("checkpointLocation", outputs.path("progress"))
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet table with one row per key that supports streaming upserts.

    ``merge(rows, key)`` reduces both existing and incoming rows to one row per key.

    Keys are hashed into ``buckets`` partitions, and a batch rewrites only the affected ones. Their
    new contents are staged and journalled first. If a run fails while overwriting the partitions,
    the replayed batch completes the overwrite from the staged copy, so no rows are lost.

    ``locality`` is an expression over the key that is hashed instead of the key, to co-locate keys
    that tend to arrive together. It must not change between runs. The bucket count is also fixed:
    the journal retains the value used for the first batch.
    """

    outputs: Outputs
    name: str
    schema: StructType
    key: Sequence[str]
    merge: Callable[[DataFrame, Sequence[str]], DataFrame]
    buckets: int = 8
    locality: str | None = None

    def read(self) -> DataFrame:
        """Return the current contents of the table."""
        return self.outputs.read(self.name, self._bucketed_schema).drop("bucket")

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the table."""
        journal = f"{self.name}_journal"
        journal_schema = "batch_id bigint, buckets int"
        last_entry = (
            self.outputs.read(journal, journal_schema).orderBy(desc("batch_id")).first()
        )
        if not last_entry or last_entry.batch_id != batch_id:
            n_buckets = last_entry.buckets if last_entry else self.buckets
            self._stage(batch_df, n_buckets)
            entry = create_small_table(
                self.outputs.spark, [(batch_id, n_buckets)], journal_schema
            )
            # Alternate between two slots so the journal stays small and one entry is always intact.
            self.outputs.table(f"{journal}/slot={batch_id % 2}", entry)
        staged_df = self.outputs.read(f"{self.name}_staged", self._bucketed_schema)
        writer = staged_df.write.option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("bucket")
        writer.parquet(self.outputs.path(self.name), mode="overwrite")

    def _stage(self, batch_df: DataFrame, n_buckets: int) -> None:
        hash_cols = [expr(self.locality)] if self.locality else self.key
        bucket = pmod(xxhash64(*hash_cols), lit(n_buckets)).cast("int")
        key = ["bucket", *self.key]
        # Pre-aggregate the batch so that hot keys do not skew the buckets.
        with cached(
            self.merge(batch_df.withColumn("bucket", bucket), key)
        ) as updates_df:
            bucket_ids = [
                row.bucket for row in updates_df.select("bucket").distinct().collect()
            ]
            existing_df = self.outputs.read(self.name, self._bucketed_schema)
            df = existing_df.filter(col("bucket").isin(bucket_ids)).unionByName(
                updates_df
            )
            self.outputs.table(
                f"{self.name}_staged", self.merge(df.repartition("bucket"), key)
            )

    @property
    def _bucketed_schema(self) -> StructType:
        return StructType(list(self.schema)).add("bucket", "integer")


def newest_per_key(rows: DataFrame, key: Sequence[str], version: str) -> DataFrame:
    """Return the latest row per key by ``version``. Spark prunes hot keys before the shuffle."""
    window = Window.partitionBy(*key).orderBy(desc(version))
    return (
        rows.withColumn("_age", row_number().over(window))
        .filter("_age = 1")
        .drop("_age")
    )


def with_first_seen_flag(stream_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate each batch by key, and set ``is_new`` for keys not seen in an earlier batch.

    Requires update output mode. Unlike a streaming ``dropDuplicates``, an aggregation combines
    duplicates before the shuffle, so a heavily duplicated row cannot overload a single task.
    """
    agg_exprs = [
        F.max(name).alias(name) for name in stream_df.columns if name not in key
    ]
    # In a stream, current_timestamp() is the batch timestamp, which is unchanged on replay.
    return (
        stream_df.withColumn("_batch_time", current_timestamp())
        .groupBy(*key)
        .agg(*agg_exprs, expr("min(_batch_time) = max(_batch_time) AS is_new"))
    )
