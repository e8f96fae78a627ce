"""Streaming jobs over the tables in ``tastevin.sources.catalog``.

Each call processes the files that arrived since the last call with the same ``out_dir`` and
returns the updated table. Schedule it as often as the table needs refreshing. There are no
watermarks, so late data is never dropped.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tastevin.operators import metrics
from tastevin.operators.prepare import with_feature_names, with_label
from tastevin.operators.profile import class_moments
from tastevin.plans.evaluation import MODEL_KEY, join_true_labels
from tastevin.plans.ingest import FILE_KEY, deliveries, parse_deliveries
from tastevin.plans.scoring import score_measurements
from tastevin.runtime import cached
from tastevin.sources.catalog import FEATURES, read_table, stream_table
from tastevin.sources.delimited import select_valid_rows, rejected
from tastevin.sources.outputs import Outputs
from tastevin.streaming.sinks import (
    ROCKSDB_STATE_SETTINGS,
    KeyedTable,
    catch_up,
    newest_per_key,
    with_first_seen_flag,
)

__all__ = [
    "stream_class_stats",
    "stream_latest_scores",
    "stream_load_files",
    "stream_model_metrics",
]


def stream_load_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append labelled rows from new source files to one table, and quarantine rejected lines."""
    outputs = Outputs.of(spark, "stream_load_files", out_dir)
    parsed = parse_deliveries(deliveries(spark, data_dir, stream_table))

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Each batch overwrites its own partition in both tables, so replays are idempotent.
        with cached(batch_df) as lines:
            outputs.tables(
                {
                    f"observations/batch={batch_id}": with_label(
                        select_valid_rows(lines)
                    ),
                    f"rejected_lines/batch={batch_id}": rejected(lines, FILE_KEY),
                }
            )

    catch_up(parsed, append_batch, outputs)
    return outputs.read(
        "observations", with_label(select_valid_rows(parsed)).schema
    ).drop("batch")


def stream_class_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the count, mean and standard deviation per feature and class."""
    outputs = Outputs.of(spark, "stream_class_stats", out_dir)
    wines = with_label(stream_table(spark, data_dir, "wines"))
    stats = with_feature_names(class_moments(wines, FEATURES), FEATURES)
    catch_up(
        stats,
        lambda batch_df, _: outputs.table("class_stats", batch_df),
        outputs,
        "complete",
    )
    return outputs.read("class_stats", stats.schema)


def stream_latest_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score incoming measurements and upsert the result of each lot's latest measurement."""
    outputs = Outputs.of(spark, "stream_latest_scores", out_dir)
    scored = score_measurements(
        stream_table(spark, data_dir, "new_wines"),
        read_table(spark, data_dir, "saved_models"),
    )
    table = KeyedTable(
        outputs,
        "latest_scores",
        scored.schema,
        key=["lot_id"],
        merge=partial(newest_per_key, version="measured_at"),
        buckets=int(spark.conf.get("spark.sql.shuffle.partitions")),
        locality="lot_id DIV 1024",
    )
    catch_up(scored, table.upsert, outputs)
    return table.read()


def stream_model_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update each model's confusion counts and metrics from incoming predictions.

    Duplicates can arrive at any time, so every prediction key stays in the on-disk state store.
    """
    outputs = Outputs.of(spark, "stream_model_metrics", out_dir)
    grades = read_table(spark, data_dir, "panel_grades")
    predictions = stream_table(spark, data_dir, "test_predictions").drop("score")
    flagged_predictions = with_first_seen_flag(predictions, [*MODEL_KEY, "sample_id"])

    def compute_batch_counts(batch_df: DataFrame, ground_truth: DataFrame) -> DataFrame:
        labelled = join_true_labels(batch_df.filter("is_new"), ground_truth)
        return metrics.outcome_counts(
            labelled, MODEL_KEY, F.max("scored_at").alias("last_scored_at")
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The range filter is pushed down to the scan, so a small batch reads only its grades.
        min_id, max_id = (
            batch_df.filter("is_new")
            .agg(F.min("sample_id"), F.max("sample_id"))
            .first()
        )
        grades_in_range = grades.filter(col("sample_id").between(min_id, max_id))
        table.upsert(compute_batch_counts(batch_df, grades_in_range), batch_id)

    schema = _merge_confusion_counts(
        compute_batch_counts(flagged_predictions, grades), MODEL_KEY
    ).schema
    table = KeyedTable(
        outputs, "model_metrics", schema, MODEL_KEY, _merge_confusion_counts
    )
    catch_up(
        flagged_predictions, upsert_batch, outputs, "update", ROCKSDB_STATE_SETTINGS
    )
    return table.read()


def _merge_confusion_counts(counts: DataFrame, key: Sequence[str]) -> DataFrame:
    totals = counts.groupBy(*key).agg(
        *(F.sum(column).alias(column) for column in metrics.CONFUSION_CELLS),
        F.max("last_scored_at").alias("last_scored_at"),
    )
    return metrics.with_rates(totals).select(
        *key, *metrics.CONFUSION_CELLS, *metrics.RATES, "last_scored_at"
    )
