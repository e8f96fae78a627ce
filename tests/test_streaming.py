"""Streams that get their input in several batches, and that stop at the worst moments."""

import os
import shutil
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tastevin.plans import ingest_sql
from tastevin.runtime import create_small_table
from tastevin.sources.outputs import Outputs
from tastevin.streaming import jobs, jobs_sql, sinks
from tests.awkward_tables import generate_edge_case_tables
from tests.support import assert_matches_sql, collect_sorted, write_table

OLD_TIMESTAMP = 10**9
STREAMING_JOBS = {
    jobs.stream_load_files: (
        ["red_files", "white_files"],
        jobs_sql.LOADED_OBSERVATIONS,
    ),
    jobs.stream_class_stats: (["wines"], jobs_sql.CLASS_MOMENTS),
    jobs.stream_latest_scores: (["new_wines"], jobs_sql.LATEST_SCORES),
    jobs.stream_model_metrics: (["test_predictions"], jobs_sql.RUNNING_METRICS),
}


def catch_up_and_crash(stream, write, *arguments):
    def write_and_crash(batch, batch_id):
        write(batch, batch_id)
        raise OSError("stopped before the batch was committed")

    sinks.catch_up(stream, write_and_crash, *arguments)


@pytest.mark.parametrize("job", STREAMING_JOBS, ids=lambda job: job.__name__)
def test_late_repeated_and_replayed_input_counts_once(
    spark, tmp_path, monkeypatch, job
):
    tables, (streamed, statement) = generate_edge_case_tables(), STREAMING_JOBS[job]
    data_dir = str(tmp_path / "data")
    out_dir = str(tmp_path / "out")
    for name in ("saved_models", "panel_grades"):
        write_table(spark, data_dir, name, tables[name])

    def deliver(part):
        for name in streamed:
            write_table(spark, data_dir, name, tables[name][part::3], f"part-{part}")
            if part == 2:
                os.utime(
                    f"{data_dir}/{name}.parquet/part-2.parquet",
                    (OLD_TIMESTAMP, OLD_TIMESTAMP),
                )

    deliver(0)
    assert_matches_sql(job(spark, data_dir, out_dir), data_dir, statement)
    deliver(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(jobs, "catch_up", catch_up_and_crash)
        job(spark, data_dir, out_dir)
    deliver(2)
    assert_matches_sql(job(spark, data_dir, out_dir), data_dir, statement)
    assert_matches_sql(job(spark, data_dir, out_dir), data_dir, statement)
    if job is jobs.stream_load_files:
        quarantine = spark.read.parquet(f"{out_dir}/rejected_lines").drop("batch")
        assert_matches_sql(quarantine, data_dir, ingest_sql.REJECTED_LINES)


def test_an_upsert_touches_only_its_buckets_and_survives_a_broken_swap(spark, tmp_path):
    def batch(rows):
        return create_small_table(spark, rows, "lot bigint, day int")

    outputs = Outputs(spark, str(tmp_path))
    newest = partial(sinks.newest_per_key, version="day")
    table = sinks.KeyedTable(outputs, "lots", batch([]).schema, ["lot"], newest)
    table.upsert(batch([(lot, 1) for lot in range(40)]), 0)
    before = set(tmp_path.glob("lots/*/*.parquet"))
    table.upsert(batch([(7, 3), (7, 2)]), 1)
    (rewritten,) = {
        file.parent for file in set(tmp_path.glob("lots/*/*.parquet")) - before
    }
    # As if the run had stopped between removing the old bucket and moving the new one in.
    shutil.rmtree(rewritten)
    table.upsert(batch([(7, 3), (7, 2)]), 1)
    resized = sinks.KeyedTable(
        outputs, "lots", table.schema, ["lot"], newest, buckets=3
    )
    resized.upsert(batch([(lot, 2) for lot in range(10)]), 2)
    expected = {lot: 1 + (lot < 10) for lot in range(40)} | {7: 3}
    assert sorted(collect_sorted(table.read())) == list(expected.items())
