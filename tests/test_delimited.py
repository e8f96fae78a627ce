"""Tests for delimited file ingestion. All test data, including the corrupt files, is synthetic."""

import bz2
import csv
import gzip
import random
import threading
from pathlib import Path
from urllib.parse import unquote

import pytest
from pyspark.sql.functions import spark_partition_id

from tastevin import cli
from tastevin.runtime import create_small_table
from tastevin.sources.delimited import (
    DelimitedFormat,
    Field,
    select_valid_rows,
    rejected,
)
from tastevin.sources.folders import list_files, read_folder
from tests.awkward_tables import BOM
from tests.support import settings, collect_sorted, write_table

TWO_FIELD_FORMAT = DelimitedFormat(
    (Field("pH", "ph"), Field("quality", "quality", whole=True))
)


def make_lines_df(spark, *texts, layout=TWO_FIELD_FORMAT):
    files_df = create_small_table(spark, enumerate(texts), "file int, text string")
    return layout.lines_of_texts(files_df, "text")


def test_parse_separates_valid_and_rejected_rows(spark):
    lines = [
        BOM,
        'quality;"remark";"pH";pH',
        '6.0;"a;""b""";" 3.2 ";junk',
        "",
        "NA",
        "6.5;;<0.01",
        "7;;1e999",
        "7;;3;;",
        "-2147483648;;+.5e1",
    ]
    parsed_df = TWO_FIELD_FORMAT.parse(make_lines_df(spark, "\r\n".join(lines)), [])
    assert sorted(map(tuple, select_valid_rows(parsed_df).collect())) == [
        (3, 3.2, 6),
        (5, None, None),
        (9, 5.0, -(2**31)),
    ]
    assert collect_sorted(rejected(parsed_df, [])) == [
        (6, "bad_value", "quality", lines[5]),
        (7, "bad_value", "pH", lines[6]),
        (8, "too_many_fields", None, lines[7]),
    ]


@pytest.mark.parametrize("separator", [";", "|", "\t"])
def test_field_splitting_matches_python_csv_with_malformed_quotes(spark, separator):
    rng = random.Random(1)
    layout = DelimitedFormat(TWO_FIELD_FORMAT.fields, separator)
    alphabet = f'""{separator}á \\'
    headers = ["".join(rng.choices(alphabet, k=rng.randint(1, 9))) for _ in range(1500)]
    actual = (
        make_lines_df(spark, *headers, layout=layout).select("file", "header").collect()
    )
    assert dict(actual) == {
        i: next(csv.reader([header], delimiter=separator))
        for i, header in enumerate(headers)
    }


def test_parses_very_long_quoted_field(spark):
    text = 'remark;pH\n"' + 'x;""' * 200_000 + '";3.5'
    assert collect_sorted(
        select_valid_rows(TWO_FIELD_FORMAT.parse(make_lines_df(spark, text), []))
    ) == [(2, 3.5, None)]


def test_large_file_is_split_across_partitions(spark, scattered):
    lines_df = make_lines_df(spark, "pH\n" + "3.1\n" * 60_000)
    partition_sizes = lines_df.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_sizes) < 15_000


def test_small_files_are_packed_into_few_tasks(spark, tmp_path):
    for i in range(640):
        (tmp_path / f"lot {i}.csv").write_text(f"pH\n{i}")
    text_df = read_folder(spark, str(tmp_path))
    files_df = list_files(text_df)
    tracker = spark.sparkContext.statusTracker()
    with settings(spark, {"spark.sql.files.minPartitionNum": "2"}):
        lines_df = TWO_FIELD_FORMAT.lines_of_folder(text_df, files_df)
    scan_job = tracker.getJobInfo(max(tracker.getJobIdsForGroup()))
    assert tracker.getStageInfo(max(scan_job.stageIds)).numTasks <= 3
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None
    assert files_df.count() == 640
    assert sorted(
        row.ph for row in TWO_FIELD_FORMAT.parse(lines_df, []).collect()
    ) == list(range(640))


def test_load_folders_audits_every_file_and_quarantines_bad_records(spark, tmp_path):
    large_csv = ("pH;quality\n" + "".join(f"{i};7\n" for i in range(100_000))).encode()
    contents = {
        "10 +é%.csv": b"pH;quality\n3;6\nsour;7\n",
        "9.csv.gz": gzip.compress(b"quality\n5\n1;2\n"),
        "empty.csv": b"",
        "whole.csv.bz2": bz2.compress(b"pH"),
        "half é.csv.gz": gzip.compress(large_csv)[:100_000],
        "half.csv.bz2": bz2.compress(large_csv)[:10_000],
        "checksum.csv.gz": gzip.compress(large_csv)[:-8] + bytes(8),
    }
    red_dir, white_dir, out_dir = (tmp_path / name for name in ("red", "white", "out"))
    red_dir.mkdir()
    white_dir.mkdir()
    for name, content in contents.items():
        (red_dir / name).write_bytes(content)
    args = [
        "load_folders",
        str(red_dir),
        str(white_dir),
        "--out",
        str(out_dir),
        "--threshold",
        "6",
    ]
    audit_df = cli.run(spark, cli.parse(args)).drop("wine_type")
    corrupt_files = ["checksum.csv.gz", "half é.csv.gz", "half.csv.bz2"]
    assert {name: tuple(rest) for name, *rest in audit_df.collect()} == {
        "10 +é%.csv": (False, 1, 1, 1, 1),
        "9.csv.gz": (False, 1, 1, 1, 0),
        **dict.fromkeys(["empty.csv", "whole.csv.bz2"], (False, 0, 0, 0, 0)),
        **dict.fromkeys(corrupt_files, (True, 0, 0, 0, 0)),
    }
    quarantine = spark.read.parquet(str(out_dir / "quarantine")).collect()
    assert sorted(
        (unquote(Path(r.file_path).name), r.line_no, r.reason) for r in quarantine
    ) == [
        ("10 +é%.csv", 3, "bad_value"),
        ("9.csv.gz", 3, "too_many_fields"),
        *((name, None, "damaged_file") for name in corrupt_files),
    ]
    observations_df = spark.read.parquet(str(out_dir / "observations"))
    assert collect_sorted(observations_df.select("row_pos", "file_id", "label")) == [
        (0, 9, 0),
        (1, 10, 1),
    ]
