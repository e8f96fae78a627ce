import gzip
import re
import shutil
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from tastevin.llm import jobs, jobs_sql
from tastevin.llm.warc import Archive, resolve_revisits
from tastevin.runtime import create_small_table
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator, pages
from tests.support import assert_matches_sql, simulate_executor_loss

AT_LIMIT, BELOW_LIMIT = "é" * 500, "x" * 999
ROWS = [
    *((i, "http://hot.example.org/", AT_LIMIT) for i in range(40)),
    *((100 + i, f"https://s{i % 3}.example.com/{i}", BELOW_LIMIT) for i in range(30)),
    *((200 + i, None, html) for i, html in enumerate(EDGE_CASE_TEXTS)),
    *[(300, "", "\r\n\r\nWARC/1.1\r\n\r\n" * 100)] * 2,
    (None, "http://é.example.org/a: b", AT_LIMIT),
    (-5, "http://example.org/long", TextGenerator().text(300_000)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    pages_df = pages(spark, ROWS).withColumns({"key": lit(1), "payload": lit(2)})
    archive_dir = Archive.write(
        pages_df, str(tmp_path_factory.mktemp("warc")), block_captures=4
    ).folder
    simulate_executor_loss(spark)
    return Archive(spark, archive_dir)


def test_round_trip_is_lossless(archive):
    records = resolve_revisits(archive.scan()).collect()
    actual = Counter((row.page_id, row.url, row.payload.decode()) for row in records)
    assert actual == Counter((page_id, url, html or "") for page_id, url, html in ROWS)
    revisits = {
        row.page_id: row.refers_to for row in records if row.record_type == "revisit"
    }
    assert revisits == dict.fromkeys(range(39), 39)


def test_record_files_are_sequentially_readable_as_standard_warc(archive):
    type_counts = Counter()
    for file in Path(archive.folder, "records").iterdir():
        content = gzip.decompress(file.read_bytes())
        while content:
            header, _, rest = content.partition(b"\r\n\r\n")
            length = int(re.search(rb"Content-Length: (\d+)", header)[1])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and rest[length : length + 4] == b"\r\n\r\n"
            )
            type_counts[re.search(rb"WARC-Type: (\w+)", header)[1]] += 1
            content = rest[length + 4 :]
    assert (type_counts[b"revisit"], type_counts[b"response"]) == (39, len(ROWS) - 39)


def test_fetch_reads_across_index_blocks_and_shards(spark, scattered, tmp_path):
    archive = Archive.write(pages(spark, ROWS[:70]), str(tmp_path), block_captures=2)
    assert len(list(tmp_path.glob("index/*.gz"))) > 5
    lookup_urls = [
        "https://www.HOT.example.org",
        "http://s1.example.com/1",
        "http://s1.example.com/",
    ]
    urls_df = create_small_table(
        spark, [(url,) for url in [*lookup_urls * 2, "a://a", "z://z"]], "url string"
    )
    assert sorted(row.page_id for row in archive.fetch(urls_df).collect()) == [
        *range(40),
        101,
    ]


def test_prefix_scan_selects_single_host(archive):
    records = archive.scan("com,example,s2)").collect()
    assert sorted(row.page_id for row in records) == list(range(102, 130, 3))


def test_corrupt_record_raises_error(spark, archive, tmp_path):
    copy_dir = shutil.copytree(archive.folder, tmp_path / "copy")
    for file in (copy_dir / "records").iterdir():
        # Truncate the file to simulate corruption.
        file.write_bytes(file.read_bytes()[:-20])
    with pytest.raises(PythonException):
        Archive(spark, str(copy_dir)).scan().collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert Archive.write(pages(spark, []), str(tmp_path)).scan().collect() == []


def test_job_matches_reference_sql(spark, corpus_dir):
    result_df = jobs.warc_round_trip(spark, corpus_dir)
    assert_matches_sql(result_df, corpus_dir, jobs_sql.ARCHIVED_RECORDS)
