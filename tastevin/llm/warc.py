"""Write pages as WARC 1.1 archives (ISO 28500) with a capture index, and read them back by URL.

Each record is a separate gzip member, so it can be fetched with a single range read.
"""

import base64
import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    first,
    floor,
    length,
    lit,
    make_valid_utf8,
    sha1,
    unhex,
    when,
)

from tastevin.llm.capture_index import CAPTURES_PER_BLOCK, CAPTURE_SCHEMA, CaptureIndex
from tastevin.llm.expressions import or_empty
from tastevin.llm.lookups import materialize_lookup, prepare_aggregate_lookup
from tastevin.llm.members import new_file, read_members
from tastevin.llm.records import map_records
from tastevin.llm.urls import surt_key
from tastevin.runtime import materialize

MIN_REVISIT_BYTES = 1_000
RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string,"
    " payload binary"
)
_PAGE_URN = "urn:tastevin:page:"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Records that start in the same file chunk of this size are read by the same task.
_CHUNK_BYTES = 1 << 21


@dataclass(frozen=True)
class Archive:
    """WARC files in ``<folder>/records`` and their index in ``<folder>/index``.

    ``folder`` is an absolute path or URI that all executors share. Only indexed records belong to
    the archive, so orphaned files from lost executors are never read.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        folder: str,
        min_revisit_bytes: int = MIN_REVISIT_BYTES,
        block_captures: int = CAPTURES_PER_BLOCK,
        captured_at: datetime | None = None,
    ) -> "Archive":
        """Write a record for each row of ``page_id``, ``url`` and ``html`` into a new folder.

        The payload is the full HTML in UTF-8, or empty if null. Identical payloads of at least
        ``min_revisit_bytes`` are deduplicated: the largest id is stored as a response and the rest
        as revisits. Duplicate rows produce duplicate records, and a row with a null id becomes a
        response that no revisit refers to. Null URLs stay null, and control characters in URLs are
        percent-encoded. Other columns are ignored, and empty input produces an empty archive.
        """
        records = pages.select(
            col("page_id").cast("bigint"),
            make_valid_utf8("url").alias("url"),
            surt_key("url").alias("key"),
            or_empty("html").cast("binary").alias("payload"),
        ).withColumn("digest", unhex(sha1("payload")))
        by_digest = records.filter(length("payload") >= min_revisit_bytes).groupBy(
            "digest"
        )
        originals = by_digest.agg(
            F.max("page_id").alias("original"), F.min("page_id").alias("least")
        )
        originals = materialize_lookup(
            originals.filter("least < original").drop("least")
        )
        is_revisit = col("page_id") < col("original")
        records = records.join(originals, "digest", "left").select(
            *("page_id", "url", "key", "digest", "payload"),
            when(is_revisit, col("original")).alias("refers_to"),
        )
        date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        write_file = partial(_write_file, f"{folder}/records", date)
        captures = materialize(map_records(records, write_file, CAPTURE_SCHEMA))
        CaptureIndex.write(captures, f"{folder}/index", block_captures)
        return cls(pages.sparkSession, folder)

    @property
    def index(self) -> CaptureIndex:
        """The capture index, which maps URL keys to record locations."""
        return CaptureIndex(self.spark, f"{self.folder}/index")

    def fetch(self, urls: DataFrame) -> DataFrame:
        """Return, once each, the records whose ``surt_key`` matches that of any given ``url``."""
        return self.read(self.index.lookup(urls.select(surt_key("url").alias("key"))))

    def scan(self, key_prefix: str = "") -> DataFrame:
        """All records whose key starts as given, such as ``org,example)/docs/``."""
        prefix = self.spark.range(1).select(lit(key_prefix).alias("key"))
        return self.read(self.index.lookup(prefix, by_prefix=True))

    def read(self, captures: DataFrame) -> DataFrame:
        """Read the records for the given captures as ``RECORD_SCHEMA``. Revisits have null payloads.

        Reading fails if a response's payload does not match the digest in its header.
        """
        chunk_id = floor(col("offset") / _CHUNK_BYTES)
        # Location rows are small but costly to process, so their partitions must not be coalesced.
        n_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        locations = captures.select("file", "offset", "length").repartition(
            n_partitions, "file", chunk_id
        )
        locations = locations.sortWithinPartitions("file", "offset")
        return map_records(
            locations, partial(_read_records, f"{self.folder}/records"), RECORD_SCHEMA
        )


def resolve_revisits(records: DataFrame, column: str = "payload") -> DataFrame:
    """Fill each revisit's ``column`` from its response, or with null if the response is missing."""
    is_revisit = col("record_type") == "revisit"
    responses = records.filter(~is_revisit)
    revisits = records.filter(is_revisit)
    revisit_digests = prepare_aggregate_lookup(
        revisits.select("payload_digest").distinct()
    )
    originals = responses.join(revisit_digests, "payload_digest", "left_semi")
    lookup = prepare_aggregate_lookup(
        originals.groupBy("payload_digest").agg(first(column).alias(column))
    )
    return responses.unionByName(
        revisits.drop(column).join(lookup, "payload_digest", "left")
    )


def _write_file(folder: str, date: str, pages: Iterator[dict]) -> Iterator[dict]:
    with new_file(folder, ".warc.gz") as file:
        warcinfo = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": f"<urn:tastevin:file:{file.name}>",
            "WARC-Date": date,
            "WARC-Filename": file.name,
            "Content-Type": "application/warc-fields",
        }
        file.append(
            _serialize_record(
                warcinfo, b"software: tastevin\r\nformat: WARC File Format 1.1\r\n"
            )
        )
        for page in pages:
            location = file.append(_serialize_page_record(page, date))
            yield {"key": page["key"], "page_id": page["page_id"]} | location


def _serialize_page_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    refers_to = page["refers_to"]
    url = page["url"]
    is_revisit = refers_to is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _format_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": url
        and re.sub(r"[\x00-\x1F]", lambda match: f"%{ord(match[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(page['digest']).decode()}",
        "WARC-Refers-To": _format_record_id(refers_to) if is_revisit else None,
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    return _serialize_record(
        fields,
        _serialize_header("HTTP/1.1 200 OK", http_headers)
        + (b"" if is_revisit else payload),
    )


def _serialize_record(fields: dict, block: bytes) -> bytes:
    return (
        _serialize_header("WARC/1.1", fields | {"Content-Length": len(block)})
        + block
        + b"\r\n\r\n"
    )


def _serialize_header(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _read_records(folder: str, places: Iterator[dict]) -> Iterator[dict]:
    for location, content in read_members(folder, places):
        header, _, body = content.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
        payload = None
        if fields["WARC-Type"] == "response":
            payload = body[body.index(b"\r\n\r\n") + 4 : int(fields["Content-Length"])]
            if hashlib.sha1(payload).digest() != digest:
                raise ValueError(f"The record at {location} does not match its digest")
        yield {
            "page_id": _parse_page_id(fields["WARC-Record-ID"]),
            "url": fields.get("WARC-Target-URI"),
            "record_type": fields["WARC-Type"],
            "refers_to": _parse_page_id(fields.get("WARC-Refers-To", "")),
            "payload_digest": digest.hex(),
            "payload": payload,
        }


def _format_record_id(page_id: int | None) -> str:
    return f"<{_PAGE_URN}{'' if page_id is None else page_id}>"


def _parse_page_id(record_id: str) -> int | None:
    raw_id = record_id.strip("<>").removeprefix(_PAGE_URN)
    return int(raw_id) if raw_id else None
