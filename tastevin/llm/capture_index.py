"""A two-level index from URL keys to the byte ranges of archive records.

Captures are sorted by key and split into compressed blocks. Each shard ends with a sparse block
index that stores the first and last key of every block. A lookup runs a binary search on the block
index, then reads and decompresses only the blocks that may contain the key.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import batched, groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tastevin.llm.members import new_file, read_members
from tastevin.llm.records import map_records
from tastevin.runtime import materialize

CAPTURES_PER_BLOCK = 1_000
_LOCATION_SCHEMA = "file string, offset bigint, length bigint"
CAPTURE_SCHEMA = f"key string, page_id bigint, {_LOCATION_SCHEMA}"
_INDEX_ENTRY_SCHEMA = f"first_key string, last_key string, {_LOCATION_SCHEMA}"


@dataclass(frozen=True)
class CaptureIndex:
    """An index stored in ``folder``. The ``shards`` table, written last, lists all valid files."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls, captures: DataFrame, folder: str, block_captures: int = CAPTURES_PER_BLOCK
    ) -> "CaptureIndex":
        """Write an index of ``CAPTURE_SCHEMA`` rows. A hot key can span multiple shards."""
        sort_cols = ["key", "page_id", "file", "offset"]
        sorted_captures = captures.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
        shards = map_records(
            sorted_captures,
            partial(_write_shard, folder, block_captures),
            _INDEX_ENTRY_SCHEMA,
        )
        shards.write.parquet(f"{folder}/shards")
        return cls(captures.sparkSession, folder)

    def lookup(self, keys: DataFrame, by_prefix: bool = False) -> DataFrame:
        """Return the captures that match each distinct ``key``, exactly or by prefix."""
        # Safe to collect: one row per shard, and no more shards than shuffle partitions.
        manifest = (
            self.spark.read.schema(_INDEX_ENTRY_SCHEMA)
            .parquet(f"{self.folder}/shards")
            .toArrow()
        )
        shards = sorted(manifest.to_pylist(), key=itemgetter("first_key", "last_key"))
        lookup_keys = materialize(keys.select("key").dropna().distinct())
        lookup_keys = lookup_keys.repartitionByRange("key").sortWithinPartitions("key")
        find_blocks = partial(_find_blocks, self.folder, shards, by_prefix)
        blocks = map_records(
            lookup_keys, find_blocks, f"key string, {_LOCATION_SCHEMA}"
        )
        blocks = blocks.hint("rebalance", col("file"), col("offset"))
        blocks = blocks.sortWithinPartitions("file", "offset")
        return map_records(
            blocks, partial(_search_blocks, self.folder, by_prefix), CAPTURE_SCHEMA
        )


def _write_shard(
    folder: str, block_captures: int, captures: Iterator[dict]
) -> Iterator[dict]:
    block_index = []
    with new_file(folder, ".json.gz") as file:
        for block in batched(captures, block_captures):
            key_range = {"first_key": block[0]["key"], "last_key": block[-1]["key"]}
            block_index.append(
                key_range | file.append(json.dumps(block).encode() + b"\n")
            )
        location = file.append(json.dumps(block_index).encode() + b"\n")
    yield {
        "first_key": block_index[0]["first_key"],
        "last_key": block_index[-1]["last_key"],
    } | location


def _find_matching_range(
    entries: list[dict], key: str, by_prefix: bool, min_field: str, max_field: str
) -> range:
    """Binary search sorted ``entries`` for the indices whose key range may match ``key``."""
    prefix_length = len(key) if by_prefix else None
    start = bisect_left(entries, key, key=itemgetter(max_field))
    return range(
        start,
        bisect_right(
            entries, key, start, key=lambda entry: entry[min_field][:prefix_length]
        ),
    )


def _find_blocks(
    folder: str, shards: list[dict], by_prefix: bool, wanted: Iterator[dict]
) -> Iterator[dict]:
    @lru_cache(maxsize=2)
    def load_block_index(shard_id: int) -> list[dict]:
        ((_, content),) = read_members(folder, [shards[shard_id]])
        return json.loads(content)

    for key in map(itemgetter("key"), wanted):
        for shard_id in _find_matching_range(
            shards, key, by_prefix, "first_key", "last_key"
        ):
            block_index = load_block_index(shard_id)
            for block_id in _find_matching_range(
                block_index, key, by_prefix, "first_key", "last_key"
            ):
                yield block_index[block_id] | {"key": key}


def _search_blocks(
    folder: str, by_prefix: bool, wanted: Iterator[dict]
) -> Iterator[dict]:
    lookups_by_block = groupby(wanted, itemgetter("file", "offset", "length"))
    blocks = (
        {"file": file, "offset": offset, "length": length, "wanted": rows}
        for (file, offset, length), rows in lookups_by_block
    )
    for block, content in read_members(folder, blocks):
        captures = json.loads(content)
        for row in block["wanted"]:
            match_range = _find_matching_range(
                captures, row["key"], by_prefix, "key", "key"
            )
            yield from captures[match_range.start : match_range.stop]
