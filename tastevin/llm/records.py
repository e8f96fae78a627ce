"""Apply a generator to each partition's rows, using bounded Arrow batches for input and output."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_INPUT_BATCH_ROWS = 256
_OUTPUT_BATCH_BYTES = 4 << 20
_FIELD_BYTES = 64


def map_records(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to each non-empty partition, mapping row dicts to dicts matching ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def iter_records(
        batch: pa.RecordBatch, remaining_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[dict]:
        while batch is not None:
            for start in range(0, len(batch), _INPUT_BATCH_ROWS):
                yield from batch.slice(start, _INPUT_BATCH_ROWS).to_pylist()
            batch = next(remaining_batches, None)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        buffer = []
        buffer_bytes = 0
        for record in (
            () if first_batch is None else func(iter_records(first_batch, batches))
        ):
            buffer.append(record)
            buffer_bytes += _FIELD_BYTES * len(record)
            buffer_bytes += sum(
                len(value)
                for value in record.values()
                if isinstance(value, (str, bytes))
            )
            if buffer_bytes >= _OUTPUT_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_partition, schema)
