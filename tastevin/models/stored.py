"""Serialisation of fitted models as single-row tables."""

from dataclasses import fields
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession

from tastevin.runtime import create_small_table


class RowSerializable:
    """Mixin for dataclasses whose fields match the columns of ``SCHEMA``, in order."""

    SCHEMA: ClassVar[str]

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise everything needed for scoring as one row, ready to be written as Parquet."""
        row = [getattr(self, field.name) for field in fields(self)]
        return create_small_table(spark, [row], self.SCHEMA)

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        """Load a model from the output of ``to_table``."""
        (row,) = table.take(2)
        return cls(**row.asDict())
