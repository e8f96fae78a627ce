"""Readers and writers for job output tables and reports."""

import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tastevin.runtime import run_concurrently, new_checkpoint_path, create_small_table

log = logging.getLogger(__name__)

_STATUS_SCHEMA = "job string, status string, run_id string"
# Standard CSV: escape quotes by doubling them, and preserve whitespace and newlines in values.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class Outputs:
    """A job's output directory. Each output has a fixed path, so a rerun overwrites it."""

    spark: SparkSession
    folder: str
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)

    @classmethod
    def of(cls, spark: SparkSession, job: str, folder: str | None = None) -> "Outputs":
        """Create outputs for ``folder``, defaulting to a new path in the checkpoint directory."""
        folder = folder or new_checkpoint_path(spark, job)
        log.info("%s writes to %s", job, folder)
        return cls(spark, str(folder).rstrip("/"))

    @classmethod
    def finished(cls, spark: SparkSession, folder: str) -> "Outputs":
        """Return the outputs of the latest run in ``folder``, raising if it did not complete."""
        folder = str(folder).rstrip("/")
        status = cls(spark, folder).read("status", _STATUS_SCHEMA).first()
        if not status or status.status != "complete":
            raise ValueError(f"The last run into {folder} did not finish")
        return cls(spark, folder, status.run_id)

    def stamped(self, df: DataFrame) -> DataFrame:
        """Add a ``run_id`` column, for tables that must not be mixed across runs."""
        return df.withColumn("run_id", lit(self.run_id))

    def read_stamped(self, name: str) -> DataFrame:
        """Read a table and drop its ``run_id``, raising if it was not written by this run."""
        df = self.spark.read.parquet(self.path(name))
        if "run_id" not in df.columns or df.select("run_id").first() != (self.run_id,):
            raise ValueError(f"{self.path(name)} was left by a different run")
        return df.drop("run_id")

    def path(self, name: str) -> str:
        """Return the output path for ``name``."""
        return f"{self.folder}/{name}"

    def read(self, name: str, schema: StructType | str) -> DataFrame:
        """Read an output table, or return an empty DataFrame if it does not exist yet."""
        try:
            return self.spark.read.schema(schema).parquet(self.path(name))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return create_small_table(self.spark, [], schema)

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and read it back, so downstream steps avoid recomputing it."""
        df.write.parquet(self.path(name), mode="overwrite")
        return self.read(name, df.schema)

    def tables(self, results: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently and return the written tables by name."""
        writes = [partial(self.table, name, df) for name, df in results.items()]
        return dict(zip(results, run_concurrently(self.spark, writes)))

    def csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write UTF-8 CSV files, each with a header, and read them back.

        Reading fails if a header does not match the columns of ``df``.
        """
        df.write.options(**_CSV_OPTIONS).csv(self.path(name), mode="overwrite")
        # With a nullValue that never occurs, only unquoted empty fields are null and "" is kept.
        return self.spark.read.options(**_CSV_OPTIONS).csv(
            self.path(name),
            schema=df.schema,
            multiLine=True,
            enforceSchema=False,
            mode="FAILFAST",
            nullValue=uuid.uuid4().hex,
        )

    def report(self, name: str, df: DataFrame, sort_col: str) -> None:
        """Write a small report (one row per feature or model) as a single sorted CSV file.

        Rows are sorted by ``sort_col``, which is dropped from the output.
        """
        self.csv(name, df.repartition(1).sortWithinPartitions(sort_col).drop(sort_col))


@contextmanager
def job_outputs(
    spark: SparkSession, job: str, folder: str | None = None
) -> Iterator[Outputs]:
    """Yield the outputs for a job that writes several results, and track its run status.

    The ``status`` table is set to ``running`` until the last result is written, then to
    ``complete``, so readers can distinguish complete output from that of an interrupted run.
    """
    outputs = Outputs.of(spark, job, folder)
    outputs.table(
        "status",
        create_small_table(spark, [(job, "running", outputs.run_id)], _STATUS_SCHEMA),
    )
    yield outputs
    outputs.table(
        "status",
        create_small_table(spark, [(job, "complete", outputs.run_id)], _STATUS_SCHEMA),
    )
