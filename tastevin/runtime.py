"""Helpers for Spark sessions, checkpointing, caching and concurrent actions."""

import re
import tempfile
import uuid
import warnings
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CLEANER_SETTING = "spark.cleaner.referenceTracking.cleanCheckpoints"
BROADCAST_ROWS = 1_000_000


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a session for this package's jobs. ``settings`` override the defaults."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        CLEANER_SETTING: "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Per-feature expressions quickly make whole-stage codegen methods too large to JIT-compile.
        "spark.sql.codegen.hugeMethodLimit": "8000",
    }
    if master and _is_local(master):
        # Faster than TCP, but temp paths on a cluster may exceed the socket path length limit.
        defaults["spark.python.unix.domain.socket.enabled"] = "true"
    builder = SparkSession.builder.appName("tastevin").config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> list[str]:
    """Apply defaults for config keys that are unset in the session, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for config keys that are unset in the session."""
    applied_keys = apply_default_settings(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, from ``spark.checkpoint.dir``.

    The setting is optional only for local sessions, which fall back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not _is_local(sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tastevin-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so executor loss cannot change the result."""
    get_checkpoint_dir(rows.sparkSession)
    if rows.sparkSession.conf.get(CLEANER_SETTING, "false").lower() != "true":
        warnings.warn(
            f"Checkpoints pile up unless the session starts with {CLEANER_SETTING}=true"
        )
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` and unpersist on exit. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def broadcast_if_small(lookup: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast a narrow table if its row count bound, ``max_rows``, is within ``BROADCAST_ROWS``.

    Larger tables use a shuffle join, where adaptive query execution handles skewed keys.
    """
    return lookup.hint("broadcast") if max_rows <= BROADCAST_ROWS else lookup


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of fitted values or settings, readable without a Python worker."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(table, spark_schema).coalesce(1)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max(len(targets), 1)) as pool:
        futures = [pool.submit(target) for target in targets]
        return [future.result() for future in futures]


def _is_local(master: str) -> bool:
    return bool(re.fullmatch(r"local(\[.*\])?", master))
