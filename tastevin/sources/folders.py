"""File listing and corrupt file detection for source directories.

Spark either fails on a corrupt or truncated file or silently keeps the lines read before the error,
so compressed files are validated first.
"""

import bz2
import gzip
import re
import zlib
from pathlib import PurePosixPath
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tastevin.runtime import materialize, create_small_table

_OPENERS = {".gz": gzip.open, ".bz2": bz2.open}
_READ_BYTES = 1 << 20


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw lines of all files under ``folder``. Files are listed once, during this call.

    As usual in Spark, names that start with a dot or an underscore are ignored.
    """
    return spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)


def list_files(text_df: DataFrame) -> DataFrame:
    """Return ``file_path``, ``file_name`` and ``damaged`` for every input file, even if empty."""
    spark = text_df.sparkSession
    # DataFrame.inputFiles makes one JVM call per file. The URIs are escaped, so contain no spaces.
    joined_uris = spark._jvm.scala.Predef.genericWrapArray(
        text_df._jdf.inputFiles()
    ).mkString(" ")
    uris = filter(None, joined_uris.split(" "))
    paths = sorted(re.sub("^file:/+", "file:/", path) for path in uris)
    rows = [(path, unquote(PurePosixPath(path).name)) for path in paths]
    files = create_small_table(spark, rows, "file_path string, file_name string")

    @arrow_udf("boolean")
    def is_corrupt_udf(paths: pa.Array) -> pa.Array:
        return pa.array([_is_corrupt(path) for path in paths.to_pylist()], pa.bool_())

    repartitioned = files.repartition(
        spark.sparkContext.defaultParallelism, "file_path"
    )
    return materialize(repartitioned.withColumn("damaged", is_corrupt_udf("file_path")))


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute path or Spark-style URI to a PyArrow filesystem and path."""
    if not uri.startswith("/"):
        uri = quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@%")
    return fs.FileSystem.from_uri(uri)


def _is_corrupt(uri: str) -> bool:
    """Stream-decompress a file to detect corruption. Storage errors propagate so Spark retries."""
    if not (opener := _OPENERS.get(PurePosixPath(uri).suffix)):
        return False
    filesystem, path = locate(uri)
    with filesystem.open_input_stream(path, compression=None) as raw, opener(
        raw
    ) as decompressed:
        try:
            while decompressed.read(_READ_BYTES):
                pass
        except (EOFError, zlib.error, gzip.BadGzipFile):
            return True
        except OSError as error:
            # The bz2 module reports corrupt data as a generic OSError with this message.
            if str(error) == "Invalid data stream":
                return True
            raise
    return False
