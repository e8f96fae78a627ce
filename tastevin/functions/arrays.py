"""Convert feature vectors between Spark columns and NumPy arrays inside tasks."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a matrix, one row per array."""
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)


def row_products(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute ``rows @ weights`` row by row, so results are bit-identical for any batching."""
    return np.matmul(rows[:, None, :], weights)[:, 0]


def apply_to_points(
    func: Callable[..., np.ndarray], vector_col: Column, *extra_cols: Column
) -> Column:
    """Apply ``func`` to each batch's feature matrix and extra columns; return a double column."""

    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            func(to_matrix(columns[0]), *map(np.asarray, columns[1:])), pa.float64()
        )

    return arrow_udf(process_batch, "double")(vector_col, *extra_cols)
