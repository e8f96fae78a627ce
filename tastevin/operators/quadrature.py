"""A mergeable summary of a column that approximates the mean of any smooth function of it.

Fitting one or two parameters to a column would take a scan per trial value. Instead, one
aggregation groups the values into narrow bins and computes three moments per bin. Two weighted
points per bin match those moments (Gaussian quadrature), so the error relative to the mean over
all rows is fourth order in the bin width.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, stddev_pop

BINS_PER_UNIT = 64


def compute_binned_moments(values: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the count, range and moments of ``value`` for each group and bin.

    Bins are 1/64 wide near zero and 1/64 of their distance from zero further out. Typical columns
    fill about a thousand bins, and the whole range of doubles spans fewer than 100,000.
    """
    return values.groupBy(
        *group_cols, expr(f"floor(asinh(value) * {BINS_PER_UNIT}) AS bin")
    ).agg(
        count("*").alias("n"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        avg("value").alias("mean"),
        stddev_pop("value").alias("std"),
        # Adding 1 rounds away tiny spreads whose cube would underflow and cause division by zero.
        expr("skewness(value + 1)").alias("skew"),
    )


def weighted_points(bins: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return two quadrature points per bin of one group, and their weights, which sum to 1."""
    n, low, high, mean, std, skew = (
        np.nan_to_num(bins[name].to_numpy(), posinf=0, neginf=0)
        for name in ("n", "low", "high", "mean", "std", "skew")
    )
    signs = np.array([[-1.0], [1.0]])
    half_spacing = np.hypot(1, skew / 2)
    points = np.clip(mean + std * (skew / 2 + signs * half_spacing), low, high)
    weights = n / n.sum() * (1 - signs * skew / (2 * half_spacing)) / 2
    return points.ravel(), weights.ravel()
