"""Platt scaling (Platt, 1999): fit a sigmoid that maps margins to probabilities."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, struct
from pyspark.sql.types import StructType

from tastevin.models.newton import log_loss
from tastevin.operators.quadrature import compute_binned_moments, weighted_points
from tastevin.runtime import broadcast_if_small, cached, materialize

# Slope used to bin the margins on the first scan.
INITIAL_SLOPE = 16.0
# A fit is final once every bin's loss approximation error is within this tolerance.
LOSS_TOLERANCE = 1e-8
MAX_SCANS = 20

_SIGMOID_SCHEMA = (
    "n_pos bigint, n_neg bigint, slope double, intercept double, mean_loss double"
)


def fit_sigmoids(margins_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Fit a sigmoid ``slope`` and ``intercept`` per group, mapping a finite ``margin`` to ``label``.

    Targets are smoothed to ``(n_pos + 1) / (n_pos + 2)`` and ``1 / (n_neg + 2)``, which keeps the
    fit finite for separable classes. One scan aggregates each group, regardless of size, to binned
    moments, from which the groups are fitted in parallel. If a group's bins are too coarse for its
    fitted sigmoid, it is rescanned with bins based on that fit. ``margins_df`` is evaluated once.
    """
    with cached(
        margins_df.select(struct(*group_cols).alias("group"), "label", "margin")
    ) as df:
        return _fit_groups(df)


def _fit_groups(df: DataFrame) -> DataFrame:
    schema = StructType(
        [df.schema["group"], *StructType.fromDDL(f"{_SIGMOID_SCHEMA}, final boolean")]
    )
    pending_df = df.withColumns({"slope": lit(INITIAL_SLOPE), "intercept": lit(0.0)})
    converged_dfs = []
    for _ in range(MAX_SCANS):
        logits_df = pending_df.withColumn("value", expr("slope * margin + intercept"))
        bins_df = compute_binned_moments(
            logits_df, ["group", "slope", "intercept", "label"]
        )
        fits_df = materialize(bins_df.groupBy("group").applyInArrow(_fit_group, schema))
        converged_dfs.append(fits_df.filter("final"))
        unconverged_df = fits_df.filter("NOT final").select(
            "group", "slope", "intercept"
        )
        if not (n_unconverged := unconverged_df.count()):
            return reduce(DataFrame.union, converged_dfs).select(
                "group.*", *schema.names[1:-1]
            )
        pending_df = df.join(broadcast_if_small(unconverged_df, n_unconverged), "group")
    raise ArithmeticError(
        f"{n_unconverged} sigmoids did not settle within {MAX_SCANS} scans"
    )


def _fit_group(bins: pa.Table) -> pa.Table:
    """Refine one group's sigmoid from the binned logits of its current estimate."""
    class_bins = [
        bins.filter(pc.field("label") == label).sort_by("low") for label in (0, 1)
    ]
    n_neg, n_pos = class_counts = [
        int(table["n"].to_numpy().sum()) for table in class_bins
    ]
    targets = (1 / (n_neg + 2), (n_pos + 1) / (n_pos + 2))
    mean_target = np.average(targets, weights=class_counts)
    edges = np.array([bins["low"].to_numpy(), bins["high"].to_numpy()])
    scale = 0.0
    offset = np.log(mean_target / (1 - mean_target))
    loss = np.logaddexp(0, offset) - mean_target * offset
    if all(class_counts) and edges.min() < edges.max():
        points, point_weights = zip(*map(weighted_points, class_bins))
        point_counts = [len(class_points) for class_points in points]
        weights = (
            np.concatenate(point_weights)
            * np.repeat(class_counts, point_counts)
            / sum(class_counts)
        )
        scale, offset, loss = _fit_logit_scaling(
            np.concatenate(points), np.repeat(targets, point_counts), weights, offset
        )
    # Two-point quadrature error per bin is at most width^4 / 1536 times the loss's fourth derivative.
    logits = scale * edges + offset
    min_abs_logits = np.where(
        np.sign(logits).prod(axis=0) > 0, np.abs(logits).min(axis=0), 0
    )
    widths = np.minimum(np.ptp(logits, axis=0), 1e30) * (bins["n"].to_numpy() > 2)
    error = widths**4 / 1536 * np.minimum(np.exp(-min_abs_logits), 1 / 8)
    # If the logits are badly scaled, the moments themselves underflow or overflow.
    is_well_scaled = scale == 0 or (
        abs(scale) < 1e6 and np.abs(edges[:, error > 0]).max(initial=0) < 1e30
    )
    return pa.table(
        {
            "group": bins["group"][:1],
            "n_pos": [n_pos],
            "n_neg": [n_neg],
            "slope": [scale * bins["slope"][0].as_py()],
            "intercept": [scale * bins["intercept"][0].as_py() + offset],
            "mean_loss": [loss],
            "final": [bool(is_well_scaled and error.max() <= LOSS_TOLERANCE)],
        }
    )


def _fit_logit_scaling(
    points: np.ndarray, targets: np.ndarray, weights: np.ndarray, initial_offset: float
) -> tuple[float, float, float]:
    """Return the logit scale and offset that minimise cross-entropy, and the resulting loss."""
    centre = np.median(points)
    max_deviation = np.abs(points - centre).max()
    design = np.array([(points - centre) / max_deviation, np.ones(len(points))])

    def evaluate_loss(coefs: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        logits = coefs @ design
        losses, slopes, curvatures = log_loss(logits)
        return (
            weights @ (losses + (1 - targets) * logits),
            slopes + (1 - targets),
            curvatures,
        )

    coefs = np.array([0.0, initial_offset])
    loss, slopes, curvatures = evaluate_loss(coefs)
    for _ in range(200):
        gradient = design @ (weights * slopes)
        step = -np.linalg.solve(
            design * weights * (curvatures + 1e-15) @ design.T, gradient
        )
        if -gradient @ step < 1e-12 * loss:
            coefs += step
            break
        while (trial := evaluate_loss(coefs + step))[0] > loss:
            step /= 2
        coefs += step
        loss, slopes, curvatures = trial
    return (
        coefs[0] / max_deviation,
        coefs[1] - coefs[0] * (centre / max_deviation),
        loss,
    )
