"""Feature scaling: z-scores, by default after a Yeo-Johnson transform that removes skew."""

import math
import sys
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tastevin.functions.numeric import INFINITY, finite_or_null, number, quoted
from tastevin.functions.power import MIN_EXPONENT, signed_log
from tastevin.operators.prepare import unpivot_features, with_feature_names
from tastevin.operators.quadrature import compute_binned_moments, weighted_points
from tastevin.runtime import create_small_table

# Approximate cap on z-scores far outside the training range, so squaring them does not overflow.
MAX_SCORE = 1e150
# Absolute skewness below the tolerance counts as zero; the reduction then divides by the fallback.
ZERO_SKEW_TOLERANCE = 1e-12
ZERO_SKEW_FALLBACK = 0.01


@dataclass(frozen=True)
class Scaling:
    """Scaling parameters for one feature: ``(transformed - mean) / scale``.

    With a large exponent, the standard transform collapses a narrow-range feature to a single
    double. To avoid this, it is shifted and rescaled to have value 0 and slope 1 at ``anchor``,
    roughly the mean signed log of the training values. ``mean`` and ``scale`` refer to this anchored
    form; both forms give the same z-scores. If ``anchor`` is None, no power transform is applied.
    """

    feature: str
    mean: float = 0.0
    scale: float = 1.0
    exponent: float = 1.0
    anchor: float | None = None

    def sql(self) -> str:
        """Return SQL for the scaled feature, which is null for missing or non-finite values."""
        value = f"double({quoted(self.feature)})"
        if self.anchor is None:
            z_score = f"({value} - {number(self.mean)}) * {number(1 / self.scale)}"
        else:
            z_score = self._power_score(value)
        return f"if(abs({value}) < {INFINITY}, {z_score}, NULL)"

    def _power_score(self, value: str) -> str:
        """Build piecewise SQL for the power-transformed z-score, continuous at zero."""
        sign, signed_value = (1, value) if self.anchor >= 0 else (-1, f"(-{value})")
        anchor = abs(self.anchor)
        exponent = 1 + sign * (self.exponent - 1)

        def anchor_side_sql(magnitude: str) -> str:
            transformed = _bounded_transform_sql(
                sign / self.scale, exponent, magnitude, anchor
            )
            return f"{transformed} - {number(self.mean / self.scale)}"

        slope_at_zero = math.exp(
            min(-exponent * anchor - math.log(self.scale), math.log(MAX_SCORE))
        )
        opposite_side = _bounded_transform_sql(
            -sign * slope_at_zero, 2 - exponent, f"-{signed_value}", 0
        )
        return f"if({signed_value} < 0, {anchor_side_sql('0D')} + {opposite_side}, {anchor_side_sql(signed_value)})"


@dataclass(frozen=True)
class Preprocessor:
    """Fitted scaling parameters for all features, applied as a plain projection."""

    scalings: tuple[Scaling, ...]

    @classmethod
    def fit(
        cls, rows: DataFrame, features: Sequence[str], power: bool = True
    ) -> "Preprocessor":
        """Fit to the finite values of ``rows``: one scan for z-scores and one more for exponents.

        Constant features keep an exponent and scale of 1.
        """
        values_df = unpivot_features(rows, features)
        agg_exprs = ["count(*) n", "min(value) low", "max(value) high"]
        agg_exprs += ["avg(value) mean", "stddev_pop(value) std"]
        if power:
            values_df = values_df.selectExpr("*", f"{signed_log('value')} AS log")
            agg_exprs += ["avg(log) log_mean", "stddev_pop(log) log_std"]
        scalings = [Scaling(name) for name in features]
        bin_params = {}
        for row in (
            values_df.groupBy("feature_pos").agg(*map(expr, agg_exprs)).collect()
        ):
            pos = row.feature_pos
            has_variance = row.low < row.high and row.std > 0
            scalings[pos] = Scaling(
                features[pos], *((row.mean, row.std) if has_variance else (row.low,))
            )
            if power and row.low < row.high and row.log_std > 0:
                # A single outlier can inflate the standard deviation by a factor of sqrt(n).
                unit = 2.0 ** math.floor(math.log2(row.log_std / math.sqrt(row.n)))
                bin_params[pos] = (round(row.log_mean / unit) * unit, unit)
        for pos, (offsets, weights) in _summarise_logs(values_df, bin_params).items():
            scalings[pos] = _fit_max_likelihood_scaling(
                features[pos], bin_params[pos][0], offsets, weights
            )
        return cls(tuple(scalings))

    @property
    def features(self) -> list[str]:
        """The names of the scaled columns."""
        return [scaling.feature for scaling in self.scalings]

    def transform(self, rows: DataFrame) -> DataFrame:
        """Replace each feature with its scaled value."""
        return rows.withColumns(
            {scaling.feature: expr(scaling.sql()) for scaling in self.scalings}
        )

    def skewness(self, rows: DataFrame) -> DataFrame:
        """Compute the population skewness of each feature before and after scaling.

        Skewness is null for a feature that is constant or has no values.
        """
        pairs_sql = ", ".join(
            f"double({quoted(scaling.feature)}), {scaling.sql()}"
            for scaling in self.scalings
        )
        positions_sql = f"explode(sequence(0, {len(self.scalings) - 1})) AS feature_pos"
        null_row_df = rows.sparkSession.range(1, numPartitions=1).selectExpr("NULL")
        values_df = (
            rows.selectExpr(f"array({pairs_sql}) AS pairs")
            .union(null_row_df)
            .selectExpr("pairs", positions_sql)
            .selectExpr(
                "feature_pos",
                f"{finite_or_null('pairs[2 * feature_pos]')} AS raw",
                "pairs[2 * feature_pos + 1] AS scaled",
            )
        )
        return (
            values_df.groupBy("feature_pos")
            .agg(
                expr("if(min(raw) < max(raw), skewness(raw), NULL) AS skew_before"),
                expr("if(min(raw) < max(raw), skewness(scaled), NULL) AS skew_after"),
            )
            .transform(with_feature_names, self.features)
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the fitted parameters as one row per feature."""
        return create_small_table(
            spark,
            [(pos, *astuple(scaling)) for pos, scaling in enumerate(self.scalings)],
            "feature_pos int, feature string, mean double, scale double, exponent double,"
            " anchor double",
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "Preprocessor":
        """Load a preprocessor from the output of ``to_table``."""
        return cls(tuple(Scaling(*row[1:]) for row in sorted(table.collect())))


def mean_skew_reduction(skewness_df: DataFrame) -> DataFrame:
    """Compute the mean percentage reduction in absolute skewness, ignoring null skewness."""
    baseline = f"if(abs(skew_before) < {ZERO_SKEW_TOLERANCE}D, {ZERO_SKEW_FALLBACK}D, abs(skew_before))"
    reduction = f"100 * (1 - abs(skew_after) / {baseline})"
    return skewness_df.selectExpr(
        f"int(count({reduction})) AS n_features",
        f"avg({reduction}) AS mean_reduction_pct",
    )


def _bounded_transform_sql(
    slope: float, exponent: float, magnitude: str, anchor: float
) -> str:
    """Build SQL for a capped power transform of ``magnitude`` with ``slope`` at ``anchor``."""
    exponent = exponent or MIN_EXPONENT
    factor = slope / exponent
    offset = (
        f"(log1p({magnitude}) - {number(anchor)})" if anchor else f"log1p({magnitude})"
    )
    power = f"{number(exponent)} * {offset}"
    max_power = math.log1p(MAX_SCORE / max(abs(factor), 1 / MAX_SCORE))
    if max(-exponent * anchor, exponent * math.log(sys.float_info.max)) > max_power:
        power = f"least({power}, {number(max_power)})"
    return f"{number(factor)} * expm1({power})"


def _summarise_logs(
    values_df: DataFrame, bin_params: dict[int, tuple[float, float]]
) -> dict[int, tuple]:
    """Approximate each feature's mean-centred log values with weighted quadrature points.

    ``bin_params`` maps the position of each requested feature to its log mean and binning unit.
    """
    if not bin_params:
        return {}
    padded = [bin_params.get(pos, (0, 1)) for pos in range(max(bin_params) + 1)]
    anchor_sql, unit_sql = (
        f"array({', '.join(map(number, row))})[feature_pos]" for row in zip(*padded)
    )
    offsets_df = values_df.filter(col("feature_pos").isin(*bin_params)).selectExpr(
        "feature_pos",
        "value < 0 AS negative",
        f"(log - {anchor_sql}) / {unit_sql} AS value",
    )
    bins = (
        compute_binned_moments(offsets_df, ["feature_pos", "negative"])
        .toArrow()
        .sort_by("low")
    )
    summaries = {}
    for pos, (_, unit) in bin_params.items():
        points, weights = weighted_points(bins.filter(pc.field("feature_pos") == pos))
        summaries[pos] = (points * unit, weights)
    return summaries


def _fit_max_likelihood_scaling(
    feature: str, anchor: float, offsets: np.ndarray, weights: np.ndarray
) -> Scaling:
    """Fit the maximum-likelihood exponent, which minimises the variance of the anchored form.

    The likelihood is concave. The search uses a ``sinh`` scale because the exponent is unbounded.
    Results are rounded to drop the digits that depend on summation order, so that models trained on
    the scaled features are exactly reproducible.
    """
    sign = 1.0 if anchor >= 0 else -1.0
    anchor_side_offsets = np.maximum(sign * offsets, -abs(anchor))
    opposite_logs = anchor_side_offsets - sign * offsets
    is_opposite = opposite_logs > 0

    def compute_moments(exponents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        exponents = exponents[:, None]
        values = _box_cox(anchor_side_offsets, exponents)
        slope_at_zero = np.exp(-exponents * abs(anchor))
        values[:, is_opposite] -= slope_at_zero * _box_cox(
            opposite_logs[is_opposite], 2 - exponents
        )
        mean = values @ weights
        return mean, np.square(values - mean[:, None]) @ weights

    def neg_log_likelihood(grid: np.ndarray) -> np.ndarray:
        exponents = 1 + np.sinh(grid)
        return np.log(compute_moments(exponents)[1]) / 2 - exponents * sign * (
            offsets @ weights
        )

    with np.errstate(all="ignore"):
        exponent = 1 + math.sinh(_minimize_unimodal(neg_log_likelihood))
        (mean,), (variance,) = compute_moments(np.array([exponent]))
    decimals = 10 - math.floor(math.log10(variance) / 2)
    mean, scale = (
        round(float(stat), decimals) for stat in (sign * mean, variance**0.5)
    )
    return Scaling(feature, mean, scale, 1 + sign * (exponent - 1), anchor)


def _minimize_unimodal(objective: Callable[[np.ndarray], np.ndarray]) -> float:
    """Return the argmin of a unimodal function on [-40, 40].

    The grid is refined until the function is locally quadratic, with curvature still well above
    rounding error.
    """
    centre = 0.0
    for step in 5 / 8.0 ** np.arange(12):
        grid = centre + step * np.arange(-8, 9)
        centre = grid[np.nanargmin(objective(grid))]
        left, middle, right = objective(centre + step * np.arange(-1, 2))
        curvature = left - 2 * middle + right
        if (step < 0.002 and curvature < 1e-7) or (step < 0.1 and curvature < 1e-12):
            break
    shift = (
        np.clip((left - right) / (2 * curvature), -1, 1)
        if 0 < curvature < np.inf
        else 0
    )
    return float(centre + step * round(shift, 3))


def _box_cox(logs: np.ndarray, exponents: np.ndarray) -> np.ndarray:
    return np.where(exponents == 0, logs, np.expm1(exponents * logs) / exponents)
