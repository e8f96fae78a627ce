"""Logistic regression, linear discriminant analysis (LDA) and linear model scoring."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count
from pyspark.sql.types import ArrayType, DoubleType, StructType

from tastevin.functions.numeric import (
    is_finite,
    number,
    predicted_class,
    quoted,
    sigmoid,
    to_double_array,
)
from tastevin.models import newton
from tastevin.models.stored import RowSerializable
from tastevin.models.training import TrainingSet
from tastevin.runtime import create_small_table

_solve_logistic = partial(
    newton.minimize, loss=newton.log_loss, tolerance=1e-8, max_passes=1000
)


@dataclass(frozen=True)
class LinearModel(RowSerializable):
    """A fitted model whose log-odds of class 1 are linear in the features."""

    SCHEMA = "features array<string>, coefs array<double>, intercept double, converged boolean"

    features: list[str]
    coefs: list[float]
    intercept: float
    converged: bool = True

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``score``, which are null where a feature is missing."""
        terms = (
            f"{number(w)} * {quoted(name)}"
            for name, w in zip(self.features, self.coefs)
        )
        return with_predictions(
            rows, F.expr(" + ".join([*terms, number(self.intercept)]))
        )

    def importance(self, spark: SparkSession) -> DataFrame:
        """Rank the coefficients by magnitude. They are comparable when the features are scaled."""
        ranked_coefs = sorted(enumerate(self.coefs), key=lambda entry: -abs(entry[1]))
        rows = [
            (
                feature_pos,
                self.features[feature_pos],
                coef,
                abs(coef),
                rank,
                self.intercept,
            )
            for rank, (feature_pos, coef) in enumerate(ranked_coefs, 1)
        ]
        stats_schema = "coef double, abs_coef double, rank int, intercept double"
        return create_small_table(
            spark, rows, f"feature_pos int, feature string, {stats_schema}"
        )


@dataclass(frozen=True)
class Logistic:
    """Logistic regression that minimises ``|w|^2 / 2 + c * summed log-loss``."""

    TUNED: ClassVar = ("c",)

    c: float = 1.0

    def fit(self, train: TrainingSet) -> LinearModel:
        """Fit to all training rows."""
        train.require_both_classes()
        problem = newton.Problem(_IdentityBasis(len(train.features)), self.c)
        with train.shards(1, with_folds=False) as shards:
            (solution,) = _solve_logistic(shards, [problem])
        *coefs, intercept = solution.weights.tolist()
        return LinearModel(list(train.features), coefs, intercept, solution.converged)

    @staticmethod
    def cross_validate(
        candidates: Sequence["Logistic"], train: TrainingSet, n_folds: int
    ) -> dict[str, np.ndarray]:
        """Return accuracy and convergence by candidate (rows) and held-out fold (columns)."""
        folds = train.folds(n_folds)
        basis = _IdentityBasis(len(train.features))
        problems = [
            newton.Problem(basis, candidate.c, fold)
            for candidate in candidates
            for fold in folds
        ]
        with train.shards(len(problems)) as shards:
            return newton.cross_validate(shards, problems, n_folds, _solve_logistic)


@dataclass(frozen=True)
class Discriminant:
    """Linear discriminant analysis with a pooled covariance and empirical class priors."""

    TUNED: ClassVar = ()

    def fit(self, train: TrainingSet) -> LinearModel:
        """Fit to all training rows in one aggregation."""
        train.require_both_classes()
        coefs, intercept = _solve_discriminant(
            _class_covariances(train.rows, train.features).toArrow()
        )
        return LinearModel(list(train.features), coefs, intercept)


def fit_discriminants_by_group(
    df: DataFrame, features: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Fit LDA ``coefs`` and an ``intercept`` per group, for any number of groups.

    Rows are first aggregated to class covariances, so the cost of solving a group is independent
    of its size. Groups with only one class or fewer than three rows are dropped.
    """
    output_schema = StructType(list(df.select(*group_cols).schema))
    output_schema.add("coefs", ArrayType(DoubleType())).add("intercept", DoubleType())

    def fit_group(moments: pa.Table) -> pa.Table:
        counts = moments["n"].to_numpy()
        can_fit = len(counts) == 2 * len(features) and counts.max() > 1
        coefs, intercept = _solve_discriminant(moments) if can_fit else (None, None)
        return (
            moments.select(group_cols)[:1]
            .append_column("coefs", pa.array([coefs], pa.list_(pa.float64())))
            .append_column("intercept", pa.array([intercept], pa.float64()))
        )

    moments_df = _class_covariances(df, features, group_cols)
    return (
        moments_df.groupBy(*group_cols)
        .applyInArrow(fit_group, output_schema)
        .filter("coefs IS NOT NULL")
    )


def with_predictions(df: DataFrame, logit: Column) -> DataFrame:
    """Add ``prediction`` and ``score`` from ``logit``, or nulls where it is not finite."""
    score_expr = f"if({is_finite('_logit')}, {sigmoid('_logit')}, NULL)"
    return (
        df.withColumn("_logit", logit)
        .withColumns(
            {
                "prediction": F.expr(predicted_class(score_expr)),
                "score": F.expr(score_expr),
            }
        )
        .drop("_logit")
    )


class _IdentityBasis(NamedTuple):
    width: int

    def expand(self, points: np.ndarray) -> np.ndarray:
        return np.column_stack([points, np.ones(len(points))])

    def spectrum(self) -> tuple[np.ndarray, np.ndarray]:
        return np.linalg.eigh(np.pad(self.penalty(), (0, 1)))

    def span(self) -> None:
        """Return None, since steps are not restricted to a subspace."""

    def approximation_error(self, gram: np.ndarray) -> float:
        return 0.0

    def penalty(self) -> np.ndarray:
        return np.eye(self.width)


def _class_covariances(
    df: DataFrame, features: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the count, mean and covariance entries per group, class and feature.

    The covariance matrix is symmetric, so each feature is paired only with itself and the next
    ``n_features // 2`` features, wrapping around at the end.
    """
    n_features = len(features)
    paired_exprs = (
        f"_point[(feature_pos + {offset}) % {n_features}]"
        for offset in range(n_features // 2 + 1)
    )
    covariances_sql = ", ".join(f"covar_pop(_value, {expr})" for expr in paired_exprs)
    return (
        df.selectExpr(
            *map(quoted, group_cols), "label", f"{to_double_array(features)} AS _point"
        )
        .selectExpr("*", "posexplode_outer(_point) AS (feature_pos, _value)")
        .groupBy(*group_cols, "label", "feature_pos")
        .agg(
            count("*").alias("n"),
            avg("_value").alias("mean"),
            F.expr(f"array({covariances_sql}) AS covariances"),
        )
    )


def _solve_discriminant(moments: pa.Table) -> tuple[list[float], float]:
    """Compute the LDA coefficients and intercept from the moments of both classes."""
    moments = moments.sort_by([("label", "ascending"), ("feature_pos", "ascending")])
    n_features = len(moments) // 2
    class_counts = moments["n"].to_numpy()[::n_features]
    means = moments["mean"].to_numpy().reshape(2, n_features)
    covariances = np.reshape(moments["covariances"].to_pylist(), (2, n_features, -1))
    row_idx, offset = np.indices(covariances.shape[1:])
    pooled_cov = np.empty((n_features, n_features))
    col_idx = (row_idx + offset) % n_features
    pooled_cov[row_idx, col_idx] = pooled_cov[col_idx, row_idx] = np.tensordot(
        class_counts, covariances, 1
    )
    pooled_cov /= max(class_counts.sum() - 2, 1)
    # Constant and collinear features leave variances that are only rounding noise; don't invert them.
    has_variance = np.diag(pooled_cov) > 1e-24 * np.square(means).max(axis=0)
    inverse_cov = np.linalg.pinv(
        pooled_cov * np.outer(has_variance, has_variance), rcond=1e-12, hermitian=True
    )
    coefs = np.where(has_variance, inverse_cov @ (means[1] - means[0]), 0.0)
    return coefs.tolist(), float(
        np.log(class_counts[1] / class_counts[0]) - coefs @ means.mean(axis=0)
    )
