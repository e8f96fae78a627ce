"""K-nearest neighbours classification."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    expr,
    lit,
    monotonically_increasing_id,
)

from tastevin.functions.numeric import all_finite, predicted_class, to_double_array
from tastevin.models.training import TrainingSet
from tastevin.operators.neighbors import METRICS, NeighborJoin
from tastevin.runtime import materialize

WEIGHTS = ("uniform", "distance")


@dataclass(frozen=True)
class NearestNeighbors:
    """K-nearest neighbours classifier with uniform or inverse-distance vote weights.

    With distance weighting, if any neighbours are at distance zero, only their votes count.
    """

    TUNED: ClassVar = ("metric", "n_neighbors", "weights")

    metric: str = "euclidean"
    n_neighbors: int = 5
    weights: str = "uniform"

    def __post_init__(self) -> None:
        if self.metric not in METRICS or self.weights not in WEIGHTS:
            raise ValueError(
                f"Needs a metric in {list(METRICS)} and weights in {WEIGHTS}: {self}"
            )

    def fit(self, train: TrainingSet) -> "NeighborModel":
        """Return a model backed by the training DataFrame, which stays distributed."""
        return NeighborModel(list(train.features), self, train.points)

    @staticmethod
    def cross_validate(
        candidates: Sequence["NearestNeighbors"], train: TrainingSet, n_folds: int
    ) -> dict[str, np.ndarray]:
        """Return the ``accuracy`` of each candidate (rows) on each held-out fold (columns).

        A single join finds every row's out-of-fold neighbours for the largest ``n_neighbors``.
        All candidates and folds are scored from its result.
        """
        folds = train.folds(n_folds, both_classes=False)
        train_df = train.ordered.withColumn("fold", col("position") % len(folds))
        neighbors_df = build_neighbor_join(candidates).run(train_df, train_df)
        grouped_predictions = predict_by_vote(neighbors_df, candidates).groupBy(
            "candidate", "fold"
        )
        is_correct = expr("int(prediction = label)")
        accuracies = np.zeros((len(candidates), len(folds)))
        for candidate, fold, accuracy in grouped_predictions.agg(
            avg(is_correct)
        ).collect():
            accuracies[candidate, fold] = accuracy
        return {"accuracy": accuracies}


@dataclass(frozen=True)
class NeighborModel:
    """A fitted k-NN model, holding the training points and hyperparameters."""

    features: list[str]
    settings: NearestNeighbors
    points: DataFrame

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``score``, which are null where a feature is missing.

        ``row_id`` must be unique. If the column is absent, IDs are generated and the input is
        materialised once to keep them stable.
        """
        if "row_id" not in rows.columns:
            indexed_df = materialize(
                rows.withColumn("row_id", monotonically_increasing_id())
            )
            return self.transform(indexed_df).drop("row_id")
        queries_df = rows.filter(all_finite(self.features)).selectExpr(
            "row_id", f"{to_double_array(self.features)} AS point"
        )
        neighbors_df = build_neighbor_join([self.settings]).run(queries_df, self.points)
        predictions_df = predict_by_vote(neighbors_df, [self.settings]).select(
            "row_id", "prediction", "score"
        )
        return rows.join(predictions_df, "row_id", "left")

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the training points with the settings as constant columns (cheap in Parquet)."""
        constants = asdict(self.settings) | {"features": self.features}
        return self.points.withColumns(
            {name: lit(value) for name, value in constants.items()}
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "NeighborModel":
        """Load a model from the output of ``to_table``."""
        features, *settings = table.select("features", *NearestNeighbors.TUNED).first()
        return cls(
            features,
            NearestNeighbors(*settings),
            table.select("row_id", "label", "point"),
        )


def build_neighbor_join(candidates: Sequence[NearestNeighbors]) -> NeighborJoin:
    """Build a single join that finds the neighbours for all candidates."""
    metrics = sorted({candidate.metric for candidate in candidates})
    return NeighborJoin(max(candidate.n_neighbors for candidate in candidates), metrics)


def predict_by_vote(
    neighbors_df: DataFrame, candidates: Sequence[NearestNeighbors]
) -> DataFrame:
    """Return one row per query and ``candidate``, with its settings, ``prediction`` and ``score``."""
    vote_configs = [
        (candidate.n_neighbors, candidate.weights) for candidate in candidates
    ]

    def score_batch(neighbors: pa.Array) -> pa.Array:
        scores = _positive_shares(neighbors, vote_configs)
        return pa.ListArray.from_arrays(
            np.arange(0, scores.size + 1, len(vote_configs)), scores.ravel()
        )

    stack_args = ", ".join(
        f"{i}, '{candidate.metric}', {candidate.n_neighbors}, '{candidate.weights}'"
        for i, candidate in enumerate(candidates)
    )
    stack_expr = f"stack({len(candidates)}, {stack_args}) AS (candidate, wanted, n_neighbors, weights)"
    return (
        neighbors_df.withColumn(
            "shares", arrow_udf(score_batch, "array<double>")("neighbors")
        )
        .selectExpr("*", stack_expr)
        .filter("metric = wanted")
        .withColumn("score", expr("shares[candidate]"))
        .withColumn("prediction", expr(predicted_class("score")))
        .drop("wanted", "shares")
    )


def _positive_shares(
    neighbors: pa.Array, vote_configs: Sequence[tuple[int, str]]
) -> np.ndarray:
    """Return the class 1 vote share per neighbour list (rows) and ``(k, weighting)`` (columns)."""
    max_k = max(k for k, _ in vote_configs)
    is_present = np.arange(max_k) < neighbors.value_lengths().to_numpy()[:, None]
    flat_neighbors = pc.list_slice(neighbors, 0, max_k).flatten()
    distances = np.full(is_present.shape, np.inf)
    labels = np.zeros(is_present.shape)
    distances[is_present] = np.minimum(flat_neighbors.field("distance"), 1e300)
    labels[is_present] = flat_neighbors.field("label")
    is_exact_match = distances == 0
    weightings = {
        "uniform": is_present,
        "distance": np.where(
            is_exact_match[:, :1], is_exact_match, 1 / (distances + is_exact_match)
        ),
    }
    shares = {}
    for name, weights in weightings.items():
        pos_votes, neg_votes = (
            (weights * (labels == label)).cumsum(axis=1) for label in (1, 0)
        )
        shares[name] = pos_votes / (pos_votes + neg_votes)
    return np.column_stack(
        [shares[weighting][:, k - 1] for k, weighting in vote_configs]
    )
