"""An RBF-kernel support vector machine (SVM) that trains in time linear in the number of rows.

An exact SVM needs the full pairwise kernel matrix. Here the decision function uses kernel values
against a fixed number of landmark rows (the Nystroem method; Williams and Seeger, 2001), which
reduces it to a linear SVM fitted on all rows. Narrow kernels need more landmarks.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from typing import ClassVar, NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, row_number, when, xxhash64

from tastevin.functions.arrays import apply_to_points, to_matrix, row_products
from tastevin.functions.numeric import all_finite, number, sigmoid, to_double_array
from tastevin.models import newton
from tastevin.models.calibration import fit_sigmoids
from tastevin.models.stored import RowSerializable
from tastevin.models.training import Fold, TrainingSet

CALIBRATION_FOLDS = 5
# Warm-start from a fit on a 1-in-stride sample, provided it has enough rows of each class.
WARM_START_STRIDE = 8
WARM_START_CLASS_ROWS = 8192
# Project rows onto the kernel's span if its rank is at most this fraction of the landmark count.
MAX_SPAN_RATIO = 0.4

_solve = partial(
    newton.minimize, loss=newton.smooth_hinge, tolerance=1e-3, max_passes=100
)


class KernelBasis(NamedTuple):
    """RBF feature map: ``exp(-gamma * squared distance)`` from a point to each landmark."""

    landmarks: np.ndarray
    gamma: float

    @property
    def width(self) -> int:
        """The number of landmarks."""
        return len(self.landmarks)

    def expand(self, points: np.ndarray, matmul=np.matmul) -> np.ndarray:
        """Compute the kernel values and a bias column of ones using a single matrix product."""
        centres = self.landmarks
        left = np.column_stack(
            [points, np.square(points).sum(axis=1), np.ones(len(points))]
        )
        right = np.vstack(
            [-2 * centres.T, np.ones(len(centres)), np.square(centres).sum(axis=1)]
        )
        exponents = matmul(left, np.pad(-self.gamma * right, ((0, 0), (0, 1))))
        # The lower bound avoids subnormal products of kernel values, which are very slow.
        return np.exp(np.clip(exponents, -200, 0, out=exponents), out=exponents)

    def penalty(self) -> np.ndarray:
        """Return the landmark Gram matrix, which defines the norm in kernel feature space."""
        return self.expand(self.landmarks)[:, :-1]

    def spectrum(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the penalty's eigenvalues and eigenvectors, dropping negligible components."""
        return _kernel_eigendecomposition(
            self.landmarks.astype(float).tobytes(), self.landmarks.shape, self.gamma
        )

    def span(self) -> np.ndarray | None:
        """Return the eigenvectors and bias direction of a low-rank (e.g. wide) kernel, else None."""
        eigenvalues, eigenvectors = self.spectrum()
        if len(eigenvalues) > MAX_SPAN_RATIO * self.width:
            return None
        return np.column_stack([eigenvectors, np.eye(1, self.width + 1, self.width).T])

    def approximation_error(self, gram: np.ndarray) -> float:
        """Sum the squared distances from the points to the landmark span in kernel feature space."""
        directions = newton.unit_directions(self)[:-1]
        # The bias column's dot product with itself equals the number of points.
        return float(gram[-1, -1] - (directions * (gram[:-1, :-1] @ directions)).sum())


@lru_cache(maxsize=128)
def _kernel_eigendecomposition(
    landmarks: bytes, shape: tuple, gamma: float
) -> tuple[np.ndarray, np.ndarray]:
    """Eigendecompose the kernel. Cached because workers reuse kernels across shards and passes."""
    basis = KernelBasis(np.frombuffer(landmarks).reshape(shape), gamma)
    eigenvalues, eigenvectors = np.linalg.eigh(np.pad(basis.penalty(), (0, 1)))
    # Slightly below the solver's cutoff, so rounding cannot drop a component that the solver uses.
    above_cutoff = eigenvalues > 0.99 * newton.EIGENVALUE_CUTOFF * eigenvalues[-1]
    return eigenvalues[above_cutoff], eigenvectors[:, above_cutoff]


@dataclass(frozen=True)
class KernelModel(RowSerializable):
    """A fitted SVM with sigmoid calibration. ``weights`` holds one per landmark, then the bias."""

    SCHEMA = (
        "features array<string>, landmarks array<array<double>>, gamma double,"
        " weights array<double>, slope double, intercept double, converged boolean"
    )

    features: list[str]
    landmarks: list[list[float]]
    gamma: float
    weights: list[float]
    slope: float
    intercept: float
    converged: bool

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``margin``, ``prediction`` and ``score``, which are null where a feature is missing.

        Predictions use the sign of the margin, so the decision boundary may not be at score 0.5.
        """
        basis = KernelBasis(np.array(self.landmarks), self.gamma)
        weights = np.array(self.weights)

        def compute_margins(points: np.ndarray) -> np.ndarray:
            points = np.nan_to_num(points, posinf=0, neginf=0)
            return row_products(basis.expand(points, row_products), weights)

        margin = apply_to_points(compute_margins, expr(to_double_array(self.features)))
        score = sigmoid(f"{number(self.slope)} * margin + {number(self.intercept)}")
        return df.withColumn(
            "margin", when(expr(all_finite(self.features)), margin)
        ).withColumns({"prediction": expr("int(margin > 0)"), "score": expr(score)})


@dataclass(frozen=True)
class KernelMachine:
    """A soft-margin SVM estimator that weights the total hinge loss by ``c``."""

    TUNED: ClassVar = ("c", "gamma")

    c: float = 1.0
    gamma: float = 0.1
    n_landmarks: int = 384

    def fit(self, train: TrainingSet) -> KernelModel:
        """Fit on all training rows and calibrate on out-of-fold margins.

        The five per-fold models are trained in the same passes as the final model.
        """
        train.require_both_classes()
        folds = [Fold(index, CALIBRATION_FOLDS) for index in range(CALIBRATION_FOLDS)]
        fold_landmarks = landmarks(train, folds, self.n_landmarks)
        problems = _with_warm_starts(
            train, [self._problem(fold_landmarks, fold) for fold in (None, *folds)]
        )
        with train.shards(len(problems)) as shards:
            final_model, *fold_models = _solve(shards, problems)

        def compute_out_of_fold_margins(
            points: np.ndarray, fold_ids: np.ndarray
        ) -> np.ndarray:
            margins = np.empty(len(points))
            for index, model in enumerate(fold_models):
                margins[fold_ids == index] = model(points[fold_ids == index])
            return margins

        margin = apply_to_points(
            compute_out_of_fold_margins, col("point"), col("position") % len(folds)
        )
        margins_df = train.ordered.select(
            lit("svm").alias("model"), "label", margin.alias("margin")
        )
        (calibration,) = fit_sigmoids(margins_df, ["model"]).collect()
        return KernelModel(
            list(train.features),
            final_model.basis.landmarks.tolist(),
            self.gamma,
            final_model.weights.tolist(),
            calibration.slope,
            calibration.intercept,
            final_model.converged,
        )

    @staticmethod
    def cross_validate(
        candidates: Sequence["KernelMachine"], train: TrainingSet, n_folds: int
    ) -> dict[str, np.ndarray]:
        """Return accuracy, convergence and approximation error as candidate-by-fold arrays.

        Accuracy needs only the margin's sign, so candidates are not calibrated.
        """
        folds = train.folds(n_folds)
        fold_landmarks = landmarks(
            train, folds, max(candidate.n_landmarks for candidate in candidates)
        )
        problems = [
            candidate._problem(fold_landmarks, fold)
            for candidate in candidates
            for fold in folds
        ]
        with train.shards(len(problems)) as shards:
            return newton.cross_validate(
                shards, _with_warm_starts(train, problems), n_folds, _solve
            )

    def _problem(
        self, fold_landmarks: dict[Fold | None, np.ndarray], fold: Fold | None
    ) -> newton.Problem:
        basis = KernelBasis(fold_landmarks[fold][: self.n_landmarks], self.gamma)
        return newton.Problem(basis, self.c, fold)


def _with_warm_starts(
    train: TrainingSet,
    problems: Sequence[newton.Problem],
    stride: int = WARM_START_STRIDE,
) -> Sequence[newton.Problem]:
    """Initialise each problem from a fit on a subsample, if there are enough rows.

    The many early Newton iterations need only a sample. The final iterations use all rows and
    converge to the same tolerance as a cold start.
    """
    if min(train.class_sizes) < stride * WARM_START_CLASS_ROWS:
        return problems
    sample_problems = _with_warm_starts(train, problems, stride * WARM_START_STRIDE)
    with train.shards(len(problems), stride=stride) as shards:
        sample_fits = _solve(
            shards,
            [problem._replace(c=problem.c * stride) for problem in sample_problems],
        )
    return [
        problem._replace(start=fit.weights)
        for problem, fit in zip(problems, sample_fits)
    ]


def landmarks(
    train: TrainingSet, folds: Sequence[Fold], n_landmarks: int
) -> dict[Fold | None, np.ndarray]:
    """Select the first ``n_landmarks`` distinct training points for each held-out fold.

    The ``None`` key selects from all rows. Points are ordered by a seeded hash, and a single job
    collects the candidates for every fold.
    """
    sort_key = F.min(xxhash64(lit("landmark"), lit(train.seed), "row_id")).alias("turn")
    grouped = train.ordered.groupBy(
        (col("position") % len(folds)).alias("fold"), "point"
    )
    rank = row_number().over(Window.partitionBy("fold").orderBy("turn"))
    candidates_df = (
        grouped.agg(sort_key)
        .withColumn("rank", rank)
        .filter(col("rank") <= n_landmarks)
    )
    table = candidates_df.toArrow().sort_by("turn")

    def select_excluding(fold: Fold | None) -> np.ndarray:
        points = to_matrix(table["point"])[
            table["fold"].to_numpy() != (fold.index if fold else -1)
        ]
        return points[
            np.sort(np.unique(points, axis=0, return_index=True)[1])[:n_landmarks]
        ]

    return {fold: select_excluding(fold) for fold in (None, *folds)}
