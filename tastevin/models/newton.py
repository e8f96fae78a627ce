"""Distributed Newton solver that fits many regularised linear classifiers at once over shards.

Each fit minimises ``|w|^2 / 2 + c * sum(loss(margin))`` with an unpenalised intercept. Newton's
method needs five to ten passes, shared by all fits, whereas MLlib's L-BFGS needs dozens per fit.
Hessian size is quadratic in the number of weights, so this suits up to a few thousand weights.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import NamedTuple, Protocol

import numpy as np

from tastevin.models.training import Fold, Shard, Shards

log = logging.getLogger(__name__)

# Above this many weights, steps are solved in parallel on the executors, at the cost of a stage.
SMALL_MODEL_WEIGHTS = 64
# Penalty eigenvalues below this fraction of the largest would be dominated by rounding error.
EIGENVALUE_CUTOFF = 1e-7

# Maps margins (positive if correctly classified) to losses and their first and second derivatives.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def log_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the logistic loss and its first and second derivatives."""
    odds = np.exp(-np.abs(margins))
    min_prob = odds / (1 + odds)
    slopes = np.where(margins > 0, -min_prob, min_prob - 1)
    return np.log1p(odds) - np.minimum(margins, 0), slopes, min_prob * (1 - min_prob)


def smooth_hinge(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the hinge loss, smoothed between margins 0.5 and 1.5 (Chapelle, 2007)."""
    slack = np.clip(1.5 - margins, 0, 1)
    return (
        slack**2 / 2 + np.maximum(0.5 - margins, 0),
        -slack,
        1.0 * ((slack > 0) & (slack < 1)),
    )


class Basis(Protocol):
    """A feature map with ``width`` output features, in which the classifier is linear."""

    width: int

    def expand(self, points: np.ndarray) -> np.ndarray:
        """Return the design matrix: each point's features, then a constant 1 for the intercept."""

    def penalty(self) -> np.ndarray:
        """Return the matrix P such that ``w P w`` is the squared norm of the weights."""

    def spectrum(self) -> tuple[np.ndarray, np.ndarray]:
        """Return P's ascending eigenvalues and its column eigenvectors, with 0 for the intercept.

        Eigenpairs below the relative ``EIGENVALUE_CUTOFF`` may be omitted.
        """

    def span(self) -> np.ndarray | None:
        """Return orthonormal columns spanning all possible steps, if that subspace is small."""

    def approximation_error(self, gram: np.ndarray) -> float:
        """Return the feature approximation error (0 to 1 per point), summed over a set of points.

        ``gram`` is the sum of the outer products of each expanded point with itself.
        """


class Problem(NamedTuple):
    """A single fit: its basis, inverse regularisation strength ``c`` and held-out fold.

    The weights are initialised to ``start`` if given, and to zero otherwise.
    """

    basis: Basis
    c: float
    held_out: Fold | None = None
    start: np.ndarray | None = None


# A problem and the weights at which to evaluate its objective.
Trial = tuple[Problem, np.ndarray]


class Solution(NamedTuple):
    """Fitted weights, with the intercept last. Calling it evaluates the decision function."""

    basis: Basis
    weights: np.ndarray
    converged: bool

    def __call__(self, points: np.ndarray) -> np.ndarray:
        return self.basis.expand(points) @ self.weights


def minimize(
    shards: Shards,
    problems: Sequence[Problem],
    loss: Loss,
    tolerance: float,
    max_passes: int,
) -> list[Solution]:
    """Minimise each problem's objective until its expected relative decrease is within ``tolerance``.

    Consecutive problems with the same basis share the feature expansion.
    """
    states = [_Descent.start(problem) for problem in problems]
    is_warm_start = all(problem.start is not None for problem in problems)
    for pass_idx in range(max_passes):
        active = [state for state in states if not state.converged]
        if not active:
            break
        # Hinge loss has no curvature at the origin, so a cold start uses log-loss for its first step.
        pass_loss = loss if pass_idx or is_warm_start else log_loss
        trials = [(state.problem, state.weights) for state in active]
        for state, step_result in zip(active, _newton_steps(shards, trials, pass_loss)):
            state.advance(step_result, tolerance)
            if pass_loss is not loss:
                state.objective, state.converged = np.inf, False
    n_converged = sum(state.converged for state in states)
    level = logging.INFO if n_converged == len(states) else logging.WARNING
    log.log(
        level,
        "%d of %d fits converged within %d passes",
        n_converged,
        len(states),
        max_passes,
    )
    return [
        Solution(state.problem.basis, state.weights, state.converged)
        for state in states
    ]


def cross_validate(
    shards: Shards, problems: Sequence[Problem], n_folds: int, solver: Callable
) -> dict[str, np.ndarray]:
    """Solve the problems, ordered by candidate then fold, and evaluate them on the held-out rows.

    Returns ``accuracy``, ``converged`` and the basis's mean ``approximation_error``, each with a
    row per candidate and a column per fold.
    """
    solutions = solver(shards, problems)
    solution_folds = [
        (solution, problem.held_out) for problem, solution in zip(problems, solutions)
    ]
    n_rows, n_correct, errors = np.transpose(
        shards.total(_held_out_sums, solution_folds, 3 * len(problems))
    )
    metrics = {
        "accuracy": n_correct / n_rows,
        "converged": np.array([solution.converged for solution in solutions]),
        "approximation_error": errors / n_rows,
    }
    return {name: values.reshape(-1, n_folds) for name, values in metrics.items()}


def unit_directions(basis: Basis) -> np.ndarray:
    """Return the penalty eigenvectors above the cutoff as columns, each scaled to unit penalty."""
    eigenvalues, eigenvectors = basis.spectrum()
    above_cutoff = eigenvalues > EIGENVALUE_CUTOFF * eigenvalues[-1]
    return eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff])


def _held_out_sums(
    shard: Shard, tested: Sequence[tuple[Solution, Fold]]
) -> Iterator[tuple]:
    for solution, fold in tested:
        held_out = shard.take(~shard.outside(fold))
        basis = solution.basis
        n_correct = 0
        gram = _OuterProductAccumulator(basis)
        for chunk in held_out.chunks():
            design = basis.expand(chunk.points)
            n_correct += int(((design @ solution.weights > 0) == chunk.labels).sum())
            gram.add(design)
        yield len(held_out.labels), n_correct, basis.approximation_error(gram.total())


class _OuterProductAccumulator:
    """Sums outer products of expanded rows, projecting onto the basis span (if any) to save work."""

    def __init__(self, basis: Basis):
        self._span = basis.span()
        size = basis.width + 1 if self._span is None else self._span.shape[1]
        self._sum = np.zeros((size, size))

    def add(self, rows: np.ndarray) -> None:
        if self._span is not None:
            rows = rows @ self._span
        self._sum += rows.T @ rows

    def total(self) -> np.ndarray:
        return (
            self._sum if self._span is None else self._span @ self._sum @ self._span.T
        )


@dataclass
class _Descent:
    """Optimiser state for one problem: the best weights so far and the next step to try."""

    problem: Problem
    best: np.ndarray
    step: np.ndarray | float = 0.0
    objective: float = np.inf
    promised_gain: float = 0.0
    converged: bool = False

    @classmethod
    def start(cls, problem: Problem) -> "_Descent":
        zero_weights = np.zeros(problem.basis.width + 1)
        return cls(problem, zero_weights if problem.start is None else problem.start)

    @property
    def weights(self) -> np.ndarray:
        return self.best + self.step

    def advance(self, step_result: np.ndarray, tolerance: float) -> None:
        """Accept the trial weights, or backtrack if they increased the objective."""
        objective = step_result[0]
        expected_decrease = step_result[1]
        step = step_result[2:]
        if objective <= self.objective:
            self.best, self.step = self.weights, step
            self.objective, self.promised_gain = objective, expected_decrease
            self.converged = bool(abs(expected_decrease) <= tolerance * objective)
        else:
            # Backtrack to the minimum of a quadratic interpolation along the step.
            step_scale = self.promised_gain / (
                objective - self.objective + 2 * self.promised_gain
            )
            self.step = self.step * max(0.1, step_scale)
            self.promised_gain *= max(0.1, step_scale)


def _newton_steps(
    shards: Shards, trials: Sequence[Trial], loss: Loss
) -> list[np.ndarray]:
    compute_derivatives = partial(_derivatives, loss)
    sizes = [len(weights) for _, weights in trials]
    n_values = sum((size + 2) ** 2 // 2 for size in sizes)
    if max(sizes) > SMALL_MODEL_WEIGHTS:
        return shards.total(compute_derivatives, trials, n_values, _newton_step)
    return list(
        map(_newton_step, trials, shards.total(compute_derivatives, trials, n_values))
    )


def _newton_step(trial: Trial, sums: np.ndarray) -> np.ndarray:
    """Compute a trial's objective, expected decrease and Newton step from its summed derivatives."""
    (basis, c, *_), weights = trial
    size = len(weights)
    penalty = np.pad(basis.penalty(), (0, 1))
    # In these coordinates the penalty is a plain sum of squares and the Hessian is well conditioned.
    preconditioner = np.column_stack([unit_directions(basis), np.eye(size)[-1]])
    loss_hessian = np.empty((size, size))
    loss_hessian[_lower_triangle_mask(size)] = loss_hessian.T[
        _lower_triangle_mask(size)
    ] = sums[1 + size :]
    hessian = preconditioner.T @ (c * loss_hessian + penalty) @ preconditioner
    hessian[-1, -1] = hessian[-1, -1] or c
    gradient = preconditioner.T @ (c * sums[1 : 1 + size] + penalty @ weights)
    step = -np.linalg.solve(hessian, gradient)
    objective = c * sums[0] + weights @ penalty @ weights / 2
    return np.concatenate([[objective, -gradient @ step / 2], preconditioner @ step])


def _lower_triangle_mask(size: int) -> np.ndarray:
    return np.tri(size, dtype=bool)


def _derivatives(
    loss: Loss, shard: Shard, trials: Sequence[Trial]
) -> Iterator[np.ndarray]:
    """Yield the shard's summed loss, gradient and lower Hessian triangle for each trial."""
    for _, group in groupby(trials, key=lambda trial: id(trial[0].basis)):
        problems, weights = zip(*group)
        weights = np.array(weights)
        size = weights.shape[1]
        loss_sums = np.zeros(len(problems))
        gradients = np.zeros_like(weights)
        hessians = [_OuterProductAccumulator(problem.basis) for problem in problems]
        any_train_mask = np.any(
            [shard.outside(problem.held_out) for problem in problems], axis=0
        )
        for chunk in shard.take(any_train_mask).chunks():
            design = problems[0].basis.expand(chunk.points)
            signs = 2.0 * chunk.labels - 1
            masks_by_fold = {
                fold: chunk.outside(fold)
                for fold in {problem.held_out for problem in problems}
            }
            train_masks = np.array(
                [masks_by_fold[problem.held_out] for problem in problems]
            )
            margins = signs * (weights @ design.T)
            losses, slopes, curvatures = (train_masks * term for term in loss(margins))
            loss_sums += losses.sum(axis=1)
            gradients += (signs * slopes) @ design
            for hessian, curvature in zip(hessians, curvatures):
                nonzero_idx = np.flatnonzero(curvature)
                rows = design.take(nonzero_idx, axis=0)
                if (curvature[nonzero_idx] != 1).any():
                    rows *= np.sqrt(curvature[nonzero_idx, None])
                hessian.add(rows)
        for loss_sum, gradient, hessian in zip(loss_sums, gradients, hessians):
            yield np.concatenate(
                [[loss_sum], gradient, hessian.total()[_lower_triangle_mask(size)]]
            )
