"""A multilayer perceptron trained by iterative parameter mixing (McDonald, Hall and Mann, 2010).

Each epoch is one Spark job. Every shard runs mini-batch Adam over its own rows from the same
initial state, and the results are averaged, weighted by row count. MLlib's implementation is
unsuitable because it lacks ReLU activations, L2 regularisation and early stopping.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache, partial
from itertools import batched
from typing import ClassVar, NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, when

from tastevin.functions.arrays import apply_to_points, row_products
from tastevin.functions.numeric import all_finite, to_double_array
from tastevin.models.linear import with_predictions
from tastevin.models.network import BATCH_ROWS, Network, run_adam
from tastevin.models.stored import RowSerializable
from tastevin.models.training import Fold, Shard, Shards, TrainingSet
from tastevin.runtime import run_concurrently, create_small_table

log = logging.getLogger(__name__)

# Early stopping: hold out one row in ten for validation, and stop after more than PATIENCE
# consecutive epochs that fail to beat the best accuracy by MIN_IMPROVEMENT.
VALIDATION_STRIDE = 10
PATIENCE = 10
MIN_IMPROVEMENT = 1e-4
# Maximum number of networks with identical batches to train together in vectorised calls.
STACKED_NETWORKS = 6
# Target number of network state values per task, across all its shards, to amortise task overhead.
TASK_VALUES = 2**20


@dataclass(frozen=True)
class NetworkModel(RowSerializable):
    """The network from the best epoch, with per-epoch training loss and validation accuracy."""

    SCHEMA = (
        "features array<string>, widths array<int>, parameters array<double>,"
        " losses array<double>, accuracies array<double>, converged boolean"
    )

    features: list[str]
    widths: list[int]
    parameters: list[float]
    losses: list[float]
    accuracies: list[float]
    converged: bool

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``score``, which are null where a feature is missing."""
        network = Network(self.widths, np.array(self.parameters))
        logit = apply_to_points(
            lambda points: network(
                np.nan_to_num(points, posinf=0, neginf=0), row_products
            ),
            expr(to_double_array(self.features)),
        )
        return with_predictions(rows, when(expr(all_finite(self.features)), logit))

    def loss_curve(self, spark: SparkSession) -> DataFrame:
        """Return one row per epoch (1-based); ``is_best`` marks the one whose weights were kept."""
        best_idx = int(np.argmax(self.accuracies))
        history = enumerate(zip(self.losses, self.accuracies))
        return create_small_table(
            spark,
            [(i + 1, loss, accuracy, i == best_idx) for i, (loss, accuracy) in history],
            "epoch int, loss double, validation_accuracy double, is_best boolean",
        )


@dataclass(frozen=True)
class Perceptron:
    """An MLP that minimises the mean log-loss plus ``alpha / 400`` times its squared weights.

    Rows are partitioned into shards of up to roughly ``shard_rows``, each trained by one task.
    Averaging across shards reduces the progress per epoch, which Nesterov ``momentum`` between
    epochs compensates for (Chen and Huo, 2016). The same update rule applies at any dataset size.
    """

    TUNED: ClassVar = ("alpha", "hidden_layer_sizes", "learning_rate_init")

    alpha: float = 1e-4
    hidden_layer_sizes: tuple[int, ...] = (100, 50)
    learning_rate_init: float = 1e-3
    max_epochs: int = 500
    momentum: float = 0.6
    shard_rows: int = 20_000

    def fit(self, train: TrainingSet) -> NetworkModel:
        """Train on 90% of the rows, with early stopping on the accuracy of a stratified 10% split."""
        train.require_both_classes()
        run = _Run.start(self, train, None)
        with train.shards(1, count=math.ceil(train.size / self.shard_rows)) as shards:
            _train(shards, [run], train.seed)
        return NetworkModel(
            list(train.features),
            list(run.best.widths),
            run.best.parameters.tolist(),
            run.losses,
            run.accuracies,
            run.stale_epochs > PATIENCE,
        )

    @staticmethod
    def cross_validate(
        candidates: Sequence["Perceptron"], train: TrainingSet, n_folds: int
    ) -> dict[str, np.ndarray]:
        """Return the ``accuracy`` of each candidate (rows) on each held-out fold (columns).

        Candidates share the same shards, so their ``shard_rows`` must match. With more shards than
        cores, folds run as concurrent jobs so that each can use cores the others leave idle.
        """
        folds = train.folds(n_folds)
        runs = [
            _Run.start(candidate, train, fold)
            for fold in folds
            for candidate in candidates
        ]
        (shard_rows,) = {candidate.shard_rows for candidate in candidates}
        with train.shards(
            len(runs), count=math.ceil(train.size / shard_rows)
        ) as shards:
            groups = batched(
                runs, len(candidates) if shards.count > shards.cores else len(runs)
            )
            training_jobs = [
                partial(_train, shards, group, train.seed) for group in groups
            ]
            run_concurrently(train.rows.sparkSession, training_jobs)
            accuracies = shards.accuracies([(run.best, run.held_out) for run in runs])
        return {"accuracy": accuracies.reshape(n_folds, len(candidates)).T}


class _EpochTask(NamedTuple):
    """Inputs for training one network on a shard for one epoch."""

    widths: Sequence[int]
    state: np.ndarray
    steps: float
    alpha: float
    learning_rate: float
    held_out: Fold | None
    seed: tuple[int, int]
    only_validate: bool


@dataclass
class _Run:
    """Training state of one network between epochs."""

    settings: Perceptron
    held_out: Fold | None
    best: Network
    state: np.ndarray
    velocity: np.ndarray | float = 0.0
    steps: float = 0.0
    losses: list[float] = field(default_factory=list)
    accuracies: list[float] = field(default_factory=list)
    stale_epochs: int = 0

    @classmethod
    def start(
        cls, settings: Perceptron, train: TrainingSet, held_out: Fold | None
    ) -> "_Run":
        widths = (len(train.features), *settings.hidden_layer_sizes, 1)
        network = Network.initial(widths, train.seed)
        state = np.zeros((3, len(network.parameters)), np.float32)
        state[0] = network.parameters
        return cls(settings, held_out, network, state)

    @property
    def finished(self) -> bool:
        return (
            self.stale_epochs > PATIENCE
            or len(self.accuracies) >= self.settings.max_epochs
        )

    @property
    def may_finish(self) -> bool:
        """Whether a pending validation could end the run, making further training unnecessary."""
        at_epoch_limit = (
            self.stale_epochs == PATIENCE
            or len(self.losses) >= self.settings.max_epochs
        )
        return at_epoch_limit and len(self.losses) > len(self.accuracies)

    def next_epoch(self, seed: int) -> _EpochTask:
        alpha = self.settings.alpha
        learning_rate = self.settings.learning_rate_init
        split_args = (self.held_out, (seed, len(self.losses)), self.may_finish)
        return _EpochTask(
            self.best.widths, self.state, self.steps, alpha, learning_rate, *split_args
        )

    def advance(self, sums: np.ndarray) -> None:
        """Apply the results of a pass that validated the previous epoch and may have trained the next."""
        n_correct, n_validation, n_train, loss, steps = sums[:5].tolist()
        validation_only = self.may_finish
        if len(self.losses) > len(self.accuracies):
            accuracy = n_correct / max(n_validation, 1)
            best_accuracy = max(self.accuracies, default=-np.inf)
            self.stale_epochs = (
                self.stale_epochs + 1
                if accuracy < best_accuracy + MIN_IMPROVEMENT
                else 0
            )
            self.accuracies.append(accuracy)
            if accuracy > best_accuracy:
                self.best = Network(self.best.widths, self.state[0].astype(np.float64))
        if not (self.finished or validation_only):
            if not n_train or not np.isfinite(loss):
                raise ValueError(
                    f"{self.settings} diverged or has no rows left to train on"
                )
            self.losses.append(loss / n_train)
            self.steps += steps / n_train
            momentum = self.settings.momentum
            avg_state = (sums[5:] / n_train).reshape(3, -1)
            self.velocity = momentum * self.velocity + avg_state[0] - self.state[0]
            avg_state[0] += momentum * self.velocity
            self.state = avg_state.astype(np.float32)


def _train(shards: Shards, runs: Sequence[_Run], seed: int) -> None:
    """Advance all unfinished networks by one epoch per pass until each has stopped."""
    while active := [run for run in runs if not run.finished]:
        epochs = [run.next_epoch(seed) for run in active]
        n_values = sum(run.state.size for run in active)
        coalesced_shards = shards.coalesced(n_values * shards.count / TASK_VALUES)
        for run, sums in zip(
            active, coalesced_shards.total(_validate_and_train, epochs, n_values)
        ):
            run.advance(sums)
    if n_unconverged := sum(run.stale_epochs <= PATIENCE for run in runs):
        log.warning(
            "%d of %d networks were still improving at the end",
            n_unconverged,
            len(runs),
        )


def _validate_and_train(
    shard: Shard, epochs: Sequence[_EpochTask]
) -> Iterator[np.ndarray]:
    """Validate and train each network on the shard, and return its partial sums.

    Each result holds the counts of correct validation predictions, validation rows and training
    rows, followed by the loss, step count and state, weighted by training row count.
    """
    groups = defaultdict(list)
    results = {}
    split_rows = lru_cache(1)(partial(_split_epoch_rows, shard))
    for i, epoch in enumerate(epochs):
        groups[
            epoch.widths, epoch.held_out, epoch.seed, epoch.steps, epoch.only_validate
        ].append(i)
    for indices in (
        indices
        for group in groups.values()
        for indices in batched(group, STACKED_NETWORKS)
    ):
        splits = split_rows(epochs[indices[0]].held_out, epochs[indices[0]].seed)
        results.update(
            zip(indices, _train_stacked_networks(*splits, [epochs[i] for i in indices]))
        )
    return map(results.get, range(len(epochs)))


def _split_epoch_rows(
    shard: Shard, held_out: Fold | None, seed: tuple[int, int]
) -> tuple[Shard, Shard]:
    """Split the shard into training rows, shuffled for this epoch, and validation rows."""
    is_eligible = shard.outside(held_out)
    position_in_fold = shard.positions // (held_out.count if held_out else 1)
    is_validation = is_eligible & (position_in_fold % VALIDATION_STRIDE == 0)
    rng = np.random.default_rng([*seed, shard.number])
    train_idx = rng.permutation(np.flatnonzero(is_eligible & ~is_validation))
    return shard.take(train_idx), shard.take(is_validation)


def _train_stacked_networks(
    rows: Shard, validation: Shard, epochs: Sequence[_EpochTask]
) -> Iterator[np.ndarray]:
    """Train networks that differ only in state, alpha and learning rate, and yield their sums."""
    shared = epochs[0]
    n_train = 0 if shared.only_validate else len(rows.labels)
    rows = rows.take(slice(n_train))
    states = np.stack([epoch.state for epoch in epochs], axis=1)
    alphas = [epoch.alpha for epoch in epochs]
    learning_rates = [epoch.learning_rate for epoch in epochs]
    losses = run_adam(
        shared.widths,
        states,
        rows.points,
        rows.labels,
        alphas,
        learning_rates,
        shared.steps,
    )
    steps = math.ceil(n_train / BATCH_ROWS)
    for epoch, state, loss in zip(epochs, states.swapaxes(0, 1), losses):
        n_correct = validation.hits(
            Network(epoch.widths, epoch.state[0].astype(np.float64))
        )
        totals = [n_correct, len(validation.labels), n_train, loss, steps * n_train]
        yield np.concatenate([totals, state.ravel() * n_train], dtype=np.float32)
