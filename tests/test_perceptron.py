import gc
import threading
import tracemalloc

import numpy as np
import pytest

from tastevin.models import perceptron
from tastevin.models.network import Backpropagation, Network, run_adam
from tastevin.models.perceptron import Perceptron
from tastevin.models.training import Shard, Shards, TrainingSet
from tests import brute
from tests.support import make_circles, make_training_set


def mean_log_loss(network, points, labels):
    return np.logaddexp(0, (1 - 2 * labels) * network(points)).mean()


def test_backpropagation_matches_finite_differences():
    points, labels = make_circles(30)
    network = Network.initial((2, 6, 5, 4, 1), seed=0)
    backpropagation = Backpropagation(network)
    assert backpropagation.run(points, labels) == pytest.approx(network(points))
    for delta, gradient in zip(
        np.eye(len(network.parameters)) * 1e-6, backpropagation.gradient
    ):
        loss_plus, loss_minus = (
            mean_log_loss(
                Network(network.widths, network.parameters + step), points, labels
            )
            for step in (delta, -delta)
        )
        assert gradient == pytest.approx((loss_plus - loss_minus) / 2e-6, abs=1e-7)


def test_backpropagation_memory_is_bounded_per_row_and_unit():
    points, labels = make_circles(400)
    network = Network.initial((2, 100, 50, 1), seed=0)
    reused = Backpropagation(network)
    fresh = Backpropagation(network)
    tracemalloc.start()
    reused.run(points[:200], labels[:200])
    retained_bytes, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    # Allow for an activation buffer, a zero buffer to compare it against, and a boolean mask.
    assert (
        retained_bytes < 2.3 * 200 * sum(network.widths) * network.parameters.itemsize
    )
    for backpropagation in (reused, fresh):
        backpropagation.run(points[200:], labels[200:])
    np.testing.assert_equal(reused.gradient, fresh.gradient)


def test_adam_matches_published_update_rule():
    points, labels = make_circles(500)
    network = Network.initial((2, 4, 1), seed=0)
    state = np.array([network.parameters, *np.zeros((2, len(network.parameters)))])
    run_adam(
        network.widths,
        state,
        points,
        labels,
        alpha=0,
        learning_rate=0.1,
        earlier_steps=0,
    )
    backpropagation = Backpropagation(network)
    first_moment = 0
    second_moment = 0
    for step, batch in enumerate(np.split(np.arange(500), [200, 400]), 1):
        backpropagation.run(points[batch], labels[batch])
        first_moment = 0.9 * first_moment + 0.1 * backpropagation.gradient
        second_moment = 0.999 * second_moment + 0.001 * backpropagation.gradient**2
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
        network.parameters[:] -= 0.1 * update
    assert state[0] == pytest.approx(network.parameters)


def test_loss_excludes_validation_split_and_penalises_only_weights(spark):
    points, labels = make_circles(500)
    frozen_estimator = Perceptron(
        alpha=2.0, hidden_layer_sizes=(5,), learning_rate_init=0.0, max_epochs=3
    )
    model = frozen_estimator.fit(make_training_set(spark, points, labels))
    network = Network(model.widths, np.array(model.parameters))
    train_mask = brute.fold_positions(range(500), labels) % 10 > 0
    penalty = 2.0 / 400 * sum(np.square(layer[:-1]).sum() for layer in network.layers())
    expected = mean_log_loss(network, points[train_mask], labels[train_mask]) + penalty
    assert model.losses == pytest.approx([expected] * 3, rel=1e-5)
    assert not model.converged


def test_collected_result_size_is_bounded_with_many_shards(spark, monkeypatch):
    train = make_training_set(spark, *make_circles(1280))
    collected = []

    def spy_to_arrow(df, to_arrow=type(train.rows).toArrow):
        collected.append(to_arrow(df))
        return collected[-1]

    monkeypatch.setattr(type(train.rows), "toArrow", spy_to_arrow)
    Perceptron(max_epochs=1, shard_rows=20).fit(train)
    assert max(table.nbytes for table in collected) < 2**20


def test_shards_in_same_partition_are_processed_separately(spark):
    def count_rows_by_shard(shard, tasks):
        return (np.eye(100)[shard.number] * len(shard.labels) for _ in tasks)

    train = make_training_set(spark, *make_circles(400))
    shard_ids = train.rows.selectExpr(
        f"pmod(xxhash64({train.seed}, row_id), 100)"
    ).toArrow()[0]
    with train.shards(2, count=100) as shards:
        assert shards.blocks.rdd.getNumPartitions() == 34 * shards.lanes
        shard_sizes = shards.total(count_rows_by_shard, range(2), 200)
    np.testing.assert_equal(shard_sizes, [np.bincount(shard_ids, minlength=100)] * 2)


def test_small_epoch_uses_one_task_per_core_without_changing_model(spark, monkeypatch):
    def spy_total(shards, *args, total=Shards.total):
        task_counts.append(shards.blocks.rdd.getNumPartitions())
        return total(shards, *args)

    train = make_training_set(spark, *make_circles(450))
    task_counts = []
    estimator = Perceptron(hidden_layer_sizes=(5,), max_epochs=1, shard_rows=50)
    monkeypatch.setattr(Shards, "total", spy_total)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    two_core_model = estimator.fit(train)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 9)
    assert estimator.fit(train) == two_core_model
    assert task_counts == [2, 2, 9, 9]


def test_workers_exclude_imported_modules_from_gc(spark):
    def check_numpy_gc_tracking(shard, tasks):
        yield [float(any(obj is np.__dict__ for obj in gc.get_objects()))]

    with make_training_set(spark, *make_circles(40)).shards(1) as shards:
        np.testing.assert_equal(shards.total(check_numpy_gc_tracking, [0], 1), [[0]])


@pytest.mark.parametrize(
    "patience, max_epochs", [(0, 500), (1, 500), (10, 500), (10, 3)]
)
def test_training_stops_without_running_extra_epoch(monkeypatch, patience, max_epochs):
    def run_training():
        run = perceptron._Run.start(estimator, train, None)
        n_rows = 0
        while not run.finished:
            (sums,) = perceptron._validate_and_train(
                shard, [run.next_epoch(train.seed)]
            )
            run.advance(sums.astype(float))
            n_rows += sums[2]
        return n_rows, (run.losses, run.accuracies, run.best.parameters.tolist())

    shard = Shard(0, *make_circles(900), np.arange(900))
    train = TrainingSet(None, ["x0", "x1"], (450, 450))
    estimator = Perceptron(
        hidden_layer_sizes=(7,), learning_rate_init=0.02, max_epochs=max_epochs
    )
    monkeypatch.setattr(perceptron, "PATIENCE", patience)
    n_rows, history = run_training()
    assert n_rows == 810 * len(history[0])
    monkeypatch.setattr(perceptron._Run, "may_finish", False)
    assert run_training() == (n_rows + 810, history)


def test_early_stopping_restores_best_epoch(spark):
    points, labels = make_circles(1000)
    labels = labels ^ (np.random.default_rng(1).random(1000) < 0.3)
    train = make_training_set(spark, points, labels)
    model = Perceptron(learning_rate_init=0.05).fit(train)
    best_epoch = int(np.argmax(model.accuracies)) + 1
    best_epoch_model = Perceptron(learning_rate_init=0.05, max_epochs=best_epoch).fit(
        train
    )
    val_mask = brute.fold_positions(range(1000), labels) % 10 == 0
    logits = Network(model.widths, np.array(model.parameters))(points[val_mask])
    assert model.converged and model.parameters == best_epoch_model.parameters
    assert np.mean((logits > 0) == labels[val_mask]) == max(model.accuracies)
    assert len(model.losses) == best_epoch + 11
