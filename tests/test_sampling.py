import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tastevin.operators import sampling
from tastevin.operators.sampling import (
    split_rows,
    allocate_train_counts,
    with_fold_position,
)
from tastevin.runtime import create_small_table
from tests import brute
from tests.support import get_physical_plan, collect_sorted

SCHEMA = "row_id bigint, label int"
THIRTEEN_LABELLED_ROWS = [(row, int(row > 8)) for row in range(1, 14)]


def test_split_and_folds_match_worked_example(spark):
    df = create_small_table(spark, THIRTEEN_LABELLED_ROWS, SCHEMA)
    assert sorted(row.row_id for row in split_rows(df).test.collect()) == [5, 7, 9, 11]
    positions = with_fold_position(df, (8, 5)).collect()
    folds = [
        sorted(row.row_id for row in positions if row.position % 3 == fold)
        for fold in range(3)
    ]
    assert folds == [[1, 5, 8, 11, 13], [2, 3, 6, 9], [4, 7, 10, 12]]


@given(st.integers(0, 10**13), st.integers(1, 10**13), st.integers(1, 99))
def test_train_counts_are_exact_and_proportional(negatives, positives, test_percent):
    total = negatives + positives
    train_counts = allocate_train_counts((negatives, positives), test_percent / 100)
    assert sum(train_counts) == total * (100 - test_percent) // 100
    for class_size, train_count in zip((negatives, positives), train_counts):
        assert 0 <= train_count <= class_size
        assert 2 * abs(train_count * total - class_size * sum(train_counts)) <= total


def test_train_count_allocation_breaks_ties_toward_class_0():
    assert allocate_train_counts((2, 2), 0.25) == (2, 1)


def test_multi_pass_split_matches_reference(spark, scattered, monkeypatch):
    monkeypatch.setattr(sampling, "BIN_FINENESS", 1)
    monkeypatch.setattr(sampling, "LISTED_HASHES", 2)
    ids = np.arange(-2000, 3001)
    labels = (ids % 7 == 0).astype(int)
    split = split_rows(
        create_small_table(spark, zip(ids, labels), SCHEMA).repartition(5)
    )
    train_mask = brute.train_mask(ids, labels)
    actual = (
        with_fold_position(split.train, split.train_sizes)
        .select("row_id", "position")
        .collect()
    )
    expected = zip(
        ids[train_mask], brute.fold_positions(ids[train_mask], labels[train_mask])
    )
    assert sorted(map(tuple, actual)) == list(expected)


@pytest.mark.parametrize(
    "labels", [[0], [1], [0, 1], [1, 1, 1, 1, 1], [0, 0, 0, 0, 0, 0, 1]]
)
def test_split_handles_tiny_and_single_class_tables(spark, labels):
    split = split_rows(create_small_table(spark, enumerate(labels), SCHEMA))
    expected = np.flatnonzero(brute.train_mask(range(len(labels)), np.array(labels)))
    assert sorted(row.row_id for row in split.train.collect()) == expected.tolist()


def test_split_output_can_be_split_again(spark, monkeypatch):
    monkeypatch.setattr(sampling, "LISTED_HASHES", 2)
    df = spark.range(100_000).selectExpr("id AS row_id", "int(id % 5 = 0) AS label")
    nested_split = split_rows(split_rows(df).test.drop("split"))
    assert collect_sorted(nested_split.train.groupBy("label").count()) == [
        (0, 15_000),
        (1, 3750),
    ]


def test_different_seeds_give_different_splits_of_equal_size(spark):
    df = create_small_table(spark, THIRTEEN_LABELLED_ROWS, SCHEMA)
    first, second = (collect_sorted(split_rows(df, seed=seed).test) for seed in (1, 2))
    assert first != second and len(first) == len(second)


def test_split_does_not_shuffle(spark):
    df = spark.range(1000).selectExpr("id AS row_id", "int(id % 2) AS label")
    assert "Exchange" not in get_physical_plan(split_rows(df).rows)


@pytest.mark.parametrize(
    ("rows", "message"),
    [
        ([(1, 0)] * 8, "unique"),
        ([(1, 2)], "label of 0 or 1"),
        ([(None, 0)], "needs a row_id"),
    ],
)
def test_split_rejects_invalid_rows(spark, rows, message):
    with pytest.raises(ValueError, match=message):
        split_rows(create_small_table(spark, rows, SCHEMA))
