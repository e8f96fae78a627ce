import numpy as np
import pytest
from tastevin.operators.prepare import union_tables, with_label
from tastevin.plans import profiling
from tastevin.runtime import create_small_table
from tests.support import INF, NAN, get_physical_plan, collect_sorted


def test_label_is_positive_only_at_or_above_threshold(spark):
    grades_df = create_small_table(
        spark, [(6.99,), (7,), (INF,), (None,), (NAN,)], "quality double"
    )
    assert [row.label for row in with_label(grades_df).collect()] == [0, 1, 1, 0, 0]


def test_union_aligns_columns_by_name_and_keeps_duplicates(spark):
    tables = {
        "red": create_small_table(spark, [(1, 2), (1, 2)], "a int, b int"),
        "white": create_small_table(spark, [(3, 4)], "c int, a int"),
    }
    expected = [("red", 1, 2, None), ("red", 1, 2, None), ("white", 4, None, 3)]
    assert collect_sorted(union_tables(tables, "source")) == expected


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    assert "GreaterThanOrEqual(quality,7)" in get_physical_plan(
        profiling.filter_class(spark, data_dir)
    )
    assert "struct<quality:int>" in get_physical_plan(
        profiling.class_distribution(spark, data_dir)
    )
