"""Helpers to union, label and validate observations."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnan, lit, size, when

from tastevin.functions.numeric import all_finite, is_finite, quoted, to_double_array

# Default minimum score for a high-quality wine. Jobs can override it.
HIGH_QUALITY_THRESHOLD = 7


def union_tables(tables: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union the tables by column name, recording each table's key in ``source_col``."""
    tagged = [
        rows.select(lit(name).alias(source_col), "*") for name, rows in tables.items()
    ]
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged)


def meets_threshold(
    rows: DataFrame, target: str = "quality", threshold: float = HIGH_QUALITY_THRESHOLD
) -> Column:
    """Return a ``target >= threshold`` predicate that excludes NaN, which Spark ranks highest."""
    value = col(quoted(target))
    may_be_nan = dict(rows.dtypes)[target] in ("float", "double")
    return (value >= threshold) & ~isnan(value) if may_be_nan else value >= threshold


def with_label(
    rows: DataFrame, target: str = "quality", threshold: float = HIGH_QUALITY_THRESHOLD
) -> DataFrame:
    """Add ``label``: 1 if the target meets the threshold, or 0 if it is lower or missing."""
    return rows.withColumn(
        "label", when(meets_threshold(rows, target, threshold), 1).otherwise(0)
    )


def filter_complete_rows(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return rows whose features are all finite, as classifiers require."""
    return rows.filter(all_finite(features))


def filter_incomplete_rows(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return rows with null or non-finite features, adding ``missing_features`` and ``n_missing``."""
    feature_values = expr(to_double_array(features))
    missing = F.filter(
        lit(list(features)),
        lambda _, i: ~coalesce(F.abs(feature_values[i]) < float("inf"), lit(False)),
    )
    return (
        rows.filter(f"NOT {all_finite(features)}")
        .withColumn("missing_features", missing)
        .withColumn("n_missing", size("missing_features"))
    )


def unpivot_features(
    rows: DataFrame, features: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per finite value, with ``id_cols``, ``feature_pos`` and ``value``."""
    explode_expr = f"posexplode({to_double_array(features)}) AS (feature_pos, value)"
    return rows.selectExpr(*map(quoted, id_cols), explode_expr).filter(
        is_finite("value")
    )


def with_feature_names(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Insert a ``feature`` column after ``feature_pos``, holding the name at that position."""
    columns = [name for name in rows.columns if name != "feature"]
    insert_idx = columns.index("feature_pos") + 1
    feature = lit(list(names))[col("feature_pos")].alias("feature")
    return rows.select(*columns[:insert_idx], feature, *columns[insert_idx:])
