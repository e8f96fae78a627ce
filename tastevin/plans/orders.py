"""Jobs that apply the same study to another domain: classifying high-value orders."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tastevin.functions.numeric import round_to_hundredths
from tastevin.operators import profile
from tastevin.operators.prepare import filter_complete_rows, with_label
from tastevin.plans.classifiers import LINEAR_CLASSIFIERS
from tastevin.runtime import run_concurrently, materialize
from tastevin.sources.catalog import read_table
from tastevin.study import prepare_data

__all__ = ["order_linear_study", "order_top_mean_diff"]

HIGH_VALUE_THRESHOLD = 300_000

# Summing integer hundredths is exact, so labels do not depend on the summation order.
ORDER_FEATURES = {
    "n_lines": "double(count(*))",
    "total_qty": "sum(l_quantity)",
    "avg_discount": f"avg({round_to_hundredths('l_discount')}) / 100",
    "avg_tax": f"avg({round_to_hundredths('l_tax')}) / 100",
    "max_price": "max(l_extendedprice)",
    "min_price": "min(l_extendedprice)",
}


def order_top_mean_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five features whose means differ most between high-value and other orders."""
    orders = build_labelled_orders(read_table(spark, data_dir, "lineitem"))
    return profile.top_features(
        profile.class_contrast(orders, list(ORDER_FEATURES)), "mean_diff"
    )


def order_linear_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate both linear classifiers on predicting high-value orders."""
    orders = materialize(build_labelled_orders(read_table(spark, data_dir, "lineitem")))
    prepared = prepare_data(orders, list(ORDER_FEATURES))
    fit_tasks = [
        partial(classifier.fit, prepared.train)
        for classifier in LINEAR_CLASSIFIERS.values()
    ]
    models = dict(zip(LINEAR_CLASSIFIERS, run_concurrently(spark, fit_tasks)))
    return prepared.evaluate(prepared.predict(models))


def build_labelled_orders(lines: DataFrame) -> DataFrame:
    """Aggregate features per order and label whether revenue reaches ``HIGH_VALUE_THRESHOLD``."""
    aggregates = ORDER_FEATURES | {
        "revenue": f"sum({round_to_hundredths('l_extendedprice')}) / 100"
    }
    orders = (
        filter_complete_rows(
            lines, ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]
        )
        .groupBy(col("l_orderkey").alias("row_id"))
        .agg(*(expr(agg_expr).alias(name) for name, agg_expr in aggregates.items()))
    )
    return with_label(orders, "revenue", HIGH_VALUE_THRESHOLD).drop("revenue")
