"""Jobs that label, validate and profile the wines, using all rows and unscaled features.

A wine is labelled 1 if its quality is at least ``threshold``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastevin.functions.numeric import to_double_array
from tastevin.operators import profile
from tastevin.operators.boxplot import BoxPlots, approximate_boxes
from tastevin.operators.prepare import (
    HIGH_QUALITY_THRESHOLD,
    filter_complete_rows,
    filter_incomplete_rows,
    meets_threshold,
    with_label,
)
from tastevin.sources.catalog import FEATURES, TARGET_COLUMN, read_table

__all__ = [
    "binarize_target",
    "box_outliers",
    "box_stats",
    "box_stats_approx",
    "class_distribution",
    "class_feature_stats",
    "filter_class",
    "imbalance_check",
    "incomplete_rows",
    "select_features",
    "threshold_balance",
    "top_mean_diff",
    "top_mean_diff_by_type",
]


def load_labelled_wines(
    spark: SparkSession, data_dir: str, threshold: float = HIGH_QUALITY_THRESHOLD
) -> DataFrame:
    """Read the wines table and add ``label``, which is 1 for quality at or above the threshold."""
    return with_label(read_table(spark, data_dir, "wines"), TARGET_COLUMN, threshold)


def binarize_target(
    spark: SparkSession, data_dir: str, threshold: float = HIGH_QUALITY_THRESHOLD
) -> DataFrame:
    """Return each wine's quality and binary label. A null quality is labelled 0."""
    return load_labelled_wines(spark, data_dir, threshold).select(
        "row_id", TARGET_COLUMN, "label"
    )


def select_features(
    spark: SparkSession, data_dir: str, threshold: float = HIGH_QUALITY_THRESHOLD
) -> DataFrame:
    """Return the feature vector and label of every wine with no missing features."""
    wines = filter_complete_rows(
        load_labelled_wines(spark, data_dir, threshold), FEATURES
    )
    return wines.selectExpr(
        "row_id", f"{to_double_array(FEATURES)} AS features", "label"
    )


def filter_class(
    spark: SparkSession, data_dir: str, threshold: float = HIGH_QUALITY_THRESHOLD
) -> DataFrame:
    """Return the high-quality wines with their original columns."""
    wines = read_table(spark, data_dir, "wines")
    return wines.filter(meets_threshold(wines, TARGET_COLUMN, threshold))


def incomplete_rows(
    spark: SparkSession, data_dir: str, threshold: float = HIGH_QUALITY_THRESHOLD
) -> DataFrame:
    """Return the incomplete wines, which cannot be classified, and list their missing features."""
    wines = filter_incomplete_rows(
        load_labelled_wines(spark, data_dir, threshold), FEATURES
    )
    return wines.select("row_id", "label", "n_missing", "missing_features")


def class_distribution(
    spark: SparkSession, data_dir: str, threshold: float = HIGH_QUALITY_THRESHOLD
) -> DataFrame:
    """Return the count and percentage of wines in each class."""
    return profile.class_shares(imbalance_check(spark, data_dir, threshold))


def imbalance_check(
    spark: SparkSession, data_dir: str, threshold: float = HIGH_QUALITY_THRESHOLD
) -> DataFrame:
    """Compute the positive class share and flag any imbalance that makes accuracy misleading."""
    return profile.class_balance(load_labelled_wines(spark, data_dir, threshold))


def threshold_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class balance at every possible quality threshold, for threshold selection."""
    return profile.balance_by_threshold(
        read_table(spark, data_dir, "wines"), TARGET_COLUMN
    )


def class_feature_stats(
    spark: SparkSession, data_dir: str, threshold: float = HIGH_QUALITY_THRESHOLD
) -> DataFrame:
    """Compute each feature's per-class count, mean and stddev, and the difference in means."""
    return profile.class_contrast(
        load_labelled_wines(spark, data_dir, threshold), FEATURES
    )


def top_mean_diff(
    spark: SparkSession, data_dir: str, threshold: float = HIGH_QUALITY_THRESHOLD
) -> DataFrame:
    """Return the top five features by absolute difference in class means."""
    return profile.top_features(
        class_feature_stats(spark, data_dir, threshold), "mean_diff"
    )


def top_mean_diff_by_type(
    spark: SparkSession, data_dir: str, threshold: float = HIGH_QUALITY_THRESHOLD
) -> DataFrame:
    """Return the top five features per wine type by absolute difference in class means."""
    wines = load_labelled_wines(spark, data_dir, threshold)
    class_stats = profile.class_contrast(wines, FEATURES, ["wine_type"])
    top_features = profile.top_features(class_stats, "mean_diff", ["wine_type"])
    return top_features.withColumn("abs_diff", F.abs("mean_diff"))


def box_stats(
    spark: SparkSession, data_dir: str, threshold: float = HIGH_QUALITY_THRESHOLD
) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts per feature and class."""
    return BoxPlots.of(
        load_labelled_wines(spark, data_dir, threshold), FEATURES
    ).stats()


def box_outliers(
    spark: SparkSession, data_dir: str, threshold: float = HIGH_QUALITY_THRESHOLD
) -> DataFrame:
    """Return every value outside the box plot whiskers for its feature and class."""
    return BoxPlots.of(
        load_labelled_wines(spark, data_dir, threshold), FEATURES
    ).outliers()


def box_stats_approx(
    spark: SparkSession, data_dir: str, threshold: float = HIGH_QUALITY_THRESHOLD
) -> DataFrame:
    """Compute approximate quartiles and fences per feature and class in a single scan."""
    return approximate_boxes(load_labelled_wines(spark, data_dir, threshold), FEATURES)
