"""Jobs that split the wine data and scale its features. Rows with missing features are excluded."""

from pyspark.sql import DataFrame, SparkSession

from tastevin.functions.numeric import number
from tastevin.models.preprocess import Preprocessor
from tastevin.operators.prepare import filter_complete_rows
from tastevin.operators.sampling import Split, split_rows, with_fold_position
from tastevin.plans.profiling import load_labelled_wines
from tastevin.sources.catalog import FEATURES, read_table
from tastevin.sources.outputs import job_outputs
from tastevin.study import PreparedData, build_preparation_tables, prepare_data

__all__ = [
    "feature_skewness",
    "preprocess_train_test",
    "signed_power_transform",
    "skew_reduction",
    "split_summary",
    "standardize",
    "stratified_folds",
    "stratified_split",
    "yeo_johnson_fit",
]

_SCALED_COLUMNS = ("row_id", "split", "label", *FEATURES)


def load_prepared_wines(spark: SparkSession, data_dir: str, **options) -> PreparedData:
    """Load, split (75/25) and scale the wines. ``options`` are passed to ``prepare_data``."""
    return prepare_data(load_labelled_wines(spark, data_dir), FEATURES, **options)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each wine to the training or test set using a seeded, stratified 75/25 split."""
    return _split_wines(spark, data_dir).rows.select("row_id", "label", "split")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stratified 5-fold and 3-fold assignments of each training wine."""
    split = _split_wines(spark, data_dir)
    return with_fold_position(split.train, split.train_sizes).selectExpr(
        "row_id", "label", "int(position % 5) AS fold5", "int(position % 3) AS fold3"
    )


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training and test set sizes, with their class counts and percentages."""
    return _split_wines(spark, data_dir).summary()


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all wines' raw features to z-scores with the training mean and standard deviation."""
    return load_prepared_wines(spark, data_dir, power=False).scaled.rows.select(
        *_SCALED_COLUMNS
    )


def yeo_johnson_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each feature's Yeo-Johnson lambda on the training set by maximum likelihood."""
    prepared = load_prepared_wines(spark, data_dir)
    return prepared.preprocessor.to_table(spark).selectExpr(
        "feature_pos",
        "feature",
        f"{prepared.train.size}L AS n_train",
        "exponent AS yj_lambda",
    )


def preprocess_train_test(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the power-transformed, standardized training and test tables and their preprocessor."""
    wines = load_labelled_wines(spark, data_dir)
    with job_outputs(spark, "preprocess_train_test", out_dir) as outputs:
        prepared = prepare_data(wines, FEATURES)
        output_tables = outputs.tables(
            {
                "train": prepared.scaled.train.select(*_SCALED_COLUMNS),
                "test": prepared.scaled.test.select(*_SCALED_COLUMNS),
                "skew_reduction": prepared.skew_reduction(),
                **build_preparation_tables(wines, prepared, outputs),
            }
        )
    return output_tables["train"].union(output_tables["test"])


def feature_skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each training feature's skewness before and after preprocessing."""
    return load_prepared_wines(spark, data_dir).skewness()


def skew_reduction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage reduction in skewness from preprocessing, averaged over features."""
    return load_prepared_wines(spark, data_dir).skew_reduction()


def signed_power_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Power-transform and standardize customer account balances, which can be negative."""
    customers = read_table(spark, data_dir, "customer")
    preprocessor = Preprocessor.fit(customers, ["c_acctbal"])
    exponent = number(preprocessor.scalings[0].exponent)
    return preprocessor.transform(customers).selectExpr(
        "c_custkey", f"{exponent} AS yj_lambda", "c_acctbal AS z"
    )


def _split_wines(spark: SparkSession, data_dir: str) -> Split:
    return split_rows(
        filter_complete_rows(load_labelled_wines(spark, data_dir), FEATURES)
    )
