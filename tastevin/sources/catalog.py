"""Schemas and readers for the input tables of the built-in jobs."""

from pyspark.sql import DataFrame, SparkSession

from tastevin.operators.comparison import SETTINGS
from tastevin.sources.delimited import DelimitedFormat, Field

# The eleven lab features and the target, as (column name, source file header, display name).
WINE_COLUMNS = (
    ("fixed_acidity", "fixed acidity", "Acidez Fixa"),
    ("volatile_acidity", "volatile acidity", "Acidez Volátil"),
    ("citric_acid", "citric acid", "Ácido Cítrico"),
    ("residual_sugar", "residual sugar", "Açúcar Residual"),
    ("chlorides", "chlorides", "Cloretos"),
    ("free_sulfur_dioxide", "free sulfur dioxide", "Dióxido de Enxofre Livre"),
    ("total_sulfur_dioxide", "total sulfur dioxide", "Dióxido de Enxofre Total"),
    ("density", "density", "Densidade"),
    ("ph", "pH", "pH"),
    ("sulphates", "sulphates", "Sulfatos"),
    ("alcohol", "alcohol", "Álcool"),
    ("quality", "quality", "Qualidade"),
)
TARGET_COLUMN = "quality"
FEATURES = tuple(column for column, _, _ in WINE_COLUMNS if column != TARGET_COLUMN)
DISPLAY_NAMES = {column: display for column, _, display in WINE_COLUMNS}
WINE_FILE_FORMAT = DelimitedFormat(
    tuple(
        Field(header, column, whole=column == TARGET_COLUMN)
        for column, header, _ in WINE_COLUMNS
    )
)

# Source file table for each wine type, in union order.
FILE_TABLES = {"Tinto": "red_files", "Branco": "white_files"}

_FEATURES_SCHEMA = ", ".join(f"{name} double" for name in FEATURES)
_FILES_SCHEMA = (
    "file_id bigint, file_name string, exported_at timestamp_ntz, file_text string"
)
SCHEMAS = {
    "red_files": _FILES_SCHEMA,
    "white_files": _FILES_SCHEMA,
    "wines": f"row_id bigint, wine_type string, {_FEATURES_SCHEMA}, quality int",
    "new_wines": (
        f"lot_id bigint, measured_at timestamp_ntz, model_id bigint, wine_type string, {_FEATURES_SCHEMA}"
    ),
    "saved_models": (
        "model_id bigint, model string, lambdas array<double>, means array<double>,"
        " scales array<double>, coefs array<double>, intercept double"
    ),
    "panel_grades": "sample_id bigint, wine_type string, quality int",
    "study_models": f"study_id bigint, model string, params {SETTINGS}",
    "test_predictions": (
        "study_id bigint, model string, sample_id bigint, prediction int, score double,"
        " scored_at timestamp_ntz"
    ),
    "oof_margins": "study_id bigint, sample_id bigint, margin double",
    "search_candidates": f"search_id bigint, candidate int, model string, params {SETTINGS}",
    "cv_predictions": "search_id bigint, candidate int, fold int, sample_id bigint, prediction int",
    "customer": "c_custkey bigint, c_acctbal double",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "lineitem": (
        "l_orderkey bigint, l_quantity double, l_extendedprice double, l_discount double,"
        " l_tax double"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = 256 << 30
) -> DataFrame:
    """Read a table as a file stream, with at most ``batch_bytes`` per micro-batch."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # By default, Spark skips files more than a week older than the newest file.
    reader = reader.option("maxFileAge", "36500d")
    # The file source treats a plain path as a directory, while a glob also matches a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
