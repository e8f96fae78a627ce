"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark`` tables. Columns outside the
``documents`` schema pass through, null and empty texts pass through the four cleaning stages
unchanged, texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from tastevin.llm.decontamination import Decontaminator
from tastevin.llm.jobs import STANDARD_MIXTURE, with_mixing_columns
from tastevin.llm.near_duplicates import drop_near_duplicates
from tastevin.llm.personal_data import redact
from tastevin.llm.tables import read_table
from tastevin.llm.toxicity import ToxicityTrainer, drop_toxic
from tastevin.sources.outputs import job_outputs


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxic span model on the labelled documents and drop rows that score as toxic."""
    training_tables = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, ToxicityTrainer().fit(*training_tables))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% five-word shingle similarity and keep the lowest id per cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing ten consecutive words of a benchmark item, or all of a shorter item."""
    return Decontaminator().drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal data with placeholders and recompute ``n_chars``. No rows are dropped."""
    n_chars = coalesce(length("text").cast("bigint"), "n_chars")
    return redact(docs).withColumn("n_chars", n_chars)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the standard mixture. Adds or replaces ``topic``, ``n_tokens`` and ``probability``."""
    return (
        STANDARD_MIXTURE.sample(with_mixing_columns(docs))
        .filter("selected")
        .drop("selected")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the stages to ``documents``, writing each result as Parquet under its stage's name."""
    docs = read_table(spark, sf_dir, "documents")
    with job_outputs(spark, "corpus_pipeline", out_dir) as outputs:
        for name, stage in STAGES:
            docs = outputs.table(name, stage(spark, docs, sf_dir))
    return docs
