"""Ready-made corpus jobs. Each applies one operator to a full table in ``data_dir``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    sort_array,
    transform,
)

from tastevin.llm.decontamination import Decontaminator
from tastevin.llm.expressions import split_on_whitespace
from tastevin.llm.extraction import extract_text
from tastevin.llm.language import LanguageIdentifier
from tastevin.llm.minhash import MinHash
from tastevin.llm.mixing import Mixture, Tempered, topic_by_keywords
from tastevin.llm.near_duplicates import find_near_duplicates
from tastevin.llm.personal_data import HIGH_CONFIDENCE_RECOGNIZERS, find_personal_data
from tastevin.llm.tables import read_table
from tastevin.llm.toxicity import THRESHOLD, ToxicityTrainer
from tastevin.llm.warc import Archive, resolve_revisits
from tastevin.runtime import new_checkpoint_path, materialize

__all__ = [
    "benchmark_overlap",
    "language_id",
    "main_text",
    "near_duplicates",
    "personal_data",
    "source_mix",
    "toxicity_scores",
    "warc_round_trip",
]

# Keywords for topic classification. Documents with no match are labeled "general".
TOPIC_KEYWORDS = {
    "legal": ("copyright", "licence", "license", "licensed", "rights", "warranty"),
    "technical": ("api", "function", "import", "server", "token", "version"),
    "science": ("experiment", "hypothesis", "molecule", "theorem"),
}
# Sample half of all tokens, weighting sources equally and upweighting rare languages and topics.
STANDARD_MIXTURE = Mixture(
    {"topic": Tempered(0.9), "lang": Tempered(0.7), "source": Tempered(0.0)}
)


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate (menus, ads, notices and comments)."""
    texts = extract_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability under the standard mixture and whether it was sampled."""
    enriched = with_mixing_columns(read_table(spark, data_dir, "documents"))
    columns = ("doc_id", "source", "lang", "topic", "n_tokens")
    return STANDARD_MIXTURE.sample(materialize(enriched.select(*columns)))


def with_mixing_columns(documents: DataFrame) -> DataFrame:
    """Add the ``topic`` and ``n_tokens`` (whitespace token count) columns used for mixing."""
    n_tokens = F.size(split_on_whitespace("text")).cast("bigint")
    return documents.withColumns(
        {"topic": topic_by_keywords("text", TOPIC_KEYWORDS), "n_tokens": n_tokens}
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return (
        Decontaminator()
        .overlaps(*tables)
        .select(
            *("doc_id", "n_words", "n_hit"),
            F.size("item_ids").cast("bigint").alias("n_items"),
            sha2(item_ids_csv, 256).alias("items_sha256"),
            (col("n_hit") > 0).alias("contaminated"),
        )
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates (Jaccard >= 0.85 on 3-word shingles) and flag which to keep."""
    documents = read_table(spark, data_dir, "documents")
    return find_near_duplicates(documents, MinHash(shingle_words=3, threshold=0.85))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, holding out a quarter of labels."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = ToxicityTrainer().fit(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return model.transform(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
        _format_spans(col("spans"), "start", "end").alias("spans"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a rejection flag, holding out a third from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    identifier = LanguageIdentifier.fit(documents.filter(~held_out))
    return identifier.transform(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        col("nearest").alias("lang_pred"),
        "score",
        "cross_entropy",
        (col("language") != col("nearest")).alias("rejected"),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC, fetch each by URL through the index, and return record metadata."""
    pages = read_table(spark, data_dir, "pages")
    records = Archive.write(pages, out_dir or new_checkpoint_path(spark, "warc")).fetch(
        pages
    )
    size = length("payload").cast("bigint").alias("payload_bytes")
    metadata = records.select(
        "page_id", size, "payload_digest", "record_type", "refers_to"
    )
    return resolve_revisits(materialize(metadata), "payload_bytes")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the high-confidence kinds."""
    kinds = [recognizer.kind for recognizer in HIGH_CONFIDENCE_RECOGNIZERS]

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*selected_kinds))

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(_format_spans(filter_spans(*kinds), "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans"), "kind", "start", "end").alias("spans"),
    )


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _format_spans(spans: Column, *fields: str) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", *(span[name] for name in fields))
    )
    return array_join(formatted, ",")
