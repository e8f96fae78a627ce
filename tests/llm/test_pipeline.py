"""The documents, insult and email address in these tests are synthetic."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tastevin.llm.tables import SCHEMAS
from tastevin.runtime import create_small_table
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator
from tests.support import simulate_executor_loss, collect_sorted

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Column and table names that the operators use internally.
CONFLICTING_COLUMNS = (
    "cell component_id count digest document hit item_ids kept key level node root row rows score"
    " shingles spans text_hash tokens toxic value_0 weight window"
).split()
TOXIC = set(range(0, 150, 5))
COPIES = {201, 202}
LEAKED = {203}
PRIVATE = 204


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    generator = TextGenerator()
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = {
        doc_id: generator.text(120) + " zwyx zwyx" * (doc_id in TOXIC)
        for doc_id in range(150)
    }
    benchmark_text = generator.text(25)
    texts |= {
        201: texts[1],
        202: generator.edited(texts[2], 1),
        203: f"{generator.text(50)} {benchmark_text}",
    }
    texts |= {
        204: "Write to jo@mail.example today",
        205: None,
        206: "",
        207: generator.text(40_000),
    }
    rows = [
        (doc_id, text, "en", f"s{doc_id % 3}", len(text or ""))
        for doc_id, text in texts.items()
    ]
    rows += [rows[3], (None, "no id", None, None, None)]
    tables = {
        "documents": rows,
        "labels": [(doc_id, 1, int(doc_id in TOXIC)) for doc_id in range(120)],
        "benchmark": [(1, benchmark_text)],
    }
    for name, table_rows in tables.items():
        create_small_table(spark, table_rows, SCHEMAS[name]).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir), texts | {None: "no id"}


def test_each_stage_removes_only_its_target_content(spark, planted, tmp_path):
    data_dir, texts = planted
    mixed_rows = corpus_pipeline.run(spark, data_dir, str(tmp_path)).collect()
    removed_by_stage = {
        "toxicity": TOXIC,
        "near_dedup": COPIES,
        "decontamination": LEAKED,
        "pii": set(),
    }
    for name, removed_ids in removed_by_stage.items():
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in removed_ids
        }
        texts |= {PRIVATE: "Write to [EMAIL] today"} if name == "pii" else {}
        stage_df = spark.read.parquet(str(tmp_path / name))
        rows = stage_df.collect()
        assert stage_df.columns == COLUMNS and len(rows) == len(texts) + (
            name == "toxicity"
        )
        assert {row.doc_id: row.text for row in rows} == texts
    assert all(row.n_chars == len(row.text or "") for row in rows)
    assert 0 < len(mixed_rows) < len(texts) and all(
        row.text == texts[row.doc_id] for row in mixed_rows
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_accepts_empty_input_with_extra_columns(spark, planted, name, stage):
    extra_columns = {
        column: lit("mine") for column in ("score", "spans", "kept", "n_hit", "weight")
    }
    docs_df = create_small_table(spark, [], SCHEMAS["documents"]).withColumns(
        extra_columns
    )
    result_df = stage(spark, docs_df, planted[0])
    assert (
        result_df.columns[: len(docs_df.columns)] == docs_df.columns
        and result_df.collect() == []
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_column_conflicts_and_executor_loss(
    spark, planted, name, stage
):
    rows = [
        (i, text, None, "s" if i % 2 else None, None)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [rows[4], (None, None, None, None, None)]
    extra_columns = {column: lit("mine") for column in CONFLICTING_COLUMNS}
    docs_df = (
        create_small_table(spark, rows, SCHEMAS["documents"])
        .repartition(3)
        .withColumns(extra_columns)
    )
    result_df = stage(spark, docs_df, planted[0]).select(
        "doc_id", "text", *CONFLICTING_COLUMNS
    )
    output_rows = collect_sorted(result_df)
    input_rows = set(collect_sorted(docs_df.select(*result_df.columns)))
    assert (
        set(output_rows) <= input_rows
        if name == "mixing"
        else set(output_rows) == input_rows
    )
    simulate_executor_loss(spark)
    assert collect_sorted(result_df) == output_rows
