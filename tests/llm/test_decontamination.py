import hashlib
import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from tastevin.llm import jobs, jobs_sql
from tastevin.llm.decontamination import Decontaminator
from tastevin.runtime import create_small_table
from tests.llm.corpora import (
    ASCII_LOWERCASE_TABLE,
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents_df,
    read_sample_rows,
)
from tests.support import assert_matches_sql, get_physical_plan, collect_sorted


def reference_tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(ASCII_LOWERCASE_TABLE),
    )


def build_ngram_index(items):
    index = defaultdict(set)
    for item_id, text in items:
        words = reference_tokenize(text)
        for start in range(max(len(words) - 9, bool(words))):
            index[tuple(words[start : start + 10])].add(item_id)
    return dict(index)


def brute_force_matches(text, index):
    words = reference_tokenize(text)
    positions = set()
    matched_ids = set()
    for length in {len(ngram) for ngram in index}:
        for start in range(len(words) - length + 1):
            if item_ids := index.get(tuple(words[start : start + length])):
                positions.update(range(start, start + length))
                matched_ids |= item_ids
    return len(words), positions, matched_ids - {None}


def matched_word_positions(row):
    return {pos for start, end in row.spans for pos in range(start, end)}


def make_benchmark_df(spark, items):
    return create_small_table(spark, items, "item_id bigint, text string")


def test_benchmark_overlap_matches_brute_force(spark, corpus_dir):
    index = build_ngram_index(
        read_sample_rows(corpus_dir, "benchmark", "item_id", "text")
    )
    expected = []
    for doc_id, text in read_sample_rows(corpus_dir, "documents", "doc_id", "text"):
        n_words, positions, item_ids = brute_force_matches(text, index)
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append(
            (doc_id, n_words, len(positions), len(item_ids), digest, bool(positions))
        )
    result = jobs.benchmark_overlap(spark, corpus_dir)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", get_physical_plan(result))
    assert sorted(collect_sorted(result)) == sorted(expected)
    assert any(row[-1] for row in expected)
    assert_matches_sql(result, corpus_dir, jobs_sql.BENCHMARK_OVERLAPS)


@pytest.mark.parametrize("broadcast_bytes", [128 << 20, 6_000])
def test_handles_short_items_edge_case_texts_and_chunk_boundaries(
    spark, broadcast_bytes
):
    gen = TextGenerator()
    passage = gen.text(30)
    items = [
        (10, passage),
        (9, passage),
        (9, passage),
        (1, "ONE"),
        (2, "one, two"),
        (3, "é"),
    ]
    items += [(4, None), (5, "?!"), (None, "a a a a"), (6, "É É")]
    shifted = [
        f"{gen.text(n)} {passage.upper()}. {gen.text(9)}" for n in range(220, 262, 3)
    ]
    prefix = " ".join(passage.split()[:9])
    rows = [
        *enumerate([*shifted, prefix, passage.replace(" ", "_"), *EDGE_CASE_TEXTS]),
        (None, passage),
    ]
    df = make_documents_df(spark, rows + rows[:2]).withColumns(
        {"at": lit(1), "window": lit(2)}
    )
    result = Decontaminator(broadcast_bytes=broadcast_bytes).overlaps(
        df, make_benchmark_df(spark, items)
    )
    result, index = result.collect(), build_ngram_index(items)
    assert len(result) == len(rows) and all(
        row.n_hit == len(matched_word_positions(row)) for row in result
    )
    assert {
        row.doc_id: (row.n_words, matched_word_positions(row), set(row.item_ids))
        for row in result
    } == {doc_id: brute_force_matches(text, index) for doc_id, text in rows}


def test_matches_edited_windows_that_meet_containment_threshold(spark):
    gen = TextGenerator()
    item_words = gen.words(10)
    texts = [gen.edited(" ".join(item_words), i % 4) for i in range(60)]

    def meets_threshold(words):
        return sum(
            words[i : i + 2] == item_words[i : i + 2] for i in range(9)
        ) >= math.ceil(9 * 0.6)

    decontaminator = Decontaminator(shingle_words=2, containment=0.6)
    items = make_benchmark_df(spark, [(1, " ".join(item_words))])
    result = decontaminator.overlaps(
        make_documents_df(spark, enumerate(texts)), items
    ).select("doc_id", "n_hit")
    assert sorted(collect_sorted(result)) == list(
        enumerate(10 * meets_threshold(text.split()) for text in texts)
    )


def test_drop_contaminated_preserves_clean_rows(spark):
    rows = [
        (1, "the leaked answer"),
        (1, "clean"),
        (None, "leaked answer"),
        (None, None),
    ]
    df = make_documents_df(spark, [*rows, (2, "x"), (2, "x")]).withColumn(
        "text_hash", lit(0)
    )
    clean_df = Decontaminator().drop_contaminated(
        df, make_benchmark_df(spark, [(1, "Leaked answer")])
    )
    assert Counter(collect_sorted(clean_df)) == {
        (1, "clean", 0): 1,
        (None, None, 0): 1,
        (2, "x", 0): 2,
    }


def test_handles_empty_inputs(spark):
    result = Decontaminator().overlaps(
        make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    )
    assert collect_sorted(result.drop("text_hash")) == [(1, 2, 0, [], [])]
    assert (
        Decontaminator()
        .overlaps(make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a")]))
        .isEmpty()
    )
