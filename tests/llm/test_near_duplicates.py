import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tastevin.llm import jobs, jobs_sql
from tastevin.llm.components import connected_components
from tastevin.llm.minhash import MinHash
from tastevin.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tastevin.runtime import create_small_table
from tests.llm.corpora import (
    ASCII_LOWERCASE_TABLE,
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents_df,
    read_sample_rows,
)
from tests.support import assert_matches_sql, simulate_executor_loss, collect_sorted


def shingles(text, shingle_size):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    return {tuple(words[i : i + shingle_size]) for i in starts}


def brute_force_deduplicate(rows, shingle_size, threshold_pct):
    shingle_sets = {doc_id: shingles(text, shingle_size) for doc_id, text in rows}
    roots = {doc_id: doc_id for doc_id in shingle_sets}
    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        shingle_sets.items(), 2
    ):
        min_size, max_size = sorted((len(left_shingles), len(right_shingles)))
        if (
            min_size
            and 100 * min_size >= threshold_pct * max_size
            and roots[left_id] != roots[right_id]
        ):
            if 100 * len(left_shingles & right_shingles) >= threshold_pct * len(
                left_shingles | right_shingles
            ):
                min_root, max_root = sorted((roots[left_id], roots[right_id]))
                roots = {
                    doc_id: min_root if root == max_root else root
                    for doc_id, root in roots.items()
                }
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id], doc_id == roots[doc_id])
        for doc_id, _ in rows
    )


def test_job_matches_brute_force_deduplication(spark, corpus_dir):
    expected = brute_force_deduplicate(
        read_sample_rows(corpus_dir, "documents", "doc_id", "text"), 3, 85
    )
    assert sum(not is_kept for *_, is_kept in expected) > 50
    result_df = jobs.near_duplicates(spark, corpus_dir)
    assert sorted(collect_sorted(result_df)) == expected
    assert_matches_sql(result_df, corpus_dir, jobs_sql.NEAR_DUPLICATE_GROUPS)


def test_splitting_skewed_groups_into_small_blocks_finds_all_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr("tastevin.llm.lookups.BROADCAST_ROWS", 0)
    generator = TextGenerator()
    base_text = generator.text(200)
    passage = generator.text(150)
    variants = [generator.edited(base_text, i % 9) for i in range(120)]
    edited_variants = [generator.edited(text, 2) for text in variants[::4]]
    edit_chain = [generator.text(200)]
    for _ in range(30):
        edit_chain.append(generator.edited(edit_chain[-1], 3))
    boilerplate = [f"{passage} {generator.text(5 + i)}" for i in range(60)]
    texts = [
        *variants,
        *edited_variants,
        *edit_chain,
        *boilerplate,
        *[base_text] * 50,
        *EDGE_CASE_TEXTS * 2,
    ]
    generator.random.shuffle(texts)
    rows = list(enumerate(texts, -20))
    rows += rows[:5]
    result_df = find_near_duplicates(
        make_documents_df(spark, rows), block_shingles=12_000
    )
    simulate_executor_loss(spark)
    assert sorted(collect_sorted(result_df)) == brute_force_deduplicate(rows, 5, 80)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    words = [f"w{i}" for i in range(20)]
    at_threshold = " ".join(words[:17])
    below_threshold = " ".join(words[4:])
    rows = [
        (1, " ".join(words)),
        (2, at_threshold),
        (3, below_threshold),
        (3, below_threshold),
        (4, None),
        (5, None),
    ]
    rows += [(None, below_threshold)]
    docs_df = make_documents_df(spark, rows).withColumns(
        {"kept": lit("x"), "row": lit(7)}
    )
    deduplicated_df = drop_near_duplicates(
        docs_df, MinHash(shingle_words=1, threshold=0.85)
    )
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(collect_sorted(deduplicated_df.drop("text"))) == {
        (doc_id, "x", 7): 1 for doc_id in (1, 3, 4, 5, None)
    }


def test_empty_input_returns_empty_output(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_estimates_are_corrected_for_hash_collisions(spark, bits):
    generator = TextGenerator()
    minhash = MinHash(shingle_words=2, bits=bits)
    base_text = generator.text(300)
    texts = [
        base_text,
        *(generator.edited(base_text, num_edits) for num_edits in range(0, 300, 5)),
    ]
    sketches = sorted(
        minhash.sketch(
            make_documents_df(spark, enumerate(texts)), in_full=True
        ).collect()
    )
    signatures = np.array([row.signature for row in sketches]).view(np.uint64)
    base_shingles, *variant_shingles = (shingles(text, 2) for text in texts)
    exact_jaccard = [
        len(base_shingles & other) / len(base_shingles | other)
        for other in variant_shingles
    ]
    errors = minhash.estimate(signatures[0], signatures[1:]) - exact_jaccard
    assert signatures.shape[1] * 64 == minhash.permutations * bits
    assert abs(errors.mean()) < 0.02 and np.abs(errors).max() < 0.17


def test_connected_components_of_long_chain_and_star_graphs(spark):
    nodes = TextGenerator().random.sample(range(200), 200)
    edges = [
        *zip(nodes, nodes[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
        (1, None),
    ]
    components_df = connected_components(
        create_small_table(spark, edges, "a bigint, b bigint")
    )
    expected = dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )
    assert sorted(collect_sorted(components_df)) == sorted(expected.items())


def test_rejects_too_few_permutations_for_threshold():
    with pytest.raises(ValueError, match="Too few permutations"):
        MinHash(threshold=0.01)
