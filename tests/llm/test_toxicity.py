"""The insults in these tests are synthetic nonsense words."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tastevin.llm import jobs
from tastevin.llm.crf import ChainCrf, Chains
from tastevin.llm.toxicity import THRESHOLD, ToxicityTrainer, drop_toxic
from tastevin.runtime import create_small_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents_df,
    read_sample_rows,
)
from tests.support import collect_sorted

# Two frequent words, plus a stem with so many suffixes that each variant is rare.
INSULTS = ["zwyx", "qvjazz"] * 100 + [
    f"vexwz{suffix}" for suffix in TextGenerator(1).words(300)
]


def labels(spark, rows):
    return create_small_table(spark, rows, "doc_id bigint, toxic int")


def path_score(crf, feature_indices, tags):
    steps = zip(feature_indices.T, tags, [0, *tags])
    return sum(
        crf.weights[indices].sum() + crf.transitions[prev_tag]
        for indices, tag, prev_tag in steps
        if tag
    )


def enumerate_paths(crf, feature_indices):
    paths = list(product((0, 1), repeat=feature_indices.shape[1]))
    potentials = np.exp([path_score(crf, feature_indices, path) for path in paths])
    return np.array(paths), potentials / potentials.sum(), np.log(potentials.sum())


@pytest.fixture
def tiny():
    rng = np.random.default_rng(0)
    chains = Chains(rng.integers(0, 6, (2, 13)), np.array([0, 7, 7, 8, 13]))
    sequences = [
        seq for seq in np.split(chains.slots, chains.bounds, axis=1) if seq.size
    ]
    return ChainCrf(rng.normal(size=6), np.array([-1.0, 0.7])), chains, sequences


def test_marginals_match_brute_force_enumeration(tiny):
    crf, chains, sequences = tiny
    expected = [
        probs @ paths
        for paths, probs, _ in (enumerate_paths(crf, seq) for seq in sequences)
    ]
    assert crf.marginals(chains)[0] == pytest.approx(np.concatenate(expected))


def test_gradient_matches_finite_differences(tiny):
    crf, chains, sequences = tiny
    tag_sequences = [[0, 1, 1, 0, 0, 1, 1], [1], [1, 0, 1, 1, 1]]

    def loss(params):
        perturbed_crf = ChainCrf(params[:6], params[6:])
        scores = (
            path_score(perturbed_crf, *pair) for pair in zip(sequences, tag_sequences)
        )
        return sum(enumerate_paths(perturbed_crf, seq)[2] for seq in sequences) - sum(
            scores
        )

    params = np.concatenate([crf.weights, crf.transitions])
    expected = [
        (loss(params + step) - loss(params - step)) / 2e-6 for step in np.eye(8) * 1e-6
    ]
    actual = crf.gradient(chains, np.concatenate(tag_sequences).astype(bool))
    assert np.concatenate(actual) == pytest.approx(expected, abs=1e-6)


@pytest.fixture(scope="module")
def model(spark):
    generator, rows = TextGenerator(), []
    for i in range(500):
        words = generator.words(80)
        for _ in range(3 * (i % 5 == 0)):
            words.insert(
                generator.random.randrange(80), generator.random.choice(INSULTS)
            )
        rows.append((i, " ".join(words)))
    # Near-duplicates of one toxic document must not cause its benign words to be learned as toxic.
    rows += [
        (1000 + 5 * i, f"{generator.edited(rows[0][1], 1)} zwyx jjwwy")
        for i in range(60)
    ]
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows]
    label_rows += [(None, 1), (1, None), (2, 0), (-1, 1), (-2, 0)]
    docs_df = make_documents_df(
        spark, [*rows, rows[3], (-1, None), (-2, ""), (None, "zwyx")]
    )
    return ToxicityTrainer().fit(docs_df, labels(spark, label_rows))


def test_detects_spans_at_any_offset_and_generalises_from_stems(spark, model):
    long_text = TextGenerator().text(60_000)
    cases = {
        "😀 so “Zwyx”, he said": ["Zwyx"],
        "a vexwzling here": ["vexwzling"],
        f"{long_text} qvjazz zwyx!": ["qvjazz zwyx"],
        long_text: [],
        "jjwwy jjwwy": [],
        **dict.fromkeys(EDGE_CASE_TEXTS, []),
    }
    for row in model.transform(make_documents_df(spark, enumerate(cases))).collect():
        assert [row.text[start:end] for start, end in row.spans] == cases[row.text]
        assert 0 <= row.score <= 1 and (row.score >= THRESHOLD) == bool(cases[row.text])


def test_drop_toxic_keeps_clean_rows_and_preserves_columns(spark, model):
    docs_df = make_documents_df(
        spark, [(1, "zwyx qvjazz"), (None, None), (2, "fine"), (2, "fine")]
    )
    clean_df = drop_toxic(
        docs_df.withColumns({"score": lit(9), "row": lit("x")}), model
    )
    assert collect_sorted(clean_df) == [(2, "fine", 9, "x")] * 2 + [
        (None, None, 9, "x")
    ]
    assert drop_toxic(make_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize(("max_documents", "expected"), [(2, 2), (50, 3)])
def test_training_sample_keeps_whole_texts_within_document_and_char_limits(
    spark, max_documents, expected
):
    rows = [(i, "é" * 30) for i in range(40)] + [(40, None)]
    labels_df = spark.range(40).selectExpr("id AS doc_id", "id % 2 = 0 AS toxic")
    sample_df = ToxicityTrainer(max_documents, max_chars=100).sample(
        make_documents_df(spark, rows), labels_df
    )
    expected_rows = [
        (toxic, "é" * 30) for toxic in (False, True) for _ in range(expected)
    ]
    assert collect_sorted(sample_df.select("toxic", "text")) == expected_rows


@pytest.mark.parametrize("marks", [[], [(1, 1)], [(1, 0)], [(2, 1), (3, 0)]])
def test_predicts_non_toxic_when_either_class_has_no_training_tokens(spark, marks):
    docs_df = make_documents_df(spark, [(1, "some words"), (2, "!"), (3, "")])
    scored_df = ToxicityTrainer().fit(docs_df, labels(spark, marks)).transform(docs_df)
    assert scored_df.agg(F.max("score")).first()[0] < 0.01


def test_job_has_high_precision_and_recall_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    true_labels = dict(read_sample_rows(data_dir, "labels", "doc_id", "toxic"))
    rows = jobs.toxicity_scores(spark, data_dir).filter("held_out").collect()
    y_true, y_pred = np.array(
        [(true_labels[r[0]], r.predicted) for r in rows if r[0] in true_labels]
    ).T
    assert y_true[y_pred == 1].mean() > 0.9 and y_pred[y_true == 1].mean() > 0.9
