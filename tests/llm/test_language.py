import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tastevin.llm import jobs, kneser_ney
from tastevin.llm.language import LanguageIdentifier
from tastevin.runtime import create_small_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents_df,
    read_sample_rows,
)
from tests.support import collect_sorted


def make_examples_df(spark, rows):
    return create_small_table(spark, rows, "lang string, text string").repartition(3)


def char_ngrams(text):
    padded = "   " + "".join(f"{word} " for word in re.findall("[a-zé]+", text.lower()))
    return [padded[i : i + 4] for i in range(len(padded) - 3)]


def reference_probability(counts, ngram):
    if not ngram:
        return 2**-16
    backoff_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    n1, n2 = (sum(count == n for count in counts.values()) for n in (1, 2))
    discount = (n1 + 1) / (n1 + 2 * n2 + 2)
    context_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return backoff_prob
    return (
        max(counts[ngram] - discount, 0) + discount * len(context_counts) * backoff_prob
    ) / sum(context_counts)


def test_cross_entropy_matches_recursive_reference(spark):
    generator = TextGenerator(letters="abcé", vocabulary=30)
    train_texts = [generator.text(40) for _ in range(5)]
    test_texts = ["A", "Éa, 12 bz!", generator.text(12)]
    models = kneser_ney.fit_models(
        make_examples_df(spark, [("x", text) for text in train_texts]), 10_000
    )
    counts = Counter(ngram for text in train_texts for ngram in char_ngrams(text))
    log_losses = [
        [-math.log(reference_probability(counts, ngram)) for ngram in char_ngrams(text)]
        for text in test_texts
    ]
    packed = kneser_ney.extract_ngrams(
        pa.array(test_texts), kneser_ney.model_alphabet()
    )
    actual = kneser_ney.cross_entropies([models["x"]], *packed).ravel()
    assert actual == pytest.approx([np.mean(losses) for losses in log_losses], rel=1e-5)


def test_pruned_model_respects_size_limit_and_probabilities_sum_to_one(spark):
    text = TextGenerator(letters="abcdef").text(2000)
    (model,) = kneser_ney.fit_models(
        make_examples_df(spark, [("x", text)]), 400
    ).values()
    assert 0 < sum(len(level.hashes) for level in model.discounted) <= 400
    for ngram in kneser_ney.extract_ngrams(
        pa.array([text[:12]]), kneser_ney.model_alphabet()
    )[0]:
        continuations = (ngram >> 16 << 16) + np.arange(2**16, dtype=np.uint64)
        assert kneser_ney.ngram_probabilities(
            [model], continuations
        ).sum() == pytest.approx(1, abs=1e-5)


@pytest.mark.parametrize(
    ("share", "sizes"), [(300, [5, 24, 117, 154]), (120, [5, 24, 61, 30])]
)
def test_pruning_large_model_keeps_every_backoff_order(spark, share, sizes):
    # Synthetic words in which every 4-gram's count exceeds the alphabet size.
    letters = np.random.default_rng(0).choice(list("abcd "), (2, 100_000))
    rows = [(lang, "".join(text)) for lang, text in zip("xy", letters)]
    models = kneser_ney.fit_models(make_examples_df(spark, rows), 2 * share)
    for model in (models["x"], models["y"]):
        assert [len(level.hashes) for level in model.discounted] == sizes
        packed, _ = kneser_ney.extract_ngrams(
            pa.array([rows[0][1]]), kneser_ney.model_alphabet()
        )
        assert -np.log(kneser_ney.ngram_probabilities([model], packed).min()) < 5


def test_handles_unknown_languages_ties_and_edge_case_rows(spark):
    north_generator = TextGenerator(1, "aeiklmn", 300)
    south_generator = TextGenerator(2, "aoprstu", 300)
    south_texts = [south_generator.text(150) for _ in range(20)]
    rows = [("north", north_generator.text(150)) for _ in range(20)] + [
        (None, "zzz"),
        ("none", "12"),
    ]
    rows += [
        (lang, text) for lang in ("twin", "south") for text in [*south_texts, None]
    ]
    identifier = LanguageIdentifier.fit(make_examples_df(spark, rows))
    cases = {
        north_generator.text(50_000): ("north", "north", 1.0),
        south_generator.text(30).upper(): ("south", "south", 0.5),
        **dict.fromkeys([None, "", " 12 😀!"], ("und", "und", 0.0)),
    }
    unknown_lang_text = TextGenerator(3, "бвгдaeo").text(40)
    docs_df = make_documents_df(
        spark, [(None, text) for text in [*cases, *EDGE_CASE_TEXTS, unknown_lang_text]]
    )
    predictions = identifier.transform(
        docs_df.withColumns({"score": lit(1), "nearest": lit(2)})
    )
    predictions = collect_sorted(
        predictions.select("text", "language", "nearest", F.round("score", 3))
    )
    by_text = {text: tuple(rest) for text, *rest in predictions}
    assert len(predictions) == docs_df.count() and by_text.items() >= cases.items()
    assert by_text[unknown_lang_text][0] == "und" != by_text[unknown_lang_text][1]
    assert identifier.transform(make_documents_df(spark, [])).collect() == []


def test_empty_training_set_predicts_undetermined(spark):
    result_df = LanguageIdentifier.fit(make_examples_df(spark, [])).transform(
        make_documents_df(spark, [(1, "text")])
    )
    assert collect_sorted(result_df.select("language", "nearest", "score")) == [
        ("und", "und", 0.0)
    ]


def test_job_is_accurate_on_held_out_documents(spark, corpus_dir):
    true_labels = dict(read_sample_rows(corpus_dir, "documents", "doc_id", "lang"))
    rows = jobs.language_id(spark, corpus_dir).filter("held_out").collect()
    assert np.mean([row.lang_pred == true_labels[row.doc_id] for row in rows]) > 0.97
    assert np.mean([row.rejected for row in rows]) < 0.05
