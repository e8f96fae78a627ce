import re

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tastevin.llm.fingerprints import Fingerprinter, as_hex
from tastevin.runtime import create_small_table
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator, make_documents_df
from tests.support import get_physical_plan, collect_sorted


def jaccard(left, right, shingle_size):
    left_shingles, right_shingles = (
        {*zip(*(text.split()[i:] for i in range(shingle_size)))}
        for text in (left, right)
    )
    return len(left_shingles & right_shingles) / len(left_shingles | right_shingles)


def estimate_similarities(spark, fingerprinter, pairs):
    pairs_df = create_small_table(spark, pairs, "one string, other string")
    similarity = fingerprinter.likeness(
        *map(fingerprinter.fingerprint, pairs_df.columns)
    )
    return np.array(pairs_df.select(similarity).collect()).ravel()


@pytest.mark.parametrize(("n_words", "bits"), [(6, 8), (40, 1), (40, 4), (1500, 2)])
def test_similarity_estimate_is_unbiased_regardless_of_empty_bins(spark, n_words, bits):
    generator = TextGenerator()
    texts = [generator.text(n_words) for _ in range(120)]
    pairs = [(text, generator.edited(text, n_words // 6)) for text in texts]
    estimates = estimate_similarities(
        spark, Fingerprinter(shingle_words=2, bits=bits), pairs
    )
    errors = estimates - [jaccard(*pair, 2) for pair in pairs]
    assert abs(errors.mean()) < 0.02 and errors.std() < 0.1


def test_similarity_of_equal_unrelated_and_overlapping_texts(spark):
    generator = TextGenerator()
    long_text = generator.text(30_000)
    equal = [(long_text, long_text), ("A  b\nC", "a b c"), (None, " "), ("x", "x")]
    unrelated = [
        ("x", "y"),
        ("", "y"),
        (long_text, generator.text(500)),
        ("a b", "b a"),
    ]
    shared_prefix = [
        (long_text, f"{long_text[: len(long_text) // 2]} {generator.text(15_000)}")
    ]
    estimates = estimate_similarities(
        spark, Fingerprinter(), equal + unrelated + shared_prefix
    )
    assert (
        list(estimates[:4]) == [1.0] * 4
        and estimates[4:8].min() >= 0
        and estimates[4:8].max() < 0.03
    )
    assert estimates[8] == pytest.approx(1 / 3, abs=0.13)


def test_adds_packed_fingerprint_to_every_row_without_shuffle(spark):
    docs_df = create_small_table(
        spark, [(None, text) for text in EDGE_CASE_TEXTS * 2], "doc_id int, text string"
    )
    result_df = Fingerprinter().transform(
        docs_df.withColumn("fingerprint", lit("mine"))
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))
    hex_values = [
        value for (value,) in collect_sorted(result_df.select(as_hex("fingerprint")))
    ]
    assert (
        len(hex_values) == 2 * len(EDGE_CASE_TEXTS)
        and len(set(hex_values)) == len(EDGE_CASE_TEXTS) - 2
    )
    assert all(re.fullmatch("[0-9a-f]{256}", value) for value in hex_values)
    assert Fingerprinter().transform(make_documents_df(spark, [])).isEmpty()
