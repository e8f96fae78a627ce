import logging
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tastevin.llm import jobs
from tastevin.llm.mixing import Mixture, Tempered, topic_by_keywords
from tastevin.runtime import create_small_table
from tests.llm.corpora import make_documents_df
from tests.support import get_physical_plan, collect_sorted

SCHEMA = "doc_id bigint, source string, lang string, topic string, n_tokens bigint"


def test_raking_matches_reference_and_sample_meets_targets(spark):
    counts = np.random.default_rng(0).integers(100, 900, (3, 2, 2))
    shares = [np.array([0.4, 0.3, 0.3]), np.array([0.6, 0.4]), np.array([0.5, 0.5])]
    cells = [
        cell for cell in product(*map(range, counts.shape)) for _ in range(counts[cell])
    ]
    rows = [(i, *map(str, cell), 10) for i, cell in enumerate(cells)]
    fitted = counts.astype(float)
    for axis in [0, 1, 2] * 200:
        marginals = fitted.sum(axis=tuple({0, 1, 2} - {axis}), keepdims=True)
        fitted *= 0.3 * counts.sum() * shares[axis].reshape(marginals.shape) / marginals
    targets = [
        {str(i): share for i, share in enumerate(axis_shares)} for axis_shares in shares
    ]
    mixture = Mixture(dict(zip(("source", "lang", "topic"), targets)), token_share=0.3)
    sample = sorted(
        mixture.sample(create_small_table(spark, rows, SCHEMA).repartition(3)).collect()
    )
    expected = [fitted[cell] / counts[cell] for cell in cells]
    assert [row.probability for row in sample] == pytest.approx(expected, rel=1e-3)
    selected_counts = Counter(row.source for row in sample if row.selected)
    assert [selected_counts[source] / len(rows) for source in "012"] == pytest.approx(
        0.3 * shares[0], abs=0.012
    )


def test_fully_samples_small_source_and_preserves_edge_case_rows(spark):
    rows = [
        (1, "big", None, None, 900),
        (2, None, None, None, 50),
        (2, None, None, None, 50),
    ]
    rows += [(None, "big", None, None, None), (3, "unlisted", None, None, 200)]
    rows += [(4, "empty", None, None, -5)]
    targets = {
        "lang": Tempered(0),
        "source": {"big": 1, None: 1, "empty": 1, "absent": 1},
    }
    docs_df = create_small_table(spark, rows, SCHEMA).withColumns(
        {"probability": lit(9), "row": lit(1)}
    )
    sample_df = Mixture(targets).sample(docs_df)
    assert sample_df.columns == [
        *re.findall(r"(\w+) \w+", SCHEMA),
        "row",
        "probability",
        "selected",
    ]
    actual = Counter(
        collect_sorted(sample_df.select("doc_id", F.round("probability", 3)))
    )
    assert actual == {
        (1, 0.556): 1,
        (None, 0.556): 1,
        (2, 1.0): 2,
        (3, 0.0): 1,
        (4, 0.0): 1,
    }


def test_conflicting_targets_log_warning(spark, caplog):
    rows = [(1, "a", "en", "t", 100), (2, "b", "de", "t", 100)]
    mixture = Mixture({"source": {"a": 4, "b": 1}, "lang": {"en": 1, "de": 4}})
    with caplog.at_level(logging.WARNING):
        cells_df = mixture.rake(create_small_table(spark, rows, SCHEMA))
    assert "misses a target" in caplog.text
    probabilities = dict(collect_sorted(cells_df.select("lang", "probability")))
    assert probabilities == pytest.approx({"en": 0.2, "de": 0.8})


def test_empty_input_returns_empty_output(spark):
    assert (
        Mixture({"source": Tempered(0)})
        .sample(create_small_table(spark, [], SCHEMA))
        .collect()
        == []
    )


def test_job_balances_tokens_across_sources(spark, corpus_dir):
    result_df = jobs.source_mix(spark, corpus_dir)
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(result_df)
    )
    rows = result_df.collect()
    expected_tokens = Counter()
    for row in rows:
        expected_tokens[row.source] += row.n_tokens * row.probability
    target_tokens = sum(row.n_tokens for row in rows) / 2 / len(expected_tokens)
    assert list(expected_tokens.values()) == pytest.approx(
        [target_tokens] * len(expected_tokens), rel=1e-3
    )


def test_assigns_topic_by_keyword_count_and_breaks_ties_by_order(spark):
    cases = {
        "Law, code, CODE": "b",
        "code law": "a",
        "outlaw codes": "general",
        None: "general",
    }
    topic = topic_by_keywords("text", {"a": ["law"], "b": ["code"]})
    assert (
        dict(
            collect_sorted(
                make_documents_df(spark, enumerate(cases)).select("text", topic)
            )
        )
        == cases
    )
