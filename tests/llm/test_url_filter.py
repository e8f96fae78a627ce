"""All hosts in these tests are synthetic."""

import re

import pytest
from pyspark.sql.functions import col, lit

from tastevin.llm.url_filter import Rule, UrlClassifier
from tastevin.llm.urls import surt_key
from tastevin.runtime import create_small_table
from tests.llm.corpora import TextGenerator
from tests.support import get_physical_plan, collect_sorted


def make_urls_df(spark, urls):
    return create_small_table(spark, [(url,) for url in urls], "url string")


def make_labelled_urls_df(spark, rows):
    return create_small_table(spark, rows, "url string, blocked boolean")


def test_classifier_generalises_to_unseen_hosts(spark):
    generator, rows = TextGenerator(), []
    for i in range(900):
        site, page = generator.words(2)
        site = site + "-jackpot" * (i % 10 == 0)
        page = page + "/xxx-videos" * (i % 10 == 1)
        rows.append((f"https://{site}.example/{page}", i % 10 < 2))
    classifier = UrlClassifier.fit(
        make_labelled_urls_df(spark, [*rows[:600] * 2, (None, True), ("x", None)])
    )
    classified_df = classifier.transform(make_labelled_urls_df(spark, rows[600:]))
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(classified_df))
    assert (
        classified_df.filter(col("blocked") != (col("verdict") == "block")).count() <= 3
    )


def test_verdict_uses_longest_matching_rule_and_falls_back_to_score(spark):
    rules = [
        Rule("block", "org", "/"),
        Rule("allow", "a.org", "/x"),
        Rule("block", "a.org", "/x"),
    ]
    cases = {
        "HTTP://Sub.A.ORG/xY?q=/z#f": ("sub.a.org", "/xY", "a.org/x", "allow"),
        "http://ba.org/x": ("ba.org", "/x", "org/", "block"),
        "http://a.org?u=http://b.org/": ("a.org", "", None, "block"),
        "http://É.org:80/\n": ("É.org:80", "/\n", None, "block"),
        "http://a.org/x"
        + "é" * 100_000: ("a.org", "/x" + "é" * 100_000, "a.org/x", "allow"),
        **dict.fromkeys(["a.org/x", "", None], ("", "", None, "block")),
    }
    urls_df = make_urls_df(spark, [*cases] * 2).withColumns(
        {"host": lit(1), "score": lit("mine")}
    )
    classified_df = UrlClassifier([0.0] * 8, intercept=1.0).transform(urls_df, rules)
    actual = collect_sorted(
        classified_df.select("url", "host", "path", "rule", "verdict")
    )
    assert (
        len(actual) == 2 * len(cases)
        and {url: tuple(rest) for url, *rest in actual} == cases
    )


def test_empty_training_set_allows_urls_with_neutral_score(spark):
    classifier = UrlClassifier.fit(make_labelled_urls_df(spark, []))
    classified_df = classifier.transform(make_urls_df(spark, ["http://a.example/"]))
    assert collect_sorted(classified_df.select("score", "verdict")) == [(0.5, "allow")]
    assert classifier.transform(make_urls_df(spark, [])).collect() == []


def test_rule_rejects_unknown_verdict():
    with pytest.raises(ValueError, match="allow or block"):
        Rule("deny", "org")


def test_surt_key_reverses_host(spark):
    cases = {
        "https://me@WWW.Docs.Example.org:8080/A?b=1#top": "org,example,docs)/A?b=1",
        "http://example.org": "org,example)/",
        None: ")/",
    }
    assert (
        dict(collect_sorted(make_urls_df(spark, cases).select("url", surt_key("url"))))
        == cases
    )
