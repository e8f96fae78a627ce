"""All addresses and numbers in these tests are synthetic or taken from published examples."""

import hashlib
import random
import re

from pyspark.sql.functions import lit

from tastevin.llm import jobs
from tastevin.llm.personal_data import (
    HIGH_CONFIDENCE_RECOGNIZERS,
    find_personal_data,
    redact,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, read_sample_rows
from tests.support import get_physical_plan, collect_sorted

CARD_NUMBER = "4111 1111 1111 1111"


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    luhn_terms = [
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(match)))
    ]
    return (
        16 <= len(luhn_terms) <= 19
        and sum(n // 10 + n % 10 for n in luhn_terms) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def plain_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def spans_by_text(spark, texts, *recognizers):
    result_df = find_personal_data(
        make_documents_df(spark, enumerate(texts)), *recognizers
    )
    return [row.spans for row in sorted(result_df.select("doc_id", "spans").collect())]


def test_job_matches_reference_patterns(spark, corpus_dir):
    expected = []
    for doc_id, text in read_sample_rows(corpus_dir, "documents", "doc_id", "text"):
        spans = plain_spans(text)
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES)
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialised_spans.encode()).hexdigest())
        )
    result_df = jobs.personal_data(spark, corpus_dir)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))
    assert sorted(collect_sorted(result_df.drop("spans"))) == sorted(expected)


def test_possessive_patterns_match_reference_on_fuzzed_texts(spark):
    rng = random.Random(1)
    fragments = [
        *"@@..-+ ()_a😀é\n",
        "1",
        "25",
        "256",
        "007",
        "a@b.c",
        "1.2.3",
        CARD_NUMBER,
        "+49 30 1234",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=40)) for _ in range(1500)),
    ]
    actual = spans_by_text(spark, texts, HIGH_CONFIDENCE_RECOGNIZERS)
    assert [[span[:3] for span in spans] for spans in actual] == list(
        map(plain_spans, texts)
    )


def test_handles_long_character_runs_and_many_spans(spark):
    texts = [
        "7" * 300_000,
        "a" * 300_000 + "@",
        "x@y" + ".z" * 100_000,
        "é a@b.org " * 10_000,
    ]
    assert [len(spans) for spans in spans_by_text(spark, texts)] == [0, 0, 1, 10_000]


def test_checksums_and_context_determine_matches_and_scores(spark):
    cases = {
        "pay DE89 3704 0044 0532 0130 00 now": [("iban", 0.8)],
        "IBAN GB82WEST12345698765432": [("iban", 1.0)],
        "IBAN GB83WEST12345698765432": [],
        "SSN: 078-05-1120": [("ssn", 0.6)],
        "part 078-05-1120": [],
        "Amex 3782 822463 10005": [("card_short", 0.6)],
        "3782 822463 10005": [],
        "call (212) 555-0123": [("phone_local", 0.6)],
        "call +1 (212) 555-0123": [("phone", 1.0)],
        "version 1.2.3.4": [("ip", 0.5)],
    }
    actual = spans_by_text(spark, cases)
    assert [[(span.kind, span.score) for span in spans] for spans in actual] == list(
        cases.values()
    )


def test_redaction_replaces_only_detected_spans(spark):
    cases = {
        "😀 a@b.org, 10.0.0.1.": "😀 [EMAIL], [IP].",
        "root@10.0.0.1 x": "[EMAIL] x",
        f"{CARD_NUMBER}@bank.example!": "[CARD]!",
        "+1 (212) 555-0123 4111111111111111": "[PHONE] [CARD]",
        "4111111111111111 4111111111111112": "[CARD] 4111111111111112",
        "a@b.org+49 30 123456": "[EMAIL][PHONE]",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    docs_df = make_documents_df(spark, enumerate(cases)).withColumn(
        "spans", lit("mine")
    )
    expected = [(i, text, "mine") for i, text in enumerate(cases.values())]
    assert sorted(collect_sorted(redact(docs_df))) == expected


def test_handles_duplicate_rows_null_ids_column_conflicts_and_empty_input(spark):
    docs_df = make_documents_df(spark, [(None, "a@b.org")] * 2).withColumn(
        "spans", lit(1)
    )
    assert (
        collect_sorted(find_personal_data(docs_df))
        == [(None, "a@b.org", [("email", 0, 7, 0.9)])] * 2
    )
    assert redact(make_documents_df(spark, [])).isEmpty()
