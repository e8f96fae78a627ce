"""Detect and redact personal data (PII) using only built-in Spark functions, without a shuffle.

A regex finds candidate spans, a validator filters them, and context words adjust their confidence
scores. Patterns use possessive quantifiers and only match from the start of a character run, which
keeps matching time linear and stack depth constant on any input.
"""

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    col,
    concat,
    concat_ws,
    forall,
    format_string,
    greatest,
    instr,
    least,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    zip_with,
)

from tastevin.llm.expressions import bind, or_empty, exclusive_scan

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
SUPPORT, DOUBT = 0.3, 0.2
_SPANS_TYPE = "array<struct<kind:string,start:int,end:int,score:double>>"


@dataclass(frozen=True)
class Recognizer:
    """A regex-based recognizer for one type of PII.

    ``pattern`` is matched left to right without overlap, and matches that fail ``is_valid`` are
    dropped. The base ``score`` increases by ``SUPPORT`` if a ``supporting`` word occurs within
    ``CONTEXT_CHARS``, and decreases by ``DOUBT`` if a ``doubting`` word does. ``trigger`` is a
    cheap prefilter pattern: texts that do not contain it are skipped.
    """

    kind: str
    pattern: str
    score: float
    is_valid: Callable[[Column], Column] | None = None
    supporting: Sequence[str] = ()
    doubting: Sequence[str] = ()
    trigger: str = "[0-9]"

    def spans(self, text: Column) -> Column:
        """Return valid matches in order, as ``(kind, start, end, score)`` structs."""

        def locate_matches(matches: Column) -> Column:
            spans = bind(
                split(text, self.pattern), lambda gaps: self._located(matches, gaps)
            )
            return when(size(matches) > 0, spans).otherwise(_empty_spans())

        return bind(regexp_extract_all(text, lit(self.pattern), 0), locate_matches)

    def _located(self, matches: Column, gaps: Column) -> Column:
        """Build validated spans, computing offsets from cumulative match and gap lengths."""

        def build_span(offset: Column, i: Column) -> Column:
            start = offset + F.length(gaps[i])
            span = struct(
                lit(self.kind).alias("kind"),
                start.alias("start"),
                (start + F.length(matches[i])).alias("end"),
                self._score(gaps[i], gaps[i + 1]).alias("score"),
            )
            return when(self.is_valid(matches[i]), span) if self.is_valid else span

        lengths = transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        spans = transform(
            exclusive_scan(lengths, lambda acc, length: acc + length), build_span
        )
        return F.filter(spans, lambda span: span.isNotNull())

    def _score(self, before: Column, after: Column) -> Column:
        window_size = lit(CONTEXT_CHARS)
        context = concat_ws(
            " ", substr(before, -window_size), substr(after, lit(1), window_size)
        )
        score = lit(self.score)
        for words, adjustment in ((self.supporting, SUPPORT), (self.doubting, -DOUBT)):
            if words:
                has_context_word = context.rlike(rf"(?iu)\b({'|'.join(words)})\b")
                score += when(has_context_word, adjustment).otherwise(0)
        return F.round(greatest(least(score, lit(1.0)), lit(0.0)), 6)


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def has_digits(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    """Return a validator that checks the digit count against an inclusive range."""
    return lambda match: F.length(_extract_digits(match)).between(
        min_digits, max_digits
    )


def passes_luhn(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    """Return a validator that checks the digit count and the Luhn checksum."""
    has_valid_length = has_digits(min_digits, max_digits)
    return lambda match: has_valid_length(match) & call_function(
        "luhn_check", _extract_digits(match)
    )


def passes_mod_97(match: Column) -> Column:
    """Validate an IBAN checksum: move the first four characters last and check that mod 97 is 1."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = instr(lit(string.digits + string.ascii_uppercase), character) - 1
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    rotated = regexp_replace(replace(match, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def is_ip_address(match: Column) -> Column:
    """Check that every octet of an IPv4 candidate is at most 255."""
    return forall(split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


_CARD_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "karte",
    "carte",
    "tarjeta",
)
_PHONE_WORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_SERIAL_WORDS = ("order", "invoice", "serial", "tracking", "isbn")

# Distinctive formats whose scores never fall below MIN_SCORE, regardless of context.
HIGH_CONFIDENCE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        supporting=("email", "mail", "contact", "courriel", "correo"),
        trigger="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.7,
        is_ip_address,
        supporting=("ip", "address", "host", "client", "login"),
        doubting=("version", "release", "section"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.8,
        passes_luhn(16, 19),
        _CARD_WORDS,
        _SERIAL_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.7,
        has_digits(8, 15),
        _PHONE_WORDS,
        _SERIAL_WORDS,
    ),
)
RECOGNIZERS = (
    *HIGH_CONFIDENCE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)\b",
        0.8,
        passes_mod_97,
        supporting=("iban", "account", "bank", "konto", "compte", "cuenta"),
    ),
    # Fallbacks for when the patterns above also consume an adjacent number and fail validation.
    Recognizer(
        "card_joined",
        r"(?<![0-9])[0-9]{16}(?![0-9])(?:(?=[ -][0-9])|(?<=[0-9][ -][0-9]{16}))",
        0.6,
        passes_luhn(16, 16),
        _CARD_WORDS,
        _SERIAL_WORDS,
    ),
    Recognizer(
        "phone_joined",
        r"\+[0-9]{1,3} ?\([0-9]{3}\) ?[0-9]{3}[ -][0-9]{4}(?=(?:[ .-]++[0-9])(?:[ .-]*+[0-9]){4})",
        0.6,
        supporting=_PHONE_WORDS,
    ),
    # Ambiguous numeric formats that need a supporting context word to reach MIN_SCORE.
    Recognizer(
        "ssn",
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        0.3,
        supporting=("ssn", "social security"),
    ),
    Recognizer(
        "card_short",
        r"(?<![0-9][ -]?)[3-6](?:[ -]?[0-9])++",
        0.3,
        passes_luhn(13, 15),
        _CARD_WORDS,
        _SERIAL_WORDS,
    ),
    Recognizer(
        "phone_local",
        r"(?<![0-9+][ (.-]{0,2})(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        0.3,
        supporting=_PHONE_WORDS,
        doubting=_SERIAL_WORDS,
    ),
)


def find_pii_spans(
    text: Column | str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return PII spans scoring at least ``min_score``, ordered by recognizer, then start offset.

    Offsets are in code points and ends are exclusive. Spans of different kinds may overlap.
    """
    text = or_empty(text)
    triggers = sorted({recognizer.trigger for recognizer in recognizers})

    def run_recognizers(triggered: Column) -> Column:
        span_arrays = (
            when(
                triggered[triggers.index(recognizer.trigger)], recognizer.spans(text)
            ).otherwise(_empty_spans())
            for recognizer in recognizers
        )
        return F.filter(concat(*span_arrays), lambda span: span.score >= min_score)

    return bind(array(*map(text.rlike, triggers)), run_recognizers)


def find_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add or replace the ``spans`` column by applying ``find_pii_spans`` to ``text``.

    All rows, including duplicates, and all other columns are preserved. Null and empty texts have
    no spans, and texts are never truncated.
    """
    return documents.withColumn("spans", find_pii_spans("text", recognizers, min_score))


def redact(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace PII in ``text`` with markers such as ``[EMAIL]``.

    Overlapping spans are merged and use the earliest span's marker, with ties going to the longest.
    Null texts, texts without spans and all other columns are unchanged.
    """
    text = col("text")
    redacted = bind(
        find_pii_spans(text, recognizers, min_score),
        lambda spans: when(
            size(spans) > 0, _replace_spans_with_markers(text, spans)
        ).otherwise(text),
    )
    return documents.withColumn("text", redacted)


def _replace_spans_with_markers(text: Column, spans: Column) -> Column:
    def build_edit(start: Column, end: Column, marker: Column) -> Column:
        return struct(
            start.alias("start"),
            (-end).alias("rank"),
            end.alias("end"),
            marker.alias("marker"),
        )

    def apply_edits(edits: Column, characters: Column) -> Column:
        def render_segment(edit: Column, offset: Column) -> Column:
            gap = array_join(F.slice(characters, offset + 1, edit.start - offset), "")
            return when(edit.start >= offset, concat(gap, edit.marker))

        offsets = exclusive_scan(edits.end, lambda max_end, end: greatest(max_end, end))
        return array_join(zip_with(edits, offsets, render_segment), "")

    def format_marker(span: Column) -> Column:
        return format_string("[%S]", substring_index(span.kind, "_", 1))

    span_edits = transform(
        spans, lambda span: build_edit(span.start, span.end, format_marker(span))
    )
    sentinel = array(build_edit(F.length(text), F.length(text), lit("")))
    # A character array has constant-time indexing, whereas a string is scanned from the start.
    return bind(
        concat(sort_array(span_edits), sentinel),
        lambda edits: bind(
            split(text, ""), lambda characters: apply_edits(edits, characters)
        ),
    )


def _empty_spans() -> Column:
    return array().cast(_SPANS_TYPE)
