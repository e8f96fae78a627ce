"""Toxicity scoring and toxic span detection with a word-level conditional random field (CRF).

Training runs in a single task on a bounded sample of labelled documents. Scoring is a plain scan.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    xxhash64,
)

from tastevin.llm.crf import ChainCrf, Chains
from tastevin.llm.lookups import coalesce_by_cores
from tastevin.llm.records import map_records
from tastevin.llm.symbols import (
    Words,
    segment_bounds,
    letter_alphabet,
    iter_text_chunks,
    segment_sums,
)
from tastevin.llm.token_labels import label_words
from tastevin.runtime import materialize, create_small_table

THRESHOLD = 0.3
# A word's features are the whole word and its prefixes of these lengths, so a stem seen with many
# different suffixes generalises to unseen ones.
PREFIX_LENGTHS = (3, 4, 5, 6, 7, 9)
# Words below this probability are not summed; otherwise length alone would make any text toxic.
_MIN_WORD_PROBABILITY = 0.2
_BATCH_BYTES = 1 << 17
_MODEL_SCHEMA = "weights binary, transitions array<double>, curve array<double>"
_RESULT_SCHEMA = "score double, spans array<struct<start:int,end:int>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger with a logistic calibration curve that maps evidence to a probability."""

    crf: ChainCrf
    intercept: float = 0.0
    slope: float = 0.0

    def transform(self, documents: DataFrame) -> DataFrame:
        """Add or replace the ``score`` and ``spans`` columns, computed over the full ``text``.

        ``score`` ranges from 0 to 1. A span is a run of words that each have a toxic probability
        above 0.5, given as ``start`` and exclusive ``end`` offsets in code points. Null texts and
        texts without words score 0. All rows, including duplicates, and other columns are preserved.
        """
        broadcast_weights = documents.sparkSession.sparkContext.broadcast(
            self.crf.weights
        )
        stripped_model = replace(self, crf=replace(self.crf, weights=None))

        @arrow_udf(_RESULT_SCHEMA)
        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = replace(
                stripped_model,
                crf=replace(stripped_model.crf, weights=broadcast_weights.value),
            )
            alphabet = letter_alphabet(digits=True)
            for texts in batches:
                word_chunks = (
                    Words.of(texts[chunk], alphabet)
                    for chunk in iter_text_chunks(texts)
                )
                yield pa.concat_arrays([model.judge(words) for words in word_chunks])

        scored = documents.withColumn("score", score_batches("text"))
        return scored.withColumns(
            {"score": col("score.score"), "spans": col("score.spans")}
        )

    def judge(self, words: Words) -> pa.StructArray:
        """Return the toxicity score and toxic spans of each text."""
        word_probs, _ = self.crf.marginals(
            Chains.of(words.hashes(PREFIX_LENGTHS), words.bounds)
        )
        evidence = _compute_evidence(word_probs, words.bounds)
        calibrated = _sigmoid(self.intercept + self.slope * np.log1p(evidence))
        # Cap the score at the probability that the text contains a toxic word.
        scores = np.minimum(calibrated, -np.expm1(-evidence))
        return pa.StructArray.from_arrays(
            [scores, _build_spans(word_probs > 0.5, words)], ["score", "spans"]
        )


@dataclass(frozen=True)
class ToxicityTrainer:
    """Trains a model on at most ``max_documents`` texts and ``max_chars`` characters per class."""

    max_documents: int = 5_000
    max_chars: int = 6_000_000
    seed: int = 42

    def fit(self, documents: DataFrame, labels: DataFrame) -> ToxicityModel:
        """Fit on the ``text`` of the documents whose ``toxic`` value in ``labels`` is 0 or 1.

        Null ids, labels and texts are ignored, and a document with both labels counts as toxic.
        Unless both classes are present, no word is learned as toxic and all scores are close to 0.
        """
        doc_labels = labels.filter(col("toxic").isin(0, 1)).groupBy("doc_id")
        doc_labels = doc_labels.agg((F.max("toxic") == 1).alias("toxic"))
        doc_labels = coalesce_by_cores(
            materialize(
                doc_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
            )
        )
        prevalence = doc_labels.agg(avg(col("toxic").cast("int"))).first()[0]
        fit = partial(self._fit_sample, prevalence)
        if not (
            model_rows := map_records(
                self.sample(documents, doc_labels), fit, _MODEL_SCHEMA
            ).collect()
        ):
            return ToxicityModel(ChainCrf.fit([]))
        ((weights, transitions, calibration),) = model_rows
        crf = ChainCrf(np.frombuffer(weights, np.float32), np.array(transitions))
        return ToxicityModel(crf, *calibration)

    def sample(self, documents: DataFrame, doc_labels: DataFrame) -> DataFrame:
        """Sample training texts into one partition, given one boolean ``toxic`` per ``doc_id``.

        Whole texts are selected in seeded hash order if they fit their class's character budget.
        Selection uses only text lengths, so no text beyond the limits is sent to the training task.
        """
        sort_keys = [xxhash64(lit(self.seed), "doc_id"), "doc_id"]
        toxic, non_toxic = (
            doc_labels.filter(condition).orderBy(*sort_keys).limit(self.max_documents)
            for condition in ("toxic", "NOT toxic")
        )
        eligible = documents.select("doc_id", "text").filter(
            octet_length("text") <= self.max_chars
        )
        grouped = eligible.join(broadcast(toxic.union(non_toxic)), "doc_id").groupBy(
            "doc_id", "toxic"
        )
        texts = coalesce_by_cores(
            materialize(grouped.agg(make_valid_utf8(F.min("text")).alias("text")))
        )
        lengths = sorted(texts.select(*sort_keys, "toxic", F.length("text")).collect())
        remaining_chars = [self.max_chars, self.max_chars]
        selected_ids = []
        for _, doc_id, label, length in lengths:
            if length <= remaining_chars[label]:
                remaining_chars[label] -= length
                selected_ids.append([doc_id])
        ids = broadcast(
            create_small_table(
                documents.sparkSession, selected_ids, texts.select("doc_id").schema
            )
        )
        return (
            texts.join(ids, "doc_id", "left_semi")
            .repartition(1)
            .sortWithinPartitions(*sort_keys)
        )

    def _fit_sample(self, prevalence: float, rows: Iterator[dict]) -> Iterator[dict]:
        """Derive word labels, then fit the CRF and the calibration curve."""
        sample = list(rows)
        texts = pa.array([row["text"] for row in sample])
        alphabet = letter_alphabet(digits=True)
        is_toxic = np.array([row["toxic"] for row in sample])
        word_chunks = (
            Words.of(texts[chunk], alphabet)
            for chunk in iter_text_chunks(texts, _BATCH_BYTES)
        )
        batches = [
            Chains.of(words.hashes(PREFIX_LENGTHS), words.bounds)
            for words in word_chunks
        ]
        crf = ChainCrf.fit(list(zip(batches, _word_labels(batches, is_toxic))))
        evidence = [
            _compute_evidence(crf.marginals(chains)[0], chains.bounds)
            for chains in batches
        ]
        yield {
            "weights": crf.weights.tobytes(),
            "transitions": crf.transitions,
            "curve": _fit_calibration_curve(
                np.concatenate(evidence), is_toxic, prevalence
            ),
        }


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows whose ``text`` scores below ``threshold``, preserving all input columns."""
    scored = model.transform(documents.select("text", struct("*").alias("row")))
    return scored.filter(col("score") < threshold).select("row.*")


def _word_labels(batches: list[Chains], is_toxic: np.ndarray) -> list[np.ndarray]:
    features = np.hstack([chains.slots for chains in batches])
    bounds = segment_bounds(
        np.concatenate([np.diff(chains.bounds) for chains in batches])
    )
    tags = label_words(features, bounds, is_toxic)
    return np.split(
        tags, np.cumsum([chains.bounds[-1] for chains in batches[:-1]], dtype=int)
    )


def _compute_evidence(word_probs: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return, for each text, the negative log-probability that its words are all non-toxic.

    Only the most probable word and words that reach ``_MIN_WORD_PROBABILITY`` are counted.
    """
    surprisals = -np.log1p(-word_probs.clip(max=1 - 1e-6))
    non_empty = bounds[1:] > bounds[:-1]
    evidence = segment_sums(surprisals * (word_probs >= _MIN_WORD_PROBABILITY), bounds)
    max_surprisals = np.maximum.reduceat(surprisals, bounds[:-1][non_empty])
    evidence[non_empty] = np.maximum(evidence[non_empty], max_surprisals)
    return evidence


def _build_spans(is_tagged: np.ndarray, words: Words) -> pa.ListArray:
    continues_span = np.append(is_tagged & np.roll(is_tagged, 1), False)
    continues_span[words.bounds] = False
    first_words = np.flatnonzero(is_tagged & ~continues_span[:-1])
    last_words = np.flatnonzero(is_tagged & ~continues_span[1:])
    bounds = np.searchsorted(first_words, words.bounds)
    text_starts = np.repeat(words.text_starts[:-1], np.diff(bounds))
    offsets = np.array(
        [words.starts[first_words] - text_starts, words.ends[last_words] - text_starts],
        np.int32,
    )
    return pa.ListArray.from_arrays(
        bounds, pa.StructArray.from_arrays(offsets, ["start", "end"])
    )


def _fit_calibration_curve(
    evidence: np.ndarray, is_toxic: np.ndarray, prevalence: float
) -> tuple[float, float]:
    """Fit a univariate ridge logistic regression, weighting classes by pre-sampling prevalence.

    Toxic texts in which the tagger detects nothing get zero weight, because they do not indicate
    how much evidence is sufficient.
    """
    inputs = np.column_stack([np.ones(len(is_toxic)), np.log1p(evidence)])
    class_fractions = np.where(is_toxic, is_toxic.mean(), 1 - is_toxic.mean())
    weights = np.where(is_toxic, prevalence, 1 - prevalence) / class_fractions
    weights *= ~is_toxic | (evidence >= _MIN_WORD_PROBABILITY)
    ridge = np.diag([0.01, 0.1])
    coefficients = np.zeros(2)
    for _ in range(30):
        probs = _sigmoid(inputs @ coefficients)
        gradient = inputs.T @ (weights * (probs - is_toxic)) + ridge @ coefficients
        hessian = (inputs.T * weights * probs * (1 - probs)) @ inputs + ridge
        coefficients -= np.linalg.solve(hessian, gradient)
    return float(coefficients[0]), max(float(coefficients[1]), 0.0)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
