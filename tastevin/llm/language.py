"""Language identification by the lowest cross-entropy per character, with calibrated rejection."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    arrow_udf,
    avg,
    ceil,
    col,
    exp,
    get,
    lit,
    log,
    percentile,
    sqrt,
    try_divide,
    when,
)

from tastevin.llm import kneser_ney
from tastevin.llm.symbols import iter_text_chunks
from tastevin.runtime import materialize

UNDETERMINED = "und"
# Above roughly this many symbols, topic affects cross-entropy more than sampling noise does.
_MIN_STABLE_SYMBOLS = 200
# Without this minimum, models that overfit a small training set would reject all unseen text.
_MIN_ENTROPY_LIMIT = 8.0
_INVERSE_TEMPERATURES = [2.0**-step for step in range(11)]


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language character models and their calibration parameters.

    ``usual`` is each language's mean training cross-entropy. A text is rejected if it exceeds that
    by more than ``limit``, on a scale that widens for short texts. ``sharpness`` is the inverse
    temperature that turns likelihoods, which assume independent characters, into probabilities.
    """

    models: Mapping[str, kneser_ney.CharacterModel]
    usual: Mapping[str, float] = field(default_factory=dict)
    limit: float = _MIN_ENTROPY_LIMIT
    sharpness: float = 1.0

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        false_rejection_rate: float = 0.005,
        max_ngrams: int = 2_000_000,
    ) -> "LanguageIdentifier":
        """Fit and calibrate on every ``text`` that has a ``lang`` and at least one letter.

        At most a ``false_rejection_rate`` fraction of them would be rejected. ``max_ngrams`` limits
        the model size, not the data counted. Rows are not deduplicated.
        """
        examples = examples.select("lang", "text").dropna()
        fitted = cls(kneser_ney.fit_models(examples, max_ngrams))
        return (
            fitted._calibrated(examples, false_rejection_rate)
            if fitted.models
            else fitted
        )

    def transform(self, documents: DataFrame) -> DataFrame:
        """Add or replace the prediction columns using the full ``text``, preserving all rows.

        ``nearest`` is the language with the lowest ``cross_entropy``, with ties broken by name, and
        ``score`` is its posterior among the trained languages. ``language`` equals ``nearest``, or
        ``und`` if the text is rejected. If the text is null or has no letters, or there are no
        models, both are ``und``, the score is 0 and the cross-entropy is null.
        """
        is_scorable = (col("score.n_symbols") > 0) & lit(bool(self.models))
        nearest = when(
            is_scorable, _value_for_best_model(list(self.models), "string")
        ).otherwise(UNDETERMINED)
        score = when(is_scorable, _posterior(_min_entropy(), self.sharpness)).otherwise(
            0.0
        )
        return self._measured(documents).withColumns(
            {
                "language": when(self._excess() <= self.limit, nearest).otherwise(
                    UNDETERMINED
                ),
                "nearest": nearest,
                "cross_entropy": when(is_scorable, _min_entropy()),
                "score": score,
            }
        )

    def _measured(self, documents: DataFrame) -> DataFrame:
        """Add a ``score`` struct column with ``n_symbols`` and the per-model ``entropies``."""
        pickled_models = cloudpickle.dumps(list(self.models.values()))
        broadcast_models = documents.sparkSession.sparkContext.broadcast(pickled_models)

        @arrow_udf("n_symbols bigint, entropies array<double>")
        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            models = cloudpickle.loads(broadcast_models.value)
            alphabet = kneser_ney.model_alphabet()
            for texts in batches:
                chunks = iter_text_chunks(texts, kneser_ney.CHUNK_BYTES)
                yield pa.concat_arrays(
                    [_score_texts(models, texts[chunk], alphabet) for chunk in chunks]
                )

        return documents.withColumn("score", score_batches("text"))

    def _excess(self) -> Column:
        mean_entropy = _value_for_best_model(
            [self.usual.get(lang, 0.0) for lang in self.models], "double"
        )
        scale = sqrt(try_divide(lit(1), "score.n_symbols") + 1 / _MIN_STABLE_SYMBOLS)
        return (_min_entropy() - mean_entropy) / scale

    def _calibrated(
        self, examples: DataFrame, false_rejection_rate: float
    ) -> "LanguageIdentifier":
        position = array_position(lit(list(self.models)), col("lang")).cast("int")
        scored = self._measured(examples).select(
            "lang", "score", get("score.entropies", position - 1).alias("own")
        )
        scored = materialize(scored).filter("score.n_symbols > 0 AND own IS NOT NULL")
        mean_entropies = scored.groupBy("lang").agg(F.round(avg("own"), 6)).collect()
        centered = replace(self, usual=dict(mean_entropies))
        # Rounding leaves few distinct values, so the exact percentile needs little memory.
        threshold = percentile(
            ceil(centered._excess() * 10) / 10, 1 - false_rejection_rate
        )
        posteriors = (
            _posterior(col("own"), inverse_temp)
            for inverse_temp in _INVERSE_TEMPERATURES
        )
        losses = (F.round(-avg(log(posterior + 1e-9)), 9) for posterior in posteriors)
        threshold, losses = scored.agg(threshold, array(*losses)).first()
        best_inverse_temp = _INVERSE_TEMPERATURES[losses.index(min(losses))]
        return replace(
            centered,
            limit=max(threshold, _MIN_ENTROPY_LIMIT),
            sharpness=best_inverse_temp,
        )


def _score_texts(
    models: list[kneser_ney.CharacterModel], texts: pa.Array, alphabet: np.ndarray
) -> pa.StructArray:
    ngrams, offsets = kneser_ney.extract_ngrams(texts, alphabet)
    entropies = kneser_ney.cross_entropies(models, ngrams, offsets)
    by_text = pa.ListArray.from_arrays(
        np.arange(len(offsets)) * len(models), entropies.ravel()
    )
    return pa.StructArray.from_arrays(
        [np.diff(offsets), by_text], ["n_symbols", "entropies"]
    )


def _min_entropy() -> Column:
    return array_min("score.entropies")


def _value_for_best_model(values: list, data_type: str) -> Column:
    position = array_position("score.entropies", _min_entropy()).cast("int")
    return get(array(*map(lit, values)).cast(f"array<{data_type}>"), position - 1)


def _posterior(entropy: Column, inverse_temp: float) -> Column:
    def odds(model_entropy: Column) -> Column:
        return exp(
            (_min_entropy() - model_entropy) * col("score.n_symbols") * inverse_temp
        )

    return odds(entropy) / aggregate(
        "score.entropies", lit(0.0), lambda acc, x: acc + odds(x)
    )
