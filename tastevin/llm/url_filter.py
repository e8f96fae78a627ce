"""Allow or block URLs by rule, falling back to logistic regression on character n-grams.

Features, gradients and scores all use built-in Spark functions. The weights are embedded in the
query plan as one fixed-size array, so scoring URLs needs neither a join nor a shuffle.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    coalesce,
    col,
    concat,
    exp,
    explode,
    greatest,
    lit,
    log1p,
    lower,
    pmod,
    sequence,
    size,
    split,
    sqrt,
    when,
    xxhash64,
)

from tastevin.llm.expressions import bind
from tastevin.llm.urls import extract_host, extract_path
from tastevin.runtime import cached, materialize

NGRAM_LENGTHS = (3, 4, 5)


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for URLs on a host or its subdomains with path prefix ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError("A verdict is allow or block")

    @property
    def name(self) -> str:
        """The host and path, such as ``example.org/docs/``."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return a boolean column that is true where the rule matches."""
        host_matches = (host == self.host) | host.endswith(f".{self.host}")
        return host_matches & path.startswith(self.path)


@dataclass(frozen=True)
class UrlClassifier:
    """A logistic regression model with one weight per n-gram hash bucket and an intercept."""

    weights: Sequence[float]
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        buckets: int = 1 << 14,
        max_examples: int = 2_000,
        l2_penalty: float = 1e-4,
        max_steps: int = 30,
    ) -> "UrlClassifier":
        """Fit on ``url`` and the boolean label ``blocked``, weighting both classes equally.

        At most ``max_examples`` distinct rows per class are sampled by hash. Rows with a null are
        ignored, and with no examples every URL scores 0.5. Gradient descent uses the step sizes of
        Barzilai and Borwein (1988), and the model with the lowest observed loss is returned.
        """
        distinct = (
            examples.select("url", col("blocked").cast("boolean")).dropna().distinct()
        )
        blocked, allowed = (
            distinct.filter(condition)
            .orderBy(xxhash64("url"), "url")
            .limit(max_examples)
            for condition in ("blocked", "NOT blocked")
        )
        ngrams = _hash_ngrams(extract_host("url"), extract_path("url"), buckets).alias(
            "grams"
        )
        model = best_model = cls([0.0] * buckets)
        sample = materialize(blocked.union(allowed).select("blocked", ngrams))
        with cached(sample.coalesce(1)) as train_df:
            class_counts = dict(train_df.groupBy("blocked").count().collect())
            class_size = when(col("blocked"), class_counts.get(True, 1)).otherwise(
                class_counts.get(False, 1)
            )
            step_size, best_loss, prev_gradient = 4.0, math.inf, None
            for _ in range(max_steps if class_counts else 0):
                loss, gradient = model._loss_and_slopes(
                    train_df, 1 / class_size, l2_penalty
                )
                if loss < best_loss:
                    best_model, best_loss = model, loss
                if prev_gradient:
                    step_size = _next_step_size(step_size, prev_gradient, gradient)
                model, prev_gradient = model._moved(gradient, -step_size), gradient
        return best_model

    def transform(
        self, pages: DataFrame, rules: Sequence[Rule] = (), threshold: float = 0.5
    ) -> DataFrame:
        """Add or replace ``host``, ``path``, ``rule``, ``score`` and ``verdict`` based on ``url``.

        The longest matching rule applies, with ties going to the first. If no rule matches,
        ``rule`` is null and the URL is blocked when ``score`` exceeds ``threshold``. A null URL, or
        one without ``://``, has an empty host and path and is scored normally. All rows, including
        duplicates, and other columns are preserved, and URLs are never truncated.
        """
        host, path = col("host"), col("path")
        sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
        rule_names = (when(rule.fits(host, path), rule.name) for rule in sorted_rules)
        rule_verdicts = (
            when(col("rule") == rule.name, rule.verdict) for rule in sorted_rules
        )
        model_verdict = when(col("score") > threshold, "block").otherwise("allow")
        return (
            pages.withColumns(
                {"host": extract_host("url"), "path": extract_path("url")}
            )
            .withColumn("rule", coalesce(*rule_names, lit(None).cast("string")))
            .withColumn(
                "score",
                _sigmoid(self._margin(_hash_ngrams(host, path, len(self.weights)))),
            )
            .withColumn("verdict", coalesce(*rule_verdicts, model_verdict))
        )

    def _margin(self, ngrams: Column) -> Column:
        # A split string is constant-folded to one literal; an array needs thousands of expressions.
        weights_csv = ",".join(f"{weight:.6g}" for weight in self.weights)
        weights = split(lit(weights_csv), ",").cast("array<double>")
        total = aggregate(ngrams, lit(0.0), lambda acc, bucket: acc + weights[bucket])
        return self.intercept + total / sqrt(size(ngrams))

    def _loss_and_slopes(
        self, train_df: DataFrame, sample_weight: Column, l2_penalty: float
    ) -> tuple[float, list[float]]:
        """Return the L2-regularised log-loss and its gradient, with the intercept term last."""
        label = col("blocked").cast("int")
        margin = col("margin")
        error = sample_weight * (_sigmoid(margin) - label)
        intercept_index = len(self.weights)
        loss = greatest(margin, lit(0.0)) + log1p(exp(-F.abs(margin))) - label * margin
        terms = train_df.withColumn("margin", self._margin(col("grams"))).select(
            "grams", error.alias("error"), (sample_weight * loss).alias("loss")
        )
        feature_value = when(col("bucket") == intercept_index, 1.0).otherwise(
            1 / sqrt(size("grams"))
        )
        bucket_sums = (
            terms.withColumn("bucket", explode(array_append("grams", intercept_index)))
            .groupBy("bucket")
            .agg(
                F.sum(col("error") * feature_value).alias("slope"),
                F.sum("loss").alias("loss"),
            )
            .collect()
        )
        gradient = [*(l2_penalty * weight for weight in self.weights), 0.0]
        for bucket, derivative, _ in bucket_sums:
            gradient[bucket] += derivative
        return (
            max(bucket_sums).loss
            + l2_penalty / 2 * math.sumprod(self.weights, self.weights),
            gradient,
        )

    def _moved(self, direction: list[float], step_size: float) -> "UrlClassifier":
        weights = [
            weight + step_size * delta for weight, delta in zip(self.weights, direction)
        ]
        return replace(
            self, weights=weights, intercept=self.intercept + step_size * direction[-1]
        )


def _hash_ngrams(host: Column, path: Column, buckets: int) -> Column:
    """Hash the character n-grams of host and path into buckets.

    Each part gets start and end markers, and its hashes are salted with the part's name.
    """

    def hash_windows(name: str, chars: Column, length: int) -> Column:
        starts = sequence(lit(1), greatest(size(chars) - length + 1, lit(1)))
        return F.transform(
            starts,
            lambda start: pmod(
                F.hash(lit(name), F.slice(chars, start, length)), buckets
            ),
        )

    def hash_part(name: str, part: Column) -> Column:
        padded = split(concat(lit("^"), lower(part), lit("$")), "")
        return bind(
            padded,
            lambda chars: concat(
                *(hash_windows(name, chars, n) for n in NGRAM_LENGTHS)
            ),
        )

    return concat(hash_part("host", host), hash_part("path", path))


def _next_step_size(
    step_size: float, prev_gradient: list[float], gradient: list[float]
) -> float:
    delta = [previous - current for previous, current in zip(prev_gradient, gradient)]
    dot = math.sumprod(prev_gradient, delta)
    squared_norm = math.sumprod(delta, delta)
    return step_size * dot / squared_norm if dot > 0 and squared_norm > 0 else step_size


def _sigmoid(margin: Column) -> Column:
    return 1 / (1 + exp(-margin))
