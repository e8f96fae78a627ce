"""Sample a corpus to match target token distributions across multiple dimensions.

Token counts are aggregated into cells, one per combination of dimension values (e.g. source,
language and topic). Iterative proportional fitting, or raking (Deming and Stephan, 1940), scales
the cell weights to each dimension's targets in turn. A cell's weight, capped at 1, is its sampling
probability. Only built-in Spark functions are used, and the documents themselves are not shuffled.
"""

import logging
import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    equal_null,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tastevin.llm.expressions import bind, or_empty
from tastevin.runtime import broadcast_if_small, materialize

log = logging.getLogger(__name__)

_SWEEPS_PER_JOB = 6
_CELLS_PER_TASK = 200_000
# Cap the weight of saturated cells to prevent overflow when a target is infeasible.
_MAX_WEIGHT = 1e12


@dataclass(frozen=True)
class Tempered:
    """Target shares proportional to ``tokens ** power``: 1 keeps the input mix, 0 is uniform."""

    power: float


# Either relative weights by value (unlisted values get 0) or a temperature-scaled distribution.
Target = Mapping[str | None, float] | Tempered


@dataclass(frozen=True)
class Mixture:
    """Sample a ``token_share`` fraction of all tokens to match ``targets``, keyed by column name.

    Sampling is without replacement. A value with fewer tokens than its target is fully sampled, and
    the shortfall is redistributed proportionally within its dimension. Raking converges when every
    target is met within the relative ``tolerance``. If targets conflict, it stops with a warning
    once the error plateaus or after ``max_sweeps``, and the last dimension has the closest fit.
    """

    targets: Mapping[str, Target]
    token_share: float = 0.5
    tolerance: float = 1e-4
    max_sweeps: int = 60
    seed: int = 42

    def __post_init__(self):
        if not self.targets or not 0 < self.token_share <= 1:
            raise ValueError("A mixture needs a target and a token share in (0, 1]")
        explicit_targets = (
            target
            for target in self.targets.values()
            if not isinstance(target, Tempered)
        )
        if any(
            not 0 <= weight < math.inf
            for target in explicit_targets
            for weight in target.values()
        ):
            raise ValueError("Target weights must be finite and not negative")

    def sample(self, documents: DataFrame, tokens_col: str = "n_tokens") -> DataFrame:
        """Add or replace the sampling ``probability`` and ``selected`` columns.

        Selection uses a seeded hash of ``doc_id``, so it is independent of partitioning. Rows with
        the same id, including null, get the same random value. Null is a regular dimension value.
        Null and negative token counts are treated as 0, and cells without tokens get probability 0.
        Duplicate rows each count, other columns are preserved, and empty input gives empty output.
        """
        cells = self.rake(documents, tokens_col)
        rates = cells.select(*self.targets, "probability")
        join_conditions = (
            equal_null(f"row.`{name}`", f"cell.`{name}`") for name in self.targets
        )
        rows = documents.drop("probability", "selected").alias("row")
        rates = broadcast_if_small(rates, cells.count()).alias("cell")
        random_value = (
            shiftrightunsigned(xxhash64(lit(self.seed), "row.doc_id"), 11) / 2.0**53
        )
        return rows.join(rates, reduce(and_, join_conditions)).select(
            "row.*",
            "cell.probability",
            (random_value < col("cell.probability")).alias("selected"),
        )

    def rake(self, documents: DataFrame, tokens_col: str = "n_tokens") -> DataFrame:
        """Return each cell's dimension values, ``cell_tokens`` and fitted ``probability``."""
        dimension_cols = [
            col(name).alias(f"value_{dim}") for dim, name in enumerate(self.targets)
        ]
        token_sum = (
            F.sum(greatest(col(tokens_col), lit(0))).cast("double").alias("tokens")
        )
        cells = materialize(documents.groupBy(*dimension_cols).agg(token_sum))
        n_cells, total_tokens = cells.agg(
            count("*"), zeroifnull(F.sum("tokens"))
        ).first()
        n_partitions = n_cells // _CELLS_PER_TASK + 1
        cells = cells.coalesce(n_partitions)
        weight = when(col("tokens") > 0, self.token_share).otherwise(0.0)
        weighted_cells = cells.withColumn("weight", weight)
        for dim, target in enumerate(self.targets.values()):
            budgets = _allocate_token_budget(
                cells, dim, target, total_tokens * self.token_share
            )
            budgets = broadcast_if_small(budgets, n_cells)
            weighted_cells = weighted_cells.join(
                budgets, equal_null(f"value_{dim}", "level")
            ).drop("level")

        error = math.inf
        for _ in range(math.ceil(self.max_sweeps / _SWEEPS_PER_JOB)):
            weighted_cells = materialize(
                self._sweeps(weighted_cells.coalesce(n_partitions))
            )
            previous_error = error
            error = weighted_cells.agg(zeroifnull(F.max("miss"))).first()[0]
            if (
                error <= self.tolerance
                or abs(previous_error - error) <= self.tolerance * error
            ):
                break
        if error > self.tolerance:
            log.warning(
                "The mixture misses a target by %.2f%% of its tokens", 100 * error
            )
        return weighted_cells.select(
            *(col(f"value_{dim}").alias(name) for dim, name in enumerate(self.targets)),
            col("tokens").alias("cell_tokens"),
            F.round(_sampling_probability(), 12).alias("probability"),
        )

    def _sweeps(self, cells: DataFrame) -> DataFrame:
        """Run a batch of raking iterations and store each cell's max relative error in ``miss``."""
        dimensions = range(len(self.targets))
        for dim in [*dimensions] * _SWEEPS_PER_JOB:
            scaled = zeroifnull(col("weight") * _scaling_factor(dim))
            cells = cells.withColumn("weight", least(scaled, lit(_MAX_WEIGHT)))
        errors = (
            F.abs(try_divide(_expected_tokens(dim), col(f"goal_{dim}")) - 1)
            for dim in dimensions
        )
        return cells.withColumn("miss", greatest(lit(0.0), *errors))


def topic_by_keywords(
    text: Column | str, keywords: Mapping[str, Sequence[str]], default: str = "general"
) -> Column:
    """Return the topic with the most whole-word keyword matches, ignoring ASCII case.

    Ties go to the topic listed first. Null texts and texts without matches get ``default``.
    """
    keyword_pattern = "|".join(map(re.escape, chain.from_iterable(keywords.values())))
    matches = regexp_extract_all(
        or_empty(text), lit(rf"(?i)(?<!\w)(?:{keyword_pattern})\b"), 0
    )

    def select_top_topic(words: Column) -> Column:
        def score_topic(rank: int, topic: str) -> Column:
            topic_keywords = [word.lower() for word in keywords[topic]]
            n_matches = size(
                F.filter(words, lambda word: lower(word).isin(topic_keywords))
            )
            return struct(n_matches, lit(-rank), lit(topic).alias("topic"))

        scores = array(
            *(score_topic(rank, topic) for rank, topic in enumerate(keywords))
        )
        return when(size(words) > 0, array_max(scores).topic).otherwise(default)

    return bind(matches, select_top_topic)


def _sampling_probability() -> Column:
    return least("weight", lit(1.0))


def _expected_tokens(dim: int) -> Column:
    """Sum the expected sampled tokens over all cells with the same value in dimension ``dim``."""
    return F.sum(col("tokens") * _sampling_probability()).over(
        Window.partitionBy(f"value_{dim}")
    )


def _scaling_factor(dim: int) -> Column:
    """Return the factor that scales a marginal to its target. Saturated cells cannot grow."""
    target_tokens = col(f"goal_{dim}")
    weight = col("weight")
    unsaturated = F.sum(when(weight < 1, col("tokens") * weight))
    growth = try_divide(
        target_tokens - _expected_tokens(dim),
        unsaturated.over(Window.partitionBy(f"value_{dim}")),
    )
    return greatest(1 + growth, try_divide(target_tokens, _expected_tokens(dim)))


def _allocate_token_budget(
    cells: DataFrame, dim: int, target: Target, budget: float
) -> DataFrame:
    """Allocate the budget across a dimension's levels, capping each at its available tokens."""
    tokens, share = col("tokens"), col("share")
    levels = cells.groupBy(col(f"value_{dim}").alias("level")).agg(
        F.sum(tokens).alias("tokens")
    )
    if isinstance(target, Tempered):
        target_share = when(tokens > 0, F.pow(tokens, target.power)).otherwise(0.0)
    else:
        level_weights = (
            when(col("level").eqNullSafe(key), float(weight))
            for key, weight in target.items()
        )
        target_share = coalesce(*level_weights, lit(0.0))
    # Water-filling: levels saturate in this order. For each level, assume all earlier levels are
    # saturated and split the remaining budget among the rest. The largest such rate is correct.
    saturation_window = Window.orderBy(
        try_divide(tokens, share).asc_nulls_last(), "level"
    )
    saturated_tokens = F.sum(tokens).over(
        saturation_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    saturated_share = F.sum(share).over(
        saturation_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    global_window = Window.partitionBy()
    remaining_share = F.sum(share).over(global_window) - zeroifnull(saturated_share)
    rate = when(
        share > 0, try_divide(budget - zeroifnull(saturated_tokens), remaining_share)
    )
    level_rates = levels.withColumn("share", target_share).withColumn("rate", rate)
    target_tokens = least(tokens, share * zeroifnull(F.max("rate").over(global_window)))
    return level_rates.select("level", target_tokens.alias(f"goal_{dim}"))
