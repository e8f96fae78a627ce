"""Ranking the models of a study, and the candidates of a parameter search."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    dense_rank,
    expr,
    get,
    lit,
    min_by,
    upper,
    when,
)

from tastevin.functions.numeric import quoted
from tastevin.functions.text import metric_text, settings_text
from tastevin.operators.metrics import METRICS
from tastevin.operators.ordering import with_rank

# The classifiers of a study and their families, in the order that breaks ties.
FAMILIES = {
    "logistic": "linear",
    "lda": "linear",
    "svm": "nonlinear",
    "knn": "nonlinear",
    "nn": "nonlinear",
}
# Every setting that a classifier can be tuned on, with its type.
SETTING_TYPES = {
    "c": "double",
    "gamma": "double",
    "n_neighbors": "int",
    "weights": "string",
    "metric": "string",
    "hidden_layer_sizes": "array<int>",
    "alpha": "double",
    "learning_rate_init": "double",
}
SETTINGS = (
    "struct<"
    + ", ".join(f"{name}: {kind}" for name, kind in SETTING_TYPES.items())
    + ">"
)
# Models are compared at the precision that reports show.
REPORT_DECIMALS = 4
# Candidates are compared at a precision that hides only the order of summation.
SEARCH_DECIMALS = 12


def with_family(models: DataFrame) -> DataFrame:
    """Add ``model_pos`` and ``family``. An unknown ``model`` comes last and has no family."""
    found = array_position(lit(list(FAMILIES)), col("model")).cast("int")
    return models.withColumn(
        "model_pos", when(found > 0, found - 1).otherwise(len(FAMILIES))
    ).withColumn("family", get(lit(list(FAMILIES.values())), "model_pos"))


def rank_models(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rank each study's models by the accuracy that a report shows, ties in registry order."""
    shown = F.round("accuracy", REPORT_DECIMALS)
    return with_rank(with_family(metrics), by, shown.desc(), "model_pos", "model")


def get_best_models(ranked: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each study's first model as reports name it, its accuracy and the size of the field."""
    return ranked.groupBy(*by).agg(
        upper(min_by("model", "rank")).alias("model"),
        F.round(min_by("accuracy", "rank"), REPORT_DECIMALS).alias("accuracy"),
        count("*").alias("n_models"),
    )


def family_verdict(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Whether a study's best non-linear model beats its best linear one, and by how many percent.

    Accuracies are not rounded here, and a tie goes to the simpler family.
    """
    best = (
        with_family(metrics)
        .groupBy(*by)
        .agg(
            expr("max(accuracy) FILTER (WHERE family = 'linear') AS best_linear"),
            expr("max(accuracy) FILTER (WHERE family = 'nonlinear') AS best_nonlinear"),
        )
    )
    lead = "(best_nonlinear - best_linear)"
    return best.selectExpr(
        "*",
        f"CASE WHEN {lead} > 0 THEN 'nonlinear' WHEN {lead} <= 0 THEN 'linear' END AS winner",
        f"if({lead} > 0, try_divide(100 * {lead}, best_linear), NULL) AS gain_pct",
    )


def format_comparison(ranked: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Ranked models, which carry their settings in ``params``, in the wording of a report."""
    return ranked.selectExpr(
        *map(quoted, by),
        "rank",
        "upper(model) AS model",
        *(f"{metric_text(metric)} AS {metric}" for metric in METRICS),
        f"{settings_text('model', 'params')} AS params",
    )


def rank_candidates(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rank each search's candidates by the unweighted mean of their fold accuracies.

    ``predictions`` are out-of-fold, with ``candidate`` and ``fold``. A candidate that lacks one of
    its search's folds has failed: its mean is null and it ranks last.
    """
    search = Window.partitionBy(*by)
    folds = (
        predictions.groupBy(*by, "candidate", "fold")
        .agg(count("*").alias("n"), expr("avg(int(prediction = label)) AS accuracy"))
        .withColumn("fold_no", dense_rank().over(search.orderBy("fold")))
        .withColumn("search_folds", F.max("fold_no").over(search))
    )
    candidates = folds.groupBy(*by, "candidate").agg(
        F.sum("n").alias("n_rows"),
        expr("int(count(*)) AS n_folds"),
        expr("if(count(*) = max(search_folds), avg(accuracy), NULL) AS mean_accuracy"),
    )
    return with_rank(
        candidates, by, F.round("mean_accuracy", SEARCH_DECIMALS).desc(), "candidate"
    )


def get_best_candidates(ranked: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The winner of each search that has one, and how many candidates share its score."""
    score = F.round("mean_accuracy", SEARCH_DECIMALS)
    return (
        ranked.withColumn("leads", score == F.max(score).over(Window.partitionBy(*by)))
        .filter("leads")
        .groupBy(*by)
        .agg(
            F.min("candidate").alias("candidate"),
            min_by("mean_accuracy", "candidate").alias("mean_accuracy"),
            count("*").alias("n_tied"),
        )
    )
