"""Binary classification metrics. Each function evaluates all ``by`` groups in one pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr

from tastevin.functions.numeric import quoted, ratio_or_zero
from tastevin.operators.ordering import with_sorted_runs
from tastevin.operators.roc import exact_roc_auc

# The cells of a confusion matrix, as (label, prediction).
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "tn": (0, 0), "fn": (1, 0)}
RATES = {
    "accuracy": ratio_or_zero("tp + tn", "tp + fp + tn + fn"),
    "precision": ratio_or_zero("tp", "tp + fp"),
    "recall": ratio_or_zero("tp", "tp + fn"),
    "f1": ratio_or_zero("2 * tp", "2 * tp + fp + fn"),
}
METRICS = (*RATES, "roc_auc")


def outcome_counts(
    predictions_df: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Count ``tp``, ``fp``, ``tn`` and ``fn`` per group, and compute any ``extra_aggs``."""
    count_exprs = [
        expr(f"count_if(label = {label} AND prediction = {prediction}) AS {cell}")
        for cell, (label, prediction) in CONFUSION_CELLS.items()
    ]
    return predictions_df.groupBy(*by).agg(*count_exprs, *extra_aggs)


def with_rates(counts_df: DataFrame) -> DataFrame:
    """Add ``n``, accuracy, precision, recall and F1 to confusion counts; undefined rates are 0."""
    rate_exprs = (f"{formula} AS {name}" for name, formula in RATES.items())
    return counts_df.selectExpr("*", "tp + fp + tn + fn AS n", *rate_exprs)


def evaluate(predictions_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute confusion counts, rates and the exact ``roc_auc`` per group.

    Rows with a null score are excluded only from the AUC, which is null unless the scored rows
    contain both classes.
    """
    score_counts_df = outcome_counts(predictions_df, [*by, "score"]).selectExpr(
        "*",
        "if(score IS NULL, 0, tp + fn) AS n_pos",
        "if(score IS NULL, 0, fp + tn) AS n_neg",
    )
    runs_df = with_sorted_runs(score_counts_df, by, desc("score"))
    return with_rates(
        exact_roc_auc(runs_df, by, carry=list(CONFUSION_CELLS)).drop("n_pos", "n_neg")
    )


def confusion_cells(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot confusion counts to four rows per group, each with its ``share`` of the true class."""
    cells = ", ".join(
        f"{label}, {prediction}, {cell}"
        for cell, (label, prediction) in CONFUSION_CELLS.items()
    )
    return counts_df.selectExpr(
        "*", f"stack(4, {cells}) AS (label, prediction, cell)"
    ).selectExpr(
        *map(quoted, by),
        "label",
        "prediction",
        "cell AS n",
        "try_divide(cell, if(label = 1, tp + fn, fp + tn)) AS share",
    )


def error_tendency(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return confusion counts with a ``verdict`` column naming the more frequent error type."""
    verdict_sql = """CASE WHEN fp > fn THEN 'more_false_positives'
                      WHEN fn > fp THEN 'more_false_negatives'
                      ELSE 'balanced' END AS verdict"""
    return counts_df.selectExpr(*map(quoted, by), *CONFUSION_CELLS, verdict_sql)
