"""Jobs that evaluate stored study and search predictions against the panel's grades."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tastevin.functions.numeric import finite_or_null, is_finite
from tastevin.models.calibration import fit_sigmoids
from tastevin.operators import comparison, metrics, roc
from tastevin.operators.prepare import with_label
from tastevin.runtime import run_concurrently
from tastevin.sources.catalog import read_table
from tastevin.sources.outputs import job_outputs

__all__ = [
    "align_predictions",
    "best_model",
    "classification_metrics",
    "comparison_report",
    "confusion_matrix",
    "cv_best_candidate",
    "cv_candidate_scores",
    "error_profile",
    "family_comparison",
    "label_cardinality",
    "leaderboard",
    "metrics_by_wine_type",
    "platt_calibration",
    "roc_auc_approx",
    "roc_curve",
    "roc_curve_approx",
]

STUDY_KEY = ["study_id"]
MODEL_KEY = ["study_id", "model"]
SEARCH_KEY = ["search_id"]
CANDIDATE_KEY = ["search_id", "candidate"]


def join_true_labels(predictions: DataFrame, grades: DataFrame) -> DataFrame:
    """Join already deduplicated predictions to true labels, dropping failed and ungraded ones."""
    return with_label(grades).join(
        predictions.filter("prediction IN (0, 1)"), "sample_id"
    )


def align_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid test prediction with its sample's true label."""
    return _load_labelled_predictions(spark, data_dir).select(
        *MODEL_KEY, "sample_id", "label", "prediction", "score"
    )


def label_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each study's test set size and whether it has both classes, as ROC curves require."""
    stack_expr = """stack(2, model, NULL, NULL, NULL, sample_id, label) AS (model, sample_id, label)"""
    distinct = (
        _load_labelled_predictions(spark, data_dir)
        .selectExpr("study_id", stack_expr)
        .distinct()
    )
    counts = distinct.groupBy("study_id").agg(
        count("model").alias("n_models"),
        count("sample_id").alias("n_samples"),
        F.sum("label").alias("n_positive"),
    )
    n_labels = expr("int(n_positive > 0) + int(n_positive < n_samples)")
    return counts.withColumns({"n_labels": n_labels, "is_binary": n_labels == 2})


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall, F1 and exact ROC AUC per study and model."""
    return metrics.evaluate(
        _load_labelled_predictions(spark, data_dir), MODEL_KEY
    ).select(*MODEL_KEY, "n", *metrics.METRICS)


def metrics_by_wine_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics per wine type to show where a pooled model underperforms."""
    by = [*MODEL_KEY, "wine_type"]
    predictions = _load_labelled_predictions(spark, data_dir).fillna(
        {"wine_type": "unknown"}
    )
    model_metrics = metrics.evaluate(predictions, by)
    return model_metrics.selectExpr(*by, "n", "tp + fn AS n_positive", *metrics.METRICS)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, as counts and as fractions of the true class."""
    return metrics.confusion_cells(_compute_outcome_metrics(spark, data_dir), MODEL_KEY)


def error_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each model produces more false positives or false negatives."""
    return metrics.error_tendency(_compute_outcome_metrics(spark, data_dir), MODEL_KEY)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC curve, dropping redundant points."""
    return roc.exact_roc_curve(_load_labelled_predictions(spark, data_dir), MODEL_KEY)


def roc_curve_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a 101-point ROC curve per model, small enough to plot for any test set size."""
    return roc.approximate_roc_curve(
        _load_labelled_predictions(spark, data_dir), MODEL_KEY
    )


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC within 0.002, using quantile sketches instead of ranking."""
    return roc.approximate_roc_auc(
        _load_labelled_predictions(spark, data_dir), MODEL_KEY
    )


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each study's models by test accuracy rounded to four decimal places."""
    ranked = comparison.rank_models(
        _compute_outcome_metrics(spark, data_dir), STUDY_KEY
    )
    return ranked.select(*MODEL_KEY, "model_pos", "n", "accuracy", "rank")


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study's best model and its accuracy."""
    return comparison.get_best_models(leaderboard(spark, data_dir), STUDY_KEY)


def family_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each study's non-linear models outperform its linear ones, and by how much."""
    return comparison.family_verdict(
        _compute_outcome_metrics(spark, data_dir), STUDY_KEY
    )


def comparison_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each study's ranked, formatted model comparison, best model and error tendencies."""
    model_metrics = metrics.evaluate(
        _load_labelled_predictions(spark, data_dir), MODEL_KEY
    )
    params = read_table(spark, data_dir, "study_models")
    with job_outputs(spark, "comparison_report", out_dir) as outputs:
        ranked = comparison.rank_models(
            model_metrics.join(params, MODEL_KEY, "left"), STUDY_KEY
        )
        results = outputs.table("results", ranked)
        report = comparison.format_comparison(results, STUDY_KEY)
        summary_tables = {
            "best_model": comparison.get_best_models(results, STUDY_KEY),
            "error_tendencies": metrics.error_tendency(results, MODEL_KEY),
        }
        write_report = partial(
            outputs.csv, "comparison", report.orderBy(*STUDY_KEY, "rank")
        )
        run_concurrently(spark, [write_report, partial(outputs.tables, summary_tables)])
    return report


def cv_candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each search's candidates by mean accuracy across their stored folds."""
    predictions = _read_deduplicated(spark, data_dir, "cv_predictions", CANDIDATE_KEY)
    labelled = join_true_labels(
        predictions, read_table(spark, data_dir, "panel_grades")
    )
    return comparison.rank_candidates(labelled, SEARCH_KEY)


def cv_best_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search's best candidate, if any, with the hyperparameters needed to refit it."""
    best = comparison.get_best_candidates(
        cv_candidate_scores(spark, data_dir), SEARCH_KEY
    )
    params = read_table(spark, data_dir, "search_candidates")
    return best.join(
        params.select(*CANDIDATE_KEY, "model", "params.*"), CANDIDATE_KEY, "left"
    )


def platt_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sigmoid per study that maps SVM margins to probabilities (Platt scaling)."""
    margins = _read_deduplicated(spark, data_dir, "oof_margins", STUDY_KEY).filter(
        is_finite("margin")
    )
    true_labels = with_label(read_table(spark, data_dir, "panel_grades"))
    return fit_sigmoids(margins.join(true_labels, "sample_id"), STUDY_KEY)


def _read_deduplicated(
    spark: SparkSession, data_dir: str, table: str, by: list[str]
) -> DataFrame:
    """Read a table and deduplicate it map-side first, so repeated rows cannot skew a join."""
    return read_table(spark, data_dir, table).dropDuplicates([*by, "sample_id"])


def _load_labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions = _read_deduplicated(spark, data_dir, "test_predictions", MODEL_KEY)
    labelled = join_true_labels(
        predictions, read_table(spark, data_dir, "panel_grades")
    )
    return labelled.withColumn("score", expr(finite_or_null("score")))


def _compute_outcome_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.with_rates(
        metrics.outcome_counts(_load_labelled_predictions(spark, data_dir), MODEL_KEY)
    )
