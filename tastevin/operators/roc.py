"""Exact and approximate ROC curves and ROC AUC.

Both methods operate on *steps*: one row per distinct ``score`` in a group, with its positive and
negative row counts, ``n_pos`` and ``n_neg``. Tied scores are thus aggregated before any shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    lead,
    row_number,
    sequence,
    struct,
)

from tastevin.functions.numeric import INFINITY, quoted
from tastevin.operators.ordering import (
    with_sorted_runs,
    compute_run_offsets,
    cumulative_window,
)
from tastevin.runtime import materialize

# Each class is approximated by this many quantiles, with relative rank error 1 / SKETCH_ACCURACY.
# The total rank error per class is at most 0.0005 + 0.0002, so the AUC error is at most 0.0014.
SKETCH_POINTS = 1000
SKETCH_ACCURACY = 5000


def exact_roc_auc(
    runs: DataFrame, by: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact ``roc_auc`` per group from runs of steps sorted by descending score.

    AUC is the fraction of correctly ordered positive-negative pairs, with ties counting as half.
    Pairs are counted without being materialized. The ``carry`` columns are also summed per group.
    """
    run_counts = _merge_pair_counts(
        _with_tied_pairs(runs), [*by, "run"], desc("score"), carry
    )
    return _with_roc_auc(_merge_pair_counts(run_counts, by, "run", carry))


def exact_roc_curve(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC curve for each group whose scored rows contain both classes.

    Point 0 is the origin, at an infinite threshold. Among the remaining points, an interior point
    is dropped when its incoming and outgoing steps are equal.
    """
    steps = (
        predictions.filter("score IS NOT NULL")
        .groupBy(*by, "score")
        .agg(expr("count_if(label = 1) AS n_pos"), expr("count_if(label = 0) AS n_neg"))
    )
    runs = materialize(_curves_within_runs(with_sorted_runs(steps, by, desc("score"))))
    point = """named_struct(
        'point_no', 1 + kept_before + inner_before + int(place > 1 AND keeps_first),
        'threshold', score, 'fp', n_neg_before + fp, 'tp', n_pos_before + tp)"""
    origin = (
        f"named_struct('point_no', 0L, 'threshold', {INFINITY}, 'fp', 0L, 'tp', 0L)"
    )
    return (
        runs.join(_run_boundaries(runs, by), "run")
        .filter(
            "CASE WHEN place = 1 THEN keeps_first ELSE coalesce(turns, keeps_last) END"
        )
        .selectExpr(
            *map(quoted, by),
            "n_pos_total",
            "n_neg_total",
            f"inline(if(opens AND place = 1, array({origin}, {point}), array({point})))",
        )
        .selectExpr("*", "fp / n_neg_total AS fpr", "tp / n_pos_total AS tpr")
        .drop("n_pos_total", "n_neg_total")
    )


def approximate_roc_auc(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``roc_auc`` within 0.002 and exact scored-row counts per class, without ranking."""
    steps = _with_tied_pairs(_sketched_steps(predictions, by))
    pair_counts = _merge_pair_counts(steps, by, desc("score"), ["rows_pos", "rows_neg"])
    return _with_roc_auc(pair_counts).selectExpr(
        *map(quoted, by), "rows_pos AS n_pos", "rows_neg AS n_neg", "roc_auc"
    )


def approximate_roc_curve(
    predictions: DataFrame, by: Sequence[str] = (), intervals: int = 100
) -> DataFrame:
    """Estimate the ROC curve at evenly spaced false-positive rates, within 0.001 on either axis."""
    running_window = cumulative_window(by, desc("score"))
    segments = (
        _sketched_steps(predictions, by)
        .withColumns(
            {
                "tp": F.sum("n_pos").over(running_window) - col("n_pos"),
                "fp": F.sum("n_neg").over(running_window) - col("n_neg"),
                "positives": F.sum("n_pos").over(Window.partitionBy(*by)),
                "negatives": F.sum("n_neg").over(Window.partitionBy(*by)),
            }
        )
        .filter("n_neg > 0 AND positives > 0")
    )
    # Each segment covers the grid points in the half-open interval [left, right), so a vertical
    # jump takes its highest TPR. The last segment also includes the curve's endpoint.
    grid_ranges = segments.selectExpr(
        "*",
        f"int(ceil(try_divide(fp * {intervals}, negatives))) AS first_point",
        f"int(ceil(try_divide((fp + n_neg) * {intervals}, negatives)))"
        " - int(fp + n_neg < negatives) AS last_point",
    ).filter("first_point <= last_point")
    interpolated_tp = f"tp + n_pos * (point_no * negatives / {intervals} - fp) / n_neg"
    return grid_ranges.withColumn(
        "point_no", explode(sequence("first_point", "last_point"))
    ).select(
        *by,
        "point_no",
        expr(f"point_no / {intervals} AS fpr"),
        expr(f"if(point_no = {intervals}, 1D, ({interpolated_tp}) / positives) AS tpr"),
    )


def _with_tied_pairs(steps: DataFrame) -> DataFrame:
    # Use doubles for pair counts, which would overflow a bigint at a few billion rows.
    return steps.selectExpr("*", "double(n_pos) * n_neg / 2 AS pairs")


def _merge_pair_counts(
    partial_counts: DataFrame,
    by: Sequence[str],
    order_by: Column | str,
    carry: Sequence[str],
) -> DataFrame:
    """Merge counts over descending score ranges, pairing negatives with all earlier positives."""
    preceding_positives = F.sum("n_pos").over(cumulative_window(by, order_by)) - col(
        "n_pos"
    )
    return (
        partial_counts.withColumn("higher", preceding_positives)
        .groupBy(*by)
        .agg(
            expr("sum(pairs + double(higher) * n_neg) AS pairs"),
            *(
                expr(f"coalesce(sum({c}), 0) AS {c}")
                for c in ("n_pos", "n_neg", *carry)
            ),
        )
    )


def _with_roc_auc(pair_counts: DataFrame) -> DataFrame:
    auc = expr("least(pairs, double(n_pos) * n_neg) / nullif(double(n_pos) * n_neg, 0)")
    return pair_counts.withColumn("roc_auc", auc).drop("pairs")


def _curves_within_runs(runs: DataFrame) -> DataFrame:
    """Compute each step's position and cumulative counts relative to the start of its run.

    ``turns`` is true when the next step differs from the current one, and null for a run's last
    point. ``inner`` flags the points where ``turns`` is true, excluding the run's first and last.
    """
    step = struct("n_pos", "n_neg")
    run_window = Window.partitionBy("run").orderBy(desc("score"))
    running_window = cumulative_window(["run"], desc("score"))
    return (
        runs.withColumns(
            {
                "place": row_number().over(run_window),
                "turns": lead(step).over(run_window) != step,
                "tp": F.sum("n_pos").over(running_window),
                "fp": F.sum("n_neg").over(running_window),
            }
        )
        .withColumn("inner", expr("int(place > 1 AND turns <=> true)"))
        .withColumn("inner_before", F.sum("inner").over(running_window) - col("inner"))
    )


def _run_boundaries(runs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each run's offsets and whether its first and last points are retained.

    ``opens`` flags the first run of a curve, which also emits the origin.
    """
    group_window = Window.partitionBy(*by).orderBy("run")
    summaries = runs.groupBy(*by, "run").agg(
        *(F.sum(name).alias(name) for name in ("n_pos", "n_neg", "inner")),
        F.max("place").alias("length"),
        expr("max(turns) FILTER (WHERE place = 1) AS first_turns"),
        *(
            expr(
                f"array(sum(if({cond}, n_pos, 0)), sum(if({cond}, n_neg, 0))) AS {name}"
            )
            for name, cond in (
                ("first_step", "place = 1"),
                ("last_step", "turns IS NULL"),
            )
        ),
    )
    boundaries = (
        summaries.withColumns(
            {
                "opens": row_number().over(group_window) == 1,
                "keeps_last": ~lead("first_step")
                .over(group_window)
                .eqNullSafe(col("last_step")),
            }
        )
        .withColumn("keeps_first", expr("opens OR coalesce(first_turns, keeps_last)"))
        .withColumn(
            "kept", expr("int(keeps_first) + `inner` + int(length > 1 AND keeps_last)")
        )
    )
    return (
        compute_run_offsets(boundaries, by, ["n_pos", "n_neg", "kept"])
        .filter("n_pos_total > 0 AND n_neg_total > 0")
        .drop(*by, "inner")
    )


def _sketched_steps(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build at most 2 * SKETCH_POINTS + 1 steps per group from evenly spaced per-class quantiles.

    ``rows_pos`` and ``rows_neg`` sum to the group's exact counts of scored rows.
    """
    percentiles = ", ".join(
        f"{(i + 0.5) / SKETCH_POINTS}D" for i in range(SKETCH_POINTS)
    )
    sketches = predictions.groupBy(*by, "label").agg(
        count("score").alias("n"),
        expr(
            f"percentile_approx(score, array({percentiles}), {SKETCH_ACCURACY}) AS quantiles"
        ),
    )
    # Use at most one quantile per row, since any more would only duplicate scores.
    size_expr = f"int(least(greatest(n, 1), {SKETCH_POINTS}))"
    return (
        sketches.selectExpr("*", f"explode(sequence(0, {size_expr} - 1)) AS place")
        .selectExpr(
            "*",
            f"quantiles[int((place + 0.5D) * {SKETCH_POINTS} / {size_expr})] AS score",
        )
        .groupBy(*by, "score")
        .agg(
            expr("count(score) FILTER (WHERE label = 1) AS n_pos"),
            expr("count(score) FILTER (WHERE label = 0) AS n_neg"),
            expr("sum(if(label = 1 AND place = 0, n, 0)) AS rows_pos"),
            expr("sum(if(label = 0 AND place = 0, n, 0)) AS rows_neg"),
        )
    )
