"""DuckDB reference queries for the exact jobs in ``evaluation``."""

_GROUND_TRUTH_CTE = """
truth AS (
    SELECT sample_id, coalesce(wine_type, 'unknown') AS wine_type,
        coalesce(quality >= 7, false)::INTEGER AS label
    FROM panel_grades
)"""

_LABELLED_PREDICTIONS_CTE = f"""{_GROUND_TRUTH_CTE}, graded AS (
    SELECT * REPLACE (CASE WHEN isfinite(score) THEN score END AS score)
    FROM (SELECT DISTINCT * FROM test_predictions WHERE prediction IN (0, 1))
    JOIN truth USING (sample_id)
)"""

# AUC is computed from the midranks of the positives, as in the Mann-Whitney U test.
_METRICS_CTE_TEMPLATE = """
figures AS (
    SELECT {by}, count(*) AS n, max(scored_at) AS last_scored_at,
        count(*) FILTER (label = 1 AND prediction = 1) AS tp,
        count(*) FILTER (label = 0 AND prediction = 1) AS fp,
        count(*) FILTER (label = 0 AND prediction = 0) AS tn,
        count(*) FILTER (label = 1 AND prediction = 0) AS fn,
        (tp + tn) / n AS accuracy,
        coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
        coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
        coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
        count(score) FILTER (label = 1) AS n_pos, count(score) FILTER (label = 0) AS n_neg,
        (sum(mid_rank) FILTER (label = 1 AND score IS NOT NULL) - n_pos * (n_pos + 1) / 2)
            / nullif(n_pos * n_neg, 0) AS roc_auc
    FROM (SELECT *, rank() OVER (PARTITION BY {by} ORDER BY score NULLS LAST)
              + (count(*) OVER (PARTITION BY {by}, score) - 1) / 2 AS mid_rank
          FROM graded)
    GROUP BY {by}
)"""

MODEL_METRICS_CTE = (
    f"{_LABELLED_PREDICTIONS_CTE}, {_METRICS_CTE_TEMPLATE.format(by='study_id, model')}"
)

_RANKED_MODELS_CTE = f"""{MODEL_METRICS_CTE}, ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY study_id ORDER BY shown_accuracy DESC, model_pos, model)::INTEGER AS rank
    FROM (SELECT *, (20000 * (tp + tn) + n) // (2 * n) / 10000 AS shown_accuracy,
              coalesce(list_position(['logistic', 'lda', 'svm', 'knn', 'nn'], model), 6) - 1
                  AS model_pos
          FROM figures)
)"""

_CANDIDATES_CTE = f"""{_GROUND_TRUTH_CTE}, folds AS (
    SELECT search_id, candidate, count(*) AS n, avg((prediction = label)::INTEGER) AS accuracy,
        count(DISTINCT fold) OVER (PARTITION BY search_id) AS search_folds
    FROM (SELECT DISTINCT * FROM cv_predictions WHERE prediction IN (0, 1))
    JOIN truth USING (sample_id)
    GROUP BY search_id, candidate, fold
), candidates AS (
    SELECT *, row_number() OVER (
        PARTITION BY search_id ORDER BY round(mean_accuracy, 12) DESC NULLS LAST, candidate
    )::INTEGER AS rank
    FROM (SELECT search_id, candidate, sum(n)::BIGINT AS n_rows, count(*)::INTEGER AS n_folds,
              CASE WHEN n_folds = max(search_folds) THEN avg(accuracy) END AS mean_accuracy
          FROM folds GROUP BY search_id, candidate)
)"""

_FORMAT_DECIMAL = (
    "CASE WHEN isfinite({0}) THEN {0}::VARCHAR::DECIMAL(38, {1})::VARCHAR END".format
)

LABELLED_PREDICTIONS = f"""
WITH {_LABELLED_PREDICTIONS_CTE} SELECT study_id, model, sample_id, label, prediction, score FROM graded"""

TEST_SET_CLASSES = f"""
WITH {_LABELLED_PREDICTIONS_CTE}
SELECT study_id, count(DISTINCT model) AS n_models, count(DISTINCT sample_id) AS n_samples,
    count(DISTINCT sample_id) FILTER (label = 1) AS n_positive,
    count(DISTINCT label)::INTEGER AS n_labels, n_labels = 2 AS is_binary
FROM graded GROUP BY study_id"""

MODEL_METRICS = f"""
WITH {MODEL_METRICS_CTE}
SELECT study_id, model, n, accuracy, "precision", recall, f1, roc_auc FROM figures"""

WINE_TYPE_METRICS = f"""
WITH {_LABELLED_PREDICTIONS_CTE}, {_METRICS_CTE_TEMPLATE.format(by="study_id, model, wine_type")}
SELECT study_id, model, wine_type, n, tp + fn AS n_positive,
    accuracy, "precision", recall, f1, roc_auc
FROM figures"""

CONFUSION_MATRIX = f"""
WITH {MODEL_METRICS_CTE}
SELECT *, n / nullif(sum(n) OVER (PARTITION BY study_id, model, label), 0) AS share
FROM (SELECT study_id, model, unnest([0, 0, 1, 1]) AS label, unnest([0, 1, 0, 1]) AS prediction,
          unnest([tn, fp, fn, tp]) AS n
      FROM figures)"""

ERROR_TENDENCIES = f"""
WITH {MODEL_METRICS_CTE}
SELECT study_id, model, tp, fp, tn, fn,
    ['more_false_negatives', 'balanced', 'more_false_positives'][sign(fp - fn) + 2] AS verdict
FROM figures"""

ROC_POINTS = f"""
WITH {_LABELLED_PREDICTIONS_CTE}, steps AS (
    SELECT study_id, model, score, sum(1 - label) AS run, sum(label) AS rise
    FROM graded WHERE score IS NOT NULL GROUP BY ALL
), points AS (
    SELECT study_id, model, score AS threshold,
        (sum(run) OVER falling)::BIGINT AS fp, (sum(rise) OVER falling)::BIGINT AS tp
    FROM steps
    WINDOW falling AS (PARTITION BY study_id, model ORDER BY score DESC)
    QUALIFY row_number() OVER falling = 1
        OR lead([run, rise]) OVER falling IS DISTINCT FROM [run, rise]
    UNION ALL SELECT DISTINCT study_id, model, 'infinity'::DOUBLE, 0, 0 FROM steps
)
SELECT study_id, model, row_number() OVER (curve ORDER BY threshold DESC) - 1 AS point_no,
    threshold, fp, tp, fp / max(fp) OVER curve AS fpr, tp / max(tp) OVER curve AS tpr
FROM points
WINDOW curve AS (PARTITION BY study_id, model)
QUALIFY max(fp) OVER curve > 0 AND max(tp) OVER curve > 0"""

MODEL_RANKS = f"WITH {_RANKED_MODELS_CTE} SELECT study_id, model, model_pos, n, accuracy, rank FROM ranked"

BEST_MODELS = f"""
WITH {_RANKED_MODELS_CTE}
SELECT study_id, upper(model) AS model, shown_accuracy AS accuracy,
    count(*) OVER (PARTITION BY study_id) AS n_models
FROM ranked QUALIFY rank = 1"""

MODEL_FAMILY_COMPARISON = f"""
WITH {MODEL_METRICS_CTE}
SELECT study_id,
    max(accuracy) FILTER (model IN ('logistic', 'lda')) AS best_linear,
    max(accuracy) FILTER (model IN ('svm', 'knn', 'nn')) AS best_nonlinear,
    CASE best_nonlinear > best_linear WHEN true THEN 'nonlinear' WHEN false THEN 'linear' END
        AS winner,
    CASE WHEN winner = 'nonlinear' AND best_linear > 0
         THEN 100 * (best_nonlinear - best_linear) / best_linear END AS gain_pct
FROM figures GROUP BY study_id"""

FORMATTED_COMPARISON = f"""
WITH {_RANKED_MODELS_CTE}, settings AS (SELECT study_id, model, unnest(params) FROM study_models)
SELECT study_id, rank, upper(model) AS model,
    {_FORMAT_DECIMAL("accuracy", 4)} AS accuracy, {_FORMAT_DECIMAL('"precision"', 4)} AS "precision",
    {_FORMAT_DECIMAL("recall", 4)} AS recall, {_FORMAT_DECIMAL("f1", 4)} AS f1,
    coalesce({_FORMAT_DECIMAL("roc_auc", 4)}, 'N/A') AS roc_auc,
    coalesce(CASE model
        WHEN 'logistic' THEN 'C=' || {_FORMAT_DECIMAL("c", 2)}
        WHEN 'svm' THEN 'C=' || {_FORMAT_DECIMAL("c", 2)} || ', γ=' || {_FORMAT_DECIMAL("gamma", 3)}
        WHEN 'knn' THEN 'k=' || n_neighbors
        WHEN 'nn' THEN 'layers=(' || trim(hidden_layer_sizes::VARCHAR, '[]')
            || CASE len(hidden_layer_sizes) WHEN 1 THEN ',)' ELSE ')' END
    END, '-') AS params
FROM ranked LEFT JOIN settings USING (study_id, model)"""

CANDIDATE_RANKS = f"WITH {_CANDIDATES_CTE} SELECT * FROM candidates"

BEST_CANDIDATES = f"""
WITH {_CANDIDATES_CTE}, winners AS (
    SELECT *, count(*) OVER (PARTITION BY search_id, round(mean_accuracy, 12)) AS n_tied
    FROM candidates WHERE mean_accuracy IS NOT NULL QUALIFY rank = 1
)
SELECT search_id, candidate, mean_accuracy, n_tied, model, unnest(params)
FROM winners LEFT JOIN search_candidates USING (search_id, candidate)"""
