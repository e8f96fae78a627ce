"""DuckDB reference queries for the jobs in ``profiling``."""

from tastevin.sources.catalog import FEATURES

LABELLED_WINES_CTE = f"""
labelled AS (
    SELECT *, coalesce(quality >= 7, false)::INTEGER AS label,
        [{", ".join(FEATURES)}] AS features,
        list_filter({list(FEATURES)}, lambda name, i: NOT coalesce(isfinite(features[i]), false))
            AS missing_features
    FROM wines
), readings AS (
    SELECT * EXCLUDE (raw), CASE WHEN isfinite(raw) THEN raw END AS value
    FROM (SELECT row_id, wine_type, label, unnest(features) AS raw,
              (generate_subscripts(features, 1) - 1)::INTEGER AS feature_pos,
              unnest({list(FEATURES)}) AS feature
          FROM labelled)
)"""

CLASS_AGGREGATES = """
    avg(value) FILTER (label = 0) AS mean_0, stddev_samp(value) FILTER (label = 0) AS std_0,
    avg(value) FILTER (label = 1) AS mean_1, stddev_samp(value) FILTER (label = 1) AS std_1,
    mean_1 - mean_0 AS mean_diff"""

_BOX_PLOT_CTE = f"""{LABELLED_WINES_CTE}, quartiles AS (
    SELECT feature_pos, label, count(*) AS n, quantile_cont(value, 0.25) AS q1,
        quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
    FROM readings WHERE value IS NOT NULL GROUP BY ALL
), boxed AS (
    SELECT *, CASE WHEN value < q1 - 1.5 * (q3 - q1) - 1e-9 THEN 'low'
                   WHEN value > q3 + 1.5 * (q3 - q1) + 1e-9 THEN 'high' END AS side
    FROM readings JOIN quartiles USING (feature_pos, label)
)"""

LABELS = f"WITH {LABELLED_WINES_CTE} SELECT row_id, quality, label FROM labelled"

FEATURE_VECTORS = f"""
WITH {LABELLED_WINES_CTE}
SELECT row_id, features, label FROM labelled WHERE len(missing_features) = 0"""

HIGH_QUALITY_WINES = "SELECT * FROM wines WHERE quality >= 7"

INCOMPLETE_WINES = f"""
WITH {LABELLED_WINES_CTE}
SELECT row_id, label, len(missing_features)::INTEGER AS n_missing, missing_features
FROM labelled WHERE len(missing_features) > 0"""

CLASS_DISTRIBUTION = f"""
WITH {LABELLED_WINES_CTE}
SELECT label, count(row_id) AS n, 100 * n / nullif((SELECT count(*) FROM wines), 0) AS pct
FROM (VALUES (0), (1)) AS classes(label) LEFT JOIN labelled USING (label)
GROUP BY label"""

CLASS_BALANCE = """
SELECT count(*) AS n_rows, count(*) FILTER (quality >= 7) AS n_positive,
    n_positive / nullif(n_rows, 0) AS positive_share,
    positive_share NOT BETWEEN 0.3 AND 0.7 AS imbalanced
FROM wines"""

BALANCE_BY_THRESHOLD = """
SELECT threshold, n_positive, total - n_positive AS n_negative,
    n_positive / total AS positive_share, positive_share NOT BETWEEN 0.3 AND 0.7 AS imbalanced
FROM (SELECT DISTINCT quality AS threshold, count(*) OVER () AS total,
          count(*) OVER (ORDER BY quality DESC NULLS LAST) AS n_positive
      FROM wines)
WHERE threshold IS NOT NULL"""

CLASS_STATISTICS = f"""
WITH {LABELLED_WINES_CTE}
SELECT feature_pos, feature,
    count(value) FILTER (label = 0) AS n_0, count(value) FILTER (label = 1) AS n_1, {CLASS_AGGREGATES}
FROM readings GROUP BY feature_pos, feature"""

LARGEST_DIFFERENCES = f"""
SELECT row_number() OVER (ORDER BY abs(mean_diff) DESC, feature_pos)::INTEGER AS rank,
    feature_pos, feature, mean_diff
FROM ({CLASS_STATISTICS}) WHERE mean_diff IS NOT NULL QUALIFY rank <= 5"""

LARGEST_DIFFERENCES_BY_TYPE = f"""
WITH {LABELLED_WINES_CTE}
SELECT wine_type,
    row_number() OVER (PARTITION BY wine_type ORDER BY abs(mean_diff) DESC, feature_pos)::INTEGER
        AS rank,
    feature_pos, feature, mean_diff, abs(mean_diff) AS abs_diff
FROM (SELECT wine_type, feature_pos, feature, {CLASS_AGGREGATES}
      FROM readings GROUP BY wine_type, feature_pos, feature)
WHERE mean_diff IS NOT NULL QUALIFY rank <= 5"""

BOX_PLOT_STATISTICS = f"""
WITH {_BOX_PLOT_CTE}
SELECT feature_pos, feature, label, n, q1, median, q3,
    least(q1, min(value) FILTER (side IS NULL)) AS whisker_low,
    greatest(q3, max(value) FILTER (side IS NULL)) AS whisker_high,
    count(side) AS n_outliers
FROM boxed GROUP BY feature_pos, feature, label, n, q1, median, q3"""

FEATURE_OUTLIERS = f"""
WITH {_BOX_PLOT_CTE}
SELECT row_id, feature_pos, feature, label, value, side FROM boxed WHERE side IS NOT NULL"""
