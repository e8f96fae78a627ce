"""DuckDB reference queries for the jobs in ``scoring`` that apply saved models."""

from tastevin.sources.catalog import FEATURES

# DuckDB has no expm1, so approximate it with a Taylor series near zero.
_LINEAR_TERMS_CTE = f"""
readings AS (
    SELECT lot_id, measured_at, model_id, unnest([{", ".join(FEATURES)}]) AS x,
        unnest(range(1, {len(FEATURES) + 1})) AS place
    FROM (SELECT DISTINCT * FROM new_wines)
), powers AS (
    SELECT *, ln(1 + abs(x)) AS u,
        CASE WHEN x < 0 THEN 2 - lambdas[place] ELSE lambdas[place] END AS power
    FROM readings LEFT JOIN saved_models USING (model_id)
), unchecked AS (
    SELECT *, CASE WHEN NOT (isfinite(x) AND isfinite(power)) THEN NULL
        WHEN abs(power * u) < 1e-5 THEN sign(x) * u * (1 + power * u / 2 + (power * u) ** 2 / 6)
        ELSE sign(x) * (exp(power * u) - 1) / power END AS result
    FROM powers
), terms AS (
    SELECT *, CASE WHEN isfinite(result) THEN result END AS transformed,
        CASE WHEN scales[place] = 0 THEN 1
             WHEN isfinite(scales[place]) THEN scales[place] END AS unit,
        (transformed - means[place]) / unit * coefs[place] AS term
    FROM unchecked
)"""
_PIVOTED_FEATURES = ", ".join(
    f"max(transformed) FILTER (place = {position}) AS {name}"
    for position, name in enumerate(FEATURES, 1)
)

TRANSFORMED_MEASUREMENTS = f"""
WITH {_LINEAR_TERMS_CTE}
SELECT lot_id, measured_at, model_id, {_PIVOTED_FEATURES} FROM terms GROUP BY ALL"""

MEASUREMENT_SCORES = f"""
WITH {_LINEAR_TERMS_CTE}, scores AS (
    SELECT lot_id, measured_at, model_id, sum(term) + max(intercept) AS logit,
        CASE WHEN count(term) = count(*) AND isfinite(logit) THEN 1 / (1 + exp(-logit)) END AS score
    FROM terms GROUP BY lot_id, measured_at, model_id
)
SELECT lot_id, measured_at, model_id, (score > 0.5)::INTEGER AS prediction, score FROM scores"""
