"""DuckDB reference query for the exploration job in ``studies``."""

from tastevin.plans.ingest_sql import PARSED_FILES_CTE
from tastevin.plans.profiling_sql import CLASS_AGGREGATES
from tastevin.sources.catalog import DISPLAY_NAMES, FEATURES

INGESTED_FEATURE_PROFILE = f"""
WITH {PARSED_FILES_CTE}, figures AS (
    SELECT feature_pos, feature, {CLASS_AGGREGATES}
    FROM (SELECT label, unnest([{", ".join(FEATURES)}]) AS value,
              unnest(range({len(FEATURES)}))::INTEGER AS feature_pos,
              unnest({[DISPLAY_NAMES[name] for name in FEATURES]}) AS feature
          FROM observations)
    GROUP BY feature_pos, feature
)
SELECT * EXCLUDE (place), CASE WHEN place <= 5 AND mean_diff IS NOT NULL THEN place END AS top_rank
FROM (SELECT *,
          row_number() OVER (ORDER BY abs(mean_diff) DESC NULLS LAST, feature_pos)::INTEGER AS place
      FROM figures)"""
