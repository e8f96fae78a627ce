"""DuckDB reference queries for the streaming jobs' output after all input is processed."""

from tastevin.plans.evaluation_sql import MODEL_METRICS_CTE
from tastevin.plans.ingest_sql import PARSED_FILES_CTE
from tastevin.plans.profiling_sql import LABELLED_WINES_CTE
from tastevin.plans.scoring_sql import MEASUREMENT_SCORES

LOADED_OBSERVATIONS = f"WITH {PARSED_FILES_CTE} SELECT * FROM observations"

CLASS_MOMENTS = f"""
WITH {LABELLED_WINES_CTE}
SELECT feature_pos, feature, label, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std
FROM readings WHERE value IS NOT NULL GROUP BY ALL"""

LATEST_SCORES = f"""
SELECT * FROM ({MEASUREMENT_SCORES})
QUALIFY measured_at = max(measured_at) OVER (PARTITION BY lot_id)"""

RUNNING_METRICS = f"""
WITH {MODEL_METRICS_CTE}
SELECT study_id, model, tp, fp, tn, fn, accuracy, "precision", recall, f1, last_scored_at
FROM figures"""
