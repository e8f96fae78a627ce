"""DuckDB reference queries for the splitting and standardization jobs in ``preparation``."""

from tastevin.plans.profiling_sql import LABELLED_WINES_CTE
from tastevin.sources.catalog import FEATURES

_SPLIT_WINES_CTE = f"""{LABELLED_WINES_CTE}, complete AS (
    SELECT * FROM labelled WHERE len(missing_features) = 0
), shares AS (
    SELECT label, total - (total + 3) // 4 AS n_train,
        size * n_train // total AS places, size * n_train % total AS remainder
    FROM (SELECT label, count(*) AS size, sum(count(*)) OVER () AS total
          FROM complete GROUP BY label)
), quotas AS (
    SELECT label, places + (row_number() OVER (ORDER BY remainder DESC, label)
        <= n_train - sum(places) OVER ())::INTEGER AS quota
    FROM shares
), sides AS (
    SELECT *, CASE WHEN quota >= row_number() OVER (
            PARTITION BY label ORDER BY md5('42:split:' || row_id), row_id
        ) THEN 'train' ELSE 'test' END AS split
    FROM complete JOIN quotas USING (label)
)"""

_Z_SCORE_TEMPLATE = """({0} - avg({0}) FILTER (split = 'train') OVER ())
    / coalesce(nullif(stddev_pop({0}) FILTER (split = 'train') OVER (), 0), 1) AS {0}"""

SPLIT_ASSIGNMENTS = f"WITH {_SPLIT_WINES_CTE} SELECT row_id, label, split FROM sides"

TRAINING_FOLDS = f"""
WITH {_SPLIT_WINES_CTE}
SELECT row_id, label, (place % 5)::INTEGER AS fold5, (place % 3)::INTEGER AS fold3
FROM (SELECT *, row_number() OVER (ORDER BY label, md5('42:fold:' || row_id), row_id) - 1 AS place
      FROM sides WHERE split = 'train')"""

SPLIT_SIZES = f"""
WITH {_SPLIT_WINES_CTE}
SELECT *, 100 * n / nullif(n_split, 0) AS pct
FROM (SELECT split, label, count(row_id) AS n, (sum(n) OVER (PARTITION BY split))::BIGINT AS n_split
      FROM (VALUES ('train', 0), ('train', 1), ('test', 0), ('test', 1)) AS cells(split, label)
      LEFT JOIN sides USING (split, label)
      GROUP BY split, label)"""

Z_SCORES = f"""
WITH {_SPLIT_WINES_CTE}
SELECT row_id, split, label, {", ".join(map(_Z_SCORE_TEMPLATE.format, FEATURES))} FROM sides"""
