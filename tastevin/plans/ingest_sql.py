"""DuckDB reference queries for the jobs in ``ingest``."""

from tastevin.sources.catalog import FEATURES, TARGET_COLUMN, WINE_COLUMNS

_SPLIT_FIELDS_EXPR = """list_transform(
    regexp_extract_all(';' || line, ';("(?:[^"]|"")*"|[^;]*)', 1),
    lambda raw: CASE WHEN raw LIKE '"%"' THEN replace(raw[2:-2], '""', '"') ELSE raw END)"""
_HEADERS = ", ".join(f"'{header}'" for _, header, _ in WINE_COLUMNS)
_TYPED_COLUMNS = ", ".join(
    f"max(value) FILTER (wanted AND column_name = '{header}')"
    f"::{'INTEGER' if column == TARGET_COLUMN else 'DOUBLE'} AS {column}"
    for column, header, _ in WINE_COLUMNS
)

PARSED_FILES_CTE = rf"""
files AS (
    SELECT 'Tinto' AS wine_type, file_id, file_text FROM red_files
    UNION ALL SELECT 'Branco', file_id, file_text FROM white_files
), texts AS (
    SELECT *, regexp_split_to_array(regexp_replace(file_text, '^\x{{FEFF}}', ''), '\r?\n') AS parts
    FROM files
), lines AS (
    SELECT *, {_SPLIT_FIELDS_EXPR} AS fields
    FROM (SELECT wine_type, file_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
          FROM texts)
    WHERE line <> ''
), headers AS (
    SELECT wine_type, file_id, min(line_no) AS header_no, arg_min(fields, line_no) AS names
    FROM lines GROUP BY ALL
), header_fields AS (
    SELECT *, list_position(names, column_name) = place AND column_name IN ({_HEADERS}) AS wanted
    FROM (SELECT *, unnest(names) AS column_name, generate_subscripts(names, 1) AS place
          FROM headers)
), cells AS (
    SELECT wine_type, file_id, line_no, line, place, column_name, wanted,
        len(fields) > len(names) AS too_long,
        CASE WHEN trim(fields[place], ' ') NOT IN ('', 'NA', 'N/A', 'NaN', 'null')
             THEN trim(fields[place], ' ') END AS cell,
        CASE WHEN regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              AND isfinite(TRY_CAST(cell AS DOUBLE)) THEN TRY_CAST(cell AS DOUBLE) END AS value,
        wanted AND cell IS NOT NULL AND (value IS NULL OR column_name = 'quality'
            AND value IS DISTINCT FROM TRY_CAST(value AS INTEGER)) AS bad
    FROM lines JOIN header_fields USING (wine_type, file_id)
    WHERE line_no > header_no
), verdicts AS (
    SELECT wine_type, file_id, line_no,
        CASE WHEN too_long THEN 'too_many_fields' WHEN bool_or(bad) THEN 'bad_value' END AS reason,
        arg_min(column_name, place) FILTER (bad AND NOT too_long) AS column_name,
        line AS line_text
    FROM cells GROUP BY wine_type, file_id, line_no, line, too_long
), observations AS (
    SELECT *, coalesce(quality >= 7, false)::INTEGER AS label
    FROM (SELECT wine_type, file_id, line_no, {_TYPED_COLUMNS}
          FROM cells
          SEMI JOIN (FROM verdicts WHERE reason IS NULL) USING (wine_type, file_id, line_no)
          GROUP BY ALL)
)"""

WHITE_ROWS = f"""
WITH {PARSED_FILES_CTE}
SELECT * EXCLUDE (wine_type, label) FROM observations WHERE wine_type = 'Branco'"""

COLUMN_TYPES = rf"""
WITH {PARSED_FILES_CTE}
SELECT wine_type, file_id, (place - 1)::INTEGER AS column_pos, column_name,
    CASE WHEN count(cell) > count(value) THEN 'string'
         WHEN bool_and(coalesce(regexp_full_match(cell, '[+-]?\d{{1,18}}'), false)) THEN 'bigint'
         ELSE 'double' END AS inferred_type,
    count(cell) AS n_values, count(line_no) - count(cell) AS n_null
FROM header_fields
LEFT JOIN (FROM cells WHERE NOT too_long) USING (wine_type, file_id, place, column_name)
GROUP BY wine_type, file_id, place, column_name"""

REJECTED_LINES = (
    f"WITH {PARSED_FILES_CTE} SELECT * FROM verdicts WHERE reason IS NOT NULL"
)

SOURCE_SHAPES = f"""
WITH {PARSED_FILES_CTE}
SELECT source,
    (SELECT count(*) FROM files WHERE source IN (wine_type, 'all')) AS n_files,
    (SELECT count(*) FROM observations WHERE source IN (wine_type, 'all')) AS n_rows,
    (SELECT count(reason) FROM verdicts WHERE source IN (wine_type, 'all')) AS n_rejected,
    (SELECT count(DISTINCT column_name) FROM header_fields
     WHERE source IN (wine_type, 'all') AND column_name <> 'quality') AS n_features
FROM (VALUES ('Tinto'), ('Branco'), ('all')) AS sources(source)"""

NUMBERED_OBSERVATIONS = f"""
WITH {PARSED_FILES_CTE}
SELECT row_number() OVER (ORDER BY wine_type = 'Branco', file_id, line_no) - 1 AS row_pos, *
FROM observations"""

EXPORTED_WINES = f"""
SELECT row_id, wine_type,
    {", ".join(f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in FEATURES)},
    quality
FROM wines"""
