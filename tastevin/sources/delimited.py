"""Parser for delimited text files with per-file headers.

Spark's CSV reader applies one column order to a whole directory and cannot report the file and line
number of a malformed record. Source files reorder, omit and add columns, so this reader resolves
columns by name for each file, using built-in string and array functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    transform,
)
from tastevin.functions.numeric import INFINITY, quoted
from tastevin.runtime import default_settings, materialize

# Captures the first non-empty line, after an optional byte-order mark.
_FIRST_LINE_PATTERN = r"\A\x{FEFF}?+(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)"
# With the default open cost of 4 MB per file, Spark would launch a task for every 32 small files.
_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "128k"}


@dataclass(frozen=True)
class Field:
    """A numeric field: its source header, its output column name, and whether it is an integer."""

    header: str
    column: str
    whole: bool = False

    def accepts(self, value: str) -> str:
        """Return a SQL predicate validating a parsed double for this field. Nulls propagate."""
        if self.whole:
            return f"({value} = rint({value}) AND {value} >= {-(2**31)} AND {value} < {2**31})"
        return f"(abs({value}) < {INFINITY})"

    def typed(self, value: str) -> str:
        """Return SQL that casts a parsed double to this field's type, aliased to its column."""
        return f"try_cast({value} AS {'int' if self.whole else 'double'}) AS {quoted(self.column)}"


@dataclass(frozen=True)
class DelimitedFormat:
    """A delimited file format: the fields to extract and the separator character.

    Reading takes two steps. ``lines_of_texts`` or ``lines_of_folder`` returns one row per non-empty
    line, with the file's key columns, ``header`` (its column names), ``line_no`` (1-based),
    ``line`` and ``is_header``. Pass the result to ``parse`` or ``infer_types``.
    """

    fields: tuple[Field, ...]
    separator: str = ";"

    def headers_of_texts(self, files: DataFrame, text_col: str) -> DataFrame:
        """Replace the file contents in ``text_col`` with each file's parsed ``header``, if any."""
        first_line_expr = f"nullif(regexp_extract({quoted(text_col)}, r'{_FIRST_LINE_PATTERN}'), '') AS header_line"
        headers = self._with_header(files.selectExpr("*", first_line_expr))
        return headers.drop(text_col, "header_line", "positions")

    def lines_of_texts(
        self, files: DataFrame, text_col: str, chunk_lines: int = 1024
    ) -> DataFrame:
        """Explode ``text_col``, which holds one whole file per row, into one row per line.

        Lines are repartitioned in chunks so that a very large file is parsed by many tasks.
        """
        keys, text_col = [
            quoted(name) for name in files.columns if name != text_col
        ], quoted(text_col)
        strip_bom_expr = rf"if(startswith({text_col}, '\uFEFF'), substring({text_col}, 2), {text_col})"
        chunk_expr = (
            f"named_struct('start', start, 'chunk', slice(lines, start, {chunk_lines}))"
        )
        chunk_starts_expr = f"sequence(1, array_size(lines), {chunk_lines})"
        chunks = (
            files.selectExpr(*keys, rf"replace({strip_bom_expr}, '\r\n', '\n') AS body")
            .selectExpr(
                *keys,
                r"split(body, '\n') lines",
                r"regexp_instr(body, '[^\n]') header_no",
            )
            .selectExpr(
                *keys, "lines", "header_no", "get(lines, header_no - 1) AS header_line"
            )
            .selectExpr(
                *keys,
                "header_no",
                "header_line",
                f"inline(transform({chunk_starts_expr}, start -> {chunk_expr}))",
            )
        )
        return (
            self._with_header(chunks.repartition(*keys, "start"))
            .selectExpr("*", "posexplode(chunk) AS (offset, line)")
            .transform(_non_empty_lines, keys, "start + offset")
        )

    def lines_of_folder(self, text_df: DataFrame, files: DataFrame) -> DataFrame:
        """Return the lines of all non-corrupt ``files``, keyed by ``file_path``.

        ``text_df`` comes from ``read_folder`` and ``files`` from ``list_files``. Spark splits large
        files into blocks as usual. Window functions then attach the file's header and a line
        number offset to each block.
        """
        # Filtering on the path prunes the file listing, so corrupt files are never opened.
        corrupt_paths = [row.file_path for row in files.filter("damaged").collect()]
        with default_settings(text_df.sparkSession, _SMALL_FILE_SETTINGS):
            raw_lines = materialize(
                text_df.filter(~col("_metadata.file_path").isin(corrupt_paths)).select(
                    "_metadata.file_path",
                    col("_metadata.file_block_start").alias("block"),
                    monotonically_increasing_id().alias("serial"),
                    regexp_replace("value", r"\r\z", "").alias("line"),
                )
            )
        file_window = Window.partitionBy("file_path")
        blocks = (
            raw_lines.groupBy("file_path", "block")
            .agg(
                count("*").alias("n_lines"),
                F.max("serial").alias("last_serial"),
                expr("min(struct(serial, line)) FILTER (WHERE line != '')").alias(
                    "head"
                ),
            )
            .withColumn("last_no", F.sum("n_lines").over(file_window.orderBy("block")))
            .withColumn("shift", expr("last_no - last_serial"))
            .withColumn("head_no", expr("head.serial + shift"))
            .withColumn("header_no", F.min("head_no").over(file_window))
            .withColumn("header_line", min_by("head.line", "head_no").over(file_window))
        )
        lines = raw_lines.join(self._with_header(blocks), ["file_path", "block"])
        return _non_empty_lines(lines, ["file_path"], "serial + shift")

    def parse(self, lines: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Parse each data line into a row of typed fields, with a rejection reason if invalid.

        ``reason`` is null, ``too_many_fields`` or ``bad_value``. A rejected line keeps its
        ``line_text``, and ``column_name`` identifies its leftmost invalid value.
        """
        line_args = ("line", self.separator)
        numbers_expr = f"""if({fields.is_plain(*line_args)},
            CAST({fields.split_plain(*line_args)} AS array<double>),
            transform({fields.split_values(*line_args)}, value -> {fields.to_number("value")}))"""
        indexed_fields = list(enumerate(self.fields))
        value_exprs = ", ".join(
            f"get(numbers, positions[{i}]) AS value{i}" for i, _ in indexed_fields
        )
        invalid_position_exprs = ", ".join(
            f"if(NOT {field.accepts(f'value{i}')}, positions[{i}], NULL)"
            for i, field in indexed_fields
        )
        reason_expr = "CASE WHEN too_long THEN 'too_many_fields' WHEN fault >= 0 THEN 'bad_value' END"
        # Exploding a one-element array stops Catalyst from inlining the parsing into later filters.
        barrier_expr = f"inline(array(struct({value_exprs}, size(numbers) > size(header) AS too_long)))"
        return (
            lines.filter("NOT is_header")
            .selectExpr("*", f"{numbers_expr} AS numbers")
            .selectExpr("*", barrier_expr)
            .selectExpr("*", f"least({invalid_position_exprs}, NULL) AS fault")
            .selectExpr("*", f"{reason_expr} AS reason")
            .selectExpr(
                *map(quoted, keys),
                "line_no",
                *(field.typed(f"value{i}") for i, field in indexed_fields),
                "reason",
                "if(too_long, NULL, get(header, fault)) AS column_name",
                "if(reason IS NULL, NULL, line) AS line_text",
            )
        )

    def infer_types(self, lines: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Infer the type of each column in each file, and count its non-null and null values.

        A column is ``string`` if any value is not a finite number, ``bigint`` if it holds only
        integers and no nulls, and ``double`` otherwise. Lines with too many fields are ignored.
        """
        line_args = ("line", self.separator)
        split_expr = f"if(plain, {fields.split_plain(*line_args)}, {fields.split_values(*line_args)})"
        cells = (
            lines.selectExpr("*", f"{fields.is_plain(*line_args)} AS plain")
            .selectExpr("*", f"{split_expr} AS cells")
            .selectExpr(
                "*",
                "posexplode(if(size(cells) > size(header), NULL, header))"
                " AS (column_pos, column_name)",
            )
            .selectExpr("*", "if(is_header, NULL, get(cells, column_pos)) AS cell")
        )
        is_integer_expr = (
            f"if(plain, NOT contains(cell, '.'), {fields.is_integer('cell')})"
        )
        counts = cells.groupBy(*keys, "column_pos", "column_name").agg(
            expr("count(cell) AS n_values"),
            expr("count_if(cell IS NULL AND NOT is_header) AS n_null"),
            expr(
                f"count(cell) FILTER (WHERE plain OR {fields.is_number('cell')}) AS n_numbers"
            ),
            expr(f"count(cell) FILTER (WHERE {is_integer_expr}) AS n_integers"),
        )
        return counts.selectExpr(
            *map(quoted, keys),
            "column_pos",
            "column_name",
            """CASE WHEN n_numbers < n_values THEN 'string'
                    WHEN n_values > 0 AND n_null = 0 AND n_integers = n_values THEN 'bigint'
                    ELSE 'double' END AS inferred_type""",
            "n_values",
            "n_null",
        )

    def _with_header(self, df: DataFrame) -> DataFrame:
        """Split ``header_line`` and add the index of each expected field, or -1 if missing."""
        header_names = expr(fields.split_fields("header_line", self.separator))
        expected_headers = lit([field.header for field in self.fields])
        positions = transform(
            expected_headers, lambda name: array_position("header", name) - 1
        )
        header_df = df.withColumn("header", header_names)
        return header_df.withColumn("positions", positions.cast("array<int>"))


def select_valid_rows(parsed: DataFrame) -> DataFrame:
    """Return the successfully parsed rows, without the error columns."""
    return parsed.filter("reason IS NULL").drop("reason", "column_name", "line_text")


def rejected(parsed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rejected lines with the details needed to fix them."""
    return parsed.filter("reason IS NOT NULL").select(
        *keys, "line_no", "reason", "column_name", "line_text"
    )


def _non_empty_lines(lines: DataFrame, keys: Sequence[str], number: str) -> DataFrame:
    return lines.filter("line != ''").selectExpr(
        *keys,
        "header",
        "positions",
        f"bigint({number}) AS line_no",
        "line",
        f"{number} = header_no AS is_header",
    )
