"""Queries that clean values and render them as SQL literals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sheetwright.functions.cells import Cell, map_cells
from sheetwright.functions.tsql import format_values_tuple
from sheetwright.operators import cleaning, literals
from sheetwright.queries.inputs import read_sheet_rows
from sheetwright.schema import DATE_FIELDS, FIELDS, RULE_KEY, SHEET_ORDER
from sheetwright.sources.tables import read_table


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return worksheet rows as raw text, with all blank values replaced by null."""
    columns = [*FIELDS, "notes"]
    rows = read_sheet_rows(spark, data_dir).select(*SHEET_ORDER, *columns)
    return map_cells(cleaning.blank_to_null(rows, columns), columns, Cell.raw_text)


def normalize_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the three code columns to text, without the trailing ``.0`` of spreadsheet floats."""
    code_fields = ["htsnum", "chapter99", "tarifftype"]
    return cleaning.normalize_codes(
        read_sheet_rows(spark, data_dir).select(*SHEET_ORDER, *code_fields), code_fields
    )


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly parse the three date columns and count the unparseable values in each row."""
    rows = read_sheet_rows(spark, data_dir).select(*SHEET_ORDER, *DATE_FIELDS)
    return cleaning.parse_dates(rows, DATE_FIELDS, count_column="n_unparsed")


def datetime_literals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored rule's key, with its timestamps rendered as datetime literals."""
    rules = read_table(spark, data_dir, "tariff_rules").select(*RULE_KEY, *DATE_FIELDS)
    return literals.datetime_literals(rules, DATE_FIELDS)


def string_literals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each row's free-text notes as an escaped string literal."""
    notes = read_sheet_rows(spark, data_dir).selectExpr(
        *SHEET_ORDER, "notes AS notes_literal"
    )
    return literals.string_literals(notes, ["notes_literal"])


def sql_literals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each cell as a SQL literal based on its type, and each row as a VALUES tuple."""
    rendered = literals.sql_literals(
        read_sheet_rows(spark, data_dir).select(*SHEET_ORDER, *FIELDS), FIELDS
    )
    return rendered.withColumn("row_tuple", format_values_tuple(map(col, FIELDS)))


def values_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each row of the typed ``lineitem`` table as a VALUES tuple of all its columns."""
    line_items = read_table(spark, data_dir, "lineitem")
    return literals.values_tuples(line_items, line_items.columns)


def null_aware_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each row as a VALUES tuple, with blanks as NULL and only the date columns parsed as dates."""
    rows = read_sheet_rows(spark, data_dir).select(*SHEET_ORDER, *FIELDS)
    style = literals.LiteralStyle(null_columns=FIELDS, date_columns=DATE_FIELDS)
    with_null_counts = rows.withColumn("n_nulls", cleaning.count_blanks(rows, FIELDS))
    return literals.values_tuples(with_null_counts, FIELDS, style).select(
        *SHEET_ORDER, "row_tuple", "n_nulls"
    )
