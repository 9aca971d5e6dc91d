"""Worksheet row filters shared across plans, and the job that builds worksheet rows from raw grids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from sheetwright.operators.cleaning import clean_text, drop_blank
from sheetwright.operators.headers import check_grid_headers, pivot_grid_to_rows
from sheetwright.schema import COLUMNS, FIELDS
from sheetwright.sinks.output import JobResult, OutputFolder


def filter_approved_rows(rows: DataFrame, sheets: DataFrame) -> DataFrame:
    """Keep the rows of reviewer-approved sheets. A worksheet has at most a million rows, which limits join key skew."""
    return rows.join(
        sheets.filter("review = 'approved'").select("sheet_id"), "sheet_id", "left_semi"
    )


def select_rows_with_code(
    rows: DataFrame, *passthrough_columns: str, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Select ``passthrough_columns``, then ``fields`` as cleaned text, from rows that define a rule (have a tariff code)."""
    return clean_text(
        drop_blank(rows, "htsnum").select(*passthrough_columns, *fields), fields
    )


def combine_grids(grid_cells: DataFrame, output: str) -> JobResult:
    """Combine worksheets with differing column orders into one table of the ten cell columns.

    A worksheet with missing or duplicate headers is recorded in ``quarantine``, with the offending header names.
    """
    version = OutputFolder(grid_cells.sparkSession, output).begin()
    header_checks = check_grid_headers(grid_cells, COLUMNS, ["grid_id"])
    header_checks = version.write_table("headers", header_checks, n_sheets=count("*"))
    version.write_table(
        "quarantine",
        header_checks.filter("NOT is_valid").drop("is_valid"),
        n_rejected=count("*"),
    )
    rows = pivot_grid_to_rows(
        grid_cells, header_checks.filter("is_valid"), COLUMNS, ["grid_id"]
    ).toDF("grid_id", "row_no", *FIELDS)
    return version.publish(version.write_table("rows", rows, n_rows=count("*")))
