"""Queries for worksheet headers, profiling, validation and relationships."""

from pyspark.sql import DataFrame, SparkSession

from sheetwright.operators import headers
from sheetwright.operators.cleaning import clean_text
from sheetwright.plans import (
    profiling,
    revisions,
    sheet_checks,
    staging,
    workbooks,
    worksheets,
)
from sheetwright.queries.inputs import read_sheet_rows
from sheetwright.schema import COLUMNS, FIELDS
from sheetwright.sources.tables import read_table
from sheetwright.storage import scratch_folder


def workbook_tab_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each tab of every readable workbook, with its row count and the number of required headers present."""
    workbook_files = read_table(spark, data_dir, "workbooks")
    return workbooks.catalog_tabs(workbook_files.select("workbook_id", "content"))


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each worksheet header and match it against the ten required columns."""
    return headers.extract_grid_headers(
        read_table(spark, data_dir, "grid_cells"), COLUMNS, ["grid_id"]
    )


def header_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each worksheet's missing or duplicated required columns and its number of extra columns."""
    return headers.check_grid_headers(
        read_table(spark, data_dir, "grid_cells"), COLUMNS, ["grid_id"]
    )


def select_contract_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine worksheets with valid headers into one table of the ten required columns, as cleaned text."""
    job = worksheets.combine_grids(
        read_table(spark, data_dir, "grid_cells"),
        scratch_folder(spark, "combined-grids"),
    )
    return clean_text(job.rows, FIELDS)


def column_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the cell types and value lengths of each column."""
    return profiling.profile_column_types(read_sheet_rows(spark, data_dir))


def na_token_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that would be lost if common NA tokens were parsed as null."""
    return profiling.find_na_token_collisions(read_sheet_rows(spark, data_dir))


def lost_leading_zeros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes that lost their leading zero when stored as numbers, and suggest the full code."""
    return profiling.find_lost_leading_zeros(
        read_sheet_rows(spark, data_dir), read_table(spark, data_dir, "tariff_rules")
    )


def literal_hazards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells that SQL Server or sqlcmd would reject or silently change."""
    return profiling.find_literal_hazards(read_sheet_rows(spark, data_dir))


def heading_count_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count approved rules by work item, heading and country, with subtotals."""
    return profiling.rollup_heading_counts(
        read_sheet_rows(spark, data_dir), read_table(spark, data_dir, "sheets")
    )


def approx_distinct_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct rules and codes per heading."""
    return profiling.approx_distinct_rules(read_sheet_rows(spark, data_dir))


def approx_tuple_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tuple sizes per tariff type."""
    return profiling.approx_tuple_sizes(read_sheet_rows(spark, data_dir))


def validate_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid rows separately, and return each validation error with its position."""
    return staging.validate_sheet_rows(
        read_sheet_rows(spark, data_dir), scratch_folder(spark, "validated-rows")
    ).rows


def sheet_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rule keys with conflicting values within a worksheet."""
    return sheet_checks.find_sheet_key_conflicts(read_sheet_rows(spark, data_dir))


def sheet_scope_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each worksheet for rows that do not match its work item's country, tariff type or headings."""
    work_items = read_table(spark, data_dir, "work_items")
    criteria = read_table(spark, data_dir, "heading_criteria")
    return sheet_checks.check_sheet_scope(
        read_sheet_rows(spark, data_dir), work_items, criteria
    )


def sheet_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rules added, removed or changed by each worksheet revision."""
    return revisions.diff_sheet_revisions(
        read_sheet_rows(spark, data_dir), read_table(spark, data_dir, "sheets")
    )


def sheet_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original and currently approved versions of each worksheet."""
    return revisions.build_sheet_lineage(read_table(spark, data_dir, "sheets"))


def near_duplicate_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find worksheets that were resubmitted with few changes."""
    return revisions.find_near_duplicate_sheets(read_sheet_rows(spark, data_dir))


def linked_work_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group work items that share rule keys."""
    return revisions.group_linked_work_items(read_sheet_rows(spark, data_dir))
