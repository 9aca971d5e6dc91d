"""Queries that parse, validate and rebatch existing SQL scripts."""

from pyspark.sql import DataFrame, SparkSession

from sheetwright.plans import reconciliation, rows_files, script_folders
from sheetwright.schema import FIELDS
from sheetwright.sources.tables import read_table
from sheetwright.storage import scratch_folder


def parse_rows_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the rows files into a ten-column table, quarantining malformed tuples."""
    lines = read_table(spark, data_dir, "rows_lines")
    return rows_files.parse_rows_files(lines, scratch_folder(spark, "parsed-rows")).rows


def executable_rows_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each rows file to an executable SELECT INTO script, and return the lines."""
    lines = read_table(spark, data_dir, "rows_lines")
    job = rows_files.make_rows_files_executable(
        lines, "file_id", scratch_folder(spark, "executable-scripts")
    )
    return job.rows.select("file_id", "line_no", "line")


def rows_file_lint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report structural errors in each rows file."""
    return rows_files.lint_rows_files(
        read_table(spark, data_dir, "rows_lines"), ["file_id"]
    )


def load_batch_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the batch files and load the rows they would insert into a table."""
    files = _read_script_files(spark, data_dir).drop("modified_at")
    job = script_folders.load_batch_scripts(
        files, scratch_folder(spark, "loaded-batches")
    )
    return job.rows.select("script_id", "tuple_no", *FIELDS)


def batch_folder_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each folder for missing, stale, oversized and malformed batches."""
    return script_folders.audit_batch_folders(
        read_table(spark, data_dir, "script_files")
    )


def rebatch_script_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regroup each folder's tuples into batches of 500, and return the statements."""
    job = script_folders.rebatch_script_folders(
        _read_script_files(spark, data_dir),
        scratch_folder(spark, "rebatched"),
        batch_size=500,
    )
    return job.rows.select("folder", "batch_id", "n_rows", "statement")


def reconcile_scripts_with_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each batch file has been applied to the rule table."""
    files = _read_script_files(spark, data_dir).select(
        "script_id", "folder", "file_name", "content"
    )
    return reconciliation.reconcile_scripts_with_rules(
        files, read_table(spark, data_dir, "tariff_rules")
    )


def _read_script_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "script_files")
