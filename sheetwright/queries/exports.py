"""Queries that deduplicate, number, batch and export rows."""

from pyspark.sql import DataFrame, SparkSession

from sheetwright.operators import batching, dedup, ordering, scripts
from sheetwright.operators.cleaning import clean_text
from sheetwright.operators.literals import row_tuple
from sheetwright.plans import exports
from sheetwright.plans.worksheets import filter_approved_rows
from sheetwright.queries.inputs import read_sheet_rows
from sheetwright.schema import FIELDS, SHEET_ORDER
from sheetwright.sinks import sql
from sheetwright.sources.tables import read_table
from sheetwright.storage import scratch_folder

_ORDER_COLUMNS = (
    "o_orderkey",
    "o_custkey",
    "o_orderstatus",
    "o_totalprice",
    "o_orderdate",
    "o_orderpriority",
)


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first occurrence of each distinct worksheet row as cleaned text, with its occurrence count."""
    rows = read_sheet_rows(spark, data_dir).select(
        *SHEET_ORDER, "work_item_id", *FIELDS
    )
    return clean_text(dedup.dedup_keep_first(rows, FIELDS, SHEET_ORDER), FIELDS)


def dedup_rendered_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each work item's rows by rendered SQL tuple rather than by raw cell values."""
    return exports.dedup_rendered_tuples(read_sheet_rows(spark, data_dir))


def add_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a global, 1-based row number to each worksheet row."""
    return ordering.add_row_id(
        read_sheet_rows(spark, data_dir).select(*SHEET_ORDER), SHEET_ORDER
    )


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each worksheet row a batch within its work item and a position in that batch."""
    rows = read_sheet_rows(spark, data_dir).select(*SHEET_ORDER, "work_item_id")
    return batching.assign_batches(rows, SHEET_ORDER, partition_by=["work_item_id"])


def size_limited_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan each work item's batches subject to both a row limit and a byte limit."""
    return exports.plan_work_item_batches(read_sheet_rows(spark, data_dir))


def export_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the sheets, rows, duplicates and batches in a full export."""
    return exports.summarize_export(read_sheet_rows(spark, data_dir))


def insert_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the distinct worksheet rows as INSERT batches in source order, and return the statements."""
    job = exports.export_insert_batches(
        read_sheet_rows(spark, data_dir), scratch_folder(spark, "insert-batches")
    )
    return job.rows.select("batch_id", "n_rows", "statement")


def typed_table_insert_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the typed ``orders`` table as INSERT batches of 500 rows, and return the statements."""
    job = exports.export_insert_batches(
        read_table(spark, data_dir, "orders"),
        scratch_folder(spark, "order-batches"),
        table="[dbo].[orders]",
        batch_size=500,
        columns=_ORDER_COLUMNS,
        order_by=["o_orderkey"],
        distinct=False,
    )
    return job.rows.select("batch_id", "n_rows", "statement")


def select_into_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each work item's distinct rows as one SELECT INTO script, and return the lines."""
    job = exports.export_select_into_scripts(
        read_sheet_rows(spark, data_dir), scratch_folder(spark, "select-into")
    )
    return job.rows.select("work_item_id", "line_no", "line")


def write_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the entire typed ``orders`` table as one SELECT INTO script, and return the written lines."""
    orders = read_table(spark, data_dir, "orders")
    tuples = orders.select(
        "o_orderkey", row_tuple(orders, _ORDER_COLUMNS).alias("row_tuple")
    )
    lines = scripts.select_into_script(
        tuples, "[dbo].[orders]", _ORDER_COLUMNS, ["o_orderkey"]
    )
    return sql.write_script(lines, scratch_folder(spark, "order-script")).rows.select(
        "line_no", "line"
    )


def resumable_batch_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the rows of approved sheets as batches of 1,000, and return the manifest."""
    rows = filter_approved_rows(
        read_sheet_rows(spark, data_dir), read_table(spark, data_dir, "sheets")
    )
    job = exports.export_resumable_batches(
        rows, scratch_folder(spark, "approved-batches")
    )
    first_row_exprs = (f"first_row.{name} AS first_{name}" for name in SHEET_ORDER)
    return job.rows.selectExpr(
        "batch_id", *first_row_exprs, "n_rows", "n_bytes", "sha256"
    )
