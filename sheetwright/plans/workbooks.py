"""Convert a folder of .xlsx files to tables, rows files, INSERT batches and merged scripts.

Each job records unusable files in ``quarantine``, with the reason, and continues; with ``allow_empty=False``, it fails
if no usable file remains. The report's ``n_lost_cells`` counts date-formatted numbers beyond the year 9999, such as an
eight-digit code, which are read as blanks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    expr,
    format_string,
    lead,
    lit,
    max_by,
    row_number,
    size,
)

from sheetwright.functions.cells import Cell, cell_column
from sheetwright.functions.text import render_template, natural_sort_key
from sheetwright.operators.batching import (
    DEFAULT_BATCH_SIZE,
    assign_batches_by_row_id,
    check_batch_size,
    build_insert_statements,
)
from sheetwright.operators.cleaning import clean_text
from sheetwright.operators.dedup import dedup_keep_first
from sheetwright.operators.literals import DEFAULT_STYLE, LiteralStyle, values_tuples
from sheetwright.operators.ordering import RunningAggregate, with_running_aggregates
from sheetwright.operators.scripts import TUPLE_COUNT_EXPR, build_rows_script
from sheetwright.operators.tasks import get_parallelism
from sheetwright.schema import COLUMNS, DATA_TAB, FIELD_TO_COLUMN, FIELDS, RULES_TABLE
from sheetwright.sinks.output import (
    JobResult,
    EmptyOutputError,
    OutputFolder,
    OutputVersion,
    count_by_value,
    total,
)
from sheetwright.sinks.tables import AppendOnlyTable
from sheetwright.sources.files import read_texts
from sheetwright.sources.workbooks import (
    filter_data_rows,
    decode_cells,
    decode_sheet,
    decode_summaries,
    decode_tabs,
    build_intake_report,
    list_workbooks,
)
from sheetwright.storage import materialize


def check_workbooks(spark: SparkSession, folder: str, tab: str = DATA_TAB) -> DataFrame:
    """Report whether each workbook in a folder can be converted, with the reason if it cannot."""
    return build_intake_report(
        decode_summaries(list_workbooks(spark, folder), tab), COLUMNS
    )


def catalog_tabs(workbooks: DataFrame) -> DataFrame:
    """List each tab with its row count and how many of the ten headers it has, to help locate data on other tabs."""
    n_known = size(array_intersect("headers", lit(list(COLUMNS))))
    return decode_tabs(workbooks).withColumn("n_known_columns", n_known).drop("headers")


def extract_cells(
    spark: SparkSession, folder: str, output: str, tab: str = DATA_TAB
) -> JobResult:
    """Write every cell of a tab with its ``kind`` and ``cell_text``, regardless of the headers.

    The ``lost_cells`` table records the positions of cells that could not be decoded.
    """
    version = OutputFolder(spark, output).begin()
    decoded_df = materialize(
        decode_cells(list_workbooks(spark, folder), tab), "workbook-cells"
    )
    errors_df = decoded_df.selectExpr(
        "workbook_id", "file_name", "summary.fault AS status"
    ).filter("status IS NOT NULL")
    rejected_df = version.write_table(
        "quarantine", errors_df, **count_by_value("status", "unreadable", "no_tab")
    )
    cells = filter_data_rows(decoded_df, rejected_df)
    version.write_table(
        "lost_cells", cells.filter("cell IS NULL").drop("cell"), n_lost_cells=count("*")
    )
    kind_sql = """CASE WHEN cell.s IS NOT NULL THEN 'text' WHEN cell.n IS NOT NULL THEN 'number'
                   WHEN cell.ts IS NOT NULL THEN 'datetime' ELSE 'boolean' END"""
    derived_columns = {
        "kind": expr(kind_sql),
        "cell_text": cell_column(decoded_df, "cell", Cell.raw_text),
    }
    return version.publish(
        version.write_table(
            "cells", cells.filter("cell IS NOT NULL").withColumns(derived_columns)
        )
    )


def load_workbook_rows(
    spark: SparkSession,
    folder: str,
    output: str,
    tab: str = DATA_TAB,
    replace_changed: bool = False,
) -> JobResult:
    """Incrementally load new workbooks into a single table of cleaned text that records each row's source.

    A run publishes its rows together with its intake log entries (see ``read_intake_log``), so an interrupted run loads
    nothing and reruns are idempotent. Rejected files are retried on every run, so a file that was still being copied,
    or has been repaired, is loaded as soon as it is usable. The result contains the whole table.

    The ``changed`` table lists files modified after they were loaded. With ``replace_changed``, their rows are replaced
    with their current contents, which rewrites the table; a file that is now rejected keeps its previous rows.
    """
    output_folder = OutputFolder(spark, output)
    log_table = _get_intake_log_table(output_folder)
    files = materialize(
        _with_load_state(list_workbooks(spark, folder), log_table.read()), "workbooks"
    )
    version = output_folder.begin()
    changed_files = files.filter("state = 'changed'").select(
        "file_name", "loaded_as_of", "received_at"
    )
    version.write_table("changed", changed_files, n_changed=count("*"))

    pending_files = files.filter(
        col("state").isin("new", "changed")
        if replace_changed
        else col("state") == "new"
    )
    rows, intake = ingest_workbook_data(
        version, pending_files.drop("state", "loaded_as_of"), tab
    )
    log_table.add(
        version,
        intake.withColumn("run", lit(version.number).cast("long")).select(
            *log_table.read().columns
        ),
    )
    cleaned_df = clean_text(rows, FIELDS)
    table = AppendOnlyTable(output_folder, "rows", cleaned_df.schema)
    reloaded_files = intake.filter("status = 'ok'").join(
        changed_files, "file_name", "left_semi"
    )
    if needs_rewrite := replace_changed and not reloaded_files.isEmpty():
        cleaned_df = cleaned_df.unionByName(
            table.read().join(reloaded_files, "file_name", "left_anti")
        )
    return version.publish(
        table.add(version, cleaned_df, needs_rewrite, n_rows=count("*"))
    ).with_rows(table.read())


def read_intake_log(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per file load attempt: ``file_name``, ``run``, ``status``, ``problem_columns`` and ``n_rows``.

    The status is ``ok`` if the run loaded the file, and the rejection reason otherwise.
    The last column, ``received_at``, is the file's modification time as of that attempt.
    """
    return _get_intake_log_table(OutputFolder(spark, output)).read()


def convert_workbooks(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    tab: str = DATA_TAB,
    table: str = RULES_TABLE,
    style: LiteralStyle = DEFAULT_STYLE,
    allow_empty: bool = True,
    file: str | None = None,
) -> JobResult:
    """Convert a workbook, or each workbook in a folder, to a deduplicated rows file: ``scripts/<workbook>.sql``.

    If only one script is produced, it can also be written to a new ``file``. The manifest records the number of rows
    written per script. The result contains the script lines.
    """
    workbooks = list_workbooks(spark, folder)
    version = OutputFolder.beside(spark, file, output).begin()
    rows, _ = ingest_workbook_data(version, workbooks, tab, allow_empty)
    lines, manifest = write_rows_files(
        version, build_rows_file_lines(rows, table, style)
    )
    version.hand_over(manifest, file)
    return version.publish(lines)


def merge_workbook_batches(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    batch_size: int = DEFAULT_BATCH_SIZE,
    tab: str = DATA_TAB,
    table: str = RULES_TABLE,
    style: LiteralStyle = DEFAULT_STYLE,
    arrivals: DataFrame | None = None,
    single_file: bool = True,
    allow_empty: bool = True,
    file: str | None = None,
) -> JobResult:
    """Run the full pipeline: write ``batches/<workbook>/batch_<n>.sql`` and merge into ``scripts/<work item>.sql``.

    A work item's workbooks are merged in order of modification time. ``arrivals``, a DataFrame of
    ``workbook_id`` and ``received_at``, overrides those times. A single merged script can also be written to a new
    ``file``. The result contains the merged statements.
    """
    check_batch_size(batch_size)
    workbooks = list_workbooks(spark, folder)
    if arrivals is not None:
        joined_df = workbooks.join(
            arrivals.selectExpr("workbook_id", "received_at AS noted_at"),
            "workbook_id",
            "left",
        )
        workbooks = joined_df.withColumn(
            "received_at", coalesce("noted_at", "received_at")
        ).drop("noted_at")
    version = OutputFolder.beside(spark, file, output).begin()
    rows, _ = ingest_workbook_data(version, workbooks, tab, allow_empty)

    batched_df = assign_batches_by_row_id(
        _render_distinct_tuples(rows, style, "work_item_id", "received_at"),
        "row_id",
        batch_size,
    )
    batches = build_insert_statements(
        batched_df, table, COLUMNS, ["workbook_id", "work_item_id", "received_at"]
    )
    manifest = version.write_batches(batches, col("workbook_id"))

    sortable_df = manifest.withColumn(
        "name_order", natural_sort_key(col("workbook_id"))
    )
    sort_columns = ["received_at", "name_order", "workbook_id", "batch_id"]
    running_totals = {
        "n_statements": RunningAggregate("sum", "1"),
        "n_tuples": RunningAggregate("sum", "n_rows"),
    }
    batch_offsets = with_running_aggregates(
        sortable_df, sort_columns, ["work_item_id"], running_totals
    ).fillna(0, list(running_totals))
    statements = read_texts(
        batch_offsets.withColumn("line_no", col("n_statements") + 1), "line"
    ).drop("name_order")
    script_name = format_string("%s.sql", "work_item_id")
    written_df, script_manifest = version.write_scripts(
        statements,
        script_name,
        single_file,
        lines_before="n_tuples",
        n_files_merged="1",
    )
    version.hand_over(script_manifest, file)
    return version.publish(
        written_df.withColumnsRenamed(
            {"line_no": "statement_no", "line": "statement"}
        ).drop(*running_totals)
    )


def ingest_workbook_data(
    version: OutputVersion, workbooks: DataFrame, tab: str, allow_empty: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Decode each workbook once and write ``intake`` and ``quarantine``. Return the data rows and the intake log."""
    decoded_df = materialize(
        decode_sheet(workbooks, tab, FIELD_TO_COLUMN), "workbook-rows"
    )
    intake = version.write_table(
        "intake",
        build_intake_report(decoded_df, COLUMNS),
        n_workbooks=count("*"),
        n_rows_read=total("if(status = 'ok', n_rows, 0)"),
        n_lost_cells=total("n_lost_cells"),
    )
    rejected_df = version.write_table(
        "quarantine", intake.filter("status != 'ok'"), n_rejected=count("*")
    )
    if (
        not allow_empty
        and version.report["n_rejected"] == version.report["n_workbooks"]
    ):
        sample_error = rejected_df.selectExpr(
            "min(concat_ws(' ', concat(file_name, ':'), status, problem_columns))"
        ).first()[0]
        error_detail = (
            f"{sample_error}; all reasons are in {version.path}/quarantine"
            if sample_error
            else "there is no file"
        )
        raise EmptyOutputError(
            f"No workbook with a usable tab {tab!r} was found ({error_detail})"
        )
    return filter_data_rows(decoded_df, rejected_df), intake


def build_rows_file_lines(
    rows: DataFrame, table: str, style: LiteralStyle = DEFAULT_STYLE
) -> DataFrame:
    return build_rows_script(
        _render_distinct_tuples(rows, style), table, COLUMNS, ["workbook_id"]
    )


def rows_file_name() -> Column:
    return render_template("{workbook}.sql", workbook=col("workbook_id"))


def write_rows_files(
    version: OutputVersion, lines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Write one rows file per workbook. Return the written lines and the manifest."""
    return version.write_scripts(
        lines, rows_file_name(), single_file=True, n_rows_written=TUPLE_COUNT_EXPR
    )


def _get_intake_log_table(output_folder: OutputFolder) -> AppendOnlyTable:
    schema = "file_name string, run long, status string, problem_columns string, n_rows long, received_at timestamp_ntz"
    return AppendOnlyTable(output_folder, "seen", schema)


def _with_load_state(workbooks: DataFrame, log_df: DataFrame) -> DataFrame:
    """Add each file's ``state`` (new, loaded or changed) and ``loaded_as_of``, its modification time when last loaded."""
    # Treat a null status as ok: the file's rows may already be loaded and must not be loaded again.
    loads_by_file = log_df.filter("coalesce(status, 'ok') = 'ok'").groupBy("file_name")
    latest_loads = loads_by_file.agg(
        max_by("received_at", "run").alias("loaded_as_of"), lit("loaded").alias("state")
    )
    state_sql = "CASE WHEN received_at != loaded_as_of THEN 'changed' ELSE coalesce(state, 'new') END"
    return workbooks.join(latest_loads, "file_name", "left").withColumn(
        "state", expr(state_sql)
    )


def _render_distinct_tuples(
    rows: DataFrame, style: LiteralStyle, *passthrough_columns: str
) -> DataFrame:
    """Deduplicate each workbook's rows and add ``row_tuple``, a 1-based ``row_id`` in tab order, and ``is_last``."""

    def render_and_repartition(cells: DataFrame, columns: Sequence[str]) -> DataFrame:
        # The file format limits a worksheet to a million rows, so all later steps can reuse this single shuffle.
        return values_tuples(cells, columns, style).repartition(
            get_parallelism(cells.sparkSession), "workbook_id"
        )

    rows = rows.select("workbook_id", *passthrough_columns, "row_no", *FIELDS)
    deduplicated_df = dedup_keep_first(
        rows, FIELDS, ["row_no"], ["workbook_id"], render=render_and_repartition
    )
    workbook_window = Window.partitionBy("workbook_id").orderBy("row_no")
    is_last = lead("row_no").over(workbook_window).isNull()
    return deduplicated_df.withColumns(
        {"row_id": row_number().over(workbook_window), "is_last": is_last}
    )
