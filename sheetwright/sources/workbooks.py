"""Read Excel workbooks into DataFrames.

Each decoder takes a DataFrame with one row per workbook, holding either its bytes as ``content`` or its ``path``,
and passes the other columns through to every output row. Zip streams are not splittable, so each workbook is
decoded by a single task, with parallelism across workbooks. A corrupt file never fails a task.

Single-tab decoders emit one *summary* row per workbook after its data, with a null ``row_no``, so one pass over the
files yields both. Rows are streamed as they are parsed, so corruption near the end of a file is reported only in
the summary, and ``filter_data_rows`` then drops the rows that were already emitted.
"""

from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import datetime
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, regexp_replace, when
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from sheetwright.functions.fragments import identifier, string
from sheetwright.functions.tsql import Columns, external_column_names
from sheetwright.operators.headers import header_error_columns
from sheetwright.operators.tasks import distribute_work
from sheetwright.schema import CELL_SCHEMA
from sheetwright.sources.files import list_inputs
from sheetwright.sources.xlsx import Row, UnreadableWorkbookError, CellValue, Workbook
from sheetwright.storage import read_bytes

UNASSIGNED = "unassigned"

_EXTENSION_PATTERN = r"(?i)\.xls[xm]\z"
_SUMMARY_SCHEMA = (
    StructType().add("fault", "string").add("headers", ArrayType(StringType()))
)
_SUMMARY_SCHEMA.add("n_rows", "long").add("n_lost_cells", "long")
_CELL_FIELDS = {str: "s", float: "n", datetime: "ts", bool: "b"}
_EMPTY_CELL: dict[str, CellValue] = {}
_ROWS_PER_BATCH = 10_000


class _Tab:
    """Single-pass reader that collects a tab's headers and summary statistics as its rows are consumed."""

    def __init__(self, workbook: Workbook, name: str) -> None:
        self.headers: dict[int, str] = {}
        self.last_filled, self.n_lost_cells = -1, 0
        self.rows = self._noting(workbook.rows(name))

    def finish(self) -> "_Tab":
        deque(self.rows, maxlen=0)
        return self

    def _noting(self, rows: Iterator[Row]) -> Iterator[Row]:
        for row in rows:
            if row.number == 0:
                self.headers = {
                    col_no: text.strip()
                    for col_no, text in row.values.items()
                    if isinstance(text, str)
                }
            if row.values:
                self.last_filled = row.number
            self.n_lost_cells += len(row.lost)
            yield row


def read_sheet(
    spark: SparkSession, source: str, tab: str, columns: Columns
) -> DataFrame:
    """Read one tab from a workbook, or a folder of workbooks, into a DataFrame of cells with source metadata.

    This is a strict reader for use in operator chains: an action fails with the file name if a workbook is
    unreadable or lacks the tab or a column. The jobs in ``plans.workbooks`` quarantine such files instead.
    """
    decoded_df = _with_status(
        decode_sheet(list_workbooks(spark, source), tab, columns),
        external_column_names(columns),
    )
    error_expr = "raise_error(concat_ws(' ', 'Cannot read', concat(file_name, ':'), status, problem_columns))"
    is_data = f"CASE WHEN row_no IS NOT NULL THEN true WHEN status = 'ok' THEN false ELSE {error_expr} END"
    return decoded_df.where(is_data).drop("summary", "status", "problem_columns")


def list_workbooks(spark: SparkSession, source: str) -> DataFrame:
    """List a single workbook, or a folder recursively, with the metadata columns from ``identify_workbooks``."""
    return identify_workbooks(
        list_inputs(spark, source, recursive=True).drop("folder", "n_bytes")
    )


def identify_workbooks(files_df: DataFrame) -> DataFrame:
    """Derive IDs from file paths. Files not ending in .xlsx or .xlsm get a null path and count as unreadable.

    ``workbook_id`` is the relative path without ``.xlsx``, ``work_item_id`` is the first subfolder of that path
    (``unassigned`` if there is none), and ``received_at`` is the modification time.
    """
    metadata_columns = {
        "workbook_id": regexp_replace("file_name", r"\.xlsx\z", ""),
        "work_item_id": expr(
            f"if(contains(file_name, '/'), substring_index(file_name, '/', 1), '{UNASSIGNED}')"
        ),
        "path": when(col("file_name").rlike(_EXTENSION_PATTERN), col("path")),
    }
    return files_df.withColumns(metadata_columns).withColumnRenamed(
        "modified_at", "received_at"
    )


def decode_sheet(workbooks_df: DataFrame, tab: str, columns: Columns) -> DataFrame:
    """Decode a tab's data rows, with a 1-based ``row_no`` and one cell column per entry in ``columns``.

    Headers are matched after trimming, in any order. Empty rows between data rows are preserved. A workbook with a
    missing or duplicate header yields only its summary row.
    """
    headers = external_column_names(columns)

    def extract_rows(sheet: _Tab) -> Iterator[tuple]:
        next(sheet.rows, None)
        positions = [
            [col_no for col_no, text in sheet.headers.items() if text == header]
            for header in headers
        ]
        if any(len(matches) != 1 for matches in positions):
            return
        prev_row_no, empty_cells = 0, [_EMPTY_CELL] * len(positions)
        for row_no, values, _ in sheet.rows:
            if values:
                yield from (
                    (empty_row_no, *empty_cells)
                    for empty_row_no in range(prev_row_no + 1, row_no)
                )
                yield row_no, *(
                    _to_cell_struct(values.get(col_no)) for [col_no] in positions
                )
                prev_row_no = row_no

    return _decode_tab(
        workbooks_df,
        tab,
        extract_rows,
        [StructField(name, CELL_SCHEMA) for name in columns],
    )


def decode_cells(workbooks_df: DataFrame, tab: str) -> DataFrame:
    """Decode each non-empty cell of a tab, regardless of header, as ``cell`` with 0-based ``row_no`` and ``col_no``.

    ``cell`` is null where a date-formatted number overflows the year 9999.
    """

    def extract_cells(sheet: _Tab) -> Iterator[tuple]:
        for row_no, values, overflow_columns in sheet.rows:
            yield from (
                (row_no, col_no, _to_cell_struct(value))
                for col_no, value in values.items()
            )
            yield from ((row_no, col_no, None) for col_no in overflow_columns)

    return _decode_tab(
        workbooks_df,
        tab,
        extract_cells,
        [StructField("col_no", IntegerType()), StructField("cell", CELL_SCHEMA)],
    )


def decode_summaries(workbooks_df: DataFrame, tab: str) -> DataFrame:
    """Return only the summary rows, for ``build_intake_report`` when the data is not needed."""
    return _decode_tab(workbooks_df, tab, lambda sheet: (), [])


def decode_tabs(workbooks_df: DataFrame) -> DataFrame:
    """Return ``tab_no``, ``tab_name``, ``n_rows`` and trimmed ``headers`` per worksheet of each readable workbook."""

    def extract_tabs(workbook: Workbook) -> list[tuple]:
        sheets = {name: _Tab(workbook, name).finish() for name in workbook.tabs}
        workbook.check_rest()
        return [
            (i, name, tab.last_filled + 1, [*tab.headers.values()])
            for i, (name, tab) in enumerate(sheets.items())
        ]

    schema = (
        StructType()
        .add("tab_no", "integer")
        .add("tab_name", "string")
        .add("n_rows", "long")
    )
    return _decode_workbooks(
        workbooks_df,
        extract_tabs,
        schema.add(_SUMMARY_SCHEMA["headers"]),
        if_unreadable=[],
    )


def filter_data_rows(decoded_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Drop the summary rows and all rows from workbooks whose ``file_name`` is in ``rejected_df``."""
    data_df = decoded_df.where("row_no IS NOT NULL").drop("summary")
    return data_df.join(
        rejected_df.select("file_name"), "file_name", "left_anti"
    ).select(*map(identifier, data_df.columns))


def build_intake_report(decoded_df: DataFrame, headers: Sequence[str]) -> DataFrame:
    """Report ``status``, ``problem_columns``, ``n_rows`` (excluding the header) and ``n_lost_cells`` per workbook.

    The status is the first match among unreadable, no_tab, missing_column, repeated_column and ok.
    """
    passthrough_columns = decoded_df.columns[: decoded_df.columns.index("summary")]
    summaries_df = _with_status(decoded_df.where("row_no IS NULL"), headers)
    return summaries_df.select(
        *passthrough_columns,
        "status",
        "problem_columns",
        "summary.n_rows",
        "summary.n_lost_cells",
    )


def _with_status(decoded_df: DataFrame, headers: Sequence[str]) -> DataFrame:
    match_counts = [
        f"size(summary.headers) - size(array_remove(summary.headers, {string(name)}))"
        for name in headers
    ]
    status = """CASE WHEN summary.fault IS NOT NULL THEN summary.fault
                     WHEN missing_columns != '' THEN 'missing_column'
                     WHEN repeated_columns != '' THEN 'repeated_column'
                     ELSE 'ok' END"""
    problem_columns = "CASE status WHEN 'missing_column' THEN missing_columns WHEN 'repeated_column' THEN repeated_columns END"
    header_errors = header_error_columns(match_counts, headers)
    status_df = decoded_df.withColumns(header_errors).withColumn("status", expr(status))
    return status_df.withColumn("problem_columns", expr(problem_columns)).drop(
        *header_errors
    )


def _decode_tab(
    workbooks_df: DataFrame,
    tab: str,
    extract_rows: Callable[[_Tab], Iterable[tuple]],
    fields: Sequence[StructField],
) -> DataFrame:
    """Decode one tab with ``extract_rows``, which yields ``(row_no, *fields)`` tuples, and append a summary row."""
    null_padding = (None,) * (1 + len(fields))

    def extract(workbook: Workbook) -> Iterator[tuple]:
        summary = {"fault": "no_tab"}
        if tab in workbook.tabs:
            sheet = _Tab(workbook, tab)
            yield from ((None, *row) for row in extract_rows(sheet))
            n_rows = max(sheet.finish().last_filled, 0)
            summary = {
                "headers": list(sheet.headers.values()),
                "n_rows": n_rows,
                "n_lost_cells": sheet.n_lost_cells,
            }
        workbook.check_rest()
        yield summary, *null_padding

    schema = StructType(
        [
            StructField("summary", _SUMMARY_SCHEMA),
            StructField("row_no", LongType()),
            *fields,
        ]
    )
    return _decode_workbooks(
        workbooks_df,
        extract,
        schema,
        if_unreadable=[({"fault": "unreadable"}, *null_padding)],
    )


def _decode_workbooks(
    workbooks_df: DataFrame,
    extract: Callable[[Workbook], Iterable[tuple]],
    schema: StructType,
    if_unreadable: list[tuple],
) -> DataFrame:
    has_content = "content" in workbooks_df.columns
    passthrough_schema = workbooks_df.drop("content", "path").schema
    arrow_schema = to_arrow_schema(schema)

    def read_rows(source: bytes | str | None) -> Iterator[tuple]:
        # Storage errors must fail the task so that it is retried; only invalid content makes a workbook unreadable.
        content = read_bytes(source) if isinstance(source, str) else source or b""
        try:
            yield from extract(Workbook(content))
        except UnreadableWorkbookError:
            yield from if_unreadable

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sources = enumerate(batch["content" if has_content else "path"])
            rows = (
                (index, *row)
                for index, source in sources
                for row in read_rows(source.as_py())
            )
            for chunk in batched(rows, _ROWS_PER_BATCH):
                source_indices, *columns = zip(*chunk)
                passthrough = batch.select(passthrough_schema.names).take(
                    list(source_indices)
                )
                decoded = pa.record_batch(columns, schema=arrow_schema)
                yield pa.record_batch(
                    [*passthrough.columns, *decoded.columns],
                    names=[*passthrough_schema.names, *schema.names],
                )

    tasks_df = (
        workbooks_df
        if has_content
        else distribute_work(workbooks_df, *workbooks_df.columns)
    )
    return tasks_df.mapInArrow(
        decode_batches, StructType([*passthrough_schema, *schema])
    )


def _to_cell_struct(value: CellValue | None) -> dict[str, CellValue]:
    return _EMPTY_CELL if value is None else {_CELL_FIELDS[type(value)]: value}
