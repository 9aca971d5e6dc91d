"""Streaming job that converts workbooks to rows files as they arrive in a folder."""

import logging
import threading

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when
from pyspark.sql.streaming import StreamingQuery

from sheetwright.operators.dedup import last_per_key
from sheetwright.plans.workbooks import (
    build_rows_file_lines,
    rows_file_name,
    ingest_workbook_data,
    write_rows_files,
)
from sheetwright.schema import DATA_TAB, RULES_TABLE
from sheetwright.sinks.output import OutputFolder, OutputVersion
from sheetwright.sinks.tables import AppendOnlyTable
from sheetwright.sources.files import list_files
from sheetwright.sources.workbooks import identify_workbooks
from sheetwright.storage import (
    materialize,
    materialize_with_count,
    qualify_path,
    scratch_scope,
)
from sheetwright.streaming.job import StreamingJob, create_file_stream_reader

_logger = logging.getLogger(__name__)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_LOG_SCHEMA = """workbook_id string, file_name string, status string, problem_columns string, n_tuples long, sha256 string,
          attempt long, file_bytes long, file_millis long"""


class WorkbookExport(StreamingJob):
    """Convert each workbook once, writing ``scripts``, ``quarantine`` and ``log`` to the micro-batch's output version.

    Spark's file source emits a file only once, and skips empty files and names that start with ``_`` or ``.``.
    To cover these cases, ``sweep`` rescans the folder for files missing from the log, and for rejected files whose size
    or modification time has changed (e.g. files read mid-copy). It runs at the end of ``catch_up``, and every
    ``sweep_seconds`` while the job watches the folder. A successfully converted workbook is never read again.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        output: str,
        tab: str = DATA_TAB,
        table: str = RULES_TABLE,
        sweep_seconds: float = 300,
    ) -> None:
        super().__init__(OutputFolder(spark, output))
        self._folder = qualify_path(spark, folder)
        self._tab = tab
        self._table = table
        self._sweep_seconds = sweep_seconds
        self._converted = AppendOnlyTable(
            self.output, "log", _LOG_SCHEMA, key=["file_name"]
        )

    def arrivals(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """Return a stream of metadata for new files. File contents are read later by the tasks that decode them."""
        files_df = create_file_stream_reader(
            self.output.spark, max_files_per_trigger
        ).load(self._folder, "binaryFile", _BINARY_FILE_SCHEMA)
        return files_df.selectExpr(
            "path",
            "length AS file_bytes",
            "unix_millis(modificationTime) AS file_millis",
        )

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        query = super().start(stream_df, every)
        if every:
            threading.Thread(
                target=self._sweep_while_active,
                args=[query],
                name="workbook-sweeps",
                daemon=True,
            ).start()
        return query

    def catch_up(self, stream_df: DataFrame) -> None:
        super().catch_up(stream_df)
        self.sweep()

    def sweep(self) -> None:
        """Rescan the folder and convert files the stream skipped. Nothing is published if no files are pending."""
        millis_expr = "timestampdiff(MILLISECOND, TIMESTAMP_NTZ '1970-01-01', modified_at) AS file_millis"
        listing_df = list_files(self.output.spark, self._folder, recursive=True)
        with self.writing, scratch_scope():
            files_df = materialize(
                listing_df.selectExpr(
                    "path", "n_bytes AS file_bytes", millis_expr, "file_name"
                ),
                "inbox",
            )
            pending_df, n_pending = materialize_with_count(self._due(files_df), "due")
            if n_pending:
                self._convert(pending_df, self.output.begin("sweep"))

    def deliver(self, batch_df: DataFrame, version: OutputVersion) -> None:
        files_df = batch_df.withColumn(
            "file_name", expr(f"substr(path, {len(self._folder) + 2})")
        )
        self._convert(self._due(files_df), version)

    def read(self) -> DataFrame:
        """Return the latest log entry for each workbook, with its status and its script's tuple count and checksum."""
        return last_per_key(self._converted.read(), ["file_name"], ["attempt"])

    def _due(self, files_df: DataFrame) -> DataFrame:
        """Return pending files, excluding those already converted and those unchanged since they were rejected."""
        is_unchanged = (
            "file.file_bytes = log.file_bytes AND file.file_millis = log.file_millis"
        )
        is_processed = expr(
            f"file.file_name = log.file_name AND (log.status = 'ok' OR {is_unchanged})"
        )
        return files_df.alias("file").join(
            self._converted.rows_like(files_df).alias("log"), is_processed, "left_anti"
        )

    def _convert(self, files_df: DataFrame, version: OutputVersion) -> None:
        data_df, status_df = ingest_workbook_data(
            version, identify_workbooks(files_df), self._tab
        )
        _, manifest_df = write_rows_files(
            version, build_rows_file_lines(data_df, self._table)
        )
        expected_df = status_df.withColumn(
            "script", when(col("status") == "ok", rows_file_name())
        )
        log_df = expected_df.join(
            manifest_df.withColumnRenamed("file_name", "script"), "script", "left"
        ).selectExpr(
            *(
                "workbook_id",
                "file_name",
                "status",
                "problem_columns",
                "coalesce(n_rows_written, 0) AS n_tuples",
            ),
            *("sha256", f"{version.number}L AS attempt", "file_bytes", "file_millis"),
        )
        version.publish(self._converted.add(version, log_df))

    def _sweep_while_active(self, query: StreamingQuery) -> None:
        while query.isActive:
            try:
                if not query.awaitTermination(self._sweep_seconds):
                    self.sweep()
            except StreamingQueryException:
                return
            except Exception:
                _logger.exception(
                    "A sweep of %s failed; the next one will try again", self._folder
                )
