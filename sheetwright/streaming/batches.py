"""Incrementally build INSERT batches per work item from a stream of rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr

from sheetwright.operators.batching import (
    DEFAULT_BATCH_SIZE,
    assign_batches_by_row_id,
    check_batch_size,
    build_insert_statements,
)
from sheetwright.operators.joins import lookup_join
from sheetwright.operators.literals import values_tuples
from sheetwright.operators.ordering import add_row_id
from sheetwright.schema import COLUMNS, FIELDS, RULES_TABLE, SHEET_ORDER
from sheetwright.sinks.output import OutputFolder, OutputVersion
from sheetwright.sinks.tables import AppendOnlyTable
from sheetwright.sources.files import read_texts
from sheetwright.storage import materialize
from sheetwright.streaming.job import StreamingJob

_WORK_ITEM_COLUMN = "work_item_id"
_MANIFEST_SCHEMA = "work_item_id long, batch_id long, n_rows long, path string"

# State persisted between versions: the last row ID of each work item, and the pending rows.
_STATE_SCHEMAS = {
    "progress": "work_item_id long, last_row_id long",
    "rows": "work_item_id long, row_id long, row_tuple string, is_waiting boolean",
}


class BatchExport(StreamingJob):
    """Write each ``batches/<work item>/batch_<n>.sql`` once, as soon as it is full; ``finish`` flushes the rest.

    Partial batches are buffered in state tables that are published together with the files. Spark's keyed state
    would route all of a work item's rows through a single task.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        batch_size: int = DEFAULT_BATCH_SIZE,
        table: str = RULES_TABLE,
    ) -> None:
        check_batch_size(batch_size)
        super().__init__(OutputFolder(spark, output))
        current = self.output.current()
        if (
            current
            and (existing_batch_size := current.report["batch_size"]) != batch_size
        ):
            raise ValueError(
                f"{output} holds batches of {existing_batch_size} rows, not {batch_size}"
            )
        self._batch_size, self._table = batch_size, table
        self._written = AppendOnlyTable(self.output, "written", _MANIFEST_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return values_tuples(
            stream_df.select(_WORK_ITEM_COLUMN, *SHEET_ORDER, *FIELDS), FIELDS
        )

    def deliver(self, df: DataFrame, version: OutputVersion) -> None:
        df = materialize(df, "delivery")
        new_counts_df = df.selectExpr(
            _WORK_ITEM_COLUMN, "0L AS n_before", "1L AS n_new"
        )
        counts_df = new_counts_df.union(
            self._state("progress").selectExpr(_WORK_ITEM_COLUMN, "last_row_id", "0L")
        )
        agg_exprs = [
            expr("sum(n_before) AS n_before"),
            expr("sum(n_before + n_new) AS last_row_id"),
        ]
        progress_df = version.write_table(
            "progress", counts_df.groupBy(_WORK_ITEM_COLUMN).agg(*agg_exprs)
        )

        new_rows_df = add_row_id(
            df, SHEET_ORDER, [_WORK_ITEM_COLUMN], name="place"
        ).drop(*SHEET_ORDER)
        unwritten_df = new_rows_df.unionByName(
            self._state("rows").filter("is_waiting"), allowMissingColumns=True
        )
        numbered_df = lookup_join(
            unwritten_df, progress_df, [_WORK_ITEM_COLUMN]
        ).selectExpr(
            _WORK_ITEM_COLUMN,
            "coalesce(row_id, n_before + place) AS row_id",
            "row_tuple",
            f"coalesce(row_id, n_before + place) > last_row_id - last_row_id % {self._batch_size} AS is_waiting",
        )
        numbered_df = version.write_table(
            "rows", numbered_df, ["is_waiting"], n_rows_waiting=count_if("is_waiting")
        )
        self._publish_batches(version, numbered_df.filter("NOT is_waiting"))

    def finish(self) -> None:
        """Flush all partial batches. The stream must be stopped first. Later rows start a new batch."""
        version = self.output.begin("remainders")
        pending_df = self._state("rows").filter("is_waiting")
        batch_end_expr = (
            f"last_row_id + pmod(-last_row_id, {self._batch_size}) AS last_row_id"
        )
        version.write_table(
            "progress",
            self._state("progress").selectExpr(_WORK_ITEM_COLUMN, batch_end_expr),
        )
        version.write_table("rows", pending_df.filter("false"), ["is_waiting"])
        self._publish_batches(version, pending_df)

    def read(self) -> DataFrame:
        """Return every batch written so far, with its file contents in ``statement``."""
        return read_texts(self._written.read(), "statement")

    def _publish_batches(self, version: OutputVersion, df: DataFrame) -> None:
        batches_df = build_insert_statements(
            assign_batches_by_row_id(df, "row_id", self._batch_size),
            self._table,
            COLUMNS,
            [_WORK_ITEM_COLUMN],
        )
        version.report["batch_size"] = self._batch_size
        version.publish(
            self._written.add(
                version, version.write_batches(batches_df, col(_WORK_ITEM_COLUMN))
            )
        )

    def _state(self, name: str) -> DataFrame:
        current = self.output.current()
        return self.output.spark.read.schema(_STATE_SCHEMAS[name]).parquet(
            *([f"{current.path}/{name}"] if current else [])
        )
