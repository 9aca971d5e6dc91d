"""Streaming jobs that incrementally update a table as worksheet rows arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, current_timestamp, expr, first
from pyspark.sql.streaming import StreamingQuery

from sheetwright.functions.cells import Cell, cell_column
from sheetwright.functions.text import is_digits
from sheetwright.operators.cleaning import all_blank
from sheetwright.operators.dedup import last_per_key
from sheetwright.operators.joins import lookup_join
from sheetwright.operators.literals import values_tuples
from sheetwright.plans.rule_table import (
    RULE_COLUMNS,
    RuleTable,
    deduplicate_by_rule_key,
    filter_new_rules,
    stored_text,
)
from sheetwright.plans.staging import (
    STAGED_COLUMNS,
    check_rows,
    with_typed_dates,
    write_by_status,
)
from sheetwright.plans.worksheets import filter_approved_rows, select_rows_with_code
from sheetwright.schema import (
    FIELDS,
    OPEN_END_DATE,
    RULE_KEY,
    SHEET_ORDER,
    TARIFF_RULES_SCHEMA,
)
from sheetwright.sinks.output import OutputVersion
from sheetwright.sinks.tables import AppendOnlyTable, VersionedTable
from sheetwright.storage import materialize
from sheetwright.streaming.job import StreamingJob

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class DailyQuality(StreamingJob):
    """Count total rows, empty rows, invalid codes and invalid end dates per calendar day of ``saved_at``."""

    output_mode = "complete"
    # The state is small: one row per day.
    settings = {"spark.sql.shuffle.partitions": "8"}

    def __init__(self, spark: SparkSession, output: str) -> None:
        schema = "saved_day date, n_rows long, n_empty long, n_bad_codes long, n_bad_end_dates long"
        super().__init__(VersionedTable(spark, output, schema))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        quality_flags = {
            "n_empty": all_blank(stream_df, FIELDS),
            "n_bad_codes": ~is_digits(
                cell_column(stream_df, "htsnum", Cell.clean_text)
            ),
            "n_bad_end_dates": ~cell_column(
                stream_df, "endeffdate", Cell.date_text
            ).eqNullSafe(OPEN_END_DATE),
        }
        grouped_by_day = stream_df.withColumns(quality_flags).groupBy(
            expr("date(saved_at) AS saved_day")
        )
        return grouped_by_day.agg(
            count("*").alias("n_rows"),
            *(count_if(name).alias(name) for name in quality_flags),
        )

    def deliver(self, df: DataFrame, version: OutputVersion) -> None:
        self.output.replace(version, df, n_days=count("*"))

    def read(self) -> DataFrame:
        return self.output.read()


class DistinctTuples(StreamingJob):
    """Deduplicate tuples across micro-batches, appending each once with the position of one of its source rows.

    ``dropDuplicates`` would shuffle every copy of a hot key to one task, whereas partial aggregation combines them
    before the shuffle. A tuple is new if it has been seen only in the current micro-batch.
    """

    output_mode = "update"
    # The state grows with the data, so store it on disk rather than on the heap.
    settings = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(
            VersionedTable(
                spark, output, "row_tuple string, sheet_id long, row_no long"
            )
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        tuples_df = values_tuples(stream_df.select(*SHEET_ORDER, *FIELDS), FIELDS)
        # In a streaming query, current_timestamp is the micro-batch timestamp, which is stable across replays.
        timestamped_df = tuples_df.withColumn("seen_at", current_timestamp())
        return timestamped_df.groupBy("row_tuple").agg(
            *(first(name).alias(name) for name in SHEET_ORDER),
            expr("min(seen_at) = max(seen_at) AS is_new"),
        )

    def deliver(self, df: DataFrame, version: OutputVersion) -> None:
        self.output.append(
            version, df.filter("is_new").drop("is_new"), n_new_tuples=count("*")
        )

    def read(self) -> DataFrame:
        return self.output.read()


class LatestRules(StreamingJob):
    """Keep the most recently saved version of each rule, even when revisions arrive out of order.

    The table is merge-on-read: each micro-batch appends only its own latest versions. Once the table has
    ``max_parts`` parts, the next micro-batch compacts them into one.
    """

    _RECENCY = ("saved_at", *SHEET_ORDER)

    def __init__(self, spark: SparkSession, output: str, max_parts: int = 16) -> None:
        fields_ddl = ", ".join(f"{name} string" for name in FIELDS)
        schema = f"saved_at timestamp_ntz, sheet_id long, row_no long, work_item_id long, {fields_ddl}"
        super().__init__(VersionedTable(spark, output, schema))
        self._max_parts = max_parts

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return select_rows_with_code(stream_df, *self._RECENCY, "work_item_id")

    def deliver(self, df: DataFrame, version: OutputVersion) -> None:
        if len(self.output.parts()) < self._max_parts:
            self.output.append(version, self._latest(df), n_rules_delivered=count("*"))
        else:
            self.output.replace(
                version,
                self._latest(df.unionByName(self.output.read())),
                n_rules=count("*"),
            )

    def read(self) -> DataFrame:
        return self._latest(self.output.read())

    def _latest(self, df: DataFrame) -> DataFrame:
        return last_per_key(df, RULE_KEY, self._RECENCY)


class RuleInserter(StreamingJob):
    """Insert valid rows from approved sheets into the rule table, skipping rule keys that already exist.

    A hash-bucketed key index is stored alongside the table, and each micro-batch reads only the buckets for its keys.
    The full table is scanned for the first micro-batch, and again after another job modifies it, which keyed state
    would not detect. Each micro-batch writes its invalid rows to ``checked/status=quarantined``.
    """

    def __init__(self, table: RuleTable, sheets: DataFrame) -> None:
        super().__init__(table)
        self._sheets = sheets
        self._keys = AppendOnlyTable(
            table, "keys", ", ".join(f"{name} string" for name in RULE_KEY), RULE_KEY
        )

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        self.output.backup()
        return super().start(stream_df, every)

    def deliver(self, df: DataFrame, version: OutputVersion) -> None:
        checked_df = write_by_status(
            version, "checked", check_rows(filter_approved_rows(df, self._sheets))
        )
        staged_df = checked_df.filter("status = 'valid'").select(*STAGED_COLUMNS)
        if self._keys.is_current():
            existing_keys_df = self._keys.rows_like(staged_df)
            unindexed_keys_df = staged_df.select(*RULE_KEY).limit(0)
        else:
            existing_keys_df = unindexed_keys_df = stored_text(
                self.output.read(), fields=RULE_KEY
            ).distinct()
        # As long as the micro-batch is small, only the existing keys that match it are shuffled.
        matched_keys_df = lookup_join(
            existing_keys_df,
            staged_df.select(*RULE_KEY).distinct(),
            RULE_KEY,
            "left_semi",
        )
        new_rules_df = materialize(
            with_typed_dates(
                filter_new_rules(deduplicate_by_rule_key(staged_df), matched_keys_df)
            ),
            "new-rules",
        )
        self._keys.add(version, new_rules_df.select(*RULE_KEY).union(unindexed_keys_df))
        self.output.append(
            version,
            new_rules_df.select(*SHEET_ORDER, *RULE_COLUMNS),
            n_inserted=count("*"),
        )

    def read(self) -> DataFrame:
        """Return the inserted rules, each with the position of its source worksheet row."""
        schema = f"sheet_id long, row_no long, {TARIFF_RULES_SCHEMA.toDDL()}"
        return (
            VersionedTable(self.output.spark, self.output.path, schema)
            .read()
            .filter("sheet_id IS NOT NULL")
        )
