"""Streaming job base class and readers. Each micro-batch (delivery) produces exactly one output folder version."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from sheetwright.schema import SHEET_ROWS_SCHEMA
from sheetwright.session import temporary_settings
from sheetwright.sinks.output import OutputFolder, OutputVersion
from sheetwright.storage import scratch_scope

_DELIVERY_PREFIX = "delivery-"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def create_file_stream_reader(
    spark: SparkSession, files_per_delivery: int | None = None
) -> DataStreamReader:
    # By default, the file source ignores files modified more than a week before the newest file.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_delivery)
        if files_per_delivery
        else reader
    )


def read_sheet_rows_stream(
    spark: SparkSession, folder: str, files_per_delivery: int | None = None
) -> DataFrame:
    """Stream worksheet rows from Parquet files as they arrive in a folder."""
    return (
        create_file_stream_reader(spark, files_per_delivery)
        .schema(SHEET_ROWS_SCHEMA)
        .parquet(folder)
    )


class StreamingJob(ABC):
    """A streaming job that stores its checkpoint inside its output folder to keep the two consistent.

    On restart, Spark replays the micro-batch that was in progress. If its version was already published, the replay
    leaves the output unchanged; otherwise it starts a new version and the incomplete one is never read.
    """

    output_mode = "append"
    # Spark config overrides for this query only; the session config is unaffected.
    settings: ClassVar[Mapping[str, str]] = {}

    def __init__(self, output: OutputFolder) -> None:
        self.output = output
        # Held from starting a version until it is published, since an output folder allows one writer at a time.
        self.writing = threading.Lock()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def deliver(self, df: DataFrame, version: OutputVersion) -> None:
        """Write one micro-batch of the prepared stream and publish the version."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result of all published micro-batches."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a query that processes available data and stops, or triggers at an interval such as ``"5 minutes"``."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output.path}/_checkpoint")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(self._deliver_once)
        )
        # A query copies the session config on start, so the original values can be restored immediately.
        with temporary_settings(stream_df.sparkSession, self.settings):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, blocking until done."""
        spark = stream_df.sparkSession
        # By default, Spark launches one task per new file just to look up its size.
        with temporary_settings(
            spark,
            {_LISTING_PARALLELISM_KEY: str(spark.sparkContext.defaultParallelism)},
        ):
            self.start(stream_df).awaitTermination()

    def _deliver_once(self, df: DataFrame, micro_batch_id: int) -> None:
        label = f"{_DELIVERY_PREFIX}{micro_batch_id}"
        published_labels = (
            version.label
            for version in self.output.history()
            if version.label.startswith(_DELIVERY_PREFIX)
        )
        if label == next(published_labels, None):
            # A replayed micro-batch must still be computed for the state store to advance.
            df.write.format("noop").mode("append").save()
        else:
            with self.writing, scratch_scope():
                self.deliver(df, self.output.begin(label))
