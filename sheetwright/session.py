"""Spark session configuration tuned for these jobs. None of the settings affect job results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rules and tuples compress about 20x, so on-disk size greatly underestimates in-memory size.
    "spark.sql.sources.fileCompressionFactor": "20",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Keep generated code cached across a job's many stages, which repeat in every streaming micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Capturing the Python call site of every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "sheetwright") -> SparkSession.Builder:
    """Return a builder with the recommended settings. Apply any overrides, then call ``getOrCreate``."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` to queries run or started within the context, and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
