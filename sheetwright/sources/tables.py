"""Read Parquet tables from a data folder."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at ``<folder>/<name>.parquet``, which may be a single file or a folder of files."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
