"""Input readers shared by several queries."""

from pyspark.sql import DataFrame, SparkSession

from sheetwright.plans.staging import select_staged_rows
from sheetwright.sources.tables import read_table


def read_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sheet_rows")


def read_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_staged_rows(
        read_sheet_rows(spark, data_dir), read_table(spark, data_dir, "sheets")
    )
