"""Queries that train the models and score all rows.

Entire worksheets or work items are held out to avoid data leakage, because the rows within each are near-duplicates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sheetwright.learning import column_roles, sheet_rejection, tariff_group
from sheetwright.queries.inputs import read_sheet_rows
from sheetwright.sources.tables import read_table
from sheetwright.storage import scratch_folder


def learn_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a name for each worksheet column, holding out every fifth worksheet."""
    grid_cells = read_table(spark, data_dir, "grid_cells")
    is_holdout = col("grid_id") % 5 == 0
    return column_roles.learn_column_roles(
        grid_cells, is_holdout, scratch_folder(spark, "column-roles")
    ).rows


def learn_tariff_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a tariff group for each row that has a code, holding out every fifth work item."""
    rows = read_sheet_rows(spark, data_dir)
    is_holdout = col("work_item_id") % 5 == 0
    return tariff_group.learn_tariff_group(
        rows, is_holdout, scratch_folder(spark, "tariff-groups")
    ).rows


def learn_sheet_rejection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each worksheet's rejection risk, holding out every third worksheet."""
    rows = read_sheet_rows(spark, data_dir)
    sheets = read_table(spark, data_dir, "sheets")
    is_holdout = col("sheet_id") % 3 == 0
    return sheet_rejection.learn_sheet_rejection(
        rows, sheets, is_holdout, scratch_folder(spark, "sheet-risks")
    ).rows
