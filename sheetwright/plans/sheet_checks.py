"""Worksheet-level checks for conflicting rule keys and rows outside the work item's scope."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, xxhash64

from sheetwright.operators.cleaning import all_blank, clean_text
from sheetwright.operators.joins import lookup_join
from sheetwright.plans.worksheets import select_rows_with_code
from sheetwright.schema import (
    FIELD_TO_COLUMN,
    FIELDS,
    NON_KEY_FIELDS,
    RULE_KEY,
    SHEET_ORDER,
)


def find_sheet_key_conflicts(rows: DataFrame) -> DataFrame:
    """Find rule keys with conflicting values within a sheet. A guarded insert would keep only the first row."""
    # Only equality matters, so compare hashes: they are fixed-width, which lets Spark aggregate without sorting.
    hashed_df = select_rows_with_code(rows, *SHEET_ORDER).withColumns(
        {name: xxhash64(name) for name in NON_KEY_FIELDS}
    )
    variants = hashed_df.groupBy("sheet_id", *FIELDS).agg(
        count("*").alias("n_rows"), F.min("row_no").alias("first_row_no")
    )
    diff_columns_sql = ", ".join(
        f"if(min({name}) != max({name}), '{FIELD_TO_COLUMN[name]}', NULL)"
        for name in NON_KEY_FIELDS
    )
    key_stats = variants.groupBy(*RULE_KEY, "sheet_id").agg(
        F.sum("n_rows").alias("n_rows"),
        count("*").alias("n_variants"),
        F.min("first_row_no").alias("first_row_no"),
        expr(f"concat_ws(',', {diff_columns_sql}) AS differing_columns"),
    )
    return key_stats.filter("n_variants > 1").select(
        "sheet_id",
        *RULE_KEY,
        "n_rows",
        "n_variants",
        "first_row_no",
        "differing_columns",
    )


def check_sheet_scope(
    rows: DataFrame, work_items: DataFrame, criteria: DataFrame
) -> DataFrame:
    """Count the rows per sheet outside their work item's country, tariff type or headings, ignoring empty rows.

    A scope that is null in the work item, or has no declared headings, allows any value.
    """
    scope_columns = ["countryoforigin", "tarifftype", "chapter99"]
    flagged_df = rows.select(
        "sheet_id",
        "work_item_id",
        *scope_columns,
        all_blank(rows, FIELDS).alias("is_empty"),
    )
    cleaned_df = clean_text(flagged_df, scope_columns)
    group_counts = cleaned_df.groupBy("sheet_id", "work_item_id", *scope_columns).agg(
        expr("count_if(NOT is_empty) AS n")
    )

    scopes = work_items.selectExpr(
        "work_item_id", "countryoforigin AS item_country", "tarifftype AS item_type"
    )
    headings = criteria.filter("chapter99 IS NOT NULL").selectExpr(
        "work_item_id", "chapter99", "true AS is_declared"
    )
    items_with_headings = headings.selectExpr("work_item_id", "true AS has_headings")
    group_counts = lookup_join(
        group_counts,
        scopes.join(items_with_headings.distinct(), "work_item_id", "full"),
        ["work_item_id"],
        "left",
    )
    group_counts = lookup_join(
        group_counts, headings.distinct(), ["work_item_id", "chapter99"], "left"
    )

    failure_conditions = {
        "n_other_country": "countryoforigin != item_country",
        "n_other_type": "tarifftype != item_type",
        "n_other_heading": "has_headings AND is_declared IS NULL",
    }
    failure_conditions["n_out_of_scope"] = " OR ".join(
        f"({condition})" for condition in failure_conditions.values()
    )
    return group_counts.groupBy("sheet_id", "work_item_id").agg(
        F.sum("n").alias("n_rows"),
        *(
            expr(f"sum(if({condition}, n, 0)) AS {name}")
            for name, condition in failure_conditions.items()
        ),
    )
