"""Analyze relationships between worksheets and work items: revisions, resubmissions and shared rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from sheetwright.functions.text import is_digits
from sheetwright.operators.cleaning import drop_blank, filter_without_pushdown
from sheetwright.operators.compare import find_mismatched_keys
from sheetwright.operators.graphs import connected_components, find_roots
from sheetwright.operators.joins import lookup_join
from sheetwright.operators.literals import values_tuples
from sheetwright.operators.similarity import find_similar_sets
from sheetwright.plans.worksheets import select_rows_with_code
from sheetwright.schema import FIELDS, NON_KEY_FIELDS, RULE_KEY
from sheetwright.storage import materialize


def diff_sheet_revisions(rows: DataFrame, sheets: DataFrame) -> DataFrame:
    """Return the rule keys that each revised sheet adds, removes or changes relative to the sheet it replaces."""
    revisions = sheets.join(
        sheets.selectExpr("sheet_id AS replaces_id"), "replaces_id", "left_semi"
    )
    diff_sides = revisions.selectExpr(
        "sheet_id AS revision_id",
        "replaces_id",
        "stack(2, sheet_id, true, replaces_id, false) AS (sheet_id, is_left)",
    )
    tagged_rows = lookup_join(
        select_rows_with_code(rows, "sheet_id").distinct(), diff_sides, ["sheet_id"]
    )
    return find_mismatched_keys(
        tagged_rows, ["revision_id", "replaces_id", *RULE_KEY], NON_KEY_FIELDS
    ).selectExpr(
        "revision_id AS sheet_id",
        "replaces_id",
        *RULE_KEY,
        "CASE WHEN n_right = 0 THEN 'added' WHEN n_left = 0 THEN 'removed' ELSE 'changed' END AS change_kind",
    )


def build_sheet_lineage(sheets: DataFrame) -> DataFrame:
    """Return each sheet's root (``root_id``), its revision depth, and the current version in its lineage.

    ``current_id`` is the approved sheet furthest from the root, with ties broken by latest received, then highest id.
    A sheet whose revision chain leads into a cycle has no root.
    """
    lineage = find_roots(sheets, "sheet_id", "replaces_id")
    approved = lineage.filter("root_id IS NOT NULL").join(
        sheets.filter("review = 'approved'"), "sheet_id"
    )
    current_versions = approved.groupBy("root_id").agg(
        expr("max(struct(n_steps, received_at, sheet_id)).sheet_id AS current_id")
    )
    return lookup_join(lineage, current_versions, ["root_id"], "left")


def find_near_duplicate_sheets(rows: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Find sheet pairs whose sets of distinct tuples have a similarity of at least ``threshold``, with exact scores."""
    tuples = values_tuples(
        drop_blank(rows, "htsnum").select("sheet_id", *FIELDS), FIELDS
    )
    return find_similar_sets(tuples, "sheet_id", "row_tuple", threshold).toDF(
        "sheet_id", "other_sheet_id", "similarity"
    )


def group_linked_work_items(rows: DataFrame) -> DataFrame:
    """Group work items that share rule keys, directly or transitively, and so must be deployed together.

    Only complete keys with an all-digit code link items. Each group's id is its lowest work item id.
    """
    is_complete = expr(" AND ".join(f"{name} != ''" for name in RULE_KEY)) & is_digits(
        col("htsnum")
    )
    keys = filter_without_pushdown(
        select_rows_with_code(rows, "work_item_id", fields=RULE_KEY), is_complete
    )
    item_keys = materialize(keys.distinct(), "key-uses")
    # Linking each item to the lowest item with the same key connects them all with a linear number of edges.
    key_stats = item_keys.groupBy(*RULE_KEY).agg(
        F.min("work_item_id").alias("lowest"), count("*").alias("n_users")
    )
    edges = lookup_join(item_keys, key_stats.filter("n_users > 1"), RULE_KEY).select(
        "work_item_id", "lowest"
    )
    non_root_items = connected_components(edges).toDF("work_item_id", "group_id")

    items = (
        rows.select("work_item_id")
        .distinct()
        .join(non_root_items, "work_item_id", "left")
    )
    grouped = items.withColumn("group_id", coalesce("group_id", "work_item_id"))
    return lookup_join(
        grouped, non_root_items.groupBy("group_id").count(), ["group_id"], "left"
    ).selectExpr("work_item_id", "group_id", "coalesce(count, 0) + 1 AS group_size")
