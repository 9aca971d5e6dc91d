"""Reconcile the rule table against the data that should have been loaded into it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, count, expr, lit, replace, xxhash64

from sheetwright.operators.compare import find_mismatched_keys
from sheetwright.operators.joins import lookup_join
from sheetwright.plans.rule_table import stored_text
from sheetwright.plans.script_folders import parse_batch_files
from sheetwright.schema import FIELDS, NON_KEY_FIELDS, RULE_KEY


def reconcile_sheets_with_rules(
    staged: DataFrame, rules: DataFrame, work_items: DataFrame
) -> DataFrame:
    """Find rule keys of deployed work items that are missing, unexpected or different in the rule table."""
    expected = staged.selectExpr("work_item_id", *FIELDS, "true AS is_left")
    actual = stored_text(rules, "work_item_id").withColumn("is_left", lit(False))
    deployed_items = work_items.filter("item_state = 'deployed'").select("work_item_id")
    combined = lookup_join(
        expected.unionByName(actual), deployed_items, ["work_item_id"], "left_semi"
    )
    return find_mismatched_keys(
        combined, ["work_item_id", *RULE_KEY], NON_KEY_FIELDS
    ).selectExpr(
        "work_item_id",
        *RULE_KEY,
        "n_left AS n_approved",
        "n_right AS n_stored",
        "CASE WHEN n_right = 0 THEN 'missing' WHEN n_left = 0 THEN 'unexpected' ELSE 'different' END AS finding",
    )


def reconcile_scripts_with_rules(files: DataFrame, rules: DataFrame) -> DataFrame:
    """Count how many of each batch file's tuples are in the table, to show where an interrupted load should resume.

    ``progress`` is empty, applied, not_applied or partial. All columns of ``files`` except ``content`` are preserved.
    """
    file_key = files.drop("content").columns
    # One string is cheaper to shuffle and compare than ten. Escaping quotes keeps the concatenation unambiguous.
    row_text = concat_ws(
        "','", *(replace(name, lit("'"), lit("''")) for name in FIELDS)
    ).alias("_text")
    # Rules share long prefixes; a leading hash lets the sort-merge join distinguish them by an 8-byte prefix.
    hash_column = {"_hash": xxhash64("_text")}
    stored = (
        stored_text(rules)
        .select(row_text)
        .distinct()
        .withColumns(hash_column | {"is_stored": lit(True)})
    )
    parsed = (
        parse_batch_files(files)
        .fillna("", list(FIELDS))
        .select(*file_key, "tuple_no", row_text)
        .withColumns(hash_column)
    )
    # Force a sort-merge join: rules compress so well that Spark would otherwise broadcast millions of rows.
    tuples = lookup_join(parsed, stored.hint("merge"), ["_hash", "_text"], "left")
    counts = tuples.groupBy(*file_key).agg(
        count("tuple_no").alias("n_tuples"),
        expr("count(tuple_no) FILTER (WHERE is_stored) AS n_found"),
    )
    progress = """CASE WHEN n_tuples = 0 THEN 'empty' WHEN n_found = n_tuples THEN 'applied'
                       WHEN n_found = 0 THEN 'not_applied' ELSE 'partial' END"""
    return counts.withColumn("progress", expr(progress))
