"""Reversible changes to the rule table: idempotent inserts, upserts, rollbacks and repairs.

Worksheet values are compared with stored values as strings: cleaned text against stored text. Comparisons are thus
sensitive to case and stored padding, treat null as the empty string, and use second precision for timestamps.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    replace,
    struct,
    substring_index,
    when,
)

from sheetwright.functions.cells import Cell, map_cells, cell_column
from sheetwright.functions.dates import OPEN_END_TIMESTAMP
from sheetwright.operators.dedup import first_per_key, last_per_key
from sheetwright.operators.joins import lookup_join, salted_lookup
from sheetwright.plans.staging import with_typed_dates
from sheetwright.schema import FIELDS, RULE_KEY, SHEET_ORDER, TARIFF_RULES_SCHEMA
from sheetwright.sinks.output import JobResult, OutputVersion, count_by_value, total
from sheetwright.sinks.tables import VersionedTable

RULE_COLUMNS = tuple(TARIFF_RULES_SCHEMA.names)

# The value SQL Server stores when an empty string is loaded into a DATETIME column.
_NO_DATE_PLACEHOLDER = "TIMESTAMP_NTZ '1900-01-01 00:00:00'"

_REPAIR_FLAGS = {
    "htsnum": "code_fixed",
    "endeffdate": "end_fixed",
    "exportdate": "export_fixed",
}

_PERIOD_KEY = (*RULE_KEY, "starteffdate")
_UPDATABLE_FIELDS = tuple(name for name in FIELDS if name not in _PERIOD_KEY)


class RuleTable(VersionedTable):
    """Versioned rule table stored at ``path``, initialized as a copy of ``source``. The source is never modified."""

    def __init__(self, path: str, source: DataFrame) -> None:
        super().__init__(source.sparkSession, path, TARIFF_RULES_SCHEMA)
        self._source = source.select(*RULE_COLUMNS).to(TARIFF_RULES_SCHEMA)

    def read(self, as_of: int | None = None) -> DataFrame:
        return (
            self._source
            if as_of is None and self.current() is None
            else super().read(as_of)
        )

    def backup(self) -> OutputVersion:
        """Return the current version for use with ``restore``, writing an initial snapshot if none exists."""
        if self.current() is None:
            self.replace(self.begin("backup"), self._source, n_rows=count("*"))
        return self.current()

    def begin_change(self, label: str) -> OutputVersion:
        """Back up the table and begin a new version for the change."""
        backup = self.backup()
        version = self.begin(label)
        version.report["backup_version"] = backup.number
        return version


def stored_text(
    rules: DataFrame, *keep: str, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Select the ``keep`` columns, followed by ``fields`` in the text form used to compare stored rules."""
    return map_cells(rules.select(*keep, *fields), fields, Cell.stored_text)


def deduplicate_by_rule_key(staged: DataFrame) -> DataFrame:
    """Return the insert candidates: the first staged row per rule key, with the key's row count as ``n_staged``."""
    return first_per_key(staged, RULE_KEY, SHEET_ORDER, count_column="n_staged")


def filter_new_rules(
    staged: DataFrame, rules: DataFrame, key: Sequence[str] = RULE_KEY
) -> DataFrame:
    """Return the staged rows whose key is not in ``rules``. Expects one staged row per key."""
    return staged.join(
        stored_text(rules, fields=key).distinct(), list(key), "left_anti"
    )


def idempotent_insert(table: RuleTable, staged: DataFrame) -> JobResult:
    """Insert the first staged row for each rule key not already in the table. Rerunning inserts nothing.

    The result's rows are the full updated table, with ``inserted`` flagging the rows added by this run.
    """
    version = table.begin_change("insert")
    existing = table.read()
    stored_keys = (
        stored_text(existing, fields=RULE_KEY)
        .distinct()
        .withColumn("is_stored", lit(True))
    )
    # Observe the count in the write stage, where retried tasks are not double-counted.
    observation = Observation()
    candidates = deduplicate_by_rule_key(staged).join(
        stored_keys, list(RULE_KEY), "left"
    )
    new_rules = candidates.observe(
        observation, total("n_staged").alias("n_staged")
    ).filter("is_stored IS NULL")
    inserted = table.rows.add(
        version,
        with_typed_dates(new_rules).select(*RULE_COLUMNS),
        n_inserted=count("*"),
    )
    version.report |= observation.get | {
        "n_skipped": observation.get["n_staged"] - version.report["n_inserted"]
    }
    return version.publish(
        existing.withColumn("inserted", lit(False)).union(
            inserted.withColumn("inserted", lit(True))
        )
    )


def upsert_rules(table: RuleTable, staged: DataFrame) -> JobResult:
    """Upsert the last staged row per rule key and start date: update changed rules and insert new ones.

    The result's rows are the full updated table, each with its ``outcome``: kept, updated or inserted.
    """
    version = table.begin_change("upsert")
    rules = table.read()
    corrections = version.write_table(
        "corrections", last_per_key(staged, _PERIOD_KEY, SHEET_ORDER)
    )

    update_columns = [*_UPDATABLE_FIELDS, "work_item_id"]
    update_struct = struct("details", *update_columns).alias("offer")
    updates = with_typed_dates(_with_merge_columns(corrections)).select(
        "period_key", update_struct
    )
    has_changed = "details != offer.details"
    merged = lookup_join(
        _with_merge_columns(rules), updates, ["period_key"], "left"
    ).selectExpr(
        *(
            (
                f"if({has_changed}, offer.{name}, {name}) AS {name}"
                if name in update_columns
                else name
            )
            for name in RULE_COLUMNS
        ),
        f"if({has_changed}, 'updated', 'kept') AS outcome",
    )
    inserts = with_typed_dates(filter_new_rules(corrections, rules, _PERIOD_KEY))
    metrics = count_by_value("outcome", "kept", "updated", "inserted")
    return table.replace(
        version,
        merged.union(inserts.selectExpr(*RULE_COLUMNS, "'inserted' AS outcome")),
        **metrics,
    )


def rollback_withdrawn_items(table: RuleTable, work_items: DataFrame) -> JobResult:
    """Delete the rules loaded by withdrawn work items, after saving them to the version's ``backup`` table."""
    version = table.begin("rollback")
    rules = table.read()
    withdrawn = (
        work_items.filter("item_state = 'withdrawn'").select("work_item_id").distinct()
    )
    # Rules without a work item, often the majority, are never deleted, so they bypass the join.
    owned = rules.filter("work_item_id IS NOT NULL")
    unowned = rules.filter("work_item_id IS NULL")
    flagged = salted_lookup(
        owned,
        withdrawn.withColumn("is_withdrawn", lit(True)),
        ["work_item_id"],
        "htsnum",
        "left",
    )
    version.write_table(
        "backup",
        flagged.filter("is_withdrawn").select(*RULE_COLUMNS),
        n_deleted=count("*"),
    )
    remaining = (
        flagged.filter("is_withdrawn IS NULL")
        .select(*RULE_COLUMNS)
        .unionByName(unowned)
    )
    return table.replace(version, remaining, n_remaining=count("*"))


def undo_rollback(table: RuleTable, rollback_folder: str) -> JobResult:
    """Restore the rules deleted by the rollback published in ``rollback_folder``. It can be undone only once."""
    label = f"undo-{rollback_folder.rstrip('/').rpartition('/')[2]}"
    if any(version.label == label for version in table.history()):
        raise ValueError(f"{rollback_folder} has already been undone")
    deleted = table.spark.read.schema(table.schema).parquet(f"{rollback_folder}/backup")
    return table.append(table.begin_change(label), deleted, n_restored=count("*"))


def repair_rule_table(table: RuleTable) -> JobResult:
    """Fix three known load errors and flag each modified row.

    Strip a spreadsheet's trailing ``.0`` or dot separators from codes, normalize end timestamps on the maximum date
    to the open-ended sentinel, and replace the "no export date" placeholder with null.
    """
    version = table.begin_change("repair")
    code = col("htsnum")
    has_float_suffix = code.rlike(r"\A[0-9]+\.0\z")
    is_dotted = code.rlike(r"\A\.*[0-9][0-9.]*\z")
    without_dots = when(is_dotted, replace(code, lit("."))).otherwise(code)
    repairs = {
        "htsnum": when(has_float_suffix, substring_index(code, ".", 1)).otherwise(
            without_dots
        ),
        "endeffdate": expr(
            f"if(date(endeffdate) = date({OPEN_END_TIMESTAMP}), {OPEN_END_TIMESTAMP}, endeffdate)"
        ),
        "exportdate": expr(f"nullif(exportdate, {_NO_DATE_PLACEHOLDER})"),
    }
    flags = {
        flag: ~repairs[name].eqNullSafe(col(name))
        for name, flag in _REPAIR_FLAGS.items()
    }
    metrics = {f"n_{flag}": count_if(flag) for flag in flags}
    return table.replace(version, table.read().withColumns(repairs | flags), **metrics)


def dedup_rule_table(table: RuleTable) -> JobResult:
    """Deduplicate stored rules, keeping the row with the lowest work item id (nulls last)."""
    version = table.begin_change("dedup")
    rules = table.read()
    text_columns = {
        f"{name}_text": cell_column(rules, name, Cell.stored_text) for name in FIELDS
    }
    keyed = rules.withColumns({**text_columns, "is_unowned": isnull("work_item_id")})
    first_rows = first_per_key(
        keyed,
        list(text_columns),
        ["is_unowned", "work_item_id"],
        count_column="n_copies",
    )
    deduplicated = first_rows.select(*RULE_COLUMNS, "n_copies")
    return table.replace(
        version, deduplicated, n_kept=count("*"), n_removed=total("n_copies - 1")
    )


def _with_merge_columns(rules: DataFrame) -> DataFrame:
    """Add the merge key (``period_key``) and the updatable fields (``details``) as structs of stored text."""

    def build_text_struct(names: Sequence[str]) -> Column:
        return struct(
            *(cell_column(rules, name, Cell.stored_text).alias(name) for name in names)
        )

    return rules.withColumns(
        {
            "period_key": build_text_struct(_PERIOD_KEY),
            "details": build_text_struct(_UPDATABLE_FIELDS),
        }
    )
