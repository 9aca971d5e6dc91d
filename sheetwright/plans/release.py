"""Release open work items: deploy each in order, verify it, and commit or roll it back atomically.

Processing items sequentially would take one Spark job per item. However, an item depends on earlier ones only through
shared rule keys, and only on whether those earlier items passed. All other checks therefore run for all items at once,
leaving only the number of contested keys each item needs per heading. ``resolve_claims`` then produces exactly the
same verdicts as a sequential run.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, expr, to_json

from sheetwright.operators.claims import resolve_claims
from sheetwright.operators.dedup import first_per_key
from sheetwright.operators.joins import salted_lookup
from sheetwright.operators.ordering import add_row_id
from sheetwright.plans.rule_table import RULE_COLUMNS, RuleTable, filter_new_rules
from sheetwright.plans.staging import (
    STAGED_COLUMNS,
    check_rows,
    with_typed_dates,
    write_by_status,
)
from sheetwright.plans.verification import (
    compute_heading_findings,
    evaluate_work_items,
    add_valid_rules_to_findings,
)
from sheetwright.plans.worksheets import filter_approved_rows
from sheetwright.schema import RULE_KEY, SHEET_ORDER
from sheetwright.sinks.output import JobResult, total
from sheetwright.storage import materialize, new_scratch_table_path, write_table

_WORK_ITEM_KEY = "work_item_id"


def release_open_items(
    table: RuleTable,
    rows: DataFrame,
    sheets: DataFrame,
    work_items: DataFrame,
    criteria: DataFrame,
) -> JobResult:
    """Append the new rules of every open work item that passes its acceptance checks, oldest item first.

    Each item inserts its first staged row per rule key not yet in the table when it is processed. If it then fails,
    all its inserts are rolled back, and later items may insert those keys. The rules, the ``report`` and the quarantine
    under ``checked`` are published together. The result's rows are that report: per item, the attempted (``n_new``) and
    committed (``n_committed``) insert counts, and the acceptance metrics at the time of its check.
    """
    version = table.begin_change("release")
    rules = table.read()
    open_items = work_items.filter("item_state = 'open'").select(
        _WORK_ITEM_KEY, "opened_at"
    )
    queue = materialize(
        add_row_id(open_items, ["opened_at", _WORK_ITEM_KEY], name="turn").drop(
            "opened_at"
        ),
        "queue",
    )
    approved = filter_approved_rows(
        salted_lookup(rows, queue, [_WORK_ITEM_KEY], salt_by="row_no", how="left_semi"),
        sheets,
    )
    staged = (
        write_by_status(version, "checked", check_rows(approved))
        .filter("status = 'valid'")
        .select(*STAGED_COLUMNS)
    )
    candidates = _select_candidate_rows(staged, rules, queue)

    existing_rules = salted_lookup(
        rules.dropna(subset=_WORK_ITEM_KEY),
        queue,
        [_WORK_ITEM_KEY],
        salt_by="htsnum",
        how="left_semi",
    )
    uncontested = candidates.filter("NOT is_contested")
    contested = candidates.filter("is_contested")
    base_findings = materialize(
        add_valid_rules_to_findings(
            compute_heading_findings(existing_rules, criteria), uncontested
        ),
        "findings",
    )
    contested_inserts = materialize(
        _filter_unclaimed_candidates(
            contested, _resolve_passing_turns(queue, base_findings, contested)
        ),
        "contested-insertions",
    )
    verdicts = materialize(
        evaluate_work_items(
            queue, add_valid_rules_to_findings(base_findings, contested_inserts)
        ),
        "verdicts",
    )

    inserts = salted_lookup(
        uncontested.unionByName(contested_inserts),
        verdicts.select(_WORK_ITEM_KEY, "verdict"),
        [_WORK_ITEM_KEY],
        salt_by="htsnum",
    )
    inserts = materialize(inserts, "insertions")
    n_committed = count_if(col("verdict") == "PASS").alias("n_committed")
    counts = inserts.groupBy(_WORK_ITEM_KEY).agg(count("*").alias("n_new"), n_committed)
    report = version.write_table(
        "report",
        counts.join(verdicts, _WORK_ITEM_KEY, "right").fillna(
            0, ["n_new", "n_committed"]
        ),
        n_work_items=count("*"),
        n_failed=expr("count_if(verdict = 'FAIL')"),
        n_undone=total("n_new - n_committed"),
    )
    committed = with_typed_dates(inserts.filter("verdict = 'PASS'")).select(
        *RULE_COLUMNS
    )
    return table.append(version, committed, n_committed=count("*")).with_rows(report)


def _select_candidate_rows(
    staged: DataFrame, rules: DataFrame, queue: DataFrame
) -> DataFrame:
    """Return each item's first row per new key, with its ``turn`` and a flag for keys shared with other items."""
    queued = salted_lookup(staged, queue, [_WORK_ITEM_KEY], salt_by="row_no")
    new_rules = materialize(
        filter_new_rules(
            first_per_key(queued, [*RULE_KEY, _WORK_ITEM_KEY], SHEET_ORDER), rules
        ),
        "lacking",
    )
    contested_flags = new_rules.groupBy(*RULE_KEY).agg(
        expr("count(*) > 1 AS is_contested")
    )
    candidates = salted_lookup(
        new_rules, contested_flags, RULE_KEY, salt_by=_WORK_ITEM_KEY
    )
    return write_table(
        candidates,
        new_scratch_table_path(staged.sparkSession, "offers"),
        partition_by=["is_contested"],
    )[0]


def _resolve_passing_turns(
    queue: DataFrame, findings: DataFrame, contested: DataFrame
) -> DataFrame:
    """Return the ``turn`` of each item whose contested keys are committed. Undeclared or invalid headings never pass."""
    claims = contested.select(
        "turn", col("chapter99").alias("kind"), to_json(array(*RULE_KEY)).alias("key")
    )
    is_valid = "n_bad_end_dates + n_duplicate_keys + n_bad_codes = 0"
    n_needed = f"if({is_valid} AND declared_rows >= n_rules, declared_rows - n_rules, -1) AS n_needed"
    headings = salted_lookup(findings, queue, [_WORK_ITEM_KEY], salt_by="chapter99")
    requirements = headings.selectExpr("turn", "chapter99 AS kind", n_needed)
    return resolve_claims(claims, requirements).filter("succeeds").select("turn")


def _filter_unclaimed_candidates(
    contested: DataFrame, passing_turns: DataFrame
) -> DataFrame:
    """Return the candidate rows whose key was not claimed by an earlier passing item."""
    passing_rows = salted_lookup(
        contested, passing_turns, ["turn"], salt_by="htsnum", how="left_semi"
    )
    first_claims = passing_rows.groupBy(*RULE_KEY).agg(
        F.min("turn").alias("claimed_in")
    )
    joined = salted_lookup(
        contested, first_claims, RULE_KEY, salt_by="turn", how="left"
    )
    return joined.filter("claimed_in IS NULL OR turn <= claimed_in").drop("claimed_in")
