"""Tests that rule table changes are idempotent, atomic and reversible."""

from collections import Counter
from datetime import datetime

import pytest

from sheetwright.operators.joins import salted_lookup
from sheetwright.plans import deployment, rule_table, staging, verification
from sheetwright.plans.rule_table import RuleTable
from sheetwright.schema import DATE_FIELDS, TARIFF_RULES_SCHEMA
from sheetwright.sinks.output import OutputVersion
from tests.helpers import (
    collect_multiset,
    read_output_files,
    create_df,
    rules,
    make_sheet_row,
    sheet_rows,
    statement,
    stop_once,
    make_stored_rule,
    collect_tuples,
)


@pytest.fixture
def original(spark):
    invalid_rule = make_stored_rule(
        2,
        htsnum="4417.11",
        endeffdate=datetime(9999, 12, 31),
        exportdate=datetime(1900, 1, 1),
    )
    return rules(spark, [make_stored_rule(None), make_stored_rule(1), invalid_rule])


@pytest.fixture
def table(original, output):
    return RuleTable(output, original)


@pytest.fixture
def rows(spark):
    overrides = [
        {"tariffgroup": "Quota"},
        {"htsnum": 5},
        {"htsnum": " 5", "tariffgroup": "Quota"},
        {"endeffdate": "soon"},
    ]
    return sheet_rows(
        spark,
        [
            make_sheet_row(1, row_no, 9, **override)
            for row_no, override in enumerate(overrides, 1)
        ],
    )


@pytest.fixture
def sheets(spark):
    return create_df(spark, [(1, "approved")], "sheet_id long, review string")


def test_staging_casts_dates_and_quarantines_invalid_rows_with_reasons(
    spark, rows, sheets, output
):
    result = staging.stage_approved_rows(rows, sheets, output)
    assert result.report == {"n_valid": 3, "n_quarantined": 1}
    valid_df = spark.read.parquet(f"{result.folder}/rows/status=valid")
    assert {dict(valid_df.dtypes)[name] for name in DATE_FIELDS} == {"timestamp_ntz"}
    quarantined_df = spark.read.parquet(f"{result.folder}/rows/status=quarantined")
    assert collect_tuples(quarantined_df.selectExpr("row_no", "inline(faults)")) == [
        (4, "EndEffDate", "not_a_date", "soon")
    ]


def test_validation_writes_each_row_exactly_once(spark, rows, output):
    written_df = spark.read.parquet(
        f"{staging.validate_sheet_rows(rows, output).folder}/rows"
    )
    assert sorted(collect_tuples(written_df, "row_no", "status")) == [
        (1, "valid"),
        (2, "valid"),
        (3, "valid"),
        (4, "quarantined"),
    ]


def test_insert_is_atomic_and_idempotent(table, original, rows, sheets, monkeypatch):
    staged_df = staging.select_staged_rows(rows, sheets)
    table.backup()
    with stop_once(monkeypatch, OutputVersion, "publish"):
        rule_table.idempotent_insert(table, staged_df)
    assert collect_multiset(table.read()) == collect_multiset(original)

    first, second = (
        rule_table.idempotent_insert(table, staged_df).report for _ in range(2)
    )
    assert [
        (report["n_inserted"], report["n_skipped"]) for report in (first, second)
    ] == [(1, 2), (0, 3)]
    assert collect_multiset(table.read()) == collect_multiset(original) + Counter(
        [tuple(make_stored_rule(9, htsnum="5").values())]
    )
    table.restore(first["backup_version"])
    assert collect_multiset(table.read()) == collect_multiset(original)


def test_upsert_is_idempotent(table, original, rows, sheets):
    staged_df = staging.select_staged_rows(rows, sheets)
    first = rule_table.upsert_rules(table, staged_df).report
    upserted_rows = collect_multiset(table.read())
    second = rule_table.upsert_rules(table, staged_df).report
    assert [
        (r["n_kept"], r["n_updated"], r["n_inserted"]) for r in (first, second)
    ] == [(1, 2, 1), (4, 0, 0)]
    assert collect_multiset(table.read()) == upserted_rows
    assert collect_multiset(table.read(first["backup_version"])) == collect_multiset(
        original
    )


def test_rollback_can_be_undone_after_rerun(spark, table, original):
    work_items_df = create_df(
        spark, [(1, "withdrawn"), (2, None)], "work_item_id long, item_state string"
    )
    first, second = (
        rule_table.rollback_withdrawn_items(table, work_items_df) for _ in range(2)
    )
    assert (
        first.report["n_deleted"],
        second.report["n_deleted"],
        table.read().count(),
    ) == (1, 0, 2)
    rule_table.undo_rollback(table, first.folder)
    with pytest.raises(ValueError, match="already been undone"):
        rule_table.undo_rollback(table, first.folder)
    assert collect_multiset(table.read()) == collect_multiset(original)


def test_rollback_excludes_null_join_keys_from_shuffle(spark, output, monkeypatch):
    session, join_inputs = spark.newSession(), []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(
        rule_table,
        "salted_lookup",
        lambda *args: join_inputs.append(args[0]) or salted_lookup(*args),
    )
    table = RuleTable(
        output,
        rules(session, [make_stored_rule(item) for item in (None, None, 1, 2, 3)]),
    )
    work_items_df = create_df(
        session, [(1, "withdrawn"), (2, "open")], "work_item_id long, item_state string"
    )
    remaining_df = rule_table.rollback_withdrawn_items(table, work_items_df).rows
    assert collect_multiset(remaining_df, "work_item_id") == {
        (None,): 2,
        (2,): 1,
        (3,): 1,
    }
    assert [collect_multiset(df, "work_item_id") for df in join_inputs] == [
        {(1,): 1, (2,): 1, (3,): 1}
    ]


def test_delta_export_writes_one_file_per_batch_partitioned_by_work_item(
    spark, original, sheets, output
):
    rows = [
        make_sheet_row(1, code, item, htsnum=code)
        for item, code in [(7, 1), (8, 2), (7, 3), (7, 4), (8, 441710)]
    ]
    staged_df = staging.select_staged_rows(sheet_rows(spark, rows), sheets)
    written_files = read_output_files(
        deployment.export_delta_batches(
            staged_df, original, output, batch_size=2
        ).folder,
        "batches",
    )
    expected_batches = {
        "7/batch_0.sql": [1, 3],
        "7/batch_1.sql": [4],
        "8/batch_0.sql": [2],
    }
    assert written_files == {
        name: statement(codes).replace("N'')", "NULL)")
        for name, codes in expected_batches.items()
    }


@pytest.mark.parametrize(
    ("items", "overall"), [([1], "PASS"), ([1, 2], "FAIL"), ([], "FAIL")]
)
def test_acceptance_report_passes_only_if_all_work_items_pass(
    spark, original, output, items, overall
):
    criteria_df = create_df(
        spark,
        [(1, "99401001", 1)],
        "work_item_id long, chapter99 string, declared_rows long",
    )
    work_items_df = create_df(spark, list(zip(items)), "work_item_id long")
    report = verification.write_acceptance_report(
        work_items_df, original, criteria_df, output
    ).report
    assert report == {
        "n_work_items": len(items),
        "n_failed": items.count(2),
        "verdict": overall,
    }


def test_repair_is_idempotent_and_dedup_preserves_schema(table, original):
    fix_metrics = ("n_code_fixed", "n_end_fixed", "n_export_fixed")
    first, second = (rule_table.repair_rule_table(table).report for _ in range(2))
    assert [[report[name] for name in fix_metrics] for report in (first, second)] == [
        [1, 1, 1],
        [0, 0, 0],
    ]
    dedup_result = rule_table.dedup_rule_table(table)
    assert (
        table.spark.read.parquet(f"{dedup_result.folder}/rows").drop("n_copies").schema
        == TARIFF_RULES_SCHEMA
    )
    assert collect_multiset(table.read()) == Counter(
        tuple(rule.values())
        for rule in [make_stored_rule(1), make_stored_rule(2, htsnum="441711")]
    )
    assert collect_multiset(table.read(first["backup_version"])) == collect_multiset(
        original
    )


def test_stale_change_is_rejected_after_concurrent_write(table, original):
    stale_change = table.begin_change("slow")
    rule_table.dedup_rule_table(table)
    with pytest.raises(RuntimeError, match="another run"):
        table.replace(stale_change, original)
    assert table.read().count() == 2


def test_restore_rejects_unknown_version(table):
    table.backup()
    with pytest.raises(LookupError, match="version 5"):
        table.restore(5)
