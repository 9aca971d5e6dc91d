"""Tests that translate the generated T-SQL to the DuckDB dialect and run it on an in-memory database.

DuckDB has no equivalent for control flow or locking hints, so only their order is checked.
"""

import re
from collections import Counter
from datetime import datetime

import duckdb
import pytest

from sheetwright.plans import deployment, verification
from sheetwright.plans.staging import select_staged_rows
from sheetwright.queries.duckdb_sql import load_statement
from sheetwright.schema import FIELDS
from sheetwright.sources.tables import read_table
from tests.helpers import (
    collect_multiset,
    duckdb_over,
    read_output_files,
    create_df,
    rules,
    make_sheet_row,
    sheet_rows,
    make_stored_rule,
    collect_tuples,
)

_DUCKDB_REPLACEMENTS = {
    r"\[dbo\]\.| WITH \([A-Z, ]+\)|#": "",
    r"Latin1_General_BIN2": '"binary"',
    r"DATALENGTH": "strlen",
    r"\[(\w+)\]": r"\1",
    r"COUNT_BIG": "count",
    r"\bN$": "",
}


def to_duckdb_dialect(script: str) -> str:
    script = re.sub(r"\A(--.*\n)+", "", script).replace(
        "LIKE N'%[^0-9]%'", "GLOB '*[!0-9]*'"
    )
    segments = script.split("'")
    for pattern, replacement in _DUCKDB_REPLACEMENTS.items():
        segments[::2] = [
            re.sub(pattern, replacement, unquoted) for unquoted in segments[::2]
        ]
    return "'".join(segments)


def create_database(**tables) -> duckdb.DuckDBPyConnection:
    database = duckdb.connect()
    for name, df in tables.items():
        database.register("source", df.toArrow())
        database.sql(f"CREATE TABLE {name} AS SELECT * FROM source")
    return database


@pytest.fixture(scope="module")
def deployment_scripts(spark, tmp_path_factory):
    row_overrides = [
        {},
        {"htsnum": 5, "tariffgroup": "it's"},
        {"htsnum": 5},
        {"htsnum": 6},
        {"htsnum": "6.1"},
    ]
    rows = [
        make_sheet_row(1, row_no, 7, **overrides)
        for row_no, overrides in enumerate(row_overrides)
    ] + [make_sheet_row(1, 9, 8)]
    staged = select_staged_rows(
        sheet_rows(spark, rows),
        create_df(spark, [(1, "approved")], "sheet_id long, review string"),
    )
    # The title is a synthetic SQL injection attempt that tries to escape the header comment.
    items = [(7, "x\r\nDROP TABLE t;", "open"), (8, None, "withdrawn")]
    work_items = create_df(
        spark, items, "work_item_id long, title string, item_state string"
    )
    result = deployment.export_deployment_scripts(
        staged, work_items, str(tmp_path_factory.mktemp("deploy")), batch_size=2
    )
    return read_output_files(result.folder, "scripts")


def test_deployment_script_inserts_each_new_key_once(spark, deployment_scripts):
    stored_rules = rules(spark, [make_stored_rule(1, tariffgroup="Older")])
    database = create_database(
        tariff_rules=stored_rules, approved_rules=stored_rules.select(*FIELDS).limit(0)
    )
    inserts = re.findall(
        r"^INSERT INTO .*?;$",
        deployment_scripts["deploy_7.sql"],
        re.MULTILINE | re.DOTALL,
    )
    for insert in [*inserts, inserts[-1]]:
        database.sql(to_duckdb_dialect(insert))
    new_rules = [
        make_stored_rule(7, htsnum="5", tariffgroup="it's"),
        make_stored_rule(7, htsnum="6"),
    ]
    expected = collect_multiset(stored_rules) + Counter(
        tuple(rule.values()) for rule in new_rules
    )
    assert len(inserts) == 3
    assert Counter(database.sql("SELECT * FROM tariff_rules").fetchall()) == expected


def test_deployment_script_insert_count_matches_preview_regardless_of_collation(
    spark, output
):
    rows = [
        make_sheet_row(1, i, countryoforigin=country)
        for i, country in enumerate(["TW", "tw", "JP"])
    ]
    staged = select_staged_rows(
        sheet_rows(spark, rows),
        create_df(spark, [(1, "approved")], "sheet_id long, review string"),
    )
    stored_rules = rules(
        spark,
        [make_stored_rule(countryoforigin=country) for country in ("tw", "TW ", "jp")],
    )
    work_items = create_df(
        spark, [(1, "", "open")], "work_item_id long, title string, item_state string"
    )
    [script] = read_output_files(
        deployment.export_deployment_scripts(staged, work_items, output).folder,
        "scripts",
    ).values()

    def count_inserted_rows(sql: str) -> int:
        database = create_database(
            tariff_rules=stored_rules,
            approved_rules=stored_rules.select(*FIELDS).limit(0),
        )
        for table in ("tariff_rules", "approved_rules"):
            database.sql(
                f"ALTER TABLE {table} ALTER countryoforigin TYPE VARCHAR COLLATE NOCASE"
            )
        for insert in re.findall(r"^INSERT INTO .*?;$", sql, re.MULTILINE | re.DOTALL):
            database.sql(to_duckdb_dialect(insert))
        return len(database.sql("FROM tariff_rules").fetchall()) - 3

    assert (
        [(count_inserted_rows(script),)]
        == collect_tuples(deployment.preview_deployment(staged, stored_rules), "n_new")
        == [(2,)]
    )
    assert count_inserted_rows(script.replace("Latin1_General_BIN2", "NOCASE")) == 0
    # DuckDB never ignores trailing spaces, so the length check that SQL Server needs can only be verified in the script text.
    for name in ("HTSNum", "Chapter99", "CountryofOrigin", "TariffType"):
        assert (
            f"DATALENGTH(COALESCE(existing.[{name}], N'')) = DATALENGTH(COALESCE(approved.[{name}], N''))"
            in script
        )


def test_deployment_script_backs_up_first_and_rolls_back_on_error(deployment_scripts):
    script = deployment_scripts["deploy_7.sql"]
    steps = [
        "BEGIN TRY",
        "<> 3",
        "INTO [dbo].[tariff_rules_backup_7]",
        "BEGIN TRANSACTION",
        "NOT EXISTS",
        "COMMIT",
        "ROLLBACK",
    ]
    assert sorted(steps, key=script.index) == steps
    assert script.startswith("-- Deploys work item 7: x DROP TABLE t;\n")
    assert "withdrawn" not in script
    assert re.search(
        "THROW .*withdrawn.*BEGIN TRY", deployment_scripts["deploy_8.sql"], re.DOTALL
    )


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_verification_scripts_match_acceptance_checks(spark, request, output, tables):
    data_dir = request.getfixturevalue(tables)
    work_items, criteria = (
        read_table(spark, data_dir, name) for name in ("work_items", "heading_criteria")
    )
    scripts = read_output_files(
        verification.export_verification_scripts(work_items, criteria, output).folder,
        "scripts",
    )
    database = duckdb_over(data_dir)
    expected = database.sql(load_statement("acceptance_rollup")).fetchall()
    assert len(scripts) == len(expected)
    length_exprs = [
        f"DATALENGTH({name})"
        for name in ("code", "heading", "country", "tariff_type", "declared.heading")
    ]
    assert all(expr in script for script in scripts.values() for expr in length_exprs)
    for work_item_id, *expected_results in expected:
        checks = database.sql(
            to_duckdb_dialect(scripts[f"verify_{work_item_id}.sql"])
        ).fetchall()
        actual = {step: count for step, _, _, count, _ in checks}
        n_failed_headings = sum(
            step == 2 and status == "FAIL" for step, *_, status in checks
        )
        assert [
            actual[1],
            n_failed_headings,
            actual[3],
            actual[4],
            actual[5],
            checks[-1][-1],
        ] == expected_results


def test_backup_script_restores_table(spark, output):
    edge_case_rule = make_stored_rule(
        htsnum=None,
        chapter99="",
        tariffgroup=" it's\n5/1/2026",
        exportdate=datetime(2026, 3, 8, 2, 30, 0, 50_000),
    )
    stored_rules = rules(
        spark, [edge_case_rule, edge_case_rule, edge_case_rule, make_stored_rule()]
    ).select(*FIELDS)
    database = create_database(tariff_rules_backup=stored_rules.limit(0))
    for batch in read_output_files(
        deployment.export_backup_script(stored_rules, output, batch_size=2).folder,
        "batches",
    ).values():
        database.sql(to_duckdb_dialect(batch))
    assert Counter(
        database.sql("SELECT * FROM tariff_rules_backup").fetchall()
    ) == collect_multiset(stored_rules)
