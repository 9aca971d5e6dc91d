"""Tests that compare the release of open work items with a sequential reference implementation."""

import random
import re
from collections import Counter, defaultdict
from datetime import timedelta
from unittest.mock import Mock

from sheetwright.operators import claims, graphs
from sheetwright.plans.release import release_open_items
from sheetwright.plans.rule_table import RuleTable
from sheetwright.plans.staging import select_staged_rows
from sheetwright.queries import rules as rule_queries
from sheetwright.schema import RULE_KEY
from sheetwright.sinks.output import OutputVersion
from sheetwright.sources.tables import read_table
from tests.helpers import (
    END,
    START,
    collect_multiset,
    create_df,
    rules,
    make_sheet_row,
    sheet_rows,
    stop_once,
    make_stored_rule,
    collect_tuples,
)

WORK_ITEMS_SCHEMA = "work_item_id long, item_state string, opened_at timestamp_ntz"
CRITERIA_SCHEMA = "work_item_id long, chapter99 string, declared_rows long"
HEADING = "99401001"


def key_of(rule: dict) -> tuple:
    return tuple(rule[name] or "" for name in RULE_KEY)


def release_sequentially(
    stored_df, rows_df, sheets_df, work_items_df, criteria_df
) -> tuple[Counter, list[dict]]:
    """Release open work items one at a time in plain Python and return the report and resulting rule table."""
    report, table = Counter(), stored_df.toArrow().to_pylist()
    all_criteria = collect_tuples(
        criteria_df, "work_item_id", "chapter99", "declared_rows"
    )
    staged_rows = (
        select_staged_rows(rows_df, sheets_df)
        .orderBy("sheet_id", "row_no")
        .toArrow()
        .to_pylist()
    )
    for _, item in sorted(
        collect_tuples(
            work_items_df.filter("item_state = 'open'"), "opened_at", "work_item_id"
        )
    ):
        existing_keys, new_rules, declared_counts = (
            set(map(key_of, table)),
            {},
            defaultdict(set),
        )
        for row in staged_rows:
            if row["work_item_id"] == item and key_of(row) not in existing_keys:
                new_rules.setdefault(key_of(row), row | {"endeffdate": END})
        for _, heading, n_rows in filter(
            lambda criterion: criterion[0] == item, all_criteria
        ):
            declared_counts[heading or ""] |= {n_rows} - {None}
        item_rules = [rule for rule in table if rule["work_item_id"] == item] + list(
            new_rules.values()
        )
        loaded_counts = Counter(rule["chapter99"] or "" for rule in item_rules)
        violation_counts = (
            sum(
                declared_counts[heading] != {loaded_counts[heading]}
                for heading in {*declared_counts, *loaded_counts}
            ),
            sum(rule["endeffdate"] != END for rule in item_rules),
            sum(n > 1 for n in Counter(map(key_of, item_rules)).values()),
            sum(
                not re.fullmatch("[0-9]+", rule["htsnum"] or "") for rule in item_rules
            ),
        )
        passes = bool(item_rules) and not any(violation_counts)
        table += new_rules.values() if passes else ()
        report[
            item,
            len(new_rules),
            len(new_rules) * passes,
            len(item_rules),
            *violation_counts,
            "PASS" if passes else "FAIL",
        ] += 1
    return report, table


def make_conflicting_work_items(spark):
    """Build a conflict chain where each item passes only if the previous one fails, plus items with overlapping codes."""
    rng = random.Random(3)
    codes = {item: [100 + item, 101 + item] for item in range(5)}
    codes |= {
        item: rng.choices([*range(1, 25), 441710, "1.5"], k=4) for item in range(5, 30)
    }
    rows = [
        make_sheet_row(item, i, item, htsnum=c, tariffgroup=i)
        for item in codes
        for i, c in enumerate(codes[item])
    ]
    sheets = [(item, "rejected" if item == 9 else "approved") for item in codes]
    items = [
        (item, "Open" if item == 8 else "open", START - timedelta(item // 5))
        for item in range(31)
    ]
    criteria = [(item, HEADING, 2 if item < 5 else rng.randint(2, 4)) for item in codes]
    criteria += [(7, None, 0), (6, "x", None)]
    return (
        rules(
            spark,
            [
                make_stored_rule(None),
                make_stored_rule(11, htsnum="7"),
                make_stored_rule(12, htsnum="8 "),
            ],
        ),
        sheet_rows(spark, rows),
        create_df(spark, sheets, "sheet_id long, review string"),
        create_df(spark, items, WORK_ITEMS_SCHEMA),
        create_df(spark, criteria, CRITERIA_SCHEMA),
    )


def test_conflicting_items_match_sequential_release_after_restart(
    spark, output, monkeypatch
):
    stored_df, *input_dfs = make_conflicting_work_items(spark)
    expected_report, expected_table = release_sequentially(stored_df, *input_dfs)
    table = RuleTable(output, stored_df)
    table.backup()
    with stop_once(monkeypatch, OutputVersion, "publish"):
        release_open_items(table, *input_dfs)
    assert collect_multiset(table.read()) == collect_multiset(stored_df)

    result = release_open_items(table, *input_dfs)
    assert (
        collect_multiset(result.rows)
        == collect_multiset(spark.read.parquet(f"{result.folder}/report"))
        == expected_report
    )
    assert [row[-1] for row in sorted(expected_report)[:5]] == [
        "PASS",
        "FAIL",
        "PASS",
        "FAIL",
        "PASS",
    ]
    columns = ("htsnum", "tariffgroup", "work_item_id")
    assert collect_multiset(table.read(), *columns) == Counter(
        tuple(rule[name] for name in columns) for rule in expected_table
    )
    assert collect_multiset(
        table.read(result.report["backup_version"])
    ) == collect_multiset(stored_df)
    assert set(
        collect_tuples(
            spark.read.parquet(f"{result.folder}/checked/status=quarantined"), "htsnum"
        )
    ) == {("1.5",)}


def test_long_conflict_chain_resolves_in_few_iterations(spark, output, monkeypatch):
    chain = range(500)
    stored_df, *input_dfs = (
        rules(spark, []),
        sheet_rows(
            spark,
            [
                make_sheet_row(item, i, item, htsnum=100 + item + i)
                for item in chain
                for i in range(2)
            ],
        ),
        create_df(
            spark,
            [(item, "approved") for item in chain],
            "sheet_id long, review string",
        ),
        create_df(spark, [(item, "open", START) for item in chain], WORK_ITEMS_SCHEMA),
        create_df(spark, [(item, HEADING, 2) for item in chain], CRITERIA_SCHEMA),
    )
    still_open_spy = Mock(wraps=claims._still_open)
    is_stars_spy = Mock(wraps=graphs._is_stars)
    monkeypatch.setattr(claims, "_still_open", still_open_spy)
    monkeypatch.setattr(graphs, "_is_stars", is_stars_spy)
    report = collect_multiset(
        release_open_items(RuleTable(output, stored_df), *input_dfs).rows
    )
    assert report == release_sequentially(stored_df, *input_dfs)[0]
    assert [row[-1] for row in sorted(report)] == ["PASS", "FAIL"] * 250
    assert (
        still_open_spy.call_count == 2
        and is_stars_spy.call_count <= len(chain).bit_length() + 1
    )


def test_standard_dataset_matches_sequential_release(spark, medium_dir):
    table_names = (
        "tariff_rules",
        "sheet_rows",
        "sheets",
        "work_items",
        "heading_criteria",
    )
    expected, _ = release_sequentially(
        *(read_table(spark, medium_dir, name) for name in table_names)
    )
    assert (
        collect_multiset(rule_queries.verified_release(spark, medium_dir)) == expected
    )


def test_release_is_empty_without_open_items(spark, awkward_dir):
    assert rule_queries.verified_release(spark, awkward_dir).count() == 0
