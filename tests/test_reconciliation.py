"""Tests for reconciling batch file tuples with the rule table. All rules and scripts here are synthetic."""

import re

from sheetwright.operators.joins import lookup_join
from sheetwright.plans.reconciliation import reconcile_scripts_with_rules
from tests.helpers import (
    collect_multiset,
    create_df,
    rules,
    statement,
    make_stored_rule,
    collect_tuples,
    valid_tuple,
)


def create_batch_files_df(spark, contents):
    rows = [(f"batch_{i}.sql", content) for i, content in enumerate(contents)]
    return create_df(spark, rows, "file_name string, content string")


def test_rules_use_sort_merge_join_on_hash_without_broadcast(spark, capsys):
    reconcile_scripts_with_rules(
        create_batch_files_df(spark, [statement([1])]),
        rules(spark, [make_stored_rule()]),
    ).explain()
    plan = capsys.readouterr().out
    assert "Broadcast" not in plan
    assert re.search(r"SortMergeJoin \[(coalesce\()?_key#\d+\._hash", plan)


def test_tuple_matches_only_when_all_values_are_equal(spark):
    def make_tuple(htsnum_sql: str, chapter99_sql: str) -> str:
        return valid_tuple().replace(
            "N'441710', N'99401001'", f"{htsnum_sql}, {chapter99_sql}"
        )

    stored_rules = [
        make_stored_rule(htsnum="a','b", chapter99="c"),
        make_stored_rule(htsnum=None, chapter99=""),
    ] * 2
    contents = [
        make_tuple("N'a'',''b'", "N'c'") * 2,
        make_tuple("N'a'", "N'b'',''c'")
        + make_tuple("N'a'',''bc'", "N''")
        + make_tuple("N'A'',''b'", "N'c'"),
        make_tuple("N''", "NULL")
        + make_tuple("N'NULL'", "NULL")
        + make_tuple("N' '", "NULL"),
        ";",
    ]
    progress_df = reconcile_scripts_with_rules(
        create_batch_files_df(spark, contents), rules(spark, stored_rules)
    )
    assert sorted(collect_tuples(progress_df)) == [
        ("batch_0.sql", 2, 2, "applied"),
        ("batch_1.sql", 3, 0, "not_applied"),
        ("batch_2.sql", 3, 1, "partial"),
        ("batch_3.sql", 0, 0, "empty"),
    ]


def test_lookup_join_is_null_safe_and_matches_wider_key_types(spark):
    df = create_df(
        spark, [(None, "a"), (0, "a"), (1, None), (1, "b")], "number int, letter string"
    )
    lookup_df = create_df(
        spark,
        [(None, "a", "x"), (1, None, "y")],
        "number long, letter string, found string",
    )
    joined_df = lookup_join(df, lookup_df.hint("merge"), ["number", "letter"], "left")
    assert collect_multiset(joined_df) == {
        (None, "a", "x"): 1,
        (0, "a", None): 1,
        (1, None, "y"): 1,
        (1, "b", None): 1,
    }
