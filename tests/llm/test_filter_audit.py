"""Tests comparing the filter audit with a brute-force run of every filter permutation. All documents are synthetic."""

import random
from collections import Counter
from itertools import permutations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from sheetwright.llm import audit_filters, flag_documents, queries
from sheetwright.llm.diagrams import CountDiagram
from tests.helpers import collect_multiset, duckdb_over, create_df, collect_tuples
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    prose,
    split_on_whitespace,
)


def run_filter_permutations(rows: list[dict], names: str) -> Counter:
    def audit_partition(partition: str, partition_rows: list[dict]):
        for order in permutations(names):
            remaining = partition_rows
            for step, name in enumerate(order, 1):
                removed, remaining = [row for row in remaining if row[name]], [
                    row for row in remaining if not row[name]
                ]
                n_redundant = sum(
                    bool(row[name] and any(row[other] for other in order[: step - 1]))
                    for row in partition_rows
                )
                n_unique = sum(
                    [other for other in names if row[other]] == [name]
                    for row in partition_rows
                )
                n_good = sum(row["good"] is True for row in removed)
                yield name, (
                    partition,
                    "".join(order),
                    step,
                    len(remaining),
                    len(removed),
                    n_redundant,
                    n_unique,
                    n_good,
                )

    expected = Counter()
    for partition in {row["part"] or "" for row in rows}:
        steps = list(
            audit_partition(
                partition, [row for row in rows if (row["part"] or "") == partition]
            )
        )
        expected.update(
            (
                *row,
                sum(
                    other_row[4]
                    for other_name, other_row in steps
                    if other_name == name
                ),
            )
            for name, row in steps
        )
    return expected


@settings(deadline=None, max_examples=40)
@given(st.integers(1, 6), st.data())
def test_swaps_visit_each_permutation_once_and_preserve_counts(n_variables, data):
    pairs = st.tuples(st.integers(0, 2), st.integers(0, 1))
    counts = data.draw(
        st.dictionaries(st.integers(0, 2**n_variables - 1), pairs, min_size=1)
    )
    diagram = CountDiagram(counts, n_variables)
    orders = []

    def sum_counts(masks) -> tuple:
        return tuple(sum(counts[mask][i] for mask in masks) for i in range(2))

    for order in diagram.in_every_order():
        orders.append(order)
        remaining = set(counts)
        for bit, step in zip(order, diagram.unset_path(), strict=True):
            removed = {mask for mask in remaining if mask >> bit & 1}
            remaining -= removed
            assert step == (bit, sum_counts(remaining), sum_counts(removed))
    assert sorted(orders) == list(permutations(range(n_variables)))


@pytest.mark.parametrize("names", ["x", "wxyz"])
def test_audit_matches_brute_force_filter_permutations(spark, names):
    rng = random.Random(0)
    values = [True, False, False, None]
    partitions = ["hot"] * 200 + [None, "", "single"] + ["rare"] * 5
    rows = [
        {"part": partition} | {name: rng.choice(values) for name in [*names, "good"]}
        for partition in partitions
    ]
    rows += [
        dict.fromkeys([*names, "good"], fails) | {"part": f"all {fails}"}
        for fails in (True, True, False)
    ]
    flags_df = create_df(
        spark,
        rows,
        "part string, " + ", ".join(f"{name} boolean" for name in [*names, "good"]),
    )
    flags_df = flags_df.withColumns(
        {name: lit("mine") for name in ("mask", "counts", "step", "kept")}
    )
    failures = {name: col(name) for name in names}
    metrics = {"good lost": col("good")}
    assert collect_multiset(
        audit_filters(flags_df, failures, metrics)
    ) == run_filter_permutations(rows, names)
    assert audit_filters(flags_df.limit(0), failures).collect() == []


@pytest.mark.parametrize(
    ("names", "tally"), [([], "n"), (["ab"], "n"), ("abcdefghi", "n"), ("ab", "Kept")]
)
def test_rejects_invalid_filter_and_metric_names(spark, names, tally):
    with pytest.raises(ValueError):
        audit_filters(
            create_df(spark, [], "part string"),
            dict.fromkeys(names, lit(True)),
            {tally: lit(True)},
        )


def test_common_filters_at_threshold_boundaries(spark):
    distinct_words = [f"w{i}" for i in range(100)]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(distinct_words[:49]),
        " ".join(distinct_words[:50]),
        prose(0, 100_000) + "|",
        "a A",
    ]
    texts += [
        " ".join(distinct_words[:n] + distinct_words[: 100 - n]) for n in (64, 65)
    ] + ["A" + "𝔘" * n for n in (18, 19)]
    rows = [(i, text, None, None) for i, text in enumerate(texts)]
    rows += [
        (-1, "one", None, "other"),
        (-1, "one", None, "other"),
        (None, "one", None, "other"),
    ]

    def compute_flags(doc_id, text, _, source) -> tuple:
        words, text = split_on_whitespace(text), text or ""
        earlier_texts = [
            other or ""
            for i, other, *_ in rows
            if None not in (i, doc_id) and i < doc_id
        ]
        has_excess_uppercase = 100 * sum(
            "A" <= character <= "Z" for character in text
        ) > 5 * len(text)
        word_flags = len(words) < 50, 100 * len(set(words)) < 65 * len(words)
        return (
            doc_id,
            source or "",
            *word_flags,
            has_excess_uppercase,
            bool(set(text) & set("#$%&*|")),
            text in earlier_texts,
        )

    assert Counter(
        collect_tuples(flag_documents(create_df(spark, rows, DOCUMENTS_SCHEMA)))
    ) == Counter(compute_flags(*row) for row in rows)


def test_filter_interactions_query_matches_reference_sql(spark, medium_dir):
    audit_df = queries.filter_interactions(spark, medium_dir)
    expected = duckdb_over(medium_dir).sql(queries.FILTER_INTERACTIONS_SQL)
    assert audit_df.columns == expected.columns
    assert collect_multiset(audit_df) == Counter(expected.fetchall())
