"""Compare row numbering, batching and packing with plain Python reference implementations."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from sheetwright.operators import ordering, packing
from sheetwright.operators.batching import assign_batches
from sheetwright.operators.ordering import (
    RunningAggregate,
    add_row_id,
    with_running_aggregates,
)
from tests.helpers import collect_multiset, create_df, collect_tuples


def make_skewed_rows(n_rows: int) -> list[tuple]:
    """Return (group, position, size) rows in random order, with a null key and a hot key on about half the rows."""
    rng = random.Random(n_rows)
    positions = rng.sample(range(-(2**40), 2**40), n_rows)
    groups = ["hot"] * 40 + [None, "", "é", *map(str, range(37))]
    return [
        (rng.choice(groups), position, rng.choice([0, 1, 5, 9, 30, 31, 80]))
        for position in positions
    ]


def sort_and_group_rows(rows):
    sorted_rows = sorted(rows, key=lambda row: (repr(row[0]), row[1]))
    return [list(group) for _, group in groupby(sorted_rows, key=lambda row: row[0])]


SCHEMA = "grp string, position long, size int"


@pytest.mark.parametrize("rows_per_range", [ordering.ROWS_PER_RANGE, 37])
def test_row_ids_are_sequential_from_one_per_group(spark, monkeypatch, rows_per_range):
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", rows_per_range)
    rows = make_skewed_rows(2000)
    numbered_df = add_row_id(
        create_df(spark, rows, SCHEMA).repartition(5), ["position"], ["grp"]
    )
    assert collect_multiset(numbered_df) == Counter(
        (*row, i)
        for group in sort_and_group_rows(rows)
        for i, row in enumerate(group, 1)
    )


@pytest.mark.parametrize(
    "texts", [[], ["a"], [None, "", "B", "a", "\uffff", "𝔘", 'q"\\\n']]
)
def test_text_is_ordered_by_code_point_with_nulls_first(spark, texts):
    numbered_df = add_row_id(
        create_df(spark, [(text,) for text in texts], "`a.b` string"), ["a.b"]
    )
    sorted_texts = sorted(texts, key=lambda text: (text is not None, text or ""))
    assert collect_multiset(numbered_df) == Counter(
        (text, i) for i, text in enumerate(sorted_texts, 1)
    )


@pytest.mark.parametrize("n_rows", [None, 0, 10**6])
def test_row_ids_are_unaffected_by_truncated_range_boundaries_or_row_count_hint(
    spark, n_rows
):
    rows = [("x" * (398 + i % 5), i, 0) for i in range(600)]
    numbered_df = add_row_id(
        create_df(spark, rows, SCHEMA), ["position"], ["grp"], n_rows=n_rows
    )
    assert collect_multiset(numbered_df) == Counter(
        (*row, i)
        for group in sort_and_group_rows(rows)
        for i, row in enumerate(group, 1)
    )


def test_group_can_span_ranges_with_any_key_type(spark):
    key_exprs = {
        "moment": "TIMESTAMP_NTZ '2026-03-08 02:30:00.123456'",
        "instant": "TIMESTAMP '1850-11-01 06:30:00.000001Z'",
        "number": "double('NaN')",
        "text": "'暫定枠'",
        "amount": "1.50BD",
    }
    df = spark.range(500).selectExpr(
        "id", *(f"{expr} AS {name}" for name, expr in key_exprs.items())
    )
    numbered_rows = collect_tuples(
        add_row_id(df, ["id"], list(key_exprs)).select(
            "id", "row_id", spark_partition_id()
        )
    )
    assert sorted(row[:2] for row in numbered_rows) == [(i, i + 1) for i in range(500)]
    assert len({partition_id for *_, partition_id in numbered_rows}) > 1


def test_row_ids_are_correct_when_key_cannot_be_range_boundary(spark):
    # The group key is deliberately invalid UTF-8, which does not round-trip through JSON.
    numbered_df = add_row_id(
        spark.range(500).selectExpr("id", "string(X'ff') AS grp"), ["id"], ["grp"]
    )
    assert sorted(collect_tuples(numbered_df, "id", "row_id")) == [
        (i, i + 1) for i in range(500)
    ]


def test_running_aggregates_cover_preceding_and_following_rows_across_ranges(spark):
    rows = make_skewed_rows(600)
    aggregates = {
        "total": RunningAggregate("sum", "size"),
        "largest": RunningAggregate("max", "position % 1000"),
        "next": RunningAggregate("min", "position", following=True),
    }
    actual_df = with_running_aggregates(
        create_df(spark, [(g, abs(p), s) for g, p, s in rows], SCHEMA),
        ["position"],
        ["grp"],
        aggregates,
    )
    expected = Counter(
        (
            *row,
            sum(size for _, _, size in group[:i]) if i else None,
            max((position % 1000 for _, position, _ in group[:i]), default=None),
            group[i + 1][1] if i + 1 < len(group) else None,
        )
        for group in sort_and_group_rows([(g, abs(p), s) for g, p, s in rows])
        for i, row in enumerate(group)
    )
    assert collect_multiset(actual_df) == expected


def test_skewed_group_is_numbered_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", 5000)
    numbered_df = add_row_id(
        spark.range(100_000).withColumn("grp", F.expr("id < 90000")), ["id"], ["grp"]
    )
    partition_stats = collect_tuples(
        numbered_df.groupBy(spark_partition_id()).agg(count("row_id"), F.max("row_id"))
    )
    assert max(n_rows for _, n_rows, _ in partition_stats) < 10_000
    assert max(max_row_id for _, _, max_row_id in partition_stats) == 90_000


def test_plan_size_is_bounded_at_max_ranges(spark, monkeypatch, capsys):
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", 1)
    add_row_id(spark.range(2 * ordering.MAX_RANGES), ["id"]).explain()
    assert len(capsys.readouterr().out) < 20 * ordering.MAX_RANGES


@pytest.mark.parametrize(
    ("n_rows", "sizes"),
    [(386, [386]), (712, [712]), (713, [712, 1]), (1424, [712, 712])],
)
def test_only_last_batch_can_be_partial(spark, n_rows, sizes):
    batched_df = assign_batches(spark.range(n_rows), ["id"])
    assignments = [
        (batch_id, position)
        for batch_id, size in enumerate(sizes)
        for position in range(1, size + 1)
    ]
    assert sorted(collect_tuples(batched_df)) == [
        (i, *assignment) for i, assignment in enumerate(assignments)
    ]


@pytest.mark.parametrize("batch_size", [0, -1, 2.5, "7", True])
def test_rejects_invalid_batch_size(spark, batch_size):
    with pytest.raises(ValueError, match="batch size"):
        assign_batches(spark.range(1), ["id"], batch_size)


def test_warns_when_batch_size_exceeds_database_limit(spark):
    with pytest.warns(UserWarning, match="1000"):
        assign_batches(spark.range(1), ["id"], 1001)


@pytest.mark.parametrize(
    ("rows_per_chunk", "chunks_per_block"),
    [(packing.ROWS_PER_CHUNK, 256), (64, 256), (9, 5)],
)
def test_chunked_packing_matches_sequential_greedy_packing(
    spark, monkeypatch, rows_per_chunk, chunks_per_block
):
    monkeypatch.setattr(packing, "ROWS_PER_CHUNK", rows_per_chunk)
    monkeypatch.setattr(packing, "CHUNKS_PER_BLOCK", chunks_per_block)
    # With equal-sized rows, batch boundaries from different chunk entry offsets never converge.
    rows = make_skewed_rows(1500) + [("even", position, 1) for position in range(500)]
    expected = Counter()
    for group in sort_and_group_rows(rows):
        batches = []
        for row in group:
            if (
                not batches
                or len(batches[-1]) == 7
                or sum(size for _, _, size in batches[-1]) + row[2] > 60
            ):
                batches.append([])
            batches[-1].append(row)
        expected.update(
            (b[0][0], i, b[0][1], len(b), sum(size for _, _, size in b))
            for i, b in enumerate(batches)
        )
    batch_plan_df = packing.plan_size_limited_batches(
        create_df(spark, rows, SCHEMA), "size", ["position"], 7, 60, ["grp"]
    )
    assert collect_multiset(batch_plan_df) == expected
