"""Tests for the key filters that prune rows before joins, and for applying keep/drop decisions with them."""

from functools import partial

import pytest
from pyspark.sql.functions import col, expr

from sheetwright.llm import documents, file_filter
from sheetwright.llm.key_filter import MAX_WORDS, KeyFilter
from tests.helpers import collect_multiset, collect_tuples


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(50_000).selectExpr("nullif(id, 0) AS id")
    key = col("id")
    key_filter = KeyFilter(df.filter("id % 10 = 0 OR id IS NULL"), key, 5000)
    candidate_ids, unmatched_ids = (
        {i or 0 for (i,) in collect_tuples(filter_fn(df, key))}
        for filter_fn in (key_filter.suspects, key_filter.cleared)
    )
    assert (
        set(range(0, 50_000, 10)) <= candidate_ids == set(range(50_000)) - unmatched_ids
    )
    assert len(unmatched_ids) > 0.99 * 45_000


@pytest.mark.parametrize("max_words", [1, 20, MAX_WORDS])
def test_result_is_independent_of_filter_saturation(spark, monkeypatch, max_words):
    monkeypatch.setattr(documents, "KeyFilter", partial(KeyFilter, max_words=max_words))
    docs = spark.range(1300).selectExpr("id % 1000 AS id", "'' AS text")
    key = documents.row_key("id", "text")
    decisions_df = docs.select(key.alias("row_key"), expr("id % 3 > 0 AS kept"))
    assert sorted(
        collect_tuples(documents.filter_and_deduplicate(docs, key, decisions_df), "id")
    ) == [(i,) for i in range(1000) if i % 3]


@pytest.fixture
def stored_docs(spark, tmp_path, monkeypatch):
    """Synthetic rows in several Parquet files, with duplicates, null ids and a column that shadows Spark's `_metadata`."""
    monkeypatch.setattr(documents, "KeyFilter", partial(KeyFilter, max_words=1))
    monkeypatch.setattr(file_filter, "KEYS_PER_SHARD", 10)
    monkeypatch.setattr(file_filter, "_ROWS_PER_STRETCH", 100)
    df = spark.range(1300, numPartitions=5).selectExpr(
        "nullif(id % 1000, 0) AS id", "'' AS text", "7 AS _metadata"
    )
    df.write.parquet(str(tmp_path / "docs"))
    return spark.read.parquet(str(tmp_path / "docs"))


def test_split_by_file_returns_only_matching_rows_as_candidates(spark, stored_docs):
    keys_df = spark.range(0, 1000, 3).selectExpr("nullif(id, 0) AS id")
    candidates_df, unmatched_df = file_filter.split_by_file(
        stored_docs, col("id"), keys_df, 334
    )
    assert collect_multiset(candidates_df) == collect_multiset(
        stored_docs.filter("id % 3 = 0 OR id IS NULL")
    )
    assert collect_multiset(unmatched_df) == collect_multiset(
        stored_docs.filter("id % 3 > 0")
    )


@pytest.mark.parametrize("is_stored", [True, False])
def test_per_file_filter_and_shuffle_fallback_keep_same_rows(
    stored_docs, capsys, is_stored
):
    docs = (
        stored_docs.filter("id != 1")
        if is_stored
        else stored_docs.filter("id > 1").union(stored_docs.filter("id = 2"))
    )
    key = documents.row_key("id", "text")
    result_df = documents.filter_and_deduplicate(
        docs,
        key,
        docs.select(key.alias("row_key"), expr("id % 3 > 0 AS kept")),
        by_file=True,
    )
    result_df.explain()
    assert ("is_stored" in capsys.readouterr().out) == is_stored
    assert sorted(collect_tuples(result_df)) == [
        (i, "", 7) for i in range(2, 1000) if i % 3
    ]
