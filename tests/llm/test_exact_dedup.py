"""Tests for exact deduplication: chunking, chunk ID verification and grouping of identical texts."""

from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from sheetwright.llm import drop_exact_copies, find_exact_copies, queries
from sheetwright.llm.exact_dedup import (
    build_chunk_store,
    split_into_chunks,
    build_verified_recipes,
)
from tests.helpers import collect_multiset, duckdb_over, create_df, collect_tuples
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
)

LONG_TEXT = prose(0, 30_000)


def collect_chunks(spark, texts) -> list[list[str]]:
    return [
        chunks
        for (chunks,) in collect_tuples(
            create_documents_df(spark, texts).select(split_into_chunks(col("text")))
        )
    ]


def test_chunks_reconstruct_text_and_have_bounded_size(spark):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        LONG_TEXT,
        "x" * 1_000_000,
        "same. " * 100_000,
        "𝔘" * 3000,
    ]
    for text, chunks in zip(texts, collect_chunks(spark, texts), strict=True):
        assert "".join(chunks) == text
        assert all(0 < len(chunk) <= 128 * 1025 for chunk in chunks)


def test_insertion_changes_only_nearby_chunks(spark):
    original_chunks, shifted_chunks = collect_chunks(
        spark, [LONG_TEXT, "A new start " + LONG_TEXT]
    )
    assert len(original_chunks) > 100
    assert len(set(original_chunks) - set(shifted_chunks)) == 1
    assert (
        build_chunk_store(
            create_documents_df(spark, [LONG_TEXT, "A new start " + LONG_TEXT])
        ).count()
        == len(original_chunks) + 1
    )


@pytest.mark.parametrize("id_bytes", [1, 12])
def test_groups_only_identical_texts_despite_hash_collisions(spark, id_bytes):
    [[first, second, *_]] = collect_chunks(spark, [LONG_TEXT])
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[3:],
        LONG_TEXT,
        LONG_TEXT,
        LONG_TEXT + " ",
        LONG_TEXT.upper(),
        first + second,
        second + first,
    ]
    texts += [f"text {i % 300}" for i in range(400)]
    docs_df = create_documents_df(spark, texts)
    group_sizes = Counter(text or "" for text in texts)
    last_id_by_text = {text or "": i for i, text in enumerate(texts)}
    assert sorted(
        collect_tuples(find_exact_copies(docs_df, id_bytes=id_bytes).drop("row_key"))
    ) == [
        (
            i,
            last_id_by_text[text],
            group_sizes[text],
            i == last_id_by_text[text],
            sha256(text.encode()).hexdigest(),
        )
        for i, text in enumerate(text or "" for text in texts)
    ]
    assert build_verified_recipes(docs_df, id_bytes=id_bytes)[1] > 1


def test_keeps_one_row_per_text_with_duplicate_or_null_ids(spark):
    ids_and_texts = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (None, "a"),
        (None, "c"),
        (None, "c"),
        (None, "d"),
    ]
    ids_and_texts += [(2, None), (3, "")]
    docs_df = create_df(
        spark, [(*row, None, None) for row in ids_and_texts], DOCUMENTS_SCHEMA
    )
    expected = [(1, "a"), (1, "b"), (None, "c"), (None, "d"), (3, "")]
    assert collect_multiset(drop_exact_copies(docs_df), "doc_id", "text") == Counter(
        expected
    )


def test_compares_invalid_utf8_texts_by_bytes(spark):
    # Deliberately invalid UTF-8: two Latin-1 words, plus the text that lossy decoding would produce for both.
    texts = [
        b"caf\xe9",
        b"caf\xe8",
        b"caf\xe9",
        "caf\N{REPLACEMENT CHARACTER}".encode(),
    ]
    docs_df = create_df(
        spark, list(enumerate(texts)), "doc_id long, text binary"
    ).selectExpr("doc_id", "string(text) AS text")
    assert dict(collect_tuples(find_exact_copies(docs_df), "doc_id", "keep_id")) == {
        0: 2,
        1: 1,
        2: 2,
        3: 3,
    }


def test_exact_copies_query_matches_reference_sql(spark, medium_dir):
    actual_df = queries.exact_copies(spark, medium_dir)
    expected = duckdb_over(medium_dir).sql(queries.EXACT_COPIES_SQL)
    assert actual_df.columns == expected.columns
    assert collect_multiset(actual_df) == Counter(expected.fetchall())
