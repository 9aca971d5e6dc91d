"""Tests for ranked search against brute-force BM25 scoring of every document-item pair. All texts are synthetic."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size

from sheetwright.llm import BlockIndex, SearchSettings, queries, rank_documents
from sheetwright.llm.postings import extract_terms
from tests.helpers import collect_multiset, duckdb_over, create_df, collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, prose

DOCS = "doc_id long, text string"
ITEMS = "item_id long, text string"


def terms_in(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def compute_expected_scores(docs, items, settings=SearchSettings()) -> Counter:
    doc_term_counts = [
        (doc_id, Counter(terms_in(text))) for doc_id, text in docs if terms_in(text)
    ]
    n_docs = len(doc_term_counts)
    n_terms = sum(counts.total() for _, counts in doc_term_counts)
    b = settings.b_percent
    doc_frequencies = Counter(term for _, counts in doc_term_counts for term in counts)

    def score_document(terms: list[bytes], counts: Counter) -> int:
        length_norm = settings.k1_tenths * (
            100 - b + b * counts.total() * n_docs // n_terms
        )
        idf_weights = (
            (
                t,
                math.floor(
                    1000 * math.log((2 * n_docs + 2) / (2 * doc_frequencies[t] + 1))
                ),
            )
            for t in terms
        )
        return sum(
            idf * (10**9 * counts[t] // (1000 * counts[t] + length_norm))
            for t, idf in idf_weights
            if counts[t]
        )

    expected = Counter()
    for item_id in {item_id for item_id, _ in items}:
        terms = [
            term
            for row_item_id, text in set(items)
            if row_item_id == item_id
            for term in terms_in(text)
        ]
        scores = [
            (doc_id, score_document(terms, counts))
            for doc_id, counts in doc_term_counts
        ]
        top_hits = sorted(
            scores, key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0)
        )[: settings.top_k]
        expected.update(
            (item_id, rank, *hit) for rank, hit in enumerate(top_hits, 1) if hit[1]
        )
    return expected


def make_skewed_text(rng: random.Random, n_words: int) -> str:
    return " ".join(f"w{int(rng.paretovariate(0.4))}" for _ in range(n_words))


def test_extract_terms_splits_on_ascii_non_alphanumerics_and_lowercases_only_ascii(
    spark,
):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "ab",
        "cd",
        "",
        "x".join(map(chr, range(300))),
    ]
    doc_terms = (
        create_df(spark, list(enumerate(texts)), DOCS)
        .coalesce(1)
        .select("doc_id", extract_terms(col("text")))
    )
    assert dict(collect_tuples(doc_terms)) == dict(enumerate(map(terms_in, texts)))


def test_ranking_is_exact_for_any_bundle_size_block_size_and_owner_shares(spark):
    rng = random.Random(0)
    docs = [
        (doc_id, "all " + make_skewed_text(rng, rng.randint(0, 12)))
        for doc_id in rng.sample(range(-999, 999), 700)
    ]
    items = [
        (item_id, make_skewed_text(rng, rng.randint(1, 6))) for item_id in range(40)
    ] + [(40, "all"), (41, "all w7")]
    index = BlockIndex(create_df(spark, docs, DOCS), docs_per_block=37)
    assert index.blocks.select(F.max(size("doc_ids"))).first()[0] == 37
    for settings in (
        SearchSettings(items_per_bundle=7, owner_shares=(0.002, 0.01, 0.1, 0.5, 2)),
        SearchSettings(top_k=3, k1_tenths=12, b_percent=40, owner_shares=()),
    ):
        ranking = collect_multiset(
            rank_documents(index, create_df(spark, items, ITEMS), settings)
        )
        assert ranking == compute_expected_scores(docs, items, settings)
        assert not any(item_id == 40 for item_id, *_ in ranking)


def test_ranking_handles_nulls_ties_duplicates_long_texts_and_column_name_collisions(
    spark,
):
    docs = [
        *enumerate([*EDGE_CASE_TEXTS, prose(0, 200_000) + " needle"]),
        *[(99, "cup")] * 2,
        (None, "cup"),
        (-5, "Cup!"),
    ]
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "cup"),
        (None, "cup"),
        (50, "needle"),
        (50, "one"),
        (51, prose(0, 20_000)),
    ]
    colliding_columns = {
        name: lit("mine")
        for name in ("term", "score", "rank", "item", "block", "count", "content")
    }
    tables = create_df(spark, docs, DOCS).withColumns(colliding_columns), create_df(
        spark, items, ITEMS
    ).withColumns(colliding_columns)
    ranking = collect_multiset(rank_documents(*tables))
    assert ranking == compute_expected_scores(docs, items)
    assert sorted(row[1:3] for row in ranking if row[0] is None) == [
        (1, -5),
        (2, 99),
        (3, 99),
        (4, None),
    ]


@pytest.mark.parametrize(
    ("docs", "items"),
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None), (2, "?")], [(1, "a")])],
)
def test_ranking_is_empty_when_documents_or_items_have_no_terms(spark, docs, items):
    assert (
        rank_documents(
            create_df(spark, docs, DOCS), create_df(spark, items, ITEMS)
        ).collect()
        == []
    )


def test_benchmark_matches_query_plans_every_cogroup_stage_and_matches_reference_sql(
    spark, medium_dir, capsys
):
    ranking = queries.benchmark_matches(spark, medium_dir)
    ranking.explain()
    assert capsys.readouterr().out.count("FlatMapCoGroupsInArrow") == 1 + len(
        SearchSettings().owner_shares
    )
    assert ranking.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert collect_multiset(ranking) == Counter(
        duckdb_over(medium_dir).sql(queries.BENCHMARK_MATCHES_SQL).fetchall()
    )
