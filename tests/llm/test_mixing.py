"""Tests that mixture targets match exact fractions and that budgets are met to the nearest word."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest

from sheetwright.llm import (
    apply_mixture,
    cycling_weights,
    named_weights,
    plan_mixture,
    queries,
)
from tests.helpers import collect_multiset, read_table_records, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    split_on_whitespace,
)

SOURCES = (
    ["web"] * 12 + ["books"] * 4 + ["Zines", "é", None, "code", "\U0001d518", "Ａ"]
)


def compute_exact_targets(source_sizes: Counter) -> dict:
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sources, cycle([5, 2, 1])))
    targets = {}
    while True:
        words_per_weight = Fraction(
            source_sizes.total() - sum(targets.values()), sum(weights.values())
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 3 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * source_sizes[source]
            del weights[source]


def assert_valid_plan(plan, docs: list[tuple]) -> None:
    source_sizes = Counter()
    allocations_by_source = defaultdict(list)
    for _, text, source in docs:
        source_sizes[source] += len(split_on_whitespace(text))
    targets = compute_exact_targets(source_sizes)
    rows = sorted(
        collect_tuples(plan, "doc_id", "size", "source_size", "target", "taken")
    )
    for (doc_id, text, source), (*actual, n_sampled) in zip(
        sorted(docs), rows, strict=True
    ):
        assert actual == [
            doc_id,
            len(split_on_whitespace(text)),
            source_sizes[source],
            pytest.approx(float(targets[source])),
        ]
        allocations_by_source[source].append(
            (len(split_on_whitespace(text)), n_sampled)
        )
    for source, allocations in allocations_by_source.items():
        epochs = [n_sampled / size for size, n_sampled in allocations if size] or [0]
        assert (
            abs(sum(n_sampled for _, n_sampled in allocations) - targets[source]) <= 0.5
        )
        assert max(epochs) <= min(3, int(min(epochs)) + 1)
        assert sum(epoch % 1 > 0 for epoch in epochs) <= 1


@pytest.fixture(scope="module")
def docs(spark):
    return create_documents_df(
        spark, [*(prose(i, 10 + i % 90) for i in range(400)), *EDGE_CASE_TEXTS], SOURCES
    )


@pytest.fixture(scope="module")
def plan(docs):
    return plan_mixture(docs, queries.SOURCE_WEIGHTS)


def test_each_source_meets_its_target_word_count(docs, plan):
    assert_valid_plan(plan, collect_tuples(docs, "doc_id", "text", "source"))


def test_source_mixture_query_returns_valid_plan(spark, small_dir):
    docs = [
        (doc["doc_id"], doc["text"], doc["source"])
        for doc in read_table_records(small_dir, "documents")
    ]
    assert_valid_plan(queries.source_mixture(spark, small_dir), docs)


@pytest.mark.parametrize("seed", [0, 2**40])
def test_mixture_matches_planned_word_counts_even_with_duplicate_rows(docs, seed):
    docs = docs.union(docs.filter(f"doc_id < {seed} AND doc_id % 7 = 0"))
    plan = plan_mixture(docs, queries.SOURCE_WEIGHTS, seed=seed)
    texts = dict(collect_tuples(docs, "doc_id", "text"))
    word_counts = Counter()
    for doc_id, text in collect_tuples(apply_mixture(docs, plan), "doc_id", "text"):
        assert texts[doc_id].startswith(text)
        assert (
            split_on_whitespace(text)
            == split_on_whitespace(texts[doc_id])[: len(split_on_whitespace(text))]
        )
        word_counts[doc_id] += len(split_on_whitespace(text))
    assert word_counts == Counter(dict(collect_tuples(plan, "doc_id", "taken")))


def test_mixture_depends_on_seed_but_not_on_partitioning(docs, plan):
    assert collect_multiset(
        plan_mixture(docs.repartition(7), queries.SOURCE_WEIGHTS).drop("row_key")
    ) == collect_multiset(plan.drop("row_key"))
    assert collect_multiset(
        plan_mixture(docs, queries.SOURCE_WEIGHTS, seed=1), "doc_id", "taken"
    ) != collect_multiset(plan, "doc_id", "taken")


def test_skips_unweighted_and_empty_sources_and_caps_at_max_epochs(spark):
    docs = create_documents_df(
        spark, ["a b c", "d e", "f", None], ["one", None, "unnamed", "wordless"]
    )
    plan = plan_mixture(
        docs,
        named_weights({"one": 1, None: 9, "wordless": 5}),
        share=10,
        max_epochs=1.5,
    )
    assert sorted(collect_tuples(plan, "doc_id", "target", "taken")) == [
        (0, 4.5, 4),
        (1, 3, 3),
        (2, 0, 0),
        (3, 0, 0),
    ]


def test_rejects_negative_share(docs):
    with pytest.raises(ValueError, match="share"):
        plan_mixture(docs, cycling_weights([1]), share=-1)
