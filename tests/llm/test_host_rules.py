"""Tests for document metrics against a pure-Python reference, and for shrinkage of host failure rates."""

import random
from collections import Counter

import numpy as np
import pytest

from sheetwright.llm import apply_host_rules, queries
from sheetwright.llm.host_rules import fit_beta_prior, compute_document_metrics
from tests.helpers import create_df, read_table_records, collect_tuples
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    split_on_whitespace,
)


def plain_counts(text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_document_metrics_match_reference(spark):
    rng = random.Random(0)
    distinct_words = [f"w{i}" for i in range(75)]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(rng.choices("ab#|𝔘   \n\r", k=rng.randint(1, 400)))
            for _ in range(200)
        ),
    ]
    texts += [
        " ".join(words)
        for words in (
            distinct_words[:49],
            distinct_words[:50],
            distinct_words + distinct_words[:25],
        )
    ]
    texts += [
        " ".join(distinct_words + distinct_words[:26]),
        prose(0, 100_000) + " " + prose(0, 60),
        "spam " * 100_000,
    ]
    metrics_df = (
        compute_document_metrics(create_documents_df(spark, texts))
        .orderBy("doc_id")
        .drop("doc_id", "host")
    )
    assert collect_tuples(metrics_df) == list(map(plain_counts, texts))


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    """With this many distinct trigrams, about twenty pairs collide on the 32-bit hash used as the sort key."""
    text = " ".join(map(str, range(400_000)))
    assert collect_tuples(
        compute_document_metrics(create_documents_df(spark, [text])),
        "n_words",
        "n_repeat_words",
    ) == [(400_000, 0)]


def test_drops_passing_documents_from_spam_host_but_not_from_small_sample_host(spark):
    host_counts = {f"site{i}.example": (40, i % 8) for i in range(30)}
    host_counts |= {
        "https://user@SPAM.example:8080/a?b": (5, 95),
        "unlucky.example": (1, 2),
        None: (1, 30),
    }
    texts = [
        (text, host)
        for host, (n_passed, n_failed) in host_counts.items()
        for text in [prose(0)] * n_passed + ["short"] * n_failed
    ]
    result_df = apply_host_rules(
        create_df(
            spark,
            [(i, text, None, host) for i, (text, host) in enumerate(texts)],
            DOCUMENTS_SCHEMA,
        )
    )
    assert set(
        collect_tuples(result_df.filter("NOT base_failed AND NOT kept"), "host")
    ) == {("spam.example",)}
    assert result_df.filter("base_failed AND kept").isEmpty()
    failure_rates = dict(collect_tuples(result_df, "host", "host_failure_rate"))
    assert (
        failure_rates["unlucky.example"]
        < 0.5
        < 0.9
        < failure_rates["spam.example"]
        < 0.95
    )
    assert failure_rates[None] is None


def test_fit_beta_prior_recovers_parameters_from_simulated_hosts(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 200, 5000)
    failure_counts = rng.binomial(doc_counts, rng.beta(4, 16, len(doc_counts)))
    prior = fit_beta_prior(
        create_df(
            spark,
            list(zip(doc_counts.tolist(), failure_counts.tolist())),
            "n_docs long, n_failed long",
        )
    )
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 20), rel=0.1)


@pytest.mark.parametrize(
    "hosts", [[], [(9, 3)], [(1, 0), (1, 1)], [(5, 0), (7, 0)], [(5, 5), (7, 7)]]
)
def test_prior_has_max_strength_when_variance_cannot_be_estimated(spark, hosts):
    assert (
        fit_beta_prior(create_df(spark, hosts, "n_docs long, n_failed long")).strength
        == 1000
    )


def test_equal_quality_sources_keep_all_passing_documents(spark, medium_dir):
    expected = {
        doc["doc_id"]: plain_counts(doc["text"])
        for doc in read_table_records(medium_dir, "documents")
    }
    rows = collect_tuples(queries.host_rule_verdicts(spark, medium_dir))
    assert {row[0]: row[1:8] for row in rows} == {
        doc_id: (*metrics, not metrics[-1]) for doc_id, metrics in expected.items()
    }
