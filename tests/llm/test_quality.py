"""Tests for text statistics, gradient-boosted trees, and classifier accuracy on held-out labels."""

import zlib
from collections import Counter
from itertools import pairwise
from statistics import fmean

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sheetwright.llm import (
    drop_low_quality,
    queries,
    score_quality,
    train_quality_classifier,
)
from sheetwright.llm.boosting import BoostingSettings, fit_forest
from sheetwright.llm.text_statistics import (
    STATISTIC_NAMES,
    character_kinds,
    compute_text_statistics,
)
from tests.helpers import (
    collect_multiset,
    create_df,
    read_table_records,
    collect_tuples,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    split_on_whitespace,
)

LABELS_SCHEMA = "doc_id long, quality int"

CHARACTER_CLASSES = {
    "spaces": str.isspace,
    "capitals": str.isupper,
    "other_letters": str.isalpha,
    "digits": str.isnumeric,
    "full_stops": lambda character: character in ".。",
    "commas": lambda character: character in ",;:，、",
    "exclamations": lambda character: character in "!?！？",
    "symbols": lambda character: True,
}


def classify_character(character: str) -> str:
    return next(
        kind for kind, predicate in CHARACTER_CLASSES.items() if predicate(character)
    )


def make_prose_and_spam_texts(n_texts: int) -> list[str]:
    """Return texts with prose at odd indices and synthetic spam at even indices."""
    return [
        prose(i) if i % 2 else prose(i).replace(" ", "$$$ ").upper()
        for i in range(n_texts)
    ]


def test_batch_statistics_match_per_text_reference():
    texts = [
        *EDGE_CASE_TEXTS[1:],
        prose(0),
        "go go go\n\ngo go go\nStop!",
        "x" * 19 + " " + "y" * 20 + " why: so?",
    ]
    for text, row in zip(
        texts, compute_text_statistics(pa.array(texts), character_kinds()), strict=True
    ):
        words, lines = split_on_whitespace(text), list(filter(None, text.split("\n")))
        expected = {
            "n_chars": len(text),
            "n_words": len(words),
            "chars_per_word": sum(map(len, words)) / max(len(words), 1),
            "n_lines": len(lines),
            "words_per_line": len(words) / max(len(lines), 1),
            **{
                f"share_{kind}": sum(classify_character(c) == kind for c in text)
                / max(len(text), 1)
                for kind in CHARACTER_CLASSES
            },
            "share_short_words": sum(len(word) <= 3 for word in words)
            / max(len(words), 1),
            "share_long_words": sum(len(word) >= 20 for word in words)
            / max(len(words), 1),
            "share_distinct_words": len(set(words)) / max(len(words), 1),
            "share_commonest_word": max(Counter(words).values(), default=0)
            / max(len(words), 1),
            "share_doubled_words": sum(a == b for a, b in pairwise(words))
            / max(len(words) - 1, 1),
            "share_distinct_word_pairs": len(set(pairwise(words)))
            / max(len(words) - 1, 1),
            "share_distinct_lines": len(set(lines)) / max(len(lines), 1),
        }
        assert dict(zip(STATISTIC_NAMES, row)) == pytest.approx(expected)


def test_forest_learns_feature_interaction_and_matches_reference_traversal():
    rows = np.random.default_rng(0).random((4000, 3), np.float32)
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 1] > 0.6)).astype(int)
    forest = fit_forest(rows[:3000], labels[:3000])
    assert np.mean((forest.probabilities(rows[3000:]) > 0.5) == labels[3000:]) > 0.97

    def predict_probability(row: np.ndarray) -> float:
        margin = forest.base_margin
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        return 1 / (1 + np.exp(-margin))

    assert forest.probabilities(rows[:50]) == pytest.approx(
        list(map(predict_probability, rows[:50]))
    )


def test_training_on_capped_sample_is_independent_of_partitioning(spark):
    docs = create_documents_df(spark, make_prose_and_spam_texts(200))
    labels = create_df(
        spark,
        [*((i, i % 2) for i in range(150)), (0, None), (None, 1), (1, 7), (999, 0)],
        LABELS_SCHEMA,
    )
    forest = train_quality_classifier(docs, labels, max_examples=60)
    retrained_forest = train_quality_classifier(
        docs.repartition(5), labels.union(labels), max_examples=60
    )
    assert np.array_equal(forest.leaves, retrained_forest.leaves)
    assert sorted(collect_tuples(drop_low_quality(docs, forest), "doc_id")) == list(
        zip(range(1, 200, 2))
    )
    trailing_spam_docs = create_documents_df(
        spark, [prose(0, 2000) + " " + make_prose_and_spam_texts(1)[0] * 2000]
    )
    assert collect_tuples(score_quality(trailing_spam_docs, forest), "predicted") == [
        (0,)
    ]


def test_scores_default_to_one_half_without_labels(spark):
    docs = create_documents_df(spark, EDGE_CASE_TEXTS)
    scored = score_quality(
        docs, train_quality_classifier(docs, create_df(spark, [], LABELS_SCHEMA))
    )
    assert collect_multiset(scored, "score", "predicted") == {
        (0.5, 1): len(EDGE_CASE_TEXTS)
    }


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    labels = read_table_records(medium_dir, "labels")
    true_labels = {label["doc_id"]: label["quality"] for label in labels}
    rows = sorted(collect_tuples(queries.quality_scores(spark, medium_dir)))
    for quality in (0, 1):
        assert (
            fmean(
                predicted == quality
                for i, held_out, _, predicted in rows
                if held_out and true_labels.get(i) == quality
            )
            >= 0.85
        )

    for label in labels:
        label["quality"] ^= zlib.crc32(str(label["doc_id"]).encode()) % 5 == 0
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    assert sorted(collect_tuples(queries.quality_scores(spark, str(tmp_path)))) == rows


def test_split_gains_match_exhaustive_search():
    rng = np.random.default_rng(1)
    rows = rng.integers(0, 9, (300, 4)).astype(np.float32)
    labels = (rows[:, 0] * rows[:, 2] + rng.normal(0, 9, len(rows)) > 15).astype(int)
    settings = BoostingSettings(n_trees=3, depth=3, min_leaf_rows=12)
    forest = fit_forest(rows, labels, settings)
    margins = np.full(len(rows), forest.base_margin)

    def compute_newton_step(mask: np.ndarray) -> tuple[float, float]:
        """Return the Newton step and loss reduction for a leaf containing the selected rows."""
        predicted = 1 / (1 + np.exp(-margins[mask]))
        residual_sum = (labels[mask] - predicted).sum()
        hessian_sum = (predicted * (1 - predicted)).sum()
        return residual_sum / (
            hessian_sum + settings.leaf_penalty
        ), residual_sum**2 / (hessian_sum + settings.leaf_penalty)

    def split_node(
        mask: np.ndarray, feature: int, threshold: float
    ) -> list[np.ndarray]:
        return [
            mask & (rows[:, feature] <= threshold),
            mask & (rows[:, feature] > threshold),
        ]

    def compute_gain(mask: np.ndarray, *split) -> float:
        is_valid = (
            min(child.sum() for child in split_node(mask, *split))
            >= settings.min_leaf_rows
        )
        return is_valid * (
            sum(compute_newton_step(child)[1] for child in split_node(mask, *split))
            - compute_newton_step(mask)[1]
        )

    for features, thresholds, leaves in zip(
        forest.features, forest.thresholds, forest.leaves
    ):
        node_masks = [np.full(len(rows), True)]
        for mask, *split in zip(node_masks, features, thresholds):
            best_gain = max(
                compute_gain(mask, feature, value)
                for feature in range(4)
                for value in range(9)
            )
            assert compute_gain(mask, *split) == pytest.approx(best_gain)
            node_masks += split_node(mask, *split)
        assert leaves == pytest.approx(
            [
                settings.learning_rate * compute_newton_step(mask)[0]
                for mask in node_masks[-8:]
            ]
        )
        margins += leaves @ np.array(node_masks[-8:])
