"""A quality classifier that uses gradient-boosted trees with text statistics as its only features."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, xxhash64

from sheetwright.functions.fragments import identifier
from sheetwright.llm import batches
from sheetwright.llm.boosting import BoostingSettings, Forest, fit_forest
from sheetwright.llm.text_statistics import (
    STATISTIC_NAMES,
    character_kinds,
    compute_text_statistics,
)

QUALITY_THRESHOLD = 0.3


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    settings: BoostingSettings = BoostingSettings(),
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> Forest:
    """Train the classifier on the documents that ``labels`` marks as 1 (good) or 0.

    At most ``max_examples`` labels are sampled by id hash. This bounds both the broadcast ids and the feature rows
    used for training; the texts are neither shuffled nor collected.

    Labels that are null or not 0 or 1, or whose id is null or unmatched, are ignored. Duplicate labels count once, and
    conflicting labels both count. Null text is treated as empty. With no training examples, every score is 0.5.
    """
    labels_df = labels.selectExpr(
        f"{identifier(doc_id)} AS id", f"try_cast({identifier(label)} AS int) AS label"
    )
    id_hash = xxhash64("id")
    sampled_df = (
        labels_df.filter("id IS NOT NULL AND label IN (0, 1)")
        .distinct()
        .orderBy(id_hash, "label")
        .limit(max_examples)
    )
    texts_df = docs.selectExpr(
        f"{identifier(doc_id)} AS id", f"{identifier(text)} AS text"
    )
    get_char_kinds = batches.cache_per_worker(docs.sparkSession, character_kinds)

    def extract_features(batch: pa.Array) -> pa.Array:
        offsets = np.arange(len(batch) + 1) * len(STATISTIC_NAMES)
        return pa.ListArray.from_arrays(
            offsets, compute_text_statistics(batch, get_char_kinds()).ravel()
        )

    features = batches.text_udf(extract_features, "array<float>")(
        batches.sanitize_utf8("text")
    ).alias("statistics")
    examples_df = texts_df.join(broadcast(sampled_df), "id").select(
        id_hash.alias("draw"), "label", features
    )
    # Limit again because documents may share an id, and sort so that training is independent of partitioning.
    table = examples_df.orderBy(*examples_df.columns).limit(max_examples).toArrow()
    feature_matrix = (
        table["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(STATISTIC_NAMES))
    )
    return fit_forest(feature_matrix, table["label"].to_numpy(), settings)


def score_quality(
    docs: DataFrame,
    forest: Forest,
    threshold: float = QUALITY_THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Add ``score``, the probability that the full text is good, and ``predicted``: 1 if score >= threshold, else 0.

    Null text is scored as empty. Each row, including duplicates, is scored independently without a shuffle. Existing
    columns with these two names are overwritten. Empty input yields empty output.
    """
    score = _predict_quality_score(docs.sparkSession, forest, text)
    return docs.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )


def drop_low_quality(
    docs: DataFrame,
    forest: Forest,
    threshold: float = QUALITY_THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Return the rows for which ``score_quality`` predicts 1, preserving the input schema."""
    return docs.filter(
        _predict_quality_score(docs.sparkSession, forest, text) >= threshold
    )


def _predict_quality_score(spark: SparkSession, forest: Forest, text: str) -> Column:
    get_char_kinds = batches.cache_per_worker(spark, character_kinds)
    score_udf = batches.text_udf(
        lambda batch: pa.array(
            forest.probabilities(compute_text_statistics(batch, get_char_kinds()))
        ),
        "double",
    )
    return score_udf(batches.sanitize_utf8(text))
