"""Audit how document filters interact by counting what each one removes in every possible filter order.

Each filter is evaluated once per document, and Spark counts documents by partition (the ``part`` column) and failure
bitmask. Each partition's small set of counts is loaded into a decision diagram, and adjacent level swaps enumerate all
filter orders. For each order, the path on which every filter passes gives the kept and removed counts at each step.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import batched
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count,
    count_if,
    expr,
    length,
    lit,
    regexp_count,
    sha2,
    size,
    struct,
    unhex,
    when,
)

from sheetwright.functions.fragments import identifier
from sheetwright.llm.diagrams import CountDiagram
from sheetwright.llm.documents import bind_once, text_or_empty, split_words
from sheetwright.operators.joins import salted_lookup
from sheetwright.storage import materialize

# Eight filters have 40,320 permutations, which produces about 320,000 output rows per partition.
MAX_FILTERS = 8

_KEY_COLUMNS = ("part", "filter_order", "step")
_METRIC_COLUMNS = ("kept", "removed", "redundant", "unique_fails")
_ROWS_PER_BATCH = 50_000


def flag_documents(
    docs: DataFrame,
    min_words: int = 50,
    min_distinct_percent: int = 65,
    max_capitals_percent: int = 5,
    doc_id: str = "doc_id",
    text: str = "text",
    part: str = "source",
) -> DataFrame:
    """Return each row's ``doc_id``, ``part`` and failure flags for five common filters.

    The flags are ``is_short``, ``is_repetitive`` (too few distinct words), ``is_shouted`` (too much uppercase A-Z),
    ``has_symbols`` (any of ``#$%&*|``) and ``is_copy`` (same SHA-256 as a text with a smaller ID, in any partition).
    Full texts are evaluated, and a null text or part is treated as empty. Null IDs are excluded from ID comparisons,
    and a repeated row is not a duplicate of itself. Other columns are ignored, and empty input gives empty output.
    """
    doc_text = text_or_empty(text)
    word_counts = bind_once(
        split_words(doc_text),
        lambda words: array(size(words), size(array_distinct(words))),
    )
    n_uppercase = regexp_count(doc_text, lit("[A-Z]")).cast("long")
    n_chars = length(doc_text).cast("long")
    doc_metrics = docs.select(
        col(identifier(doc_id)).alias("doc_id"),
        text_or_empty(part).alias("part"),
        word_counts.cast("array<long>").alias("n_words"),
        (100 * n_uppercase > max_capitals_percent * n_chars).alias("is_shouted"),
        doc_text.rlike("[#$%&*|]").alias("has_symbols"),
        unhex(sha2(doc_text, 256)).alias("digest"),
    )
    doc_metrics = materialize(doc_metrics, "document-measures")
    id_ranges = doc_metrics.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    joined = salted_lookup(
        doc_metrics,
        id_ranges.filter("first_id < last_id"),
        ["digest"],
        salt_by="doc_id",
        how="left",
    )
    n_words = col("n_words")[0]
    n_distinct = col("n_words")[1]
    return joined.select(
        "doc_id",
        "part",
        (n_words < min_words).alias("is_short"),
        (100 * n_distinct < min_distinct_percent * n_words).alias("is_repetitive"),
        "is_shouted",
        "has_symbols",
        expr("(doc_id > first_id) IS TRUE AS is_copy"),
    )


def audit_filters(
    df: DataFrame,
    filters: Mapping[str, Column],
    extra_counts: Mapping[str, Column] | None = None,
    part: str = "part",
) -> DataFrame:
    """Return row counts for each combination of ``part``, ``filter_order`` and 1-based ``step``.

    ``filters`` maps each filter's single-character name to its failure condition; an order is a string of those names.
    ``kept`` counts the rows remaining after the step and ``removed`` counts those it drops. Of the rows that fail the
    step's filter, ``redundant`` counts those removed earlier and ``unique_fails`` those that fail no other filter.
    Each entry in ``extra_counts`` counts the removed rows that match its condition. ``shapley`` is the filter's removed
    count summed over all orders, which equals its Shapley value times the number of orders.

    A null condition is treated as false and a null part as the empty string. Repeated rows each count. Other columns
    are ignored, and empty input gives empty output. Partitions can be any size, since only their counts are collected.
    """
    if not 1 <= len(filters) <= MAX_FILTERS or any(len(name) != 1 for name in filters):
        raise ValueError(
            f"Give 1 to {MAX_FILTERS} filters, each named by one character"
        )
    extra_counts = extra_counts or {}
    filter_names = "".join(filters)
    metric_names = [*_METRIC_COLUMNS, *extra_counts, "shapley"]
    if len({*_KEY_COLUMNS, *map(str.lower, metric_names)}) < len(_KEY_COLUMNS) + len(
        metric_names
    ):
        raise ValueError(
            f"A tally is named like another column of the audit: {list(extra_counts)}"
        )

    mask = sum(
        when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(filters.values())
    )
    counts = array(count("*"), *map(count_if, extra_counts.values()))
    mask_counts = df.groupBy(text_or_empty(part).alias("part"), mask.alias("mask")).agg(
        counts.alias("counts")
    )
    part_counts = mask_counts.groupBy("part").agg(
        collect_list(struct("mask", "counts")).alias("masks")
    )
    parts_per_batch = max(
        1, _ROWS_PER_BATCH // (len(filter_names) * factorial(len(filter_names)))
    )

    def audit_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in batched(
            (row for batch in record_batches for row in batch.to_pylist()),
            parts_per_batch,
        ):
            yield pa.concat_batches(
                [
                    _audit_partition(
                        row["part"], row["masks"], filter_names, metric_names
                    )
                    for row in rows
                ]
            )

    metric_schema = ", ".join(f"{identifier(name)} long" for name in metric_names)
    return part_counts.mapInArrow(
        audit_batches, f"part string, filter_order string, step int, {metric_schema}"
    )


def _audit_partition(
    part: str,
    mask_counts: Sequence[dict],
    filter_names: str,
    metric_names: Sequence[str],
) -> pa.RecordBatch:
    diagram = CountDiagram(
        {row["mask"]: row["counts"] for row in mask_counts}, len(filter_names)
    )
    orders, path = [], []
    for order in diagram.in_every_order():
        orders += ["".join(filter_names[variable] for variable in order)] * len(
            filter_names
        )
        path += diagram.unset_path()
    filter_ids, kept_counts, removed_counts = map(np.array, zip(*path))
    steps = np.arange(len(path), dtype=np.int32) % len(filter_names) + 1
    removed = removed_counts[:, 0]

    # A filter that runs first removes every row that fails it; one that runs last removes only its unique failures.
    fails, unique_fails, shapley = np.zeros((3, len(filter_names)), np.int64)
    fails[filter_ids[steps == 1]] = removed[steps == 1]
    unique_fails[filter_ids[steps == len(filter_names)]] = removed[
        steps == len(filter_names)
    ]
    np.add.at(shapley, filter_ids, removed)
    metrics = (
        kept_counts[:, 0],
        removed,
        fails[filter_ids] - removed,
        unique_fails[filter_ids],
        *removed_counts.T[1:],
        shapley[filter_ids],
    )
    return pa.record_batch(
        [pa.repeat(part, len(path)), orders, steps, *metrics],
        [*_KEY_COLUMNS, *metric_names],
    )
