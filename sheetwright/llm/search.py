"""Batch BM25 search with integer scores, used to detect benchmark contamination in a corpus.

Terms are partitioned across a few pipeline stages (the ``owner`` column), and queries (*items*) are batched into
*bundles*. Each bundle passes through the stages with its sparse accumulators: the partial scores of the documents
matched so far. Each stage cogroups those accumulators with its posting lists (Moffat et al., "A Pipelined Architecture
for Distributed Text Query Evaluation", 2007). Accumulators are never pruned between stages, so the ranking is exact.

The rarest terms are processed first, which keeps the shuffled accumulators small. The last stage handles the most
frequent terms and selects the top-k documents locally. All data is grouped by bundle and index block, so group size
stays bounded even with frequent terms or many queries.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    col,
    collect_list,
    desc,
    explode,
    floor,
    inline,
    lit,
    log,
    row_number,
    size,
    struct,
    transform,
)

from sheetwright.functions.fragments import identifier
from sheetwright.llm import batches
from sheetwright.llm.documents import text_or_empty
from sheetwright.llm.postings import BlockIndex, extract_terms
from sheetwright.operators.joins import lookup_join, salted_lookup
from sheetwright.operators.ordering import add_row_id
from sheetwright.storage import (
    materialize,
    materialize_with_count,
    new_scratch_table_path,
    write_table,
)

_GROUP_KEY = ("bundle", "block")
_ACCUMULATOR_SCHEMA = (
    "bundle long, block long, slot int, docs array<int>, scores array<long>"
)


@dataclass(frozen=True)
class SearchSettings:
    """Search settings. Only ``top_k`` and the BM25 parameters ``k1_tenths`` and ``b_percent`` affect the result.

    Each threshold in ``owner_shares`` adds a stage for terms that occur in more than that fraction of the documents.
    """

    top_k: int = 10
    k1_tenths: int = 8
    b_percent: int = 75
    items_per_bundle: int = 256
    owner_shares: tuple[float, ...] = (1 / 1024, 1 / 64)

    def __post_init__(self) -> None:
        if (
            min(self.top_k, self.items_per_bundle) < 1
            or self.k1_tenths < 0
            or not 0 <= self.b_percent <= 100
        ):
            raise ValueError(
                "top_k and items_per_bundle must be positive, k1 not negative, and b a percentage"
            )


def rank_documents(
    corpus: DataFrame | BlockIndex,
    items: DataFrame,
    settings: SearchSettings = SearchSettings(),
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Return each item's top-k documents with a positive score: item id, 1-based ``rank``, ``doc_id`` and ``score``.

    ``corpus`` is either an index or a DataFrame with ``doc_id`` and ``text``, which is indexed on the items' terms only.
    Each occurrence of a term in an item adds ``w * (10^9 * tf div (1000 * tf + k1_tenths * m))``. Here ``w`` is
    ``floor(1000 * ln((2N + 2) / (2 df + 1)))``, and ``m`` is ``100 - b + b * n * N div L`` for a document of ``n``
    terms, where ``N`` and ``L`` are the index's ``n_docs`` and ``n_terms``.

    Ties are broken by ascending ``doc_id``, nulls last, and duplicate documents are ranked separately. Null or empty
    texts match nothing, and long texts are not truncated. Rows with the same item id, including null, form one item
    with the terms of their distinct texts. Other columns are ignored. The result is empty if either input is empty.
    """
    texts = items.select(
        col(identifier(item_id)).alias("item"), text_or_empty(item_text).alias("text")
    ).distinct()
    item_terms = (
        texts.select("item", explode(extract_terms(col("text"))).alias("term"))
        .groupBy("item", "term")
        .count()
    )
    item_terms = materialize(item_terms, "item-terms")
    item_slots = _assign_item_slots(item_terms, settings.items_per_bundle)
    if isinstance(corpus, BlockIndex):
        index = corpus
    else:
        index = BlockIndex(
            corpus,
            only_terms=materialize(item_terms.select("term").distinct(), "terms"),
        )

    block_top_k = _run_pipeline(
        index,
        _build_term_requests(
            lookup_join(item_terms, item_slots, ["item"]), index, settings
        ),
        settings,
    )
    with_ids = block_top_k.join(index.blocks, "block")
    doc_ids = transform("docs", lambda position: col("doc_ids")[position])
    hits = with_ids.select(
        "bundle", "slot", inline(arrays_zip(doc_ids, "scores")).alias("doc_id", "score")
    )
    # Spark applies the per-item limit within each task before shuffling for this window.
    rank_window = Window.partitionBy("bundle", "slot").orderBy(
        desc("score"), asc_nulls_last("doc_id")
    )
    ranked = hits.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= settings.top_k
    )
    return ranked.join(item_slots, ["bundle", "slot"]).select(
        col("item").alias(item_id), "rank", "doc_id", "score"
    )


def _assign_item_slots(item_terms: DataFrame, items_per_bundle: int) -> DataFrame:
    """Assign each ``item`` a ``bundle`` and a ``slot`` within that bundle."""
    items, n_items = materialize_with_count(
        item_terms.select("item").distinct(), "items"
    )
    slot_exprs = [
        f"(row_id - 1) div {items_per_bundle} AS bundle",
        f"int((row_id - 1) % {items_per_bundle}) AS slot",
    ]
    return materialize(
        add_row_id(items, ["item"], n_rows=n_items).selectExpr("item", *slot_exprs),
        "seats",
    )


def _build_term_requests(
    item_terms: DataFrame, index: BlockIndex, settings: SearchSettings
) -> DataFrame:
    """Return one row per ``bundle`` and ``term``, with its stage (``owner``) and (slot, weight) pairs (``uses``)."""
    doc_frequencies = index.postings.groupBy("term").agg(
        F.sum(size("docs")).alias("df")
    )
    weight = floor(1000 * log((2.0 * index.n_docs + 2) / (2 * col("df") + 1))) * col(
        "count"
    )
    stage = sum(
        (
            (col("df") > threshold * index.n_docs).cast("int")
            for threshold in settings.owner_shares
        ),
        lit(0),
    )
    matched_terms = salted_lookup(
        item_terms, doc_frequencies, ["term"], salt_by="bundle"
    )
    slot_weights = collect_list(struct("slot", weight.alias("weight"))).alias("uses")
    return materialize(
        matched_terms.groupBy("bundle", "term", stage.alias("owner")).agg(slot_weights),
        "requests",
    )


def _run_pipeline(
    index: BlockIndex, requests: DataFrame, settings: SearchSettings
) -> DataFrame:
    """Run all stages and return the final accumulators, limited to the top-k documents per item and block."""
    spark = requests.sparkSession
    b = settings.b_percent
    postings = salted_lookup(index.postings, requests, ["term"], salt_by="block").drop(
        "term"
    )
    postings, _ = write_table(
        postings,
        new_scratch_table_path(spark, "served-postings"),
        partition_by=["owner"],
    )
    norm_expr = f"{100 - b} + CAST(n AS DECIMAL(12)) * {b * index.n_docs} div {max(1, index.n_terms)}"
    norms = index.blocks.selectExpr(
        "block", f"transform(lengths, n -> {norm_expr}) AS norms"
    )

    accumulators = spark.createDataFrame([], _ACCUMULATOR_SCHEMA).limit(0)
    last_stage = len(settings.owner_shares)
    for stage in range(last_stage + 1):
        stage_postings = postings.filter(col("owner") == stage).drop("owner")
        stage_norms = stage_postings.select(*_GROUP_KEY).distinct().join(norms, "block")
        stage_input = stage_postings.unionByName(stage_norms, allowMissingColumns=True)
        accumulators = _run_stage(
            accumulators,
            stage_input,
            settings.k1_tenths,
            settings.top_k if stage == last_stage else None,
        )
    return accumulators


def _run_stage(
    accumulators: DataFrame, stage_input: DataFrame, k1_tenths: int, top_k: int | None
) -> DataFrame:
    """Run one pipeline stage. ``stage_input`` holds posting lists and one ``norms`` row per bundle and block."""

    def update_scores(
        key: tuple, accumulator_table: pa.Table, stage_table: pa.Table
    ) -> pa.Table:
        scores = _unpack_accumulators(accumulator_table, stage_table)
        if stage_table.num_rows:
            _accumulate_postings(
                scores,
                stage_table.drop_columns("norms").drop_null(),
                k1_tenths * _flatten_lists(stage_table["norms"]).to_numpy(),
            )
        if top_k:
            # Blocks are ordered by document id, so a stable sort breaks ties by id.
            np.put_along_axis(
                scores, np.argsort(-scores, kind="stable")[:, top_k:], 0, axis=1
            )
        return _pack_accumulators(key, scores)

    return (
        accumulators.groupBy(*_GROUP_KEY)
        .cogroup(stage_input.groupBy(*_GROUP_KEY))
        .applyInArrow(update_scores, _ACCUMULATOR_SCHEMA)
    )


def _accumulate_postings(
    scores: np.ndarray, postings: pa.Table, scaled_norms: np.ndarray
) -> None:
    docs, counts = (
        _flatten_lists(postings[name]).to_numpy().astype(np.int64)
        for name in ("docs", "counts")
    )
    impacts = 10**9 * counts // (1000 * counts + scaled_norms[docs])
    offsets = batches.lengths_to_offsets(_list_lengths(postings["docs"]))
    slots_per_term = _list_lengths(postings["uses"])
    slots, weights = (
        field.to_pylist() for field in _flatten_lists(postings["uses"]).flatten()
    )
    for slot, weight, start, stop in zip(
        slots,
        weights,
        offsets[:-1].repeat(slots_per_term),
        offsets[1:].repeat(slots_per_term),
    ):
        scores[slot][docs[start:stop]] += weight * impacts[start:stop]


def _unpack_accumulators(accumulators: pa.Table, stage_table: pa.Table) -> np.ndarray:
    """Expand sparse accumulators into a dense slot-by-document matrix large enough for this stage's postings."""
    slots = accumulators["slot"].to_numpy().repeat(_list_lengths(accumulators["docs"]))
    docs = _flatten_lists(accumulators["docs"]).to_numpy()
    n_slots = (
        1
        + np.append(
            slots, _flatten_lists(stage_table["uses"]).field("slot").to_numpy()
        ).max()
    )
    scores = np.zeros(
        (
            n_slots,
            max(docs.max(initial=0) + 1, len(_flatten_lists(stage_table["norms"]))),
        ),
        np.int64,
    )
    scores[slots, docs] = _flatten_lists(accumulators["scores"]).to_numpy()
    return scores


def _pack_accumulators(key: tuple, scores: np.ndarray) -> pa.Table:
    """Convert a dense score matrix to sparse accumulators, with one row per slot that has a nonzero score."""
    slots, docs = np.nonzero(scores)
    nonempty_slots, sizes = np.unique(slots, return_counts=True)
    offsets = batches.lengths_to_offsets(sizes).astype(np.int32)
    return pa.table(
        {
            **{
                name: pa.repeat(value, len(nonempty_slots))
                for name, value in zip(_GROUP_KEY, key)
            },
            "slot": nonempty_slots.astype(np.int32),
            "docs": pa.ListArray.from_arrays(offsets, docs.astype(np.int32)),
            "scores": pa.ListArray.from_arrays(offsets, scores[slots, docs]),
        }
    )


def _flatten_lists(lists: pa.ChunkedArray) -> pa.Array:
    return lists.combine_chunks().flatten()


def _list_lengths(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().value_lengths().to_numpy()
