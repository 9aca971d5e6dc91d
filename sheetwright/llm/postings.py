"""A block-partitioned inverted index, with one posting list per term for each small block of documents.

A term is a run of ASCII letters, ASCII digits and non-ASCII characters, with only A to Z lowercased. Each task indexes
its own documents, so building the index shuffles no text, and even a term that occurs in every document is stored in
short lists distributed across the cluster.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    array_size,
    col,
    expr,
    lit,
    when,
)

from sheetwright.functions.fragments import identifier
from sheetwright.llm import batches
from sheetwright.llm.documents import text_or_empty
from sheetwright.storage import new_scratch_table_path, write_table

DOCS_PER_BLOCK = 4096
BYTES_PER_BLOCK = 4 << 20

_POSTINGS_SCHEMA = "block long, term binary, docs array<int>, counts array<int>"

# Maps each byte to its case-folded value, or to 0 if it is a term delimiter.
_CASE_FOLD_TABLE = np.array(
    [
        bytes([b]).lower()[0] if b > 0x7F or bytes([b]).isalnum() else 0
        for b in range(256)
    ],
    np.uint8,
)


class BlockIndex:
    """A materialized inverted index, optionally restricted to the ``term`` values in ``only_terms``.

    ``blocks`` has one row per ``block``, with its ``doc_ids`` (ascending, nulls last) and their ``lengths`` in terms.
    ``postings`` has one row per ``block`` and binary ``term``, with the ``docs`` containing the term (as positions in
    the block) and the term frequencies in ``counts``. ``n_docs`` is the number of documents with at least one term,
    and ``n_terms`` is their total term count.

    Texts are never truncated, and a null text has no terms. Every row is a document, including duplicates and rows
    with a null id.
    """

    def __init__(
        self,
        docs: DataFrame,
        only_terms: DataFrame | None = None,
        doc_id: str = "doc_id",
        text: str = "text",
        docs_per_block: int = DOCS_PER_BLOCK,
    ) -> None:
        def index_partition(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            block_ids = count(TaskContext.get().partitionId() << 32)
            for batch in record_batches:
                for row_slice in batches.iter_slices(
                    batches.byte_lengths(batch["content"]),
                    BYTES_PER_BLOCK,
                    docs_per_block,
                ):
                    yield _build_posting_lists(
                        batch[row_slice].sort_by("doc_id"), next(block_ids)
                    )

        texts_df = docs.select(
            identifier(doc_id), text_or_empty(text).cast("binary")
        ).toDF("doc_id", "content")
        postings_df = texts_df.mapInArrow(
            index_partition,
            f"{_POSTINGS_SCHEMA}, doc_ids array<{dict(texts_df.dtypes)['doc_id']}>",
        )
        if only_terms is not None:
            empty_term_df = docs.sparkSession.range(1, numPartitions=1).select(
                lit(b"").alias("term")
            )
            postings_df = postings_df.join(
                only_terms.select("term").union(empty_term_df), "term", "left_semi"
            )

        # Write block rows and posting rows together so they stay consistent across task retries.
        doc_lengths = when(col("kind") == "blocks", col("counts"))
        index_df, metrics = write_table(
            postings_df.withColumn(
                "kind", expr("if(doc_ids IS NULL, 'postings', 'blocks')")
            ),
            new_scratch_table_path(docs.sparkSession, "index"),
            partition_by=["kind"],
            n_docs=F.sum(array_size(array_remove(doc_lengths, 0))),
            n_terms=F.sum(
                aggregate(doc_lengths, lit(0).cast("long"), lambda acc, n: acc + n)
            ),
        )
        self.blocks = index_df.filter("kind = 'blocks'").selectExpr(
            "block", "doc_ids", "counts AS lengths"
        )
        self.postings = index_df.filter("kind = 'postings'").select(
            "block", "term", "docs", "counts"
        )
        self.n_docs = metrics.get("n_docs") or 0
        self.n_terms = metrics.get("n_terms") or 0


def extract_terms(text: Column) -> Column:
    """Return a text's terms in order, normalized the same way as in the index."""

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        terms, n_terms = _tokenize_texts(texts)
        return pa.ListArray.from_arrays(
            batches.lengths_to_offsets(n_terms).astype(np.int32), terms
        )

    return batches.text_udf(tokenize_batch, "array<binary>")(text.cast("binary"))


def _tokenize_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all terms and the term count of each text."""
    folded = _CASE_FOLD_TABLE[batches.concatenated_bytes(texts)]
    text_offsets = batches.lengths_to_offsets(batches.byte_lengths(texts))
    in_term = folded != 0
    prev_in_term = np.append(False, in_term)
    next_in_term = np.append(in_term, False)
    continues_term = prev_in_term & next_in_term
    continues_term[text_offsets] = False
    starts = np.flatnonzero(next_in_term & ~continues_term)
    stops = np.flatnonzero(prev_in_term & ~continues_term)
    terms = batches.split_bytes(
        folded[in_term], batches.lengths_to_offsets(stops - starts)
    )
    return terms.cast(pa.binary()), np.diff(np.searchsorted(starts, text_offsets))


def _build_posting_lists(docs: pa.RecordBatch, block_id: int) -> pa.RecordBatch:
    """Build a block's posting lists, preceded by an empty-term row that holds the document ids and lengths."""
    terms, doc_lengths = _tokenize_texts(docs["content"])
    encoded = pc.dictionary_encode(terms)
    positions = np.arange(len(docs))
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    term_doc_keys, counts = np.unique(
        term_ids * len(docs) + positions.repeat(doc_lengths), return_counts=True
    )
    list_sizes = np.append(len(docs), np.bincount(term_doc_keys // len(docs)))
    offsets = batches.lengths_to_offsets(list_sizes).astype(np.int32)
    n_lists = len(list_sizes)
    doc_ids = pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"])
    return pa.record_batch(
        {
            "block": np.full(n_lists, block_id),
            "term": pa.concat_arrays([pa.array([b""]), encoded.dictionary]),
            "docs": pa.ListArray.from_arrays(
                offsets,
                np.append(positions, term_doc_keys % len(docs)).astype(np.int32),
            ),
            "counts": pa.ListArray.from_arrays(
                offsets, np.append(doc_lengths, counts).astype(np.int32)
            ),
            "doc_ids": pa.concat_arrays([doc_ids, pa.nulls(n_lists - 1, doc_ids.type)]),
        }
    )
