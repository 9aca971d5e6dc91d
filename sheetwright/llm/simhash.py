"""Near-duplicate detection by SimHash (Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling", 2007).

If the bits are split into more blocks than the maximum Hamming distance, near-duplicate fingerprints must match exactly
on some blocks. Distinct fingerprints are therefore bucketed by each combination of that many blocks, self-joined on
bucket, and verified by Hamming distance.

Clusters of near-duplicates create large buckets, where a self-join would emit nearly all pairs. For those, only enough
verified edges to preserve connectivity are emitted. A bucket too large to collect in one task is split again by the
same pigeonhole argument, on the bits that vary among its members. All three strategies preserve connected components.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_and,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    lower,
    lpad,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from sheetwright.llm import batches
from sheetwright.llm.documents import filter_and_deduplicate, row_key
from sheetwright.llm.groups import with_group_aggregates
from sheetwright.operators.graphs import connected_components
from sheetwright.operators.joins import salted_lookup
from sheetwright.storage import (
    materialize,
    materialize_with_count,
    new_scratch_table_path,
    write_table,
)

FINGERPRINT_BITS = 64
HASH_SEED = 42

# At a Hamming distance of 3, this gives 46-bit bucket keys, which is enough for ten trillion fingerprints.
MAX_MATCHING_BLOCKS = 8

# Approximate cost of comparing two fingerprints in a bucket, relative to assigning one fingerprint to a bucket.
_COMPARISON_COST = 4

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


@dataclass(frozen=True)
class SimHashSettings:
    """SimHash settings. Only ``shingle_words`` and ``max_distance`` affect the result.

    A bucket key consists of ``matching_blocks`` blocks, determined by ``choose_matching_blocks`` by default.
    Buckets with up to ``max_joined`` members are self-joined. Larger ones with up to ``max_gathered`` members are
    collected and processed within a single task.
    """

    shingle_words: int = 3
    max_distance: int = 3
    matching_blocks: int | None = None
    max_joined: int = 8
    max_gathered: int = 4096

    def __post_init__(self) -> None:
        n_matching = 1 if self.matching_blocks is None else self.matching_blocks
        if min(self.shingle_words, n_matching, self.max_distance + 1) < 1:
            raise ValueError(
                "Shingles need a word, buckets need a block, and the distance must not be negative"
            )
        if self.max_gathered < max(self.max_joined, 2**self.max_distance):
            raise ValueError(
                "max_gathered must be at least max_joined, and 2 to the power of max_distance"
            )


def find_near_copies(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster near-duplicates. Return each row's id, hex ``fingerprint``, ``component_id``, ``kept`` and ``row_key``.

    ``component_id`` is the smallest id in the connected component, and that document is kept. A null id is chosen
    only if there is no other. Texts are not truncated. Null and blank texts have fingerprint zero and are matched like
    any other. Duplicate rows get the same result. Other columns are ignored. Empty input gives an empty result.
    """
    fingerprint_udf = batches.text_udf(
        lambda texts: pa.array(compute_fingerprints(texts, settings.shingle_words)),
        "long",
    )
    fingerprints = docs.select(
        row_key(doc_id, text).alias("row_key"),
        fingerprint_udf(batches.sanitize_utf8(text)).alias("bits"),
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    sort_key = struct(isnull("row_key.id").alias("unnamed"), "row_key")
    distinct = fingerprints.groupBy("bits").agg(F.min(sort_key).alias("first"))
    distinct, n_distinct = materialize_with_count(distinct, "distinct-fingerprints")

    edges = find_near_duplicate_edges(distinct.select("bits"), settings, n_distinct)
    components = connected_components(edges).withColumnRenamed("node", "bits")
    clustered = distinct.join(components, "bits", "left").withColumn(
        "leader", coalesce("leader", "bits")
    )
    clustered = materialize(clustered, "components")
    canonical_keys = clustered.groupBy("leader").agg(
        F.min("first")["row_key"].alias("keeper")
    )
    canonical_lookup = salted_lookup(
        clustered.select("bits", "leader"), canonical_keys, ["leader"], salt_by="bits"
    )
    return salted_lookup(
        fingerprints, canonical_lookup.drop("leader"), ["bits"], salt_by="row_key"
    ).select(
        col("row_key.id").alias(doc_id),
        lower(lpad(F.hex("bits"), FINGERPRINT_BITS // 4, "0")).alias("fingerprint"),
        col("keeper.id").alias("component_id"),
        (col("row_key") == col("keeper")).alias("kept"),
        "row_key",
    )


def drop_near_copies(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    doc_id: str = "doc_id",
    text: str = "text",
    by_file: bool = False,
) -> DataFrame:
    """Keep one row of ``docs``, with all its columns, per near-duplicate cluster. Identical rows are deduplicated too.

    For rows read directly from Parquet files, ``by_file`` avoids shuffling the retained texts at any data size.
    """
    return filter_and_deduplicate(
        docs,
        row_key(doc_id, text),
        find_near_copies(docs, settings, doc_id, text),
        by_file,
    )


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute the 64-bit SimHash fingerprint of each text.

    A bit is set if it is set in the XXH64 of more than half of the text's shingles, counting duplicates. Words are
    split on ASCII whitespace, and only A to Z are lowercased. A text shorter than ``shingle_words`` is a single shingle.
    """
    hashes_by_text = [
        _hash_shingles(text, shingle_words)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    n_shingles = np.array([len(hashes) for hashes in hashes_by_text])
    bin_offsets = (np.arange(len(texts)) * 256).repeat(n_shingles)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in np.concatenate(hashes_by_text)
        .view(np.uint8)
        .reshape(-1, FINGERPRINT_BITS // 8)
        .T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > n_shingles[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    )


def _hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    return np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")


def choose_matching_blocks(n_fingerprints: int, max_distance: int) -> int:
    """Return the lowest-cost number of blocks per key. More blocks mean more buckets but fewer false positives in each."""

    def estimate_cost(n_matching: int) -> float:
        n_buckets = comb(max_distance + n_matching, n_matching)
        return n_buckets * (
            1
            + _COMPARISON_COST
            * expected_bucket_size(n_fingerprints, max_distance, n_matching)
        )

    return min(range(1, MAX_MATCHING_BLOCKS + 1), key=estimate_cost)


def expected_bucket_size(
    n_fingerprints: int, max_distance: int, n_matching: int
) -> float:
    """Estimate how many unrelated fingerprints share a bucket key, for keys made of the narrowest blocks."""
    n_blocks = max_distance + n_matching
    key_bits = sum(
        len(range(block, FINGERPRINT_BITS, n_blocks))
        for block in range(max_distance, n_blocks)
    )
    return n_fingerprints / 2**key_bits


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    n_distinct: int | None = None,
) -> DataFrame:
    """Return edges between the distinct fingerprints in ``bits`` that give the same components as all matching pairs."""
    n_distinct = fingerprints.count() if n_distinct is None else n_distinct
    n_matching = settings.matching_blocks or choose_matching_blocks(
        n_distinct, settings.max_distance
    )
    n_blocks = settings.max_distance + n_matching
    block_masks = [
        sum(1 << bit for bit in range(block, FINGERPRINT_BITS, n_blocks))
        for block in range(n_blocks)
    ]
    masks = np.array(
        [sum(combination) for combination in combinations(block_masks, n_matching)],
        np.uint64,
    )
    members = _assign_buckets(
        fingerprints.withColumn("bucket", lit(0)), lit(masks.view(np.int64).tolist())
    )
    is_large = col("size").between(settings.max_joined + 1, settings.max_gathered)
    is_oversized = col("size") > settings.max_gathered
    metric_exprs = {
        "n_crowded": count_if(is_large),
        "n_oversized": count_if(is_oversized),
    }
    edges, n_members = [], n_distinct * len(masks)
    while True:
        scratch_path = new_scratch_table_path(fingerprints.sparkSession, "buckets")
        members, metrics = write_table(
            _drop_singleton_buckets(members, n_members), scratch_path, **metric_exprs
        )
        edges.append(
            _self_join_close_pairs(
                members.filter(col("size") <= settings.max_joined),
                settings.max_distance,
            )
        )
        if metrics.get("n_crowded"):
            edges.append(
                _build_bucket_edges(members.filter(is_large), settings.max_distance)
            )
        if not metrics.get("n_oversized"):
            return reduce(DataFrame.union, edges)
        members = _assign_buckets(
            members.filter(is_oversized),
            _split_bits_round_robin(col("varying"), settings.max_distance + 1),
        )
        n_members = metrics["n_oversized"] * (settings.max_distance + 1)


def _assign_buckets(members: DataFrame, masks: Column) -> DataFrame:
    """Split each bucket by the bits each mask selects. Hash collisions only merge buckets, so no matches are lost."""
    masked = members.select("bits", "bucket", explode(masks).alias("mask"))
    return masked.select(
        "bits", xxhash64("bucket", "mask", expr("bits & mask")).alias("bucket")
    )


def _drop_singleton_buckets(members: DataFrame, n_members: int) -> DataFrame:
    """Drop single-member buckets and add the bucket's ``size`` and ``varying`` bits to each remaining row."""
    aggregates = {
        "size": count("*"),
        "in_any": bit_or("bits"),
        "in_all": bit_and("bits"),
    }
    candidates = with_group_aggregates(
        members, "bucket", n_members, **aggregates
    ).filter("size > 1")
    return candidates.selectExpr("bits", "bucket", "size", "in_any ^ in_all AS varying")


def _split_bits_round_robin(bits: Column, n_masks: int) -> Column:
    """Distribute the set bits round-robin across ``n_masks`` masks."""
    single_bit_masks = lit(
        np.left_shift(1, np.arange(FINGERPRINT_BITS, dtype=np.int64)).tolist()
    )
    set_bits = F.filter(single_bit_masks, lambda bit: bit.bitwiseAND(bits) != 0)

    def build_mask(mask_index: Column) -> Column:
        assigned_bits = F.filter(set_bits, lambda _, i: i % n_masks == mask_index)
        return aggregate(
            assigned_bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return transform(lit(list(range(n_masks))), build_mask)


def _self_join_close_pairs(members: DataFrame, max_distance: int) -> DataFrame:
    pairs = members.selectExpr("bucket", "bits AS one").join(
        members.selectExpr("bucket", "bits AS other"), "bucket"
    )
    return pairs.filter(
        f"one > other AND bit_count(one ^ other) <= {max_distance}"
    ).select("one", "other")


def _build_bucket_edges(members: DataFrame, max_distance: int) -> DataFrame:
    def generate_edges(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            edges = np.hstack(
                [
                    _find_spanning_edges(bucket.values.to_numpy(), max_distance)
                    for bucket in batch["members"]
                ]
            )
            yield pa.record_batch(list(edges), ["one", "other"])

    buckets = members.groupBy("bucket").agg(collect_list("bits").alias("members"))
    return buckets.mapInArrow(generate_edges, "one long, other long")


def _find_spanning_edges(members: np.ndarray, max_distance: int) -> np.ndarray:
    """Return a (2, n) array of edges linking each member to the smallest one in its component within the bucket."""
    unvisited, edges = np.sort(members), []
    while len(unvisited) > 1:
        component, unvisited = [unvisited[0]], unvisited[1:]
        for member in component:
            is_neighbor = (
                np.bitwise_count((unvisited ^ member).view(np.uint64)) <= max_distance
            )
            if is_neighbor.any():
                component.extend(unvisited[is_neighbor])
                unvisited = unvisited[~is_neighbor]
        edges += [(member, component[0]) for member in component[1:]]
    return np.array(edges, np.int64).reshape(-1, 2).T
