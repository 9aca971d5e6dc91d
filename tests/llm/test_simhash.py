"""Tests for SimHash fingerprints against a pure-Python reference, and for clusters against an all-pairs comparison."""

import random
import re

import pytest
from xxhash import xxh64_intdigest

from sheetwright.llm import SimHashSettings, drop_near_copies, find_near_copies, queries
from sheetwright.llm.simhash import (
    MAX_MATCHING_BLOCKS,
    choose_matching_blocks,
    find_near_duplicate_edges,
    expected_bucket_size,
)
from tests.helpers import (
    collect_multiset,
    create_df,
    read_table_records,
    collect_tuples,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    split_on_whitespace,
)


def reference_simhash(text: str | None) -> int:
    words = split_on_whitespace(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def cluster_brute_force(fingerprints: dict, max_distance: int = 3) -> dict:
    pairs = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    )
    return find_connected_components(fingerprints, pairs)


def compute_expected_rows(texts: dict) -> list[tuple]:
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    return [
        (i, f"{fingerprints[i]:016x}", root, i == root)
        for i, root in sorted(cluster_brute_force(fingerprints).items())
    ]


def make_clustered_fingerprints() -> set[int]:
    """Return signed fingerprints: a dense cluster, a long chain, and pairs at each Hamming distance near the threshold."""
    rng = random.Random(0)

    def flip_bits(bits: int, n_bits: int, positions=range(64)) -> int:
        return bits ^ sum(1 << bit for bit in rng.sample(positions, n_bits))

    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    fingerprints = {
        flip_bits(centre, rng.randint(0, 6), range(3, 64, 4)) for _ in range(700)
    }
    for _ in range(60):
        chain.append(flip_bits(chain[-1], 3))
        fingerprints |= {
            (base := rng.getrandbits(64)),
            flip_bits(base, rng.randint(1, 5)),
        }
    return {bits - (bits >> 63 << 64) for bits in fingerprints | set(chain)}


@pytest.mark.parametrize(
    "settings",
    [
        SimHashSettings(),
        *(
            SimHashSettings(matching_blocks=n)
            for n in range(2, MAX_MATCHING_BLOCKS + 1)
        ),
        SimHashSettings(matching_blocks=1, max_joined=2, max_gathered=40),
        SimHashSettings(max_distance=5, matching_blocks=2),
    ],
)
def test_all_bucket_strategies_preserve_connected_components(spark, settings):
    fingerprints = make_clustered_fingerprints()
    edges = collect_tuples(
        find_near_duplicate_edges(
            create_df(spark, list(zip(fingerprints)), "bits long"), settings
        )
    )
    assert find_connected_components(fingerprints, edges) == cluster_brute_force(
        dict(zip(fingerprints, fingerprints)), settings.max_distance
    )


def test_bucket_key_length_grows_with_corpus_size_to_limit_collisions():
    sizes = [0, *(factor * 10**power for power in range(13) for factor in (1, 2, 5))]
    block_counts = [choose_matching_blocks(n, 3) for n in sizes]
    assert block_counts == sorted(block_counts) and block_counts[0] == 1
    assert all(
        expected_bucket_size(n, 3, n_matching) < 1
        for n, n_matching in zip(sizes, block_counts)
    )
    assert (
        expected_bucket_size(5 * 10**10, 3, choose_matching_blocks(5 * 10**10, 3))
        == 5 * 10**10 / 2**40
    )


def test_edge_count_is_linear_in_cluster_size(spark):
    dense_cluster = spark.range(2**11).selectExpr("id AS bits")
    assert find_near_duplicate_edges(dense_cluster).count() <= 20 * 2**11


def test_fingerprints_and_clusters_match_reference_for_edge_cases_and_near_duplicates(
    spark,
):
    long_text = prose(0, 3000)
    texts = [
        *EDGE_CASE_TEXTS,
        "TWO \n words",
        "ÉÉ x",
        "éé x",
        long_text,
        long_text.upper(),
        long_text + " more",
        long_text + prose(1, 60_000),
    ]
    rows = sorted(
        collect_tuples(
            find_near_copies(create_documents_df(spark, texts)).drop("row_key")
        )
    )
    assert rows == compute_expected_rows(dict(enumerate(texts)))
    assert [is_kept for *_, is_kept in rows[-7:]] == [
        False,
        True,
        True,
        True,
        False,
        False,
        True,
    ]


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    ids_and_texts = [
        (5, "a b"),
        (5, "a b"),
        (None, "A B"),
        (7, "a  b"),
        (None, "c"),
        (None, "C"),
        (5, "other"),
    ]
    deduplicated = drop_near_copies(
        create_df(
            spark, [(*row, None, None) for row in ids_and_texts], DOCUMENTS_SCHEMA
        )
    )
    assert collect_multiset(deduplicated.selectExpr("doc_id", "lower(text)")) == {
        (5, "a b"): 1,
        (None, "c"): 1,
        (5, "other"): 1,
    }


def test_rejects_settings_that_could_split_buckets_indefinitely():
    with pytest.raises(ValueError, match="max_gathered"):
        SimHashSettings(max_joined=1, max_gathered=7)


def test_near_copies_query_matches_brute_force_clustering(spark, small_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_records(small_dir, "documents")
    }
    assert sorted(
        collect_tuples(queries.near_copies(spark, small_dir))
    ) == compute_expected_rows(texts)
