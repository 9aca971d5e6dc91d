"""Removing repeated passages, against a plain set of all windows. All texts are made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sheetwright.llm import (
    PassageSettings,
    queries,
    remove_repeated_passages,
    suffix_dedup,
)
from sheetwright.llm.anchors import find_anchor_runs
from sheetwright.llm.bwt import common_prefix_lengths, sort_rotations
from tests.helpers import (
    collect_multiset,
    duckdb_over,
    create_df,
    read_table_records,
    collect_tuples,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, prose

small_alphabets = st.sampled_from([b"a", b"ab", b"\x00\xff", b"abc\x00\x80"])
blocks = small_alphabets.flatmap(
    lambda alphabet: st.lists(st.sampled_from(alphabet), min_size=1, max_size=40)
)


def deduplicate_brute_force(
    texts, window: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the removed spans and retained bytes for each text. Texts must be ordered earliest first."""
    seen, results = set(), []
    for text in texts:
        content = (text or "").encode()
        removal_mask = bytearray(len(content))
        for start in range(len(content) - window + 1):
            if content[start : start + window] in seen:
                removal_mask[start : start + window] = b"x" * window
            seen.add(content[start : start + window])
        retained_bytes = bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )
        results.append(
            (
                [match.span() for match in re.finditer(b"x+", removal_mask)],
                retained_bytes,
            )
        )
    return results


def collect_dedup_results(
    docs, passage_settings=PassageSettings()
) -> list[tuple[list[tuple[int, int]], bytes]]:
    result = remove_repeated_passages(docs, passage_settings)
    rows = sorted(
        collect_tuples(result, "doc_id", "spans", "kept"),
        key=lambda row: (row[0] is None, row[0]),
    )
    return [
        ([(span["start"], span["stop"]) for span in spans], retained_bytes)
        for _, spans, retained_bytes in rows
    ]


@settings(deadline=None, max_examples=400)
@given(blocks, st.integers(1, 4), blocks | st.just([]), st.integers(1, 110))
def test_backward_search_finds_common_prefix_lengths_up_to_limit(
    period, n_periods, tail, limit
):
    block = bytes(period * n_periods + tail)
    data = np.frombuffer(block, np.uint8)
    order = sort_rotations(data, limit)
    rotations = [(block[start:] + block * limit)[:limit] for start in order]
    assert sorted(order) == list(range(len(block))) and rotations == sorted(rotations)
    expected = [0, *(len(commonprefix(pair)) for pair in zip(rotations, rotations[1:]))]
    assert common_prefix_lengths(data[order - 1], limit).tolist() == expected


@pytest.mark.parametrize(
    ("window", "anchor_bytes"), [(1, 1), (6, 2), (30, 10), (30, 30)]
)
def test_each_window_has_one_anchor_shared_by_identical_windows(
    spark, window, anchor_bytes
):
    rng = random.Random(window)
    phrases = [
        bytes(rng.choices(b"ab\x00", k=rng.randint(1, 50))) for _ in range(5)
    ] + [b"a" * 70]
    contents = [b"".join(rng.choices(phrases, k=3)).ljust(window) for _ in range(200)]
    pieces = create_df(spark, list(enumerate(contents)), "piece long, content binary")
    starts = defaultdict(list)
    anchors_by_window = defaultdict(list)
    occurrence_counts = Counter()
    for anchor, piece_id, start, stop, n in collect_tuples(
        find_anchor_runs(pieces, window, anchor_bytes)
    ):
        starts[piece_id] += range(start, stop)
        occurrence_counts[anchor] += n
        for offset in range(start, stop):
            anchors_by_window[contents[piece_id][offset : offset + window]].append(
                anchor
            )
    assert starts == {
        piece_id: list(range(len(content) - window + 1))
        for piece_id, content in enumerate(contents)
    }
    assert all(
        len(set(anchors)) == 1 and occurrence_counts[anchors[0]] >= min(2, len(anchors))
        for anchors in anchors_by_window.values()
    )


def test_matches_respect_minimum_length_and_document_boundaries(spark):
    a, b, c = (prose(seed, 40)[:100] for seed in range(3))
    texts = [
        f"1{a}2",
        f"3{a[:99]}4",
        f"5{a}6{a}",
        b[:50],
        b[50:],
        b,
        c + c[:99],
        "é" * 51 + "è",
    ]
    assert collect_dedup_results(create_documents_df(spark, texts)) == [
        ([], texts[0].encode()),
        ([], texts[1].encode()),
        ([(1, 101), (102, 202)], b"56"),
        *(([], text.encode()) for text in texts[3:7]),
        ([(2, 103)], "é".encode() + "è".encode()[1:]),
    ]


@pytest.mark.parametrize(("window", "shard_bytes"), [(1, 256), (12, 1500)])
def test_dedup_matches_brute_force_on_random_overlapping_texts(
    spark, window, shard_bytes
):
    rng = random.Random(window)
    phrases = ["".join(rng.choices("ab é", k=rng.randint(1, 40))) for _ in range(12)]
    texts = [
        "".join(rng.choices(phrases, k=rng.randint(0, 9))) for _ in range(120)
    ] + EDGE_CASE_TEXTS
    assert collect_dedup_results(
        create_documents_df(spark, texts), PassageSettings(window, shard_bytes)
    ) == deduplicate_brute_force(texts, window)


def test_high_frequency_passage_is_split_across_bounded_shards(spark, monkeypatch):
    rng = random.Random(0)
    passage = prose(1, 60)
    max_shard_sizes = []

    def make_near_duplicate() -> str:
        insert_at = rng.randrange(len(passage))
        return f"{passage[:insert_at]}{rng.randrange(1000)}{passage[insert_at:]}"

    def search_spy(shards, window, original_search=suffix_dedup._search):
        max_shard_sizes.extend(
            shards.selectExpr(
                "max(aggregate(stretches, 0, (n, s) -> n + length(s.content)))"
            ).first()
        )
        return original_search(shards, window)

    monkeypatch.setattr(suffix_dedup, "_search", search_spy)
    texts = [
        rng.choice([passage, make_near_duplicate(), prose(i, 5) + passage])
        for i in range(1500)
    ] + ["ab" * 100_000]
    assert collect_dedup_results(
        create_documents_df(spark, texts), PassageSettings(shard_bytes=40_000)
    ) == deduplicate_brute_force(texts, 100)
    assert len(max_shard_sizes) > 1 and max(filter(None, max_shard_sizes)) < 60_000


def test_kept_text_drops_partial_utf8_characters(spark):
    # The duplicate span covers the second byte of the currency sign and the first of the è; the leftover bytes decode as a diaeresis.
    texts = ["äabcdé", "�1¤abcdè2�"]
    result = remove_repeated_passages(
        create_documents_df(spark, texts), PassageSettings(min_bytes=4)
    ).orderBy("doc_id")
    assert collect_tuples(result, "kept", "kept_text") == [
        (texts[0].encode(), texts[0]),
        ("�1¨2�".encode(), "�12�"),
    ]


def test_long_texts_are_compared_without_truncation(spark):
    long_text = prose(5, 150_000)
    texts = [
        long_text,
        f"{long_text[400_000:]} and again {long_text[:300_000]}",
        long_text[-100:],
    ]
    assert collect_dedup_results(
        create_documents_df(spark, texts)
    ) == deduplicate_brute_force(texts, 100)


def test_orders_duplicates_by_string_id_and_treats_identical_rows_as_one_document(
    spark,
):
    text = prose(2)
    rows = [(None, text), ("b", text), ("a", text), ("a", text), ("c", None)]
    docs = create_df(spark, rows, "doc_id string, text string")
    unchanged = ([], text.encode())
    fully_removed = ([(0, len(text))], b"")
    assert collect_dedup_results(docs) == [
        unchanged,
        unchanged,
        fully_removed,
        ([], b""),
        fully_removed,
    ]


def test_rejects_settings_that_prevent_termination():
    with pytest.raises(ValueError, match="four times"):
        PassageSettings(min_bytes=100, shard_bytes=399)


def test_repeated_passages_query_matches_brute_force(spark, medium_dir):
    docs = sorted(
        read_table_records(medium_dir, "documents"), key=lambda doc: doc["doc_id"]
    )
    expected = Counter()
    for doc, (spans, retained_bytes) in zip(
        docs, deduplicate_brute_force((doc["text"] for doc in docs), 100)
    ):
        n_bytes = len(doc["text"].encode())
        expected[
            doc["doc_id"],
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        ] += 1
    assert collect_multiset(queries.repeated_passages(spark, medium_dir)) == expected


def test_repeated_passages_query_matches_reference_sql(spark, small_dir):
    actual = queries.repeated_passages(spark, small_dir)
    expected = duckdb_over(small_dir).sql(queries.REPEATED_PASSAGES_SQL)
    assert actual.columns == expected.columns
    assert collect_multiset(actual) == Counter(expected.fetchall())
