"""Tests for the transducer's token counts against the SentencePiece library."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from sheetwright.llm import count_tokens, queries
from sheetwright.llm.pair_merging import merge_pairs
from sheetwright.llm.scan import prefix_scan
from sheetwright.llm.token_counts import (
    CHUNK_LENGTH,
    load_piece_ranks,
    count_batch_tokens,
)
from sheetwright.llm.transducer import TokenCountTransducer, PieceAutomaton
from tests.helpers import read_table_records, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    get_tokenizer_path,
)

MODEL_PATH = get_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def ranks():
    return load_piece_ranks(MODEL_PATH)


@pytest.fixture(scope="module")
def transducer(ranks):
    return TokenCountTransducer(ranks)


@pytest.fixture(scope="module")
def expected():
    model = SentencePieceProcessor(model_file=MODEL_PATH)
    return lambda texts: [len(model.encode(text or "")) for text in texts]


def compute_token_counts(texts, transducer) -> list[int]:
    return count_batch_tokens(pa.array(texts, pa.string()), transducer).tolist()


@pytest.mark.parametrize("size", range(12))
def test_prefix_scan_preserves_operand_order(size):
    letters = np.array(list("abcdefghijkl"[:size]), object)
    assert prefix_scan(letters, np.add).tolist() == [
        "abcdefghijkl"[: i + 1] for i in range(size)
    ]


def test_piece_followers_match_bpe_merge_results(ranks):
    automaton = PieceAutomaton(ranks)
    for previous_piece in ("e", "▁the", "ation", "▁", "▁▁▁", "▁" * 16, "----"):
        follower_mask = automaton.followers(previous_piece)
        for index, piece in enumerate(automaton.pieces):
            assert (follower_mask >> index & 1) == (
                merge_pairs(previous_piece + piece, ranks) == [previous_piece, piece]
            )


def test_rejects_vocabulary_with_piece_ranked_before_its_parts():
    with pytest.raises(ValueError, match="ranks before"):
        PieceAutomaton({"abc": 0, "ab": 1, "a": 2, "b": 3, "c": 4})


@settings(deadline=None)
@given(
    texts=st.lists(
        st.text(max_size=300) | st.text("the rin\n-=▁", max_size=400),
        min_size=1,
        max_size=5,
    )
)
def test_counts_match_sentencepiece_for_arbitrary_text(transducer, expected, texts):
    assert compute_token_counts(texts, transducer) == expected(texts)


def test_counts_match_sentencepiece_for_piece_sequences_and_all_chunk_boundaries(
    ranks, transducer, expected
):
    rng, pieces = random.Random(0), list(ranks)
    texts = ["".join(rng.choices(pieces, k=40)) for _ in range(300)]
    texts += [
        pattern * n for pattern in (" ", "=", "th") for n in range(2 * CHUNK_LENGTH + 3)
    ]
    assert compute_token_counts(texts, transducer) == expected(texts)


def test_state_propagates_across_chunks_when_tokenization_depends_on_prefix(
    transducer, expected
):
    texts = [
        prefix + pattern * 20_000
        for pattern in ("a", "-", " ", "ab", "*")
        for prefix in ("", "x", "x  y")
    ]
    assert compute_token_counts(texts, transducer) == expected(texts)


def test_counts_are_exact_when_transition_table_is_evicted_between_scans(
    ranks, expected
):
    texts = ["first", prose(0, 1000) * 200, "last"]
    assert compute_token_counts(
        texts, TokenCountTransducer(ranks, max_transitions=0)
    ) == expected(texts)


def test_counts_bytes_and_tokens_for_edge_case_texts(spark, expected):
    rows = collect_tuples(
        count_tokens(create_documents_df(spark, EDGE_CASE_TEXTS), MODEL_PATH).orderBy(
            "doc_id"
        ),
        "n_bytes",
        "n_tokens",
    )
    assert rows == list(
        zip(
            (len((text or "").encode()) for text in EDGE_CASE_TEXTS),
            expected(EDGE_CASE_TEXTS),
        )
    )


def test_document_token_counts_query_matches_sentencepiece(spark, medium_dir, expected):
    docs = read_table_records(medium_dir, "documents")
    counts = expected(doc["text"] for doc in docs)
    assert sorted(
        collect_tuples(queries.document_token_counts(spark, medium_dir))
    ) == sorted(
        (doc["doc_id"], len(doc["text"].encode()), n, n > 4096)
        for doc, n in zip(docs, counts)
    )
