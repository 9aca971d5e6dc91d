"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import sys
from hashlib import sha256
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from sheetwright.llm import decode_tokens, encode_texts, load_ranks, queries
from sheetwright.llm.byte_bpe import Encoder
from sheetwright.llm.pretokenizer import Pretokenizer
from tests.helpers import create_df, read_table_records, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    get_tokenizer_path,
)

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def ranks():
    return load_ranks(get_tokenizer_path(queries.BYTE_BPE_RANKS_FILE))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def encode(ranks):
    encoder = Encoder(ranks)
    return (
        lambda texts: encoder.encode(pa.array(texts, pa.string()))
        .field("token_ids")
        .to_pylist()
    )


def test_pretokenizer_matches_regex_on_all_short_texts():
    texts = [
        "".join(characters)
        for size in range(6)
        for characters in product("'slre1. \n", repeat=size)
    ]
    joined = "".join(texts)
    starts = Pretokenizer().slice_starts(
        np.array(list(map(ord, joined))), np.cumsum(list(map(len, texts)))
    )
    lengths = (
        len(pretoken)
        for text in texts
        for pretoken in regex.findall(PRETOKENIZER_PATTERN, text)
    )
    assert [*np.flatnonzero(starts), len(joined)] == list(
        accumulate(lengths, initial=0)
    )


def test_code_point_classes_match_tiktoken():
    """Use a vocabulary that merges a probe with any byte to detect whether a character extends the probe's pretoken."""
    tokens = [bytes([byte]) for byte in range(256)] + [
        bytes([probe, byte]) for probe in b"a1." for byte in range(256)
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x40000),
        *range(0xE0000, 0xE0200),
        sys.maxunicode,
    ]
    text = "".join(
        f"a{character}\n1{character}\n.{character}\n"
        for character in map(chr, code_points)
    )
    reference_encoder = tiktoken.Encoding(
        "probes", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    token_ids = Encoder(ranks).encode(pa.array([text])).field("token_ids").flatten()
    assert np.array_equal(token_ids, reference_encoder.encode_ordinary(text))


@settings(deadline=None)
@given(
    texts=st.lists(
        st.text() | st.text("'stremvld SÉ1٣.\n\t\xa0"), min_size=1, max_size=5
    )
)
def test_token_ids_match_tiktoken(encode, library, texts):
    assert encode(texts) == list(map(library.encode_ordinary, texts))


def test_encodes_long_pretokens_and_texts_without_truncation(encode, library):
    texts = ["ab" * 100_000, prose(0, 20_000).replace(" ", ""), prose(1, 1000) * 400]
    assert encode(texts) == list(map(library.encode_ordinary, texts))


def test_full_cache_does_not_change_token_ids(ranks, library, monkeypatch):
    monkeypatch.setattr("sheetwright.llm.byte_bpe.CACHED_SLICES", 5)
    encoder, text = Encoder(ranks), prose(0)
    for _ in range(2):
        assert encoder.encode(pa.array([text])).field("token_ids").to_pylist() == [
            library.encode_ordinary(text)
        ]


def test_edge_case_texts_round_trip_with_offsets(spark, ranks, library):
    decoded_df = decode_tokens(
        encode_texts(create_documents_df(spark, EDGE_CASE_TEXTS), ranks),
        ranks,
        ends="token_ends",
    )
    for text, token_ids, end_offsets, content, aligned in collect_tuples(
        decoded_df.drop("doc_id", "lang", "source")
    ):
        assert token_ids == library.encode_ordinary(text or "")
        assert end_offsets == list(
            accumulate(map(len, library.decode_tokens_bytes(token_ids)))
        )
        assert (content, aligned) == ((text or "").encode(), True)


def test_decode_replaces_invalid_ids_and_flags_misaligned_offsets(spark, ranks):
    a_id = ranks[b"a"]
    # Synthetic corrupt input: null or out-of-vocabulary IDs, and mismatched offsets.
    rows = [
        ([a_id, None, -1, 10**6], [1, 2, 3, 4]),
        ([a_id, a_id], [1]),
        ([a_id], None),
        (None, []),
    ]
    decoded_df = decode_tokens(
        create_df(spark, rows, "ids array<int>, ends array<int>"), ranks, "ids", "ends"
    )
    expected = [
        (("a" + "�" * 3).encode(), False),
        (b"aa", False),
        (b"a", None),
        (b"", True),
    ]
    assert collect_tuples(decoded_df, "decoded", "aligned") == expected


def test_load_ranks_requires_all_single_byte_tokens(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="single byte"):
        load_ranks(str(tmp_path / "ranks"))


def test_every_document_round_trips(spark, small_dir, library):
    def compute_digests(doc: dict) -> tuple:
        token_ids = library.encode_ordinary(doc["text"])
        ids_digest, text_digest = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, token_ids)), doc["text"])
        )
        return doc["doc_id"], len(token_ids), ids_digest, text_digest, True

    expected = sorted(map(compute_digests, read_table_records(small_dir, "documents")))
    assert (
        sorted(collect_tuples(queries.byte_bpe_round_trip(spark, small_dir)))
        == expected
    )
