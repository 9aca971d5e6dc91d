"""Byte-level BPE: encode text to token ids with byte offsets, and decode ids back to bytes."""

import base64
from array import array
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    IntegerType,
    StructType,
)

from sheetwright.functions.fragments import identifier
from sheetwright.llm import batches
from sheetwright.llm.pair_merging import merge_pairs
from sheetwright.llm.pretokenizer import Pretokenizer

CACHED_SLICES = 1 << 19

_MAX_CACHED_SLICE_BYTES = 64
_REPLACEMENT_CHAR_BYTES = "\N{REPLACEMENT CHARACTER}".encode()

# Large enough that most pre-tokens repeat within a batch slice and are deduplicated before the Python lookup.
_SLICE_BYTES = 1 << 20

_ENCODED_SCHEMA = (
    StructType()
    .add("token_ids", ArrayType(IntegerType()))
    .add("token_ends", ArrayType(IntegerType()))
)
_DECODED_SCHEMA = (
    StructType().add("decoded", BinaryType()).add("aligned", BooleanType())
)


def load_ranks(path: str) -> dict[bytes, int]:
    """Load a rank file from the driver's local filesystem. Each line has a base64-encoded token and its rank."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some single byte")
    return ranks


def encode_texts(
    docs_df: DataFrame,
    ranks: Mapping[bytes, int],
    text_col: str = "text",
    decode: bool = False,
) -> DataFrame:
    """Tokenise each text, adding ``token_ids`` and ``token_ends``, the UTF-8 end offset of each token.

    If ``decode`` is set, also add the ``decode_tokens`` columns without sending the ids to a second Python worker.
    No special tokens are used and texts are never truncated. Null text is treated as empty and yields empty arrays.
    Rows are encoded independently, including duplicates. Existing columns with the output names are replaced. Empty
    input returns an empty DataFrame.
    """
    get_codec = batches.cache_per_worker(
        docs_df.sparkSession,
        lambda token_ranks: (Encoder(token_ranks), Decoder(token_ranks)),
        dict(ranks),
    )
    schema = StructType([*_ENCODED_SCHEMA, *(_DECODED_SCHEMA if decode else ())])

    def encode(texts: pa.Array) -> pa.StructArray:
        encoder, decoder = get_codec()
        fields = encoder.encode(texts).flatten()
        return pa.StructArray.from_arrays(
            fields + (decoder.decode(*fields).flatten() if decode else []), schema.names
        )

    return batches.with_struct_fields(
        docs_df,
        batches.text_udf(encode, schema, _SLICE_BYTES)(batches.sanitize_utf8(text_col)),
        schema,
    )


def decode_tokens(
    df: DataFrame,
    ranks: Mapping[bytes, int],
    ids_col: str = "token_ids",
    ends: str | None = None,
) -> DataFrame:
    """Decode each array of token ids into ``decoded``. The column is binary because a sequence may end mid-character.

    If ``ends`` names the encoder's offsets column, ``aligned`` indicates whether all decoded offsets match it;
    otherwise it is null. This detects a wrong vocabulary or corrupt ids without the original text. Null arrays are
    treated as empty, and null or unknown ids decode to U+FFFD. Existing columns with the output names are replaced.
    Duplicate rows are decoded independently, and empty input returns an empty DataFrame.
    """
    get_decoder = batches.cache_per_worker(df.sparkSession, Decoder, dict(ranks))

    @arrow_udf(_DECODED_SCHEMA)
    def decode(
        column_batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for token_ids, token_ends in column_batches:
            for row_slice in batches.iter_slices(token_ids.value_lengths().to_numpy()):
                yield get_decoder().decode(token_ids[row_slice], token_ends[row_slice])

    token_ids = coalesce(col(identifier(ids_col)), F.array()).cast("array<int>")
    token_ends = (col(identifier(ends)) if ends else lit(None)).cast("array<int>")
    return batches.with_struct_fields(
        df, decode(token_ids, token_ends), _DECODED_SCHEMA
    )


class Encoder:
    def __init__(self, ranks: Mapping[bytes, int]):
        self._pretokenizer = Pretokenizer()
        self._token_lengths = batches.byte_lengths(_vocabulary(ranks))
        self._merged = _MergeCache(ranks)

    def encode(self, texts: pa.Array) -> pa.StructArray:
        utf8 = batches.concatenated_bytes(texts)
        text_offsets = batches.lengths_to_offsets(batches.byte_lengths(texts))
        is_pretoken_start = self._pretokenizer.slice_starts(
            batches.code_points(texts), np.cumsum(batches.char_lengths(texts))
        )
        pretoken_offsets = batches.char_byte_offsets(utf8).compress(
            np.append(is_pretoken_start, True)
        )
        ids_by_pretoken = self._merge_all(batches.split_bytes(utf8, pretoken_offsets))

        ids = ids_by_pretoken.flatten()
        row_offsets = ids_by_pretoken.offsets.to_numpy()[
            np.searchsorted(pretoken_offsets, text_offsets)
        ]
        ends = np.cumsum(self._token_lengths.take(ids.to_numpy())) - text_offsets[
            :-1
        ].repeat(np.diff(row_offsets))
        fields = [
            pa.ListArray.from_arrays(row_offsets, values)
            for values in (ids, ends.astype(np.int32))
        ]
        return pa.StructArray.from_arrays(fields, _ENCODED_SCHEMA.names)

    def _merge_all(self, pretokens: pa.Array) -> pa.ListArray:
        """Return each pre-token's ids. Lookups are deduplicated, and BPE merges run only on cache misses."""
        dict_encoded = pretokens.dictionary_encode()
        packed_ids = list(
            map(
                self._merged.__getitem__,
                dict_encoded.dictionary.to_numpy(zero_copy_only=False),
            )
        )
        ids = np.frombuffer(b"".join(packed_ids), np.int32)
        offsets = (
            batches.lengths_to_offsets(
                np.fromiter(map(len, packed_ids), np.int64, len(packed_ids))
            )
            // ids.itemsize
        )
        return pa.ListArray.from_arrays(offsets, ids).take(dict_encoded.indices)


class Decoder:
    def __init__(self, ranks: Mapping[bytes, int]):
        self._vocabulary = _vocabulary(ranks)

    def decode(self, ids: pa.ListArray, ends: pa.ListArray) -> pa.StructArray:
        unknown_id = len(self._vocabulary) - 1
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        tokens = self._vocabulary.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        n_tokens = ids.value_lengths().to_numpy()
        token_offsets = batches.lengths_to_offsets(batches.byte_lengths(tokens))
        row_offsets = token_offsets[batches.lengths_to_offsets(n_tokens)]
        decoded = batches.split_bytes(
            batches.concatenated_bytes(tokens), row_offsets
        ).cast(pa.binary())

        actual_ends = _pack_int_lists(
            token_offsets[1:] - row_offsets[:-1].repeat(n_tokens), n_tokens
        )
        expected_ends = _pack_int_lists(
            ends.flatten().fill_null(-1).to_numpy(),
            ends.value_lengths().fill_null(0).to_numpy(),
        )
        aligned = pc.if_else(
            ends.is_valid(), pc.equal(actual_ends, expected_ends), None
        )
        return pa.StructArray.from_arrays([decoded, aligned], _DECODED_SCHEMA.names)


class _MergeCache(dict):
    """Cache of packed token ids by pre-token. Cleared when full, since LRU tracking would double its size."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks

    def __missing__(self, piece: bytes) -> bytes:
        # A pre-token in the vocabulary is emitted as a single token, even if no sequence of merges produces it.
        tokens = [piece] if piece in self._ranks else merge_pairs(piece, self._ranks)
        packed_ids = array("i", [self._ranks[token] for token in tokens]).tobytes()
        if len(self) >= CACHED_SLICES:
            self.clear()
        if len(piece) <= _MAX_CACHED_SLICE_BYTES:
            self[piece] = packed_ids
        return packed_ids


def _vocabulary(ranks: Mapping[bytes, int]) -> pa.Array:
    """Build the id-to-bytes lookup table, with a final entry for unknown ids."""
    tokens_by_rank = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [
            tokens_by_rank.get(rank, _REPLACEMENT_CHAR_BYTES)
            for rank in range(max(tokens_by_rank) + 2)
        ],
        pa.large_binary(),
    )


def _pack_int_lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack each integer list into one binary value, since Arrow can compare binary values but not lists."""
    values = values.astype(np.int32)
    return batches.split_bytes(
        values.view(np.uint8), batches.lengths_to_offsets(lengths) * values.itemsize
    )
