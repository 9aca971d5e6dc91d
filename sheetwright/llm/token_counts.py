"""Exact token counts for a SentencePiece BPE model, without materializing the tokens.

Texts are split into fixed-length chunks, regardless of token boundaries. Each chunk gets a state map from every
possible entry state of the transducer to its exit state and the number of tokens emitted. A parallel prefix scan
composes the maps to give the cumulative token count at the end of each chunk.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from sentencepiece import SentencePieceProcessor

from sheetwright.llm.batches import (
    char_lengths,
    code_points,
    lengths_to_offsets,
    cache_per_worker,
    text_udf,
    sanitize_utf8,
)
from sheetwright.llm.documents import text_or_empty
from sheetwright.llm.pair_merging import merge_pairs
from sheetwright.llm.scan import prefix_scan
from sheetwright.llm.transducer import (
    END_OF_TEXT,
    SPACE_PIECE,
    START_STATE,
    TokenCountTransducer,
)

# Prime, so that in periodic text (such as a line of dashes) a few chunks cover every offset within the period.
CHUNK_LENGTH = 127

_CHUNKS_PER_SCAN = 8192
_WARMUP_LENGTH = 24

# Ligatures, full-width letters, repeated whitespace and rare words, which unsupported models would tokenize differently.
_PROBE_TEXT = (
    "  Unhappily ﬁve Ａntidisestablishmentarians\trereread  1234 thethethe zzyzx é "
)


def count_tokens(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` (excluding BOS and EOS tokens) without a shuffle.

    Null text is treated as empty and has no tokens. Strings such as ``<s>`` are treated as ordinary text. Texts are not
    truncated. Each row is counted independently, including duplicates. Existing columns with these two names are
    replaced. Empty input gives an empty result.
    """
    get_transducer = cache_per_worker(
        docs.sparkSession, TokenCountTransducer, load_piece_ranks(model_path)
    )
    token_count_udf = text_udf(
        lambda texts: pa.array(count_batch_tokens(texts, get_transducer())), "long"
    )
    return docs.withColumns(
        {
            "n_bytes": octet_length(text_or_empty(text)).cast("long"),
            "n_tokens": token_count_udf(sanitize_utf8(text)),
        }
    )


def load_piece_ranks(model_path: str) -> dict[str, int]:
    """Load the merge rank of each non-special piece; lower ranks merge first. The model file is read on the driver.

    The model must be BPE with byte fallback and a leading space, and must not normalize text.
    """
    model = SentencePieceProcessor(model_file=str(model_path))
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    normal_ids = (
        i
        for i in range(model.get_piece_size())
        if not any(check(i) for check in special_checks)
    )
    scores = {model.id_to_piece(i): model.get_score(i) for i in normal_ids}
    rank_by_score = {
        score: rank
        for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
    }
    ranks = {piece: rank_by_score[score] for piece, score in scores.items()}
    expected = []
    for piece in merge_pairs(f" {_PROBE_TEXT}".replace(" ", SPACE_PIECE), ranks):
        expected += (
            [piece]
            if piece in ranks
            else [f"<0x{byte:02X}>" for byte in piece.encode()]
        )
    if model.encode(_PROBE_TEXT, out_type=str) != expected:
        raise ValueError(
            f"{model_path} is not a BPE model with byte fallback and without normalisation"
        )
    return ranks


def count_batch_tokens(texts: pa.Array, transducer: TokenCountTransducer) -> np.ndarray:
    chunks, chunk_offsets = _build_symbol_chunks(texts, transducer.symbols)
    token_offsets = np.zeros(len(chunks) + 1, np.int64)
    state = START_STATE
    for start in range(0, len(chunks), _CHUNKS_PER_SCAN):
        entry_states, state_maps = _compute_state_maps(
            chunks[start : start + _CHUNKS_PER_SCAN], state, transducer
        )
        entry_indices, cumulative_counts = prefix_scan(state_maps, _compose_state_maps)[
            :, 0
        ].T
        token_offsets[start + 1 : start + 1 + len(cumulative_counts)] = (
            token_offsets[start] + cumulative_counts
        )
        state = transducer.limit_memory(entry_states[-1, entry_indices[-1]])
    return np.diff(token_offsets[chunk_offsets])


def _build_symbol_chunks(
    texts: pa.Array, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts as fixed-length symbol chunks, and return the chunks and each text's chunk offset.

    Each non-empty text is prefixed with a space and padded with at least one ``END_OF_TEXT`` marker.
    """
    lengths = char_lengths(texts).astype(np.int64)
    chunk_offsets = lengths_to_offsets(
        np.where(lengths > 0, (lengths + 1) // CHUNK_LENGTH + 1, 0)
    )
    n_spaces = np.minimum(lengths, 1)
    run_lengths = np.column_stack(
        (n_spaces, lengths, np.diff(chunk_offsets) * CHUNK_LENGTH - lengths - n_spaces)
    )
    padded = np.tile(
        np.array([symbols[ord(" ")], -1, END_OF_TEXT], symbols.dtype), len(texts)
    ).repeat(run_lengths.ravel())
    padded[padded < 0] = symbols.take(code_points(texts))
    return padded.reshape(-1, CHUNK_LENGTH), chunk_offsets


def _compute_state_maps(
    chunks: np.ndarray, initial_state: int, transducer: TokenCountTransducer
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's candidate entry states, and a map from each to (next chunk's entry index, token count).

    The first candidate is predicted by a short warm-up on the end of the previous chunk. That chunk's exit states are
    then added until a fixed point is reached, so the maps are complete even if the prediction is wrong.
    """
    n_chunks = len(chunks)
    entry_states = np.full((n_chunks + 1, 1), initial_state, np.int64)
    entry_states[1:, 0], _ = transducer.run(
        np.full(n_chunks, START_STATE), chunks[:, -_WARMUP_LENGTH:]
    )
    n_entries = np.ones(n_chunks + 1, np.int64)
    state_maps = np.zeros((n_chunks, 1, 2), np.int64)
    pending = np.arange(n_chunks)
    while pending.size:
        entry_indices = n_entries[pending] - 1
        next_chunks = pending + 1
        exit_states, token_counts = transducer.run(
            entry_states[pending, entry_indices], chunks[pending]
        )
        is_new = (entry_states[next_chunks] != exit_states[:, None]).all(axis=1)
        updated_chunks = next_chunks[is_new]
        if (n_entries[updated_chunks] == entry_states.shape[1]).any():
            entry_states = np.pad(entry_states, ((0, 0), (0, 1)), constant_values=-1)
            state_maps = np.pad(state_maps, ((0, 0), (0, 1), (0, 0)))
        entry_states[updated_chunks, n_entries[updated_chunks]] = exit_states[is_new]
        n_entries[updated_chunks] += 1
        state_maps[pending, entry_indices] = np.column_stack(
            (
                (entry_states[next_chunks] == exit_states[:, None]).argmax(axis=1),
                token_counts,
            )
        )
        pending = updated_chunks[updated_chunks < n_chunks]
    return entry_states, state_maps


def _compose_state_maps(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    composed = np.take_along_axis(later, earlier[..., :1], axis=1)
    composed[..., 1] += earlier[..., 1]
    return composed
