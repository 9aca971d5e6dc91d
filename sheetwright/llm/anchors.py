"""Select a short anchor substring (minimizer) from each text window, so that identical windows get the same anchor.

An anchor starts at the window's minimum-hash position (Schleimer, Wilkerson and Aiken, "Winnowing", 2003).
Adjacent windows usually share an anchor, so a few rows can represent many windows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sheetwright.llm import batches
from sheetwright.llm.bwt import WORD_BYTES, pack_prefix_words

_RUNS_SCHEMA = "anchor long, piece long, start int, stop int, n_places int"

# Fibonacci hashing: the odd integer nearest to 2^64 divided by the golden ratio distributes hashes evenly.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
_SLICE_BYTES = 1 << 17


def find_anchor_runs(
    pieces_df: DataFrame, window_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Find runs of consecutive windows that share an anchor. Each text piece must be at least one window long.

    ``pieces_df`` has ``piece`` and ``content`` columns. Each run has the ``anchor`` hash, the range [``start``,
    ``stop``) of window start offsets, and ``n_places``, the number of positions at which the anchor was selected.
    """

    def find_partition_runs(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            for row_slice in batches.iter_slices(
                batches.byte_lengths(batch["content"]), _SLICE_BYTES
            ):
                yield _runs(batch[row_slice], window_bytes, anchor_bytes)

    return pieces_df.select("piece", "content").mapInArrow(
        find_partition_runs, _RUNS_SCHEMA
    )


def _runs(
    batch: pa.RecordBatch, window_bytes: int, anchor_bytes: int
) -> pa.RecordBatch:
    offsets = batches.lengths_to_offsets(batches.byte_lengths(batch["content"]))
    words = pack_prefix_words(batches.concatenated_bytes(batch["content"])) >> 8 * max(
        0, WORD_BYTES - anchor_bytes
    )
    # Pack the position into the low 32 bits so that ties go to the leftmost and the minimum encodes its own position.
    priorities = words * _HASH_MULTIPLIER & ~_LOW_32_BITS_MASK | np.arange(
        len(words), dtype=np.uint64
    )
    minima = _sliding_minimum(priorities, window_bytes - anchor_bytes + 1)

    is_run_start = np.append(True, minima[1:] != minima[:-1])
    is_run_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_run_start)
    piece_indices = np.searchsorted(offsets, starts, side="right") - 1
    stops = np.minimum(
        np.append(starts[1:], len(minima)),
        offsets[piece_indices + 1] - window_bytes + 1,
    )
    piece_indices, starts, stops = (
        values[starts < stops] for values in (piece_indices, starts, stops)
    )
    anchors = _hash_strings(
        words, (minima[starts] & _LOW_32_BITS_MASK).astype(np.int64), anchor_bytes
    )

    # Merge adjacent runs: in periodic text, consecutive windows select the same anchor at different positions.
    first_indices = np.flatnonzero(
        np.append(True, (anchors[1:] != anchors[:-1]) | (np.diff(piece_indices) != 0))
    )
    n_positions = np.diff(first_indices, append=len(anchors))
    piece_indices, starts, stops = (
        piece_indices[first_indices],
        starts[first_indices],
        stops[first_indices + n_positions - 1],
    )
    return pa.record_batch(
        {
            "anchor": anchors[first_indices],
            "piece": batch["piece"].take(piece_indices),
            "start": (starts - offsets[piece_indices]).astype(np.int32),
            "stop": (stops - offsets[piece_indices]).astype(np.int32),
            "n_places": n_positions.astype(np.int32),
        }
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _hash_strings(words: np.ndarray, starts: np.ndarray, n_bytes: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(0, n_bytes, WORD_BYTES):
        hashes = (
            hashes
            ^ hashes >> 32
            ^ words[starts + min(offset, max(0, n_bytes - WORD_BYTES))]
        ) * _HASH_MULTIPLIER
    return hashes.view(np.int64)
