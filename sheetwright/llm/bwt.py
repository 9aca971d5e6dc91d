"""Compute the longest common prefix (LCP) array of a block's sorted rotations from its Burrows-Wheeler transform.

Based on Beller, Gog, Ohlebusch and Schnattinger, "Computing the Longest Common Prefix Array Based on the
Burrows-Wheeler Transform" (2013). This version vectorises each level of the queue and stops at a given length.
"""

import numpy as np

from sheetwright.llm.batches import lengths_to_offsets

WORD_BYTES = 8


def pack_prefix_words(data: np.ndarray) -> np.ndarray:
    """Pack the eight bytes starting at each position into an order-preserving integer, wrapping around at the end."""
    wrapped = np.append(data, np.resize(data[:WORD_BYTES], WORD_BYTES))
    return np.ndarray(len(data), ">u8", wrapped, strides=1).astype(np.uint64)


def sort_rotations(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of the rotations, sorted by at least their first ``depth`` bytes.

    The order of remaining ties does not affect backward search for strings up to that length.
    """
    keys = pack_prefix_words(data)
    sorted_depth = WORD_BYTES
    while sorted_depth < depth:
        order = np.argsort(keys)
        sorted_keys = keys[order]
        ranks = np.empty_like(keys)
        ranks[order] = np.cumsum(
            np.append(False, sorted_keys[1:] != sorted_keys[:-1]), dtype=np.uint64
        )
        rank_bits = max(1, int(ranks[order[-1]]).bit_length())
        n_packed = min(64 // rank_bits, -(-depth // sorted_depth))
        keys = ranks
        for i in range(1, n_packed):
            keys = keys << rank_bits | np.roll(ranks, -i * sorted_depth)
        sorted_depth *= n_packed
    return np.argsort(keys)


def common_prefix_lengths(bwt: np.ndarray, max_length: int) -> np.ndarray:
    """Return the LCP length in bytes of each sorted rotation and its predecessor, capped at ``max_length``.

    Rotations with the same prefix form an interval. Prepending a byte to the prefix gives another interval. If no
    earlier interval ended at the same boundary, the rotations on either side of it first differ at the new prefix's
    last byte. Only those intervals are extended, breadth first, so lengths are found in ascending order.
    """
    last_to_first, prev_occurrence, next_occurrence = _build_lf_links(bwt)
    lengths = np.full(len(bwt) + 1, max_length, np.int32)
    lengths[0] = 0
    starts = np.array([0], np.int32)
    stops = np.array([len(bwt)], np.int32)
    for length in range(max_length):
        sizes = stops - starts
        rows = np.arange(sizes.sum()) + (
            starts - lengths_to_offsets(sizes)[:-1]
        ).repeat(sizes)
        # The first and last occurrences of a byte within an interval map to the bounds of the extended interval.
        first_rows = rows[prev_occurrence[rows] < starts.repeat(sizes)]
        last_rows = rows[next_occurrence[rows] >= stops.repeat(sizes)]
        starts = np.sort(last_to_first[first_rows])
        stops = np.sort(last_to_first[last_rows]) + 1
        is_new = lengths[stops] == max_length
        starts, stops = starts[is_new], stops[is_new]
        lengths[stops] = length
    return lengths[:-1]


def _build_lf_links(bwt: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the last-to-first (LF) mapping and, for each row, the previous and next rows with the same byte."""
    n_rows = len(bwt)
    order = np.argsort(bwt, kind="stable")
    same_byte = np.diff(bwt[order]) == 0
    last_to_first, prev_occurrence, next_occurrence = np.empty((3, n_rows), np.int32)
    last_to_first[order] = np.arange(n_rows)
    prev_occurrence[order] = np.append(-1, np.where(same_byte, order[:-1], -1))
    next_occurrence[order] = np.append(np.where(same_byte, order[1:], n_rows), n_rows)
    return last_to_first, prev_occurrence, next_occurrence
