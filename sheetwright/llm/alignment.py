"""Compute the longest common subsequence (LCS) of two integer sequences in linear memory."""

from functools import lru_cache

import numpy as np

_MAX_CACHED_MASKS = 256


def longest_common_subsequence(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the ascending indices into ``left`` of one longest common subsequence with ``right``."""
    indices = np.flatnonzero(np.isin(left, right))
    common_values = left[indices]
    return (
        indices[_hirschberg_align(common_values, right[np.isin(right, common_values)])]
        if len(common_values)
        else indices
    )


def _hirschberg_align(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Match the common prefix and suffix, then bisect the rest (Hirschberg, "A Linear Space Algorithm", 1975)."""
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    prefix_indices = np.arange(prefix_len)
    suffix_indices = np.arange(len(left) - suffix_len, len(left))
    left = left[prefix_len : len(left) - suffix_len]
    right = right[prefix_len : len(right) - suffix_len]
    if min(len(left), len(right)) <= 1:
        middle_indices = np.flatnonzero(np.isin(left, right))[:1]
    else:
        mid = len(left) // 2
        split = np.argmax(
            _lcs_lengths(left[:mid], right)
            + _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
        )
        middle_indices = np.append(
            _hirschberg_align(left[:mid], right[:split]),
            mid + _hirschberg_align(left[mid:], right[split:]),
        )
    return np.concatenate((prefix_indices, prefix_len + middle_indices, suffix_indices))


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    size = min(len(left), len(right))
    return int(np.argmin(np.append(left[:size] == right[:size], False)))


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length of ``left`` and each prefix of ``right``.

    Each dynamic programming row is stored as one integer, with a zero bit wherever the length increases (Crochemore
    et al., "A Fast and Practical Bit-Vector Algorithm for the Longest Common Subsequence Problem", 2001).
    """

    @lru_cache(_MAX_CACHED_MASKS)
    def get_match_mask(value: int) -> int:
        return int.from_bytes(np.packbits(right == value, bitorder="little"), "little")

    row = all_ones = (1 << len(right)) - 1
    for value in left.tolist():
        matches = row & get_match_mask(value)
        row = ((row + matches) | (row - matches)) & all_ones
    increments = np.frombuffer(
        (row ^ all_ones).to_bytes(len(right) // 8 + 1, "little"), np.uint8
    )
    return np.append(
        0,
        np.unpackbits(increments, count=len(right), bitorder="little").cumsum(
            dtype=np.int64
        ),
    )
