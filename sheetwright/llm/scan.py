"""Parallel prefix scan for any associative operation that can be vectorized with NumPy."""

from collections.abc import Callable

import numpy as np


def prefix_scan(
    items: np.ndarray, compose: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the inclusive prefix scan of ``items`` along the first axis.

    ``compose(earlier, later)`` must be vectorized. It is called O(log n) times, on about 2n pairs of items in total
    (Ladner and Fischer, "Parallel Prefix Computation", 1980).
    """
    if len(items) < 2:
        return items
    pair_prefixes = prefix_scan(compose(items[:-1:2], items[1::2]), compose)
    prefixes = np.empty_like(items)
    prefixes[0] = items[0]
    prefixes[1::2] = pair_prefixes
    prefixes[2::2] = compose(pair_prefixes[: (len(items) - 1) // 2], items[2::2])
    return prefixes
