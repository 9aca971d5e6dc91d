"""The merge step of byte-pair encoding (BPE), for both bytes and characters."""

from array import array
from collections.abc import Iterator, Mapping, MutableSequence
from heapq import heapify, heappop, heappush
from itertools import compress, count, pairwise

_MAX_LIST_LENGTH = 256


def merge_pairs[Word: (str, bytes)](
    word: Word, ranks: Mapping[Word, int]
) -> list[Word]:
    """Apply all possible merges to a word and return the resulting tokens."""
    is_boundary = [True] * (len(word) + 1)
    for _, _, middle, _ in iter_merges(word, ranks):
        is_boundary[middle] = False
    return [
        word[start:stop] for start, stop in pairwise(compress(count(), is_boundary))
    ]


def iter_merges[Word: (str, bytes)](
    word: Word, ranks: Mapping[Word, int]
) -> Iterator[tuple[int, int, int, int]]:
    """Starting from single bytes or characters, repeatedly merge the lowest-ranked adjacent pair, leftmost first.

    Yields each merge as (rank, start, middle, stop). A heap keeps the runtime near linear even for multi-megabyte
    words. Each candidate merge is packed into one integer, ``rank * size + start``, to keep memory usage low.
    """
    size = len(word)
    stop_by_start = _make_position_sequence(
        1, size + 1
    )  # token start -> stop; ``size`` once merged into the previous token
    start_by_stop = _make_position_sequence(-1, size)  # token stop -> start
    merge_heap = [
        rank * size + i
        for i in range(size - 1)
        if (rank := ranks.get(word[i : i + 2])) is not None
    ]
    heapify(merge_heap)
    while merge_heap:
        rank, start = divmod(heappop(merge_heap), size)
        middle = stop_by_start[start]
        if (
            middle == size
            or ranks.get(word[start : (stop := stop_by_start[middle])]) != rank
        ):
            continue
        yield rank, start, middle, stop
        stop_by_start[start], stop_by_start[middle], start_by_stop[stop] = (
            stop,
            size,
            start,
        )
        if (
            start > 0
            and (rank := ranks.get(word[start_by_stop[start] : stop])) is not None
        ):
            heappush(merge_heap, rank * size + start_by_stop[start])
        if (
            stop < size
            and (rank := ranks.get(word[start : stop_by_start[stop]])) is not None
        ):
            heappush(merge_heap, rank * size + start)


def _make_position_sequence(start: int, stop: int) -> MutableSequence[int]:
    """Return a mutable range. A list is faster for typical words, but uses 10x the memory of an array for long ones."""
    return (
        list(range(start, stop))
        if stop <= _MAX_LIST_LENGTH
        else array("i", range(start, stop))
    )
