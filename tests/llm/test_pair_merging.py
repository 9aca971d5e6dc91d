"""Tests for heap-based BPE merging against a naive reference that rescans the word. Words and ranks are synthetic."""

import tracemalloc
from itertools import pairwise

from hypothesis import given, settings
from hypothesis import strategies as st

from sheetwright.llm.pair_merging import merge_pairs


def naive_bpe_merge(word: str, ranks: dict[str, int]) -> list[str]:
    tokens = list(word)
    while candidates := [
        (ranks[left + right], i)
        for i, (left, right) in enumerate(pairwise(tokens))
        if left + right in ranks
    ]:
        _, i = min(candidates)
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tokens


@settings(deadline=None, max_examples=300)
@given(
    st.text("ab", max_size=20),
    st.sampled_from([1, 30]),
    st.dictionaries(st.text("ab", min_size=2, max_size=4), st.integers(-2, 6)),
)
def test_merges_lowest_rank_first_with_tied_and_non_monotonic_ranks(
    word, n_repeats, ranks
):
    assert merge_pairs(word * n_repeats, ranks) == naive_bpe_merge(
        word * n_repeats, ranks
    )


def test_peak_memory_per_input_byte_is_bounded_for_long_word():
    word = b"a" * 50_000
    tracemalloc.start()
    try:
        assert merge_pairs(word, {b"aa": 0, b"aaaa": 1}) == [b"aaaa"] * (len(word) // 4)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 80 * len(word)
