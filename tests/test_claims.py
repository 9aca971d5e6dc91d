"""Tests for resolving conflicting claims against a sequential reference implementation."""

import random
from collections import Counter

import pytest

from sheetwright.operators import claims
from tests.helpers import create_df, collect_tuples


def collect_claim_outcomes(
    spark, requests: dict[int, tuple[set[str], Counter]], **options
) -> list[tuple[int, bool]]:
    """Resolve the claims in Spark and return the sorted outcomes. Each key's first character is used as its kind."""
    claimed_keys = [
        (turn, key[0], key) for turn, (keys, _) in requests.items() for key in keys
    ]
    requirements = [
        (turn, *requirement)
        for turn, (_, required_counts) in requests.items()
        for requirement in required_counts.items()
    ]
    claimed_keys = create_df(spark, claimed_keys, "turn long, kind string, key string")
    requirements = create_df(
        spark, requirements, "turn long, kind string, n_needed long"
    )
    return sorted(
        collect_tuples(claims.resolve_claims(claimed_keys, requirements, **options))
    )


def resolve_claims_sequentially(
    requests: dict[int, tuple[set[str], Counter]],
) -> list[tuple[int, bool]]:
    allocated_keys, outcomes = set(), []
    for turn, (keys, required_counts) in sorted(requests.items()):
        outcomes.append(
            (turn, Counter(key[0] for key in keys - allocated_keys) == required_counts)
        )
        allocated_keys |= keys if outcomes[-1][1] else set()
    return outcomes


@pytest.mark.parametrize("rows_per_group", [claims.ROWS_PER_GROUP, 700])
def test_matches_sequential_resolution_with_hot_keys_and_oversized_claims(
    spark, rows_per_group
):
    rng, requests = random.Random(0), {}
    for turn in rng.sample(range(-500, 500), 400):
        keys = {f"{rng.choice('ab')}{rng.randrange(150)}" for _ in range(3)} | (
            {"hot"} if turn % 3 else set()
        )
        requests[turn] = keys, Counter(
            key[0] for key in sorted(keys) if rng.random() < 0.6
        )
    large_key_set = {f"c{i}" for i in range(800)}
    requests |= {
        600: (large_key_set | {"hot"}, Counter(c=800)),
        601: ({"c0", "c800"}, Counter(c=1)),
        602: (set(), Counter(a=1)),
    }
    expected = resolve_claims_sequentially(requests)
    assert 50 < sum(succeeds for _, succeeds in expected) < 350 and expected[-3:-1] == [
        (600, True),
        (601, True),
    ]
    assert (
        collect_claim_outcomes(spark, requests, rows_per_group=rows_per_group)
        == expected
    )


def test_empty_input_returns_no_outcomes(spark):
    assert collect_claim_outcomes(spark, {}) == []
