import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from sheetwright.operators.graphs import connected_components, find_roots
from sheetwright.operators.similarity import find_similar_sets
from tests.helpers import collect_multiset, create_df


def test_find_roots_handles_deep_chains_and_returns_null_for_cycles(spark):
    chain = random.Random(0).sample(range(100, 10_000), 300)
    parents = {
        chain[0]: 99_999,
        **{child: parent for parent, child in pairwise(chain)},
        0: None,
    }
    cyclic = {1: 1, 2: 3, 3: 2, 4: 5, 5: 6, 6: 4, 7: 6}
    roots_df = find_roots(
        create_df(spark, list((parents | cyclic).items()), "node long, parent long"),
        "node",
        "parent",
    )
    expected = [
        (0, 0, 0),
        *((node, chain[0], i) for i, node in enumerate(chain)),
        *((node, None, None) for node in cyclic),
    ]
    assert collect_multiset(roots_df) == Counter(expected)


def test_connected_components_handles_long_paths_and_hubs(spark):
    rng = random.Random(0)
    nodes = rng.sample(range(-500, 500), 600)
    path = nodes[:200]
    star = nodes[200:590]
    cycle = nodes[590:599]
    edges = [
        *pairwise(path),
        *((star[0], node) for node in star),
        *pairwise(cycle * 2),
        (nodes[599], nodes[599]),
    ]
    expected = Counter(
        (node, min(component))
        for component in (path, star, cycle)
        for node in component
        if node != min(component)
    )
    assert (
        collect_multiset(
            connected_components(create_df(spark, edges, "a long, b long"))
        )
        == expected
    )


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_similar_sets_match_brute_force_jaccard(spark, threshold):
    rng = random.Random(0)
    sets = [{"common"}] * 300 + [{"common", f"own {i}"} for i in range(270)]
    for _ in range(25):
        base = rng.sample(range(400), rng.choice([1, 4, 5, 10, 60]))
        for _ in range(4):
            sets.append(
                {
                    *map(
                        str,
                        base[rng.randint(0, len(base) // 4) :]
                        + rng.sample(range(400), rng.randint(0, 2)),
                    )
                }
            )
    members = [
        (i, element)
        for i, elements in enumerate(sets)
        for element in [*elements, min(elements)]
    ]
    scored_pairs = (
        (i, j, len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
    )
    similar_df = find_similar_sets(
        create_df(spark, members, "sheet long, text string"), "sheet", "text", threshold
    )
    assert collect_multiset(similar_df) == Counter(
        pair for pair in scored_pairs if pair[2] >= threshold
    )
