"""Count-weighted ordered decision diagrams, reordered by swapping adjacent levels.

The swap algorithm follows Rudell, "Dynamic Variable Ordering for Ordered Binary Decision Diagrams" (1993).
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from operator import add
from typing import NamedTuple

Counts = tuple[int, ...]

# Node ID reserved on every level for the empty subtree, whose counts are all zero.
_EMPTY_NODE = 0


class _Node(NamedTuple):
    """A node's child IDs on the next level (variable unset or set) and the total counts of its subtree."""

    unset: int
    set: int
    counts: Counts


class _Level:
    """One level's nodes, indexed by ID. Nodes are deduplicated, so identical subtrees are shared."""

    def __init__(self, n_counts: int) -> None:
        self.nodes = [_Node(_EMPTY_NODE, _EMPTY_NODE, (0,) * n_counts)]
        self._numbers = {self.nodes[_EMPTY_NODE]: _EMPTY_NODE}

    def number_of(self, node: _Node) -> int:
        if node not in self._numbers:
            self._numbers[node] = len(self.nodes)
            self.nodes.append(node)
        return self._numbers[node]

    def parent_of(self, unset_id: int, set_id: int) -> _Node:
        return _Node(
            unset_id,
            set_id,
            tuple(map(add, self.nodes[unset_id].counts, self.nodes[set_id].counts)),
        )


class CountDiagram:
    """Counts for one or more bitmasks. Level ``i`` tests bit ``order[i]``, and a terminal level holds the counts."""

    def __init__(self, counts: Mapping[int, Counts], n_variables: int) -> None:
        self.order = list(range(n_variables))
        self._n_counts = len(next(iter(counts.values())))
        self._levels = [_Level(self._n_counts) for _ in range(n_variables + 1)]
        node_ids = {
            mask: self._levels[-1].number_of(_Node(_EMPTY_NODE, _EMPTY_NODE, tuple(n)))
            for mask, n in counts.items()
        }
        for bit in reversed(self.order):
            children = defaultdict(lambda: [_EMPTY_NODE, _EMPTY_NODE])
            for mask, node_id in node_ids.items():
                children[mask & ~(1 << bit)][mask >> bit & 1] = node_id
            level, child_level = self._levels[bit : bit + 2]
            node_ids = {
                mask: level.number_of(child_level.parent_of(*pair))
                for mask, pair in children.items()
            }
        self._root = node_ids[0]

    def swap(self, level_index: int) -> None:
        """Swap the variables of this level and the next. This level keeps its node IDs, so other levels are unaffected."""
        upper, lower, child_level = self._levels[level_index : level_index + 3]
        new_lower = self._levels[level_index + 1] = _Level(self._n_counts)
        for node_id, node in enumerate(upper.nodes):
            left = lower.nodes[node.unset]
            right = lower.nodes[node.set]
            unset_id = new_lower.number_of(
                child_level.parent_of(left.unset, right.unset)
            )
            upper.nodes[node_id] = _Node(
                unset_id,
                new_lower.number_of(child_level.parent_of(left.set, right.set)),
                node.counts,
            )
        self.order[level_index : level_index + 2] = (
            self.order[level_index + 1],
            self.order[level_index],
        )

    def unset_path(self) -> Iterator[tuple[int, Counts, Counts]]:
        """Traverse the path with no bits set, yielding each variable and the counts of its unset and set branches."""
        node = self._levels[0].nodes[self._root]
        for variable, child_level in zip(self.order, self._levels[1:]):
            node, set_child = child_level.nodes[node.unset], child_level.nodes[node.set]
            yield variable, node.counts, set_child.counts

    def in_every_order(self) -> Iterator[tuple[int, ...]]:
        """Yield every variable order, reordering the diagram in place by one adjacent swap at a time."""
        yield tuple(self.order)
        for level_index in adjacent_transpositions(len(self.order)):
            self.swap(level_index)
            yield tuple(self.order)


def adjacent_transpositions(n_items: int) -> Iterator[int]:
    """Yield the left index of each adjacent swap needed to visit all permutations (Steinhaus-Johnson-Trotter)."""
    if n_items < 2:
        return
    # The last item sweeps back and forth. Each time it reaches an end, the other items advance by one swap.
    sweep = range(n_items - 1)
    yield from reversed(sweep)
    for swap_index, position in enumerate(adjacent_transpositions(n_items - 1)):
        last_item_at_front = swap_index % 2 == 0
        yield position + last_item_at_front
        yield from sweep if last_item_at_front else reversed(sweep)
