"""Graph traversal in a number of iterations that grows logarithmically with path length.

Each iteration is checkpointed under ``spark.checkpoint.dir``, so losing an executor recomputes at most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from sheetwright.operators.joins import lookup_join, salted_lookup
from sheetwright.storage import materialize, new_scratch_table_path, write_table

_JUMPS_PER_PASS = 3


def find_roots(links: DataFrame, node: str, parent: str) -> DataFrame:
    """Return each node's ``root_id`` and its distance from that root, ``n_steps``.

    A node whose parent is null or unknown is a root. Both columns are null for a node that leads into a cycle.
    Uses pointer jumping: each node repeatedly replaces its ancestor pointer with that ancestor's pointer.
    """
    known_nodes = links.selectExpr(f"{node} AS {parent}", "true AS has_parent")
    pointers = lookup_join(
        links.select(node, parent), known_nodes, [parent], "left"
    ).selectExpr(
        node,
        f"if(has_parent, {parent}, {node}) AS reached",
        "if(has_parent, 1L, 0L) AS n_steps",
        "has_parent IS NULL AS at_root",
    )
    prev_n_unresolved = None
    while True:
        checkpoint_path = new_scratch_table_path(links.sparkSession, "walks")
        pointers, metrics = write_table(
            pointers, checkpoint_path, n_walking=count_if(~col("at_root"))
        )
        # Each iteration resolves at least one node if any can reach a root, so no progress means only cycles remain.
        if metrics["n_walking"] in (0, prev_n_unresolved):
            break
        prev_n_unresolved = metrics["n_walking"]
        next_hops = pointers.selectExpr(
            f"{node} AS reached",
            "reached AS next",
            "n_steps AS more",
            "at_root AS arrives",
        )
        unresolved = pointers.filter("NOT at_root")
        for _ in range(_JUMPS_PER_PASS):
            joined = lookup_join(unresolved, next_hops, ["reached"])
            unresolved = joined.selectExpr(
                node,
                "next AS reached",
                "n_steps + more AS n_steps",
                "arrives AS at_root",
            )
        pointers = pointers.filter("at_root").unionByName(unresolved)
    return pointers.selectExpr(
        node,
        "if(at_root, reached, NULL) AS root_id",
        "if(at_root, n_steps, NULL) AS n_steps",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each ``node`` and its ``leader``, the smallest node in its component.

    Leaders and isolated nodes are omitted. Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), until every component is a star.
    """
    links = _orient_edges(edges.toDF("node", "leader"))
    while True:
        links = materialize(links, "links")
        if _is_stars(links):
            return links
        links = _small_star(_large_star(links))


def _orient_edges(links: DataFrame) -> DataFrame:
    oriented = links.selectExpr(
        "greatest(node, leader) AS node", "least(node, leader) AS leader"
    )
    return oriented.filter("node != leader").distinct()


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("leader").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour.

    The join is salted because the leader of a large component becomes a hot key.
    """
    min_neighbours = _min_neighbours(links).withColumnRenamed("node", "leader")
    joined = salted_lookup(
        links, min_neighbours, ["leader"], salt_by="node", how="left"
    )
    return joined.selectExpr("node", "coalesce(lowest, leader) AS leader")


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = lookup_join(links, _min_neighbours(links), ["node"])
    return joined.selectExpr(
        "if(leader = lowest, node, leader) AS node", "lowest AS leader"
    ).distinct()


def _is_stars(links: DataFrame) -> bool:
    """Return whether every component is a star, i.e. each node that points to a leader has no other edge."""
    endpoints = links.selectExpr(
        "stack(2, node, true, leader, false) AS (node, follows)"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("any(follows) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
