"""Resolve conflicting key claims in parallel, with first-come, first-served and all-or-nothing semantics.

Claimants are ordered by ``turn``. A claimant can acquire any of its keys that no earlier successful claimant holds.
It succeeds if that gives it exactly the required number of keys of each kind, and otherwise acquires none. Outcomes
can therefore form dependency chains of any length. Two steps alternate until all claimants are resolved:

1. Compute lower and upper bounds on the number of keys each claimant can acquire. This resolves claimants that cannot
   succeed and those with no earlier conflicting claim, regardless of how many keys they claim.
2. Group the rest into connected components by shared keys. One task processes each component sequentially, up to a
   row limit. No outcome depends on a later turn, so the rest of a larger component is deferred to the next iteration.
"""

from collections import Counter
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    every,
    expr,
    inline,
    sort_array,
    struct,
)

from sheetwright.operators.graphs import connected_components
from sheetwright.operators.joins import salted_lookup
from sheetwright.operators.ordering import add_row_id
from sheetwright.storage import materialize, materialize_with_count

ROWS_PER_GROUP = 200_000

_OUTCOMES_TYPE = pa.list_(pa.struct({"turn": pa.int64(), "succeeds": pa.bool_()}))


def resolve_claims(
    claims: DataFrame, requirements: DataFrame, rows_per_group: int = ROWS_PER_GROUP
) -> DataFrame:
    """Return a ``succeeds`` flag for each ``turn`` that has claims or requirements.

    ``claims`` has one row per ``turn`` and ``key``, with the key's ``kind``. ``requirements`` has one row per ``turn``
    and ``kind``, with ``n_needed``; a missing row means zero. Turns are integers, keys and kinds are strings, and no
    column may be null. ``rows_per_group`` bounds the rows a task holds in memory and does not affect the result.
    """
    rows = claims.selectExpr("turn", "kind", "key", "0L AS n_needed").unionByName(
        requirements, allowMissingColumns=True
    )
    rows, outcomes = materialize(rows, "claims"), []
    while True:
        for resolve in (
            _resolve_by_bounds,
            lambda unresolved: _resolve_sequentially(unresolved, rows_per_group),
        ):
            outcomes.append(materialize(resolve(rows), "outcomes"))
            rows, n_rows = materialize_with_count(
                _still_open(rows, outcomes[-1]), "claims"
            )
            if not n_rows:
                return reduce(DataFrame.union, outcomes)


def _resolve_by_bounds(rows: DataFrame) -> DataFrame:
    """Resolve claimants using a lower bound (keys they claim first) and an upper bound (all keys they claim)."""
    guaranteed = _earliest_claim_per_key(rows).selectExpr(
        "first_turn AS turn", "kind", "1L AS n_sure"
    )
    by_kind = (
        rows.unionByName(guaranteed, allowMissingColumns=True)
        .groupBy("turn", "kind")
        .agg(
            expr("sum(n_needed) BETWEEN count(n_sure) AND count(key) AS is_possible"),
            expr("count(n_sure) = count(key) AS is_certain"),
        )
    )
    by_turn = by_kind.groupBy("turn").agg(
        every("is_possible").alias("succeeds"), every("is_certain").alias("sure")
    )
    return by_turn.filter("sure OR NOT succeeds").drop("sure")


def _resolve_sequentially(rows: DataFrame, rows_per_group: int) -> DataFrame:
    conflicts = salted_lookup(
        rows.dropna(subset="key"),
        _earliest_claim_per_key(rows).drop("kind"),
        ["key"],
        salt_by="turn",
    )
    components = connected_components(
        conflicts.select("turn", "first_turn")
    ).withColumnRenamed("node", "turn")
    members = (
        rows.groupBy("turn")
        .agg(count("*").alias("n_rows"))
        .join(components, "turn", "left")
    )
    members, n_members = materialize_with_count(
        members.withColumn("leader", coalesce("leader", "turn")), "rivals"
    )
    numbered = add_row_id(
        members,
        ["turn"],
        ["leader"],
        name="first_row",
        weight="n_rows",
        n_rows=n_members,
    )
    within_limit = numbered.filter(
        col("first_row") + col("n_rows") - 1 <= rows_per_group
    ).select("turn", "leader")

    sorted_rows = sort_array(
        collect_list(struct("turn", "kind", "key", "n_needed"))
    ).alias("rows")
    groups = (
        salted_lookup(rows, within_limit, ["turn"], salt_by="key")
        .groupBy("leader")
        .agg(sorted_rows)
    )
    resolve_udf = arrow_udf(
        _resolve_claim_groups, "array<struct<turn: long, succeeds: boolean>>"
    )
    return groups.select(inline(resolve_udf("rows")))


def _resolve_claim_groups(groups: pa.Array) -> pa.Array:
    return pa.array(
        (_resolve_claim_group(group.as_py()) for group in groups), _OUTCOMES_TYPE
    )


def _resolve_claim_group(rows: list[dict]) -> list[tuple[int, bool]]:
    allocated_keys, outcomes = {None}, []
    for turn, turn_rows in groupby(rows, itemgetter("turn")):
        shortfall, keys = Counter(), set()
        for row in turn_rows:
            shortfall[row["kind"]] += row["n_needed"] - (
                row["key"] not in allocated_keys
            )
            keys.add(row["key"])
        succeeds = not any(shortfall.values())
        outcomes.append((turn, succeeds))
        if succeeds:
            allocated_keys |= keys
    return outcomes


def _earliest_claim_per_key(rows: DataFrame) -> DataFrame:
    return (
        rows.dropna(subset="key")
        .groupBy("key", "kind")
        .agg(F.min("turn").alias("first_turn"))
    )


def _still_open(rows: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the rows of unresolved claimants, excluding claims on keys that are already allocated."""
    joined = materialize(
        salted_lookup(rows, outcomes, ["turn"], salt_by="key", how="left"),
        "judged-claims",
    )
    allocated_keys = (
        joined.filter("succeeds AND key IS NOT NULL").select("key").distinct()
    )
    return salted_lookup(
        joined.filter("succeeds IS NULL").drop("succeeds"),
        allocated_keys,
        ["key"],
        "turn",
        "left_anti",
    )
