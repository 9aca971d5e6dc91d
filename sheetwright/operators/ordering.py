"""Row numbers and running aggregates over groups of any size.

A window function processes each group, or the whole table if ungrouped, in a single task. This module instead
range-partitions rows by (group, sort key) into ranges of similar size, so a large group spans many tasks. Each
range computes a local window aggregate and combines it with the same group's totals from the other ranges.

Range boundaries are sampled once and embedded in the plan, so a recomputed task sees the same ranges. The input
is scanned several times, with all but one scan reading only the keys. It must be deterministic, and an expensive
input should be materialized first.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, from_json, inline, lit, sort_array, to_json
from pyspark.sql.types import ArrayType

from sheetwright.functions.fragments import SqlExpr, identifier
from sheetwright.operators.joins import lookup_join

ROWS_PER_RANGE = 2_000_000
MAX_RANGES = 32_768
_SAMPLES_PER_RANGE = 30
_BOUNDARY_MAX_CHARS = 400

# Range boundaries are serialized as JSON, which truncates timestamps to milliseconds by default.
_MICROSECOND_FORMAT_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
}

# SQL templates that combine a range's local aggregate with that of the other ranges. Either may be null.
_COMBINE_EXPRS = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of a SQL expression over the preceding (or ``following``) rows; null if there are none."""

    aggregate: Literal["sum", "min", "max"]
    value: SqlExpr
    following: bool = False

    def over(
        self, value: SqlExpr, partition: Sequence[SqlExpr], order: Sequence[SqlExpr]
    ) -> SqlExpr:
        """Build the window expression with an expanding frame, reversing the sort order if needed.

        Spark would recompute a shrinking frame for every row.
        """
        sort_keys = ", ".join(f"{key} DESC" if self.following else key for key in order)
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"{self.aggregate}({value}) OVER (PARTITION BY {', '.join(partition)} ORDER BY {sort_keys} {frame})"


class _LeadAggregate(RunningAggregate):
    """Evaluates to the constant ``value`` if any row follows. Avoids the second sort that a reversed frame needs."""

    def over(
        self, value: SqlExpr, partition: Sequence[SqlExpr], order: Sequence[SqlExpr]
    ) -> SqlExpr:
        return f"lead({value}) OVER (PARTITION BY {', '.join(partition)} ORDER BY {', '.join(order)})"


def add_row_id(
    rows: DataFrame,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    name: str = "row_id",
    weight: SqlExpr = "1",
    n_rows: int | None = None,
    is_last: str | None = None,
) -> DataFrame:
    """Number each partition's rows from 1 to n by ``order_by``, which must be unique within the partition.

    ``weight`` is a SQL expression: each row reserves that many consecutive numbers and is assigned the first.
    ``is_last`` names an optional flag column that is true on each partition's last row.
    """
    aggregates = {name: RunningAggregate("sum", weight)}
    results = {name: F.expr(f"coalesce({identifier(name)}, 0) + 1")}
    if is_last:
        aggregates[is_last], results[is_last] = _LeadAggregate("max", "1"), F.expr(
            f"{identifier(is_last)} IS NULL"
        )
    return with_running_aggregates(
        rows, order_by, partition_by, aggregates, n_rows
    ).withColumns(results)


def with_running_aggregates(
    rows: DataFrame,
    order_by: Sequence[str],
    partition_by: Sequence[str],
    aggregates: dict[str, RunningAggregate],
    n_rows: int | None = None,
) -> DataFrame:
    """Add a column for each running aggregate. Pass ``n_rows``, which may be approximate, to avoid a count."""
    key_fields = ", ".join(
        f"{identifier(name)} AS key_{i}"
        for i, name in enumerate([*partition_by, *order_by])
    )
    keyed = rows.selectExpr("*", f"struct({key_fields}) AS _order")
    boundaries, n_ranges = _compute_range_boundaries(
        keyed.select("_order"), rows.count() if n_rows is None else n_rows
    )

    group_keys = list(map(identifier, partition_by))
    sort_keys = list(map(identifier, order_by))
    window_keys = ["_range", *group_keys]
    join_key = f"struct({', '.join(window_keys)}) AS _piece"
    indexed_aggs = list(enumerate(aggregates.values()))

    # Only a range's first and last groups can span other ranges, so there are at most 2 * MAX_RANGES totals for
    # any input. That is small enough to broadcast and, if ungrouped, to fit in a single window partition.
    multi_range_rows = _with_range_id(
        _filter_multi_range_groups(keyed, partition_by, boundaries),
        boundaries,
        n_ranges,
    )
    totals = multi_range_rows.groupBy(*window_keys).agg(
        *(
            F.expr(f"{agg.aggregate}({agg.value}) AS _total_{i}")
            for i, agg in indexed_aggs
        )
    )
    cross_range_keys = group_keys or [f"_range < {MAX_RANGES}"]
    cross_range_exprs = (
        f"{agg.over(f'_total_{i}', cross_range_keys, ['_range'])} AS _far_{i}"
        for i, agg in indexed_aggs
    )
    cross_range_totals = totals.selectExpr(join_key, *cross_range_exprs)

    local_exprs = (
        f"{agg.over(agg.value, window_keys, sort_keys)} AS _near_{i}"
        for i, agg in indexed_aggs
    )
    combined_exprs = (
        _COMBINE_EXPRS[agg.aggregate].format(f"_near_{i}", f"_far_{i}")
        for i, agg in indexed_aggs
    )
    return (
        _with_range_id(keyed, boundaries, n_ranges)
        .repartitionById(n_ranges, "_range")
        .selectExpr("*", *local_exprs)
        .selectExpr("*", join_key)
        .join(broadcast(cross_range_totals), "_piece", "left")
        .selectExpr(
            *(identifier(name) for name in rows.columns if name not in aggregates),
            *(
                f"{expr} AS {identifier(name)}"
                for name, expr in zip(aggregates, combined_exprs)
            ),
        )
    )


def _compute_range_boundaries(keys: DataFrame, n_rows: int) -> tuple[Column, int]:
    """Return a constant, sorted array of range boundary keys, and the number of ranges."""
    parallelism = min(
        keys.sparkSession.sparkContext.defaultParallelism, n_rows // _SAMPLES_PER_RANGE
    )
    n_ranges = min(MAX_RANGES, max(2, parallelism, math.ceil(n_rows / ROWS_PER_RANGE)))
    sample = keys.sample(
        min(1.0, _SAMPLES_PER_RANGE * n_ranges / max(n_rows, 1)), seed=0
    )
    # Any value is a valid boundary, so truncating long strings caps the sample's size without affecting the result.
    fields = (
        (
            f"left(_order.{name}, {_BOUNDARY_MAX_CHARS}) AS {name}"
            if dtype == "string"
            else f"_order.{name}"
        )
        for name, dtype in keys.select("_order.*").dtypes
    )
    sorted_sample = sample.selectExpr(
        f"sort_array(collect_list(struct({', '.join(fields)}))) AS keys"
    )
    quantiles = f"transform(sequence(1L, {n_ranges - 1}), i -> get(keys, int(i * size(keys) div {n_ranges})))"
    [(boundaries_json,)] = sorted_sample.select(
        to_json(F.expr(quantiles), _MICROSECOND_FORMAT_OPTIONS)
    ).collect()
    return (
        sort_array(
            from_json(lit(boundaries_json), ArrayType(keys.schema["_order"].dataType))
        ),
        n_ranges,
    )


def _with_range_id(keyed: DataFrame, boundaries: Column, n_ranges: int) -> DataFrame:
    """Replace ``_order`` with ``_range``, the number of boundaries less than or equal to it."""
    # Use a single expression: the optimizer would inline per-step projections, growing the plan exponentially.
    strides = ", ".join(
        str(1 << bit) for bit in reversed(range((n_ranges - 1).bit_length()))
    )
    step = "if(_order >= get(_cuts, passed + stride - 1), passed + stride, passed)"
    binary_search = F.expr(
        f"aggregate(array({strides}), 0, (passed, stride) -> {step})"
    )
    return (
        keyed.withColumn("_cuts", boundaries)
        .withColumn("_range", binary_search)
        .drop("_order", "_cuts")
    )


def _filter_multi_range_groups(
    rows: DataFrame, partition_by: Sequence[str], boundaries: Column
) -> DataFrame:
    """Keep the rows of groups that contain a range boundary. Every other group lies within a single range."""
    if not partition_by:
        return rows
    boundary_keys = rows.sparkSession.range(1, numPartitions=1).select(
        inline(boundaries)
    )
    groups = boundary_keys.selectExpr(
        *(f"key_{i} AS {identifier(name)}" for i, name in enumerate(partition_by))
    )
    return lookup_join(rows, broadcast(groups), partition_by, "left_semi")
