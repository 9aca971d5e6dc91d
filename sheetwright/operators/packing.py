"""Greedy batching under both a row limit and a size limit, for groups of any length.

Each batch boundary depends on the previous one, which would normally require one sequential task per group.
However, a batch has at most ``max_rows`` rows, so the first batch that starts in a chunk has only ``max_rows``
possible offsets. For each offset, every chunk independently computes how many batches start in it and the entry
offset of the next chunk. Composing these small transition tables gives each chunk's actual entry state.

A *state* encodes both values in one integer: preceding batch count * ``max_rows`` + offset.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    pandas_udf,
    sort_array,
    struct,
)

from sheetwright.operators.batching import check_batch_size
from sheetwright.operators.joins import lookup_join
from sheetwright.operators.ordering import add_row_id
from sheetwright.storage import materialize

ROWS_PER_CHUNK = 32_768
CHUNKS_PER_BLOCK = 256


def plan_size_limited_batches(
    rows: DataFrame,
    size_column: str,
    order_by: Sequence[str],
    max_rows: int,
    max_size: int,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Plan consecutive batches, adding each row to the current batch unless that would exceed a limit.

    A row larger than ``max_size`` gets its own batch. Returns one row per batch: ``partition_by``, a 0-based
    ``batch_id``, the ``order_by`` values of its first row, ``n_rows``, and its total size in ``size_column``.
    """
    check_batch_size(max_rows)
    chunk_rows = max(ROWS_PER_CHUNK, max_rows)
    row_sizes = materialize(
        rows.select(*partition_by, *order_by, size_column), "row-sizes"
    )
    [(max_group_rows,)] = (
        row_sizes.groupBy(*partition_by).count().agg(F.max("count")).collect()
    )
    n_chunks = -(-(max_group_rows or 1) // chunk_rows)
    chunks = _chunks(
        row_sizes, size_column, order_by, partition_by, chunk_rows, max_rows
    )
    sizes = col(f"members.{size_column}")

    @pandas_udf("array<bigint>")
    def exit_states_udf(chunk_sizes: pd.Series) -> pd.Series:
        return chunk_sizes.map(
            lambda s: _compute_exit_states(
                _compute_batch_ends(s, max_rows, max_size)[:chunk_rows], max_rows
            )
        )

    @pandas_udf("array<int>")
    def batch_bounds_udf(chunk_sizes: pd.Series, states: pd.Series) -> pd.Series:
        ends = (
            _compute_batch_ends(s, max_rows, max_size)[:chunk_rows] for s in chunk_sizes
        )
        return pd.Series(
            [
                _trace_batch_boundaries(e, state % max_rows)
                for e, state in zip(ends, states)
            ],
            dtype=object,
        )

    if n_chunks == 1:
        chunks_with_state = chunks.withColumn("state", lit(0).cast("long"))
    else:
        transitions = materialize(
            chunks.select(
                *partition_by, "chunk", exit_states_udf(sizes).alias("exits")
            ),
            "chunk-exits",
        )
        chunks_with_state = lookup_join(
            chunks,
            _compute_entry_states(transitions, partition_by, n_chunks, max_rows),
            [*partition_by, "chunk"],
        )

    slices_expr = "transform(slice(bounds, 2, size(bounds)), (stop, i) -> slice(members, bounds[i] + 1, stop - bounds[i]))"
    batches = chunks_with_state.withColumn(
        "bounds", batch_bounds_udf(sizes, "state")
    ).selectExpr(
        *partition_by,
        f"state div {max_rows} AS batches_before",
        f"posexplode({slices_expr}) AS (pos, batch)",
    )
    return batches.selectExpr(
        *partition_by,
        "batches_before + pos AS batch_id",
        *(f"batch[0].{name} AS {name}" for name in order_by),
        "bigint(size(batch)) AS n_rows",
        f"aggregate(batch.{size_column}, 0L, (total, size) -> total + size) AS {size_column}",
    )


def _chunks(
    row_sizes: DataFrame,
    size_column: str,
    order_by: Sequence[str],
    partition_by: Sequence[str],
    chunk_rows: int,
    max_rows: int,
) -> DataFrame:
    """Collect each chunk's sorted ``members``, plus the rows of the next chunk that its last batch could include."""
    chunk_expr = f"(row_id - 1) div {chunk_rows}"
    overlaps_previous = f"{chunk_expr} > 0 AND (row_id - 1) % {chunk_rows} < {max_rows}"
    return (
        add_row_id(row_sizes, order_by, partition_by)
        .selectExpr(
            "*",
            f"explode(if({overlaps_previous}, array({chunk_expr} - 1, {chunk_expr}), array({chunk_expr}))) AS chunk",
        )
        .groupBy(*partition_by, "chunk")
        .agg(
            sort_array(collect_list(struct("row_id", size_column, *order_by))).alias(
                "members"
            )
        )
    )


def _compute_entry_states(
    transitions: DataFrame, partition_by: Sequence[str], n_chunks: int, max_rows: int
) -> DataFrame:
    """Compute each chunk's entry ``state`` with a hierarchical prefix scan.

    Composes the transitions per block of chunks, recursively finds the blocks' entry states, then scans each block.
    """
    if n_chunks == 1:
        return transitions.selectExpr(*partition_by, "chunk", "0L AS state")

    def advance_state(state: str) -> str:
        return f"{state} - {state} % {max_rows} + exits[int({state} % {max_rows})]"

    blocks = transitions.groupBy(
        *partition_by, expr(f"chunk div {CHUNKS_PER_BLOCK} AS block")
    ).agg(expr("sort_array(collect_list(struct(chunk, exits))).exits AS steps"))
    offsets_expr = f"sequence(0L, {max_rows - 1})"
    block_exits_expr = f"aggregate(steps, {offsets_expr}, (states, exits) -> transform(states, s -> {advance_state('s')}))"
    block_states = _compute_entry_states(
        blocks.selectExpr(
            *partition_by, "block AS chunk", f"{block_exits_expr} AS exits"
        ),
        partition_by,
        -(-n_chunks // CHUNKS_PER_BLOCK),
        max_rows,
    )
    scan_expr = f"aggregate(steps, array(state), (path, exits) -> array_append(path, {advance_state('element_at(path, -1)')}))"
    return (
        lookup_join(
            blocks,
            block_states.withColumnRenamed("chunk", "block"),
            [*partition_by, "block"],
        )
        .selectExpr(
            *partition_by, "block", f"posexplode(slice({scan_expr}, 1, size(steps)))"
        )
        .selectExpr(
            *partition_by, f"block * {CHUNKS_PER_BLOCK} + pos AS chunk", "col AS state"
        )
    )


def _compute_batch_ends(sizes: np.ndarray, max_rows: int, max_size: int) -> np.ndarray:
    """Return, for each row, the exclusive end index of a batch starting at that row."""
    starts = np.arange(len(sizes))
    prefix_sums = np.cumsum(sizes, dtype=np.int64)
    return np.clip(
        np.searchsorted(prefix_sums, prefix_sums - sizes + max_size, side="right"),
        starts + 1,
        starts + max_rows,
    )


def _compute_exit_states(ends: np.ndarray, max_rows: int) -> np.ndarray:
    """Return a chunk's exit state for each possible entry offset."""
    positions = np.arange(max_rows)
    n_batches = np.zeros(max_rows, dtype=np.int64)
    while (in_chunk := positions < len(ends)).any():
        positions[in_chunk] = ends[positions[in_chunk]]
        n_batches += in_chunk
    return n_batches * max_rows + positions - len(ends)


def _trace_batch_boundaries(ends: np.ndarray, offset: int) -> list[int]:
    """Return the start index of each batch in a chunk, followed by the exclusive end index of the last batch."""
    bounds = [int(offset)]
    while bounds[-1] < len(ends):
        bounds.append(int(ends[bounds[-1]]))
    return bounds
