"""Split ordered rows into batches and aggregate each batch into one INSERT statement."""

import warnings
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat, count, expr, lit, struct

from sheetwright.functions.fragments import identifier
from sheetwright.functions.tsql import Columns, format_column_list
from sheetwright.operators.literals import DEFAULT_STYLE, LiteralStyle, row_tuple
from sheetwright.operators.ordering import add_row_id

DEFAULT_BATCH_SIZE = 712

# SQL Server rejects an INSERT ... VALUES with more rows than this.
VALUES_ROW_LIMIT = 1000


def check_batch_size(batch_size: int) -> None:
    if (
        isinstance(batch_size, bool)
        or not isinstance(batch_size, int)
        or batch_size < 1
    ):
        raise ValueError(
            f"The batch size must be a whole number of at least 1, not {batch_size!r}"
        )
    if batch_size > VALUES_ROW_LIMIT:
        message = f"SQL Server refuses more than {VALUES_ROW_LIMIT} rows per INSERT; got {batch_size}"
        warnings.warn(message, stacklevel=3)


def assign_batches(
    rows: DataFrame,
    order_by: Sequence[str],
    batch_size: int = DEFAULT_BATCH_SIZE,
    partition_by: Sequence[str] = (),
    n_rows: int | None = None,
) -> DataFrame:
    """Add ``batch_id`` (0-based per partition) and ``place_in_batch`` (1-based).

    Only the last batch of a partition can have fewer than ``batch_size`` rows.
    """
    check_batch_size(batch_size)
    numbered = add_row_id(rows, order_by, partition_by, name="_row_id", n_rows=n_rows)
    return assign_batches_by_row_id(numbered, "_row_id", batch_size).drop("_row_id")


def assign_batches_by_row_id(
    rows: DataFrame, row_id: str, batch_size: int
) -> DataFrame:
    """Like ``assign_batches``, for rows that already have consecutive 1-based IDs."""
    batch_id = f"({row_id} - 1) div {batch_size}"
    position = f"int(({row_id} - 1) % {batch_size}) + 1"
    return rows.withColumns(
        {"batch_id": expr(batch_id), "place_in_batch": expr(position)}
    )


def build_insert_statements(
    batched: DataFrame,
    table: str,
    columns: Columns,
    partition_by: Sequence[str] = (),
    **extra_aggs: Column,
) -> DataFrame:
    """Aggregate each batch's ``row_tuple`` values into one row with ``batch_id``, ``n_rows`` and ``statement``.

    ``table`` is trusted configuration and is not escaped. ``extra_aggs`` are additional per-batch aggregates.
    """
    insert_prefix = lit(
        f"INSERT INTO {table} ({format_column_list(columns)}) VALUES \n "
    )
    tuples = expr(
        "sort_array(collect_list(struct(place_in_batch, row_tuple))).row_tuple"
    )
    return batched.groupBy(*partition_by, "batch_id").agg(
        count("*").alias("n_rows"),
        concat(insert_prefix, array_join(tuples, "\n,"), lit(";")).alias("statement"),
        *(agg.alias(name) for name, agg in extra_aggs.items()),
    )


def insert_batches(
    rows: DataFrame,
    table: str,
    columns: Columns,
    order_by: Sequence[str],
    batch_size: int = DEFAULT_BATCH_SIZE,
    partition_by: Sequence[str] = (),
    style: LiteralStyle = DEFAULT_STYLE,
) -> DataFrame:
    """Render rows as INSERT statements of up to ``batch_size`` rows each, ordered by ``order_by``.

    Returns the columns of ``build_insert_statements`` plus ``first_row``, the ``order_by`` values of each batch's
    first row.
    """
    tuples = render_tuples_with_order(rows, columns, order_by, partition_by, style)
    return build_batches_from_tuples(
        tuples, table, columns, order_by, batch_size, partition_by
    )


def render_tuples_with_order(
    rows: DataFrame,
    columns: Columns,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    style: LiteralStyle = DEFAULT_STYLE,
) -> DataFrame:
    """Return the partition columns, ``aliased_order_columns`` and ``row_tuple`` (step 1 of ``insert_batches``)."""
    output_columns = aliased_order_columns(order_by) | {
        "row_tuple": row_tuple(rows, columns, style)
    }
    return rows.withColumns(output_columns).select(*partition_by, *output_columns)


def build_batches_from_tuples(
    tuples: DataFrame,
    table: str,
    columns: Columns,
    order_by: Sequence[str],
    batch_size: int = DEFAULT_BATCH_SIZE,
    partition_by: Sequence[str] = (),
    n_rows: int | None = None,
) -> DataFrame:
    """Batch rendered tuples into INSERT statements (step 2 of ``insert_batches``). Scans its input several times."""
    order_columns = aliased_order_columns(order_by)
    first_row = F.min(
        struct(
            *(col(alias).alias(name) for alias, name in zip(order_columns, order_by))
        )
    )
    batched = assign_batches(
        tuples, list(order_columns), batch_size, partition_by, n_rows
    )
    return build_insert_statements(
        batched, table, columns, partition_by, first_row=first_row
    )


def aliased_order_columns(order_by: Sequence[str]) -> dict[str, Column]:
    """Return the sort columns under reserved aliases, since rendering may replace the originals."""
    return {f"_position_{i}": col(identifier(name)) for i, name in enumerate(order_by)}
