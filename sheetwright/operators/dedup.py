"""Order-aware deduplication.

These operators use aggregations rather than window functions. Partial aggregation removes duplicates before the
shuffle, so even a row with a billion duplicates produces only one shuffle record per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from sheetwright.functions.cells import Cell
from sheetwright.functions.fragments import SqlExpr, identifier
from sheetwright.schema import CELL_SCHEMA


def unify_missing(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Normalize null, unset and NaN values to one representation so that they group together."""

    def normalize_cell(cell: Cell) -> SqlExpr:
        if cell.is_mixed:
            return f"struct({', '.join(f'{part} AS {name}' for part, name in zip(cell.parts(), CELL_SCHEMA.names))})"
        return f"if({cell.is_missing()}, NULL, {cell.value})"

    return rows.withColumns(
        {name: expr(normalize_cell(Cell.of(rows, name))) for name in columns}
    )


def dedup_keep_first(
    rows: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    render: Callable[[DataFrame, Sequence[str]], DataFrame] = unify_missing,
) -> DataFrame:
    """Deduplicate each partition on the raw values in ``columns``, keeping the first row and an ``n_copies`` count.

    Raw values must match in both type and value: ``'TW'`` differs from ``'TW '`` and 232 from ``'232'``.
    All missing values are equal, and 0 equals -0.

    If the columns will be rendered anyway, pass the operator (e.g. ``values_tuples``) as ``render``. Rendering first
    cuts the shuffle size to a third, and a hash of the raw values distinguishes rows that render identically.
    """
    hashed = rows.withColumn("_spelling", raw_row_hash(rows, columns))
    rendered = render(hashed, columns)
    values = [
        name
        for name in rendered.columns
        if name in columns or name not in hashed.columns
    ]
    return first_per_key(
        rendered, ["_spelling", *partition_by, *values], order_by, "n_copies"
    ).drop("_spelling")


def raw_row_hash(rows: DataFrame, columns: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of a row's raw values. Includes each part's position because Spark's hash skips nulls."""
    parts = (part for name in columns for part in Cell.of(rows, name).parts())
    return expr(
        f"xxhash64({seed}, {', '.join(f'{part}, {position}' for position, part in enumerate(parts, 2))})"
    )


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_column: str | None = None,
) -> DataFrame:
    """Return the first row for each key, with all columns. If set, ``count_column`` holds the key's row count.

    Spark sorts by the keys for this aggregation, so list the highest-cardinality key first for best performance.
    """
    return _deduplicate_by_key(rows, keys, order_by, "min", count_column)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, with all columns."""
    return _deduplicate_by_key(rows, keys, order_by, "max", None)


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: str,
    count_column: str | None,
) -> DataFrame:
    fields = dict.fromkeys(
        [*order_by, *(name for name in rows.columns if name not in keys)]
    )
    aggregated = rows.groupBy(*map(identifier, dict.fromkeys(keys))).agg(
        expr(f"{agg_func}(struct({', '.join(map(identifier, fields))})) AS _picked"),
        expr("count(*) AS _n_rows"),
    )
    select_exprs = [
        identifier(name) if name in keys else f"_picked.{identifier(name)}"
        for name in rows.columns
    ]
    return aggregated.selectExpr(
        *select_exprs,
        *([f"_n_rows AS {identifier(count_column)}"] if count_column else []),
    )
