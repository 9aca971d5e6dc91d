"""DataFrame-level rendering of values as T-SQL literals and tuples."""

from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

from pyspark.sql import Column, DataFrame

from sheetwright.functions.cells import (
    Cell,
    ColumnError,
    CellAccessor,
    map_cells,
    cell_array,
    cell_column,
)
from sheetwright.functions.tsql import format_values_tuple


@dataclass(frozen=True)
class LiteralStyle:
    """Options for rendering a table's values as literals.

    Blanks in ``null_columns`` render as ``NULL`` rather than ``N''``. Text is parsed as a date only in
    ``date_columns``; None means all columns.
    """

    null_columns: Collection[str] = ()
    date_columns: Collection[str] | None = None


DEFAULT_STYLE = LiteralStyle()


def sql_literals(
    rows: DataFrame, columns: Iterable[str], style: LiteralStyle = DEFAULT_STYLE
) -> DataFrame:
    """Render each value as a T-SQL literal according to its type."""
    rendered = rows
    for names, renderer in _runs(rows, columns, style):
        rendered = map_cells(rendered, names, renderer)
    return rendered


def datetime_literals(rows: DataFrame, columns: Collection[str]) -> DataFrame:
    """Replace the values of date and timestamp columns by ``CAST(N'...' AS DATETIME)``, and nulls by ``N''``."""
    if non_date_columns := [
        name for name in columns if Cell.of(rows, name).timestamp is None
    ]:
        raise ColumnError(
            f"Not a date or timestamp column: {', '.join(non_date_columns)}"
        )
    return map_cells(rows, columns, Cell.literal)


def string_literals(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Render each value, including dates, as a trimmed ``N'...'`` string literal."""
    return map_cells(rows, columns, Cell.text_literal)


def values_tuples(
    rows: DataFrame, columns: Collection[str], style: LiteralStyle = DEFAULT_STYLE
) -> DataFrame:
    """Replace ``columns`` with a single ``row_tuple`` column."""
    return rows.withColumn("row_tuple", row_tuple(rows, columns, style)).drop(
        *(set(columns) - {"row_tuple"})
    )


def row_tuple(
    rows: DataFrame, columns: Collection[str], style: LiteralStyle = DEFAULT_STYLE
) -> Column:
    """Render a row as a tuple of literals, ``(v1, v2, ...)``."""
    return format_values_tuple(
        (
            cell_array(rows, names, renderer)
            if len(names) > 1
            else cell_column(rows, names[0], renderer)
        )
        for names, renderer in _runs(rows, columns, style)
    )


def _runs(
    rows: DataFrame, columns: Iterable[str], style: LiteralStyle
) -> Iterator[tuple[list[str], CellAccessor]]:
    """Yield (column names, renderer) for each group of consecutive columns rendered by the same expression."""

    def get_render_key(name: str) -> tuple[Cell, bool, bool]:
        read_dates = style.date_columns is None or name in style.date_columns
        return Cell.of(rows, name, "cell"), name in style.null_columns, read_dates

    for (_, blank_as_null, read_dates), names in groupby(columns, get_render_key):
        yield list(names), partial(
            Cell.literal, blank_as_null=blank_as_null, read_dates=read_dates
        )
