"""Match headers to required column names, in DataFrame schemas and in worksheets stored as one row per cell.

A header must equal the column name after trimming. Case and internal whitespace matter; column order does not.

A *grid* table has one row per cell: the worksheet key columns, ``row_no`` (0 is the header row),
``col_no`` and ``cell``. A position without a row is a missing cell.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from sheetwright.functions.cells import Cell, ColumnError, cell_column
from sheetwright.functions.fragments import SqlExpr, identifier, string
from sheetwright.operators.joins import lookup_join
from sheetwright.operators.tasks import distribute_work

_ROWS_PER_BLOCK = 65_536


def normalize_headers(rows: DataFrame) -> DataFrame:
    """Trim the column names."""
    return rows.toDF(*(name.strip() for name in rows.columns))


def select_contract(
    rows: DataFrame, columns: Iterable[str], keep: Iterable[str] = ()
) -> DataFrame:
    """Select ``keep`` followed by ``columns``, in order, and drop all other columns.

    Raises an error naming the column if one is missing or ambiguous, or if one of ``columns`` cannot be rendered as
    a SQL literal.
    """
    columns = list(columns)
    required = list(
        dict.fromkeys([*(name for name in keep if name not in columns), *columns])
    )
    if missing := [name for name in required if name not in rows.columns]:
        raise ColumnError(f"Missing column: {', '.join(missing)}")
    if duplicates := [name for name in required if rows.columns.count(name) > 1]:
        raise ColumnError(f"Repeated column: {', '.join(duplicates)}")
    # Spark resolves names case-insensitively, so rename extra columns by position to avoid ambiguous references.
    renamed = rows.toDF(
        *(
            name if name in required else f"_extra_{i}"
            for i, name in enumerate(rows.columns)
        )
    )
    selected = renamed.selectExpr(*map(identifier, required))
    for name in columns:
        Cell.of(selected, name)
    return selected


def header_error_columns(
    match_counts: Sequence[SqlExpr], columns: Sequence[str]
) -> dict[str, Column]:
    """Build comma-separated ``missing_columns`` and ``repeated_columns`` from each name's header match count."""

    def list_names_where(condition: str) -> Column:
        exprs = ", ".join(
            f"if({count} {condition}, {string(name)}, NULL)"
            for count, name in zip(match_counts, columns)
        )
        return expr(f"concat_ws(',', {exprs})")

    return {
        "missing_columns": list_names_where("= 0"),
        "repeated_columns": list_names_where("> 1"),
    }


def extract_grid_headers(
    grid: DataFrame, columns: Sequence[str], sheet_key: Sequence[str]
) -> DataFrame:
    """Return one row per worksheet column, with its ``header`` and 1-based ``column_position`` in ``columns``."""
    join_keys = [*sheet_key, "col_no"]
    return (
        grid.select(*join_keys)
        .distinct()
        .join(extract_header_cells(grid, columns, sheet_key), join_keys, "left")
    )


def check_grid_headers(
    grid: DataFrame, columns: Sequence[str], sheet_key: Sequence[str]
) -> DataFrame:
    """Return ``is_valid``, ``missing_columns``, ``repeated_columns`` and ``n_extra`` for each worksheet's headers."""
    headers = extract_header_cells(grid, columns, sheet_key).unionByName(
        grid.select(*sheet_key), allowMissingColumns=True
    )
    match_counts = [
        f"count_if(column_position = {position})"
        for position in range(1, len(columns) + 1)
    ]
    summary = headers.groupBy(*sheet_key).agg(
        *(
            column.alias(name)
            for name, column in header_error_columns(match_counts, columns).items()
        ),
        expr("count_if(header IS NOT NULL AND column_position IS NULL) AS n_extra"),
    )
    is_valid = expr("missing_columns = '' AND repeated_columns = '' AS is_valid")
    return summary.select(
        *sheet_key, is_valid, "missing_columns", "repeated_columns", "n_extra"
    )


def pivot_grid_to_rows(
    grid: DataFrame,
    valid_sheets: DataFrame,
    columns: Sequence[str],
    sheet_key: Sequence[str],
) -> DataFrame:
    """Pivot the valid worksheets into one table with a cell column per name, regardless of source column order.

    Row numbers run from 1 to the last row with a cell in any column, so empty rows in between are preserved.
    """
    data_cells = grid.filter("row_no >= 1").filter(
        ~cell_column(grid, "cell", Cell.is_missing)
    )
    positions = (
        extract_header_cells(grid, columns, sheet_key)
        .filter("column_position IS NOT NULL")
        .drop("header")
    )
    mapped_cells = lookup_join(
        data_cells,
        positions.join(valid_sheets, list(sheet_key), "left_semi"),
        [*sheet_key, "col_no"],
    )
    extents = data_cells.groupBy(*sheet_key).agg(F.max("row_no").alias("last_row"))
    row_numbers = _generate_row_numbers(
        extents.join(valid_sheets, list(sheet_key), "left_semi"), sheet_key
    )
    entries = (
        "collect_list(struct(column_position, cell)) FILTER (WHERE cell IS NOT NULL)"
    )
    return (
        mapped_cells.unionByName(row_numbers, allowMissingColumns=True)
        .groupBy(*sheet_key, "row_no")
        .agg(expr(f"map_from_entries({entries}) AS cells"))
        .selectExpr(
            *sheet_key,
            "row_no",
            *(f"cells[{i}] AS {identifier(name)}" for i, name in enumerate(columns, 1)),
        )
    )


def extract_header_cells(
    grid: DataFrame, columns: Sequence[str], sheet_key: Sequence[str]
) -> DataFrame:
    """Like ``extract_grid_headers``, but only for columns that have a cell in the header row."""
    header = cell_column(grid, "cell", Cell.trimmed_text).alias("header")
    position = f"int(nullif(array_position(array({', '.join(map(string, columns))}), header), 0))"
    return (
        grid.filter("row_no = 0")
        .select(*sheet_key, "col_no", header)
        .withColumn("column_position", expr(position))
    )


def _generate_row_numbers(extents: DataFrame, sheet_key: Sequence[str]) -> DataFrame:
    """Generate row numbers 1 to ``last_row`` per worksheet, in blocks so large worksheets are split across tasks."""
    blocks = extents.selectExpr(
        "*", f"explode(sequence(1L, last_row, {_ROWS_PER_BLOCK})) AS first_row"
    )
    row_no_expr = f"explode(sequence(first_row, least(last_row, first_row + {_ROWS_PER_BLOCK - 1}))) AS row_no"
    return distribute_work(blocks, *sheet_key, "first_row").selectExpr(
        *sheet_key, row_no_expr
    )
