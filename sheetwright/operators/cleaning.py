"""DataFrame-level cleaning of blanks, codes and dates."""

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr, lit, when

from sheetwright.functions.cells import Cell, map_cells
from sheetwright.functions.fragments import identifier

# The default NA values in pandas. They are treated as ordinary text unless the caller opts in,
# because NA is also a country code.
DEFAULT_NA_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def blank_to_null(
    rows: DataFrame, columns: Iterable[str], na_tokens: Collection[str] = ()
) -> DataFrame:
    """Replace blank values and strings in ``na_tokens`` with null, preserving column types."""
    return map_cells(rows, columns, lambda cell: cell.unless_blank(na_tokens))


def clean_text(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Normalize values to text so that different representations of the same value compare equal."""
    return map_cells(rows, columns, Cell.clean_text)


def normalize_codes(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Convert codes to text, undoing spreadsheet float coercion (``850132.0`` to ``850132``). Blanks become null."""
    return map_cells(rows, columns, Cell.trimmed_text)


def parse_dates(
    rows: DataFrame, columns: Collection[str], count_column: str | None = None
) -> DataFrame:
    """Parse values as dates and format them as ``YYYY-MM-DD HH:MM:SS``. Unparseable values become null.

    If ``count_column`` is set, it holds the number of non-blank values in each row that failed to parse.
    """
    if count_column is None:
        return map_cells(rows, columns, Cell.date_text)
    parsed = map_cells(
        rows.withColumn(count_column, count_blanks(rows, columns)),
        columns,
        Cell.date_text,
    )
    n_nulls = " + ".join(f"int({identifier(name)} IS NULL)" for name in columns)
    return parsed.withColumn(
        count_column, expr(f"{n_nulls} - {identifier(count_column)}")
    )


def count_blanks(rows: DataFrame, columns: Iterable[str]) -> Column:
    return expr(
        " + ".join(f"int({Cell.of(rows, name).is_blank()})" for name in columns)
    )


def all_blank(rows: DataFrame, columns: Iterable[str]) -> Column:
    return expr(" AND ".join(Cell.of(rows, name).is_blank() for name in columns))


def drop_blank(rows: DataFrame, column: str) -> DataFrame:
    """Drop rows where ``column`` is blank."""
    return rows.where(f"NOT {Cell.of(rows, column).is_blank()}")


def filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter rows without predicate pushdown, which would evaluate expensive computed columns twice."""
    return rows.withColumn("_kept", explode(when(condition, array(lit(True))))).drop(
        "_kept"
    )
