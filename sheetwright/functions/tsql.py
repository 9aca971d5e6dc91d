"""Formatting of T-SQL identifiers and literals."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, concat_ws, lit, regexp_replace

from sheetwright.functions.fragments import SqlExpr, string, wrap_text

# A list of column names, or a mapping from Spark column names to the names used in worksheets and the database.
Columns = Sequence[str] | Mapping[str, str]


def external_column_names(columns: Columns) -> list[str]:
    """Return the column names used in worksheets and the database."""
    return list(columns.values() if isinstance(columns, Mapping) else columns)


def format_column_list(columns: Columns) -> str:
    """Format the columns as ``[a], [b]``, escaping closing brackets by doubling them."""
    return ", ".join(
        "[" + name.replace("]", "]]") + "]" for name in external_column_names(columns)
    )


def unescaped_string_literal(text: SqlExpr) -> SqlExpr:
    """Wrap text in ``N'...'`` without escaping. The text must not contain single quotes."""
    return wrap_text("N'", text, "'")


def string_literal(text: SqlExpr) -> SqlExpr:
    """Wrap text in ``N'...'``, doubling single quotes. T-SQL has no other escape sequences."""
    quote, escaped_quote = string("'"), string("''")
    return unescaped_string_literal(f"replace({text}, {quote}, {escaped_quote})")


def datetime_literal(text: SqlExpr) -> SqlExpr:
    return wrap_text("CAST(N'", text, "' AS DATETIME)")


def binary_collated_text(column: str) -> str:
    """Build T-SQL that coalesces a text column to the empty string and forces comparison by code point."""
    return f"COALESCE({column}, N'') COLLATE Latin1_General_BIN2"


def exact_match_predicate(left: str, right: str) -> str:
    """Build a T-SQL predicate that compares two text columns as Spark does.

    Lengths are compared too, because even a binary collation ignores trailing spaces.
    """
    lengths_match = " = ".join(
        f"DATALENGTH(COALESCE({column}, N''))" for column in (left, right)
    )
    return f"{binary_collated_text(left)} = {binary_collated_text(right)}\n      AND {lengths_match}"


def format_values_tuple(literals: Iterable[Column]) -> Column:
    """Format literals as ``(v1, v2)``. The literals must not be null."""
    return concat(lit("("), concat_ws(", ", *literals), lit(")"))


def sanitize_comment(text: Column) -> Column:
    """Collapse free text to a single line so that it cannot break out of a ``--`` comment."""
    return coalesce(
        regexp_replace(text, r"[\p{IsWhite_Space}\p{Cc}]+", " "), lit("(untitled)")
    )
