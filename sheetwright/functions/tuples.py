"""Parsing of VALUES tuples in existing SQL text.

A *tuple line* starts with ``(``, optionally preceded by spaces, tabs and at most one comma. A *complete tuple* has
one value per column: ``N'...'``, ``CAST(N'...' AS DATETIME)`` or ``NULL``, or an integer in the RowId column.
All regex quantifiers are possessive, which avoids backtracking and recursion on long text.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    instr,
    length,
    lit,
    overlay,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    when,
)

ROW_ID_COLUMN = "RowId"

_LINE_PREFIX_PATTERN = r"\A[ \t]*+,?+[ \t]*+"
_UNCLOSED_STRING_PATTERN = r"'[^']*+(?:''[^']*+)*+"
_VALUE_PATTERN = rf"(?:N{_UNCLOSED_STRING_PATTERN}'|CAST\(N{_UNCLOSED_STRING_PATTERN}' AS DATETIME\)|NULL)"
_ROW_ID_PATTERN = r"[0-9]++"


def is_tuple_line(line: Column) -> Column:
    return line.rlike(rf"{_LINE_PREFIX_PATTERN}\(")


def has_leading_comma(line: Column) -> Column:
    return line.rlike(r"\A[ \t]*+,")


def extract_leading_tuple(line: Column, columns: Iterable[str]) -> Column:
    """Extract the complete tuple at the start of a tuple line, or the empty string if there is none."""
    return regexp_extract(
        line, f"{_LINE_PREFIX_PATTERN}({_build_tuple_pattern(columns)})", 1
    )


def find_tuples(text: Column, columns: Iterable[str]) -> Column:
    """Extract all non-overlapping complete tuples from the text, left to right. Tuples may span lines."""
    return regexp_extract_all(text, lit(_build_tuple_pattern(columns)), 0)


def split_on_tuples(text: Column, columns: Iterable[str]) -> Column:
    """Split the text on its complete tuples, returning n + 1 segments for n tuples."""
    return split(text, _build_tuple_pattern(columns))


def extract_value_tokens(complete_tuple: Column) -> Column:
    """Extract one token per value of a complete tuple. Use ``token_value`` to parse each token."""
    return regexp_extract_all(
        complete_tuple, lit(f"{_UNCLOSED_STRING_PATTERN}'|NULL|{_ROW_ID_PATTERN}"), 0
    )


def token_value(token: Column) -> Column:
    """Parse a token into its unquoted and unescaped text, the digits of a RowId, or null for ``NULL``."""
    unquoted = replace(token.substr(lit(2), length(token) - 2), lit("''"), lit("'"))
    return when(token.startswith("'"), unquoted).when(token != "NULL", token)


def insert_row_id(text: Column, row_id: Column) -> Column:
    """Insert the row id as the first value of the tuple that starts at the first ``(`` in the text."""
    return overlay(
        text, concat(row_id.cast("string"), lit(", ")), instr(text, "(") + 1, 0
    )


def _build_tuple_pattern(columns: Iterable[str]) -> str:
    return (
        r"\("
        + ", *+".join(
            _ROW_ID_PATTERN if name == ROW_ID_COLUMN else _VALUE_PATTERN
            for name in columns
        )
        + r"\)"
    )
