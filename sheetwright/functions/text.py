"""String helpers for trimming, digit checks, templating and natural sorting."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat,
    format_string,
    length,
    lit,
    ltrim,
    regexp_extract_all,
    transform,
    when,
)

from sheetwright.functions.fragments import SqlExpr, string

# Unicode whitespace and the separators U+001C to U+001F. Spark's built-in trim removes only ASCII spaces.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"


def trim(text: SqlExpr) -> SqlExpr:
    return f"btrim({text}, {string(WHITESPACE)})"


def is_white(text: SqlExpr) -> SqlExpr:
    """Check whether the text is empty or all whitespace. Skips the trim if it starts with a visible ASCII character."""
    return f"(({text} < '!' OR {text} > '~') AND {trim(text)} = '')"


def trim_whitespace(text: Column) -> Column:
    return btrim(text, lit(WHITESPACE))


def is_digits(text: Column) -> Column:
    """Check whether the text consists only of one or more ASCII digits. A trailing newline does not match."""
    return text.rlike(r"\A[0-9]+\z")


def render_template(template: str, **values: Column | str) -> Column:
    """Replace each ``{name}`` placeholder in the template with a constant or a column value."""
    parts = []
    for text, name, _, _ in Formatter().parse(template):
        parts += (
            [lit(text)]
            if name is None
            else [lit(text), lit(values[name]).cast("string")]
        )
    return concat(*parts)


def natural_sort_key(name: Column) -> Column:
    """Return a sort key that compares digit runs numerically, so ``batch_2`` sorts before ``batch_10``.

    Each run is stripped of leading zeros and prefixed with its length, so runs may be of any length.
    """

    def encode_segment(segment: Column) -> Column:
        digits = ltrim(segment, lit("0"))
        return when(
            is_digits(segment), format_string("%010d%s", length(digits), digits)
        ).otherwise(segment)

    segments = regexp_extract_all(name, lit("[0-9]+|[^0-9]+"), 0)
    return array_join(transform(segments, encode_segment), "")
