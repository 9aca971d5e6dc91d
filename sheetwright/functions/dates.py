"""Strict date parsing and formatting. All values are wall-clock times, independent of the session time zone."""

from sheetwright.functions.fragments import SqlExpr, case_when, string
from sheetwright.functions.text import WHITESPACE_PATTERN, trim
from sheetwright.schema import OPEN_END_DATE

OPEN_END_TIMESTAMP: SqlExpr = f"TIMESTAMP_NTZ '{OPEN_END_DATE}'"

# Supported formats: Y-M-D h:m:s, Y-M-D, M/D/Y h:m and M/D/Y. A single-digit day may be padded with one leading space.
_YEAR = r"((?!0000)\d{4})"
_MONTH = r"(\d\d?)"
_DAY = r"(?: (?!\d\d))?(\d\d?)"
_DASH_DATE_PATTERN = (
    rf"{_YEAR}-{_MONTH}-{_DAY}(?:{WHITESPACE_PATTERN}+(\d\d?:\d\d?:\d\d?))?"
)
_SLASH_DATE_PATTERN = rf"{_MONTH}/{_DAY}/{_YEAR}(?:{WHITESPACE_PATTERN}+(\d\d?:\d\d?))?"
_DATE_PATTERN = string(rf"\A(?:{_DASH_DATE_PATTERN}|{_SLASH_DATE_PATTERN})\z")
_CLEAN_DATE_PATTERN = string(rf"\A{_YEAR}-\d\d-\d\d \d\d:\d\d:\d\d\z")

# Rewrites either format as Y-M-D plus a time; the capture groups of the unmatched format are empty.
_YEAR_FIRST_REPLACEMENT = string("$1$7-$2$5-$3$6 $4$8")


def timestamp_text(timestamp: SqlExpr) -> SqlExpr:
    """Format as ``YYYY-MM-DD HH:MM:SS``, truncating fractional seconds.

    Nearly every rule is open-ended, so ``OPEN_END_DATE`` is checked first as a fast path.
    """
    return f"if({timestamp} = {OPEN_END_TIMESTAMP}, '{OPEN_END_DATE}', substr(string({timestamp}), 1, 19))"


def millisecond_text(timestamp: SqlExpr) -> SqlExpr:
    """Format like ``timestamp_text``, appending ``.SSS`` unless the milliseconds are zero."""
    milliseconds = f"concat('.', rpad(substr(string({timestamp}), 21, 3), 3, '0'))"
    return f"concat({timestamp_text(timestamp)}, replace({milliseconds}, '.000', ''))"


def is_date_text(clean_text: SqlExpr) -> SqlExpr:
    """Check whether a cell's clean text is a valid date."""
    matches_format = f"{clean_text} RLIKE {_CLEAN_DATE_PATTERN}"
    return f"({clean_text} = '{OPEN_END_DATE}' OR ({matches_format} AND try_cast({clean_text} AS TIMESTAMP_NTZ) IS NOT NULL))"


def parsed_date_text(text: SqlExpr) -> SqlExpr:
    """Normalize text in a supported date format to ``YYYY-MM-DD HH:MM:SS``; return null for any other text.

    The regex validates the format and the cast validates the calendar date. Text without a separator skips both.
    """
    matches_format = f"(contains({text}, '-') OR contains({text}, '/')) AND {trim(text)} RLIKE {_DATE_PATTERN}"
    parsed = f"try_cast(regexp_replace({trim(text)}, {_DATE_PATTERN}, {_YEAR_FIRST_REPLACEMENT}) AS TIMESTAMP_NTZ)"
    return case_when(
        [(f"{text} = '{OPEN_END_DATE}'", text), (matches_format, f"string({parsed})")]
    )
