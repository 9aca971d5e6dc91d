"""Pure-Python reference implementation of the cell rules, used to verify the Spark expressions."""

import math
import re
from datetime import datetime

from sheetwright.schema import FIELDS

_DATE_PATTERNS = (
    r"(?P<year>[0-9]{4})-(?P<month>#)-(?P<day>#| [0-9])(\s+(?P<hour>#):(?P<minute>#):(?P<second>#))?",
    r"(?P<month>#)/(?P<day>#| [0-9])/(?P<year>[0-9]{4})(\s+(?P<hour>#):(?P<minute>#))?",
)


def nan_to_none(cell):
    if isinstance(cell, dict):
        cell = next((value for value in cell.values() if value is not None), None)
    return None if isinstance(cell, float) and math.isnan(cell) else cell


def parse_date(cell) -> datetime | None:
    value = nan_to_none(cell)
    if not isinstance(value, str):
        return value if isinstance(value, datetime) else None
    for pattern in _DATE_PATTERNS:
        if match := re.fullmatch(pattern.replace("#", "[0-9]{1,2}"), value.strip()):
            try:
                return datetime(
                    **{
                        name: int(digits)
                        for name, digits in match.groupdict("0").items()
                    }
                )
            except ValueError:
                return None
    return None


def clean_text(cell) -> str:
    value = nan_to_none(cell)
    if date := parse_date(value):
        return date.isoformat(" ", "seconds")
    if isinstance(value, float) and value.is_integer():
        return str(int(value))
    return "" if value is None else str(value).strip()


def literal(cell) -> str:
    quoted = "N'" + clean_text(cell).replace("'", "''") + "'"
    return f"CAST({quoted} AS DATETIME)" if parse_date(cell) else quoted


def format_values_tuple(cells) -> str:
    return "(" + ", ".join(map(literal, cells)) + ")"


def row_tuple(row: dict) -> str:
    return format_values_tuple(row[name] for name in FIELDS)


def find_invalid_utf8_lines(content: bytes) -> list[tuple[int, int]]:
    """Return (line number, file offset of the first invalid byte) for each line that is not valid UTF-8."""
    invalid_lines, offset = [], 0
    for line_no, line in enumerate(content.split(b"\n"), 1):
        valid_prefix, *rest = re.split(
            "[\udc80-\udcff]", line.decode(errors="surrogateescape")
        )
        invalid_lines += (
            [(line_no, offset + len(valid_prefix.encode()))] if rest else []
        )
        offset += len(line) + 1
    return invalid_lines


def compute_encoding_report(content: bytes) -> tuple:
    invalid_lines = find_invalid_utf8_lines(content)
    first_error, status = (
        (invalid_lines[0], "refused") if invalid_lines else ((None, None), "ok")
    )
    return (
        len(content),
        content.count(b"\n") + 1,
        len(invalid_lines),
        *first_error,
        status,
    )
