"""Minimal .xlsx (ECMA-376) parser for reading typed cell values from a single file within a task."""

import io
import lzma
import math
import posixpath
import re
import struct
import zipfile
import zlib
from collections import deque
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, time, timedelta
from typing import NamedTuple
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

CellValue = str | float | datetime | bool

# Raised by the zip and XML libraries for corrupt, encrypted or non-xlsx files. Caught only around calls into them.
_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)
_CHUNK_BYTES = 1 << 16

# Maximum worksheet dimensions allowed by the format, which bound the work done per workbook.
MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384

# Built-in date and time number formats, including the East Asian ones.
_DATE_FORMAT_IDS = frozenset(
    [*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)]
)

# In a custom format: quoted text, escaped and padding characters, and bracketed colours, conditions and locales.
_FORMAT_LITERAL_PATTERN = re.compile(
    r'"[^"]*"|[\\_*].|\[(?!(?:h+|m+|s+)\])[^\]]*\]', re.IGNORECASE
)
_DATE_CODE_PATTERN = re.compile("[dmyhs]", re.IGNORECASE)

# Characters that are invalid in XML are escaped as _xHHHH_; surrogates are not unescaped.
_ESCAPED_CHARACTER_PATTERN = re.compile("_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")

_EPOCH_1900 = datetime(1899, 12, 30)
_EPOCH_1904 = datetime(1904, 1, 1)
# Excel's 1900 leap year bug: serial 60 is the nonexistent date 29 February 1900.
_PHANTOM_LEAP_DAY = 60
_MILLISECONDS_PER_DAY = 86_400_000


class UnreadableWorkbookError(Exception):
    """Raised when the content is not a valid .xlsx file."""


class Row(NamedTuple):
    """A row's values by column index. ``lost`` lists columns whose date-formatted number overflows the year 9999."""

    number: int
    values: dict[int, CellValue]
    lost: list[int]


class Workbook:
    """Streaming reader for one .xlsx file. Only the compressed bytes and shared strings are held in memory."""

    def __init__(self, content: bytes) -> None:
        with _reraise_as_unreadable(*_ARCHIVE_ERRORS):
            self._archive = zipfile.ZipFile(io.BytesIO(content))
        self._unchecked = set(self._archive.namelist())
        with _reraise_as_unreadable(KeyError):
            workbook_path = dict(self._relations("").values())["officeDocument"]
            workbook_xml = self._parse(workbook_path)
            relationships = self._relations(workbook_path)
            self._tab_paths = dict(_iter_worksheets(workbook_xml, relationships))
        parts = dict(relationships.values())
        is_1904 = any(
            options.get("date1904") in ("1", "true")
            for options in workbook_xml.iterfind("{*}workbookPr")
        )
        self._epoch = _EPOCH_1904 if is_1904 else _EPOCH_1900
        self._ns = workbook_xml.tag.removesuffix("workbook")
        shared_strings = (
            self._children(parts["sharedStrings"], "*")
            if "sharedStrings" in parts
            else ()
        )
        self._strings = [self._rich_text(item) for item in shared_strings]
        with _reraise_as_unreadable(KeyError, ValueError):
            self._date_styles = (
                _date_styles(self._parse(parts["styles"]))
                if "styles" in parts
                else set()
            )

    @property
    def tabs(self) -> list[str]:
        return list(self._tab_paths)

    def rows(self, tab: str) -> Iterator[Row]:
        """Lazily yield each row that has a value or an out-of-range date. Row and column indices are 0-based.

        Formulas return their cached value. Empty strings and error cells are treated as missing.
        """
        row_tag, prev_row_no = f"{self._ns}row", -1
        for element in self._children(self._tab_paths[tab], "*/{*}sheetData"):
            if element.tag != row_tag:
                continue
            try:
                row = self._row(element, prev_row_no + 1)
            except (ValueError, IndexError) as error:
                raise UnreadableWorkbookError(
                    f"A malformed number or reference after row {prev_row_no + 1}"
                ) from error
            if not prev_row_no < row.number < MAX_ROWS:
                raise UnreadableWorkbookError(
                    f"Row {row.number + 1} is out of order or outside a worksheet"
                )
            prev_row_no = row.number
            if row.values or row.lost:
                yield row

    def check_rest(self) -> None:
        """Verify the checksums of the archive parts that have not been fully read."""
        for path in sorted(self._unchecked):
            deque(self._chunks(path), maxlen=0)

    def _row(self, element: Element, default_row_no: int) -> Row:
        row = Row(int(element.get("r", default_row_no + 1)) - 1, {}, [])
        col_no = -1
        for cell in element.findall(f"{self._ns}c"):
            address = cell.get("r")
            col_no = _parse_column_index(address) if address else col_no + 1
            try:
                value = self._value(cell)
            except OverflowError:
                row.lost.append(col_no)
                continue
            if value is not None and value != "":
                row.values[col_no] = value
        return row

    def _value(self, cell: Element) -> CellValue | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(map(self._rich_text, cell.findall(f"{self._ns}is")))
        raw_value = cell.findtext(f"{self._ns}v")
        if not raw_value:
            return None
        match cell_type:
            case "s":
                return self._strings[int(raw_value)]
            case "n":
                if math.isnan(number := float(raw_value)):
                    return None
                return (
                    self._from_serial(number)
                    if cell.get("s", "0") in self._date_styles
                    else number
                )
            case "str":
                return _unescape(raw_value)
            case "b":
                return raw_value in ("1", "true")
            case "d":
                return _parse_iso_datetime(raw_value)
        return None

    def _from_serial(self, serial: float) -> CellValue:
        """Convert a serial date to a datetime, or ``HH:MM:SS`` if below 1. Raise ``OverflowError`` if out of range."""
        days = math.floor(serial)
        # Floating-point error puts 23:59:59 off by microseconds, so round before truncating to seconds.
        time_of_day = timedelta(
            seconds=round((serial - days) * _MILLISECONDS_PER_DAY) // 1000
        )
        if self._epoch == _EPOCH_1900 and days < _PHANTOM_LEAP_DAY:
            days += 1
        return (
            f"{self._epoch + time_of_day:%H:%M:%S}"
            if serial < 1
            else self._epoch + timedelta(days) + time_of_day
        )

    def _rich_text(self, item: Element) -> str:
        """Concatenate plain text and rich text runs, excluding phonetic guides."""
        runs = (
            run.findtext(f"{self._ns}t", "")
            for run in (item, *item.findall(f"{self._ns}r"))
        )
        return _unescape("".join(runs))

    def _relations(self, part: str) -> dict[str, tuple[str, str]]:
        """Map each of a part's relationship IDs to its type and target path in the archive."""
        folder, name = posixpath.split(part)
        return {
            relationship.attrib["Id"]: (
                relationship.attrib["Type"].rpartition("/")[2],
                posixpath.normpath(
                    posixpath.join("/", folder, relationship.attrib["Target"])
                ).lstrip("/"),
            )
            for relationship in self._parse(
                posixpath.join(folder, "_rels", f"{name}.rels")
            )
        }

    def _parse(self, path: str) -> Element:
        content = b"".join(self._chunks(path))
        with _reraise_as_unreadable(*_ARCHIVE_ERRORS):
            return ElementTree.fromstring(content)

    def _children(self, path: str, parent_xpath: str) -> Iterator[Element]:
        """Stream the children of the element at ``parent_xpath``, removing each from the tree once fully parsed."""
        builder = ElementTree.TreeBuilder()
        document = builder.start("document", {})
        parser = ElementTree.XMLParser(target=builder)
        for chunk in self._chunks(path):
            with _reraise_as_unreadable(*_ARCHIVE_ERRORS):
                parser.feed(chunk)
            for parent in document.findall(parent_xpath):
                parsed_children, parent[:] = parent[:-1], parent[-1:]
                yield from parsed_children
        with _reraise_as_unreadable(*_ARCHIVE_ERRORS):
            parser.close()
        yield from document.findall(f"{parent_xpath}/*")

    def _chunks(self, path: str) -> Iterator[bytes]:
        with _reraise_as_unreadable(*_ARCHIVE_ERRORS), self._archive.open(path) as part:
            while chunk := part.read(_CHUNK_BYTES):
                yield chunk
        self._unchecked.discard(path)


@contextmanager
def _reraise_as_unreadable(*errors: type[Exception]) -> Iterator[None]:
    try:
        yield
    except errors as error:
        raise UnreadableWorkbookError(str(error)) from error


def _iter_worksheets(
    workbook_xml: Element, relationships: dict[str, tuple[str, str]]
) -> Iterator[tuple[str, str]]:
    """Yield the name and archive path of each worksheet, skipping other tab types."""
    for sheet in workbook_xml.iterfind("{*}sheets/{*}sheet"):
        attributes = {name.rpartition("}")[2]: value for name, value in sheet.items()}
        sheet_type, path = relationships[attributes["id"]]
        if sheet_type == "worksheet":
            yield _unescape(attributes["name"]), path


def _date_styles(styles: Element) -> set[str]:
    """Return the indices of date and time cell styles, as strings that match a cell's ``s`` attribute."""
    format_codes = {
        int(fmt.attrib["numFmtId"]): fmt.attrib["formatCode"]
        for fmt in styles.iterfind("{*}numFmts/{*}numFmt")
    }

    def is_date_format(format_id: int) -> bool:
        if format_id in format_codes:
            return bool(
                _DATE_CODE_PATTERN.search(
                    _FORMAT_LITERAL_PATTERN.sub("", format_codes[format_id])
                )
            )
        return format_id in _DATE_FORMAT_IDS

    cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        str(index)
        for index, style in cell_styles
        if is_date_format(int(style.get("numFmtId", 0)))
    }


def _parse_iso_datetime(text: str) -> CellValue:
    text = text.removesuffix("Z")
    if "-" not in text:
        return f"{time.fromisoformat(text):%H:%M:%S}"
    return datetime.fromisoformat(text).replace(microsecond=0, tzinfo=None)


def _parse_column_index(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789").upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    if not 1 <= number <= MAX_COLUMNS:
        raise ValueError(f"Cell {address} lies outside a worksheet")
    return number - 1


def _unescape(text: str) -> str:
    return (
        _ESCAPED_CHARACTER_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )
