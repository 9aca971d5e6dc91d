"""Build minimal .xlsx files. Each cell is a Python value, or a ``RawCell`` when a test needs raw XML."""

import io
import zipfile
from dataclasses import dataclass
from datetime import datetime, timedelta
from xml.sax.saxutils import escape, quoteattr

from sheetwright.schema import COLUMNS
from tests.helpers import VALID_ROW

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


@dataclass(frozen=True)
class RawCell:
    attributes: str
    body: str


def build_rule_workbook(codes, headers=COLUMNS, tab="InsertData") -> bytes:
    """Build a single-tab workbook with one valid row per HTS code.

    A code of None produces an empty row. Values are mapped to columns by trimmed header name.
    """
    values_by_header = dict(zip(COLUMNS, VALID_ROW.values()))
    rows = [
        (
            [
                (values_by_header | {"HTSNum": code}).get(name.strip(), "extra")
                for name in headers
            ]
            if code
            else []
        )
        for code in codes
    ]
    return build_workbook({tab: [list(headers), *rows]})


def build_workbook(
    tabs: dict[str, list[list] | str], shared=(), formats=(), date1904=False
) -> bytes:
    """Build an .xlsx file from a mapping of tab names to rows or raw sheet XML.

    Style 1 is a built-in date format. Styles 2 and up come from ``formats`` (custom codes or built-in IDs).
    """
    epoch = datetime(1904, 1, 1) if date1904 else datetime(1899, 12, 30)
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{i}" r:id="r{i}"/>'
        for i, name in enumerate(tabs)
    )
    # Number the parts in reverse so that readers must resolve each tab through the relationships.
    paths = [f"worksheets/sheet{len(tabs) - i}.xml" for i in range(len(tabs))]
    relationships = [
        *(("worksheet", path) for path in paths),
        ("styles", "/xl/styles.xml"),
        ("sharedStrings", "strings.xml"),
    ]
    parts = {
        "_rels/.rels": _build_relationships_xml(
            [("officeDocument", "xl/workbook.xml")]
        ),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(relationships),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELS_NS}"><workbookPr date1904="{int(date1904)}"/>'
        f"<sheets>{sheets_xml}</sheets></workbook>",
        "xl/styles.xml": _build_styles_xml([0, 22, *formats]),
        "xl/strings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{"".join(f"<si>{item}</si>" for item in shared)}</sst>',
    }
    for path, rows in zip(paths, tabs.values()):
        rows_xml = (
            rows
            if isinstance(rows, str)
            else "".join(_row(i, row, epoch) for i, row in enumerate(rows, 1))
        )
        parts[f"xl/{path}"] = (
            f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def _build_relationships_xml(relationships) -> str:
    elements = (
        f'<Relationship Id="r{i}" Type="{_DOCUMENT_RELS_NS}/{rel_type}" Target="{path}"/>'
        for i, (rel_type, path) in enumerate(relationships)
    )
    return (
        f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{"".join(elements)}</Relationships>'
    )


def _build_styles_xml(formats) -> str:
    format_ids = [
        code if isinstance(code, int) else 164 + i for i, code in enumerate(formats)
    ]
    custom_formats = (
        f'<numFmt numFmtId="{i}" formatCode={quoteattr(code)}/>'
        for i, code in zip(format_ids, formats)
        if i != code
    )
    styles_xml = "".join(f'<xf numFmtId="{i}"/>' for i in format_ids)
    return f'<styleSheet xmlns="{_SPREADSHEET_NS}"><numFmts>{"".join(custom_formats)}</numFmts><cellXfs>{styles_xml}</cellXfs></styleSheet>'


def _row(row_no: int, values: list, epoch: datetime) -> str:
    cells = (
        (chr(ord("A") + i), _to_raw_cell(value, epoch))
        for i, value in enumerate(values)
        if value is not None
    )
    cells_xml = "".join(
        f'<c r="{col_letter}{row_no}" {cell.attributes}>{cell.body}</c>'
        for col_letter, cell in cells
    )
    return f'<row r="{row_no}">{cells_xml}</row>'


def _to_raw_cell(value, epoch: datetime) -> RawCell:
    match value:
        case RawCell():
            return value
        case str():
            return RawCell(
                't="inlineStr"', f'<is><t xml:space="preserve">{escape(value)}</t></is>'
            )
        case bool():
            return RawCell('t="b"', f"<v>{int(value)}</v>")
        case datetime():
            return RawCell('s="1"', f"<v>{(value - epoch) / timedelta(days=1)}</v>")
    return RawCell("", f"<v>{value}</v>")
