"""Small versions of the standard tables in which nearly every row is an edge case.

All data is synthetic, including the malformed and SQL-like strings.
"""

import random
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

from sheetwright.schema import (
    CELL_SCHEMA,
    COLUMNS,
    DATE_FIELDS,
    FIELDS,
    SHEET_ROWS_SCHEMA,
    TARIFF_RULES_SCHEMA,
)
from tests.helpers import (
    END,
    INSERT_PREFIX,
    START,
    cell,
    make_sheet_row,
    make_stored_rule,
    valid_tuple,
)
from tests.xlsx_builder import build_rule_workbook

BLANK_VALUES = [None, {}, nan, "", " ", " \t\n", "\xa0\u3000", "\x1c\x85"]
NUMBERS = [
    0.0,
    -0.0,
    -7.0,
    1.0,
    417.0,
    12345.0,
    1234567.0,
    8501.32,
    23456789.5,
    1e-4,
    2e-5,
    1e20,
    1e23,
    inf,
    -inf,
]
TEXT_VALUES = [
    "NA",
    "NULL",
    "n/a",
    " NA",
    "417",
    "0101",
    "4417.10",
    "４４１７",
    "qb",
    "QB ",
    "\u200b",
    "True",
    "𝔘 暫定枠",
]
SQL_LIKE_STRINGS = [
    " O'Brien ",
    "a\nb\r",
    "x');--",
    ",(N'",
    "a\\\nb",
    "$(name)",
    "a\ngo\nb",
    "q'" * 3000,
    "é" * 70_000,
]
DATE_STRINGS = [
    "2026-05-01",
    "5/1/2026",
    " 2026-5- 1\xa00:0:0",
    "3/8/2026  2:30",
    "1582-10-10",
    "0001-01-01",
    "12/31/9999",
]
INVALID_DATE_STRINGS = [
    "2026-02-30 00:00:00",
    "0000-01-01 00:00:00",
    "2026-05-01 24:00:00",
    "2026-05-01 23:59:60",
    "5/ 11/2026",
]
TIMESTAMPS = [
    START,
    START + timedelta(microseconds=1),
    datetime(2026, 3, 8, 2, 30, 0, 120_500),
    datetime(1900, 1, 1),
]
END_TIMESTAMPS = [
    END,
    END + timedelta(milliseconds=997),
    datetime(9999, 12, 31),
    datetime(1, 1, 1),
    datetime(2026, 4, 30, 23, 59),
]
CELL_VALUES = [
    *BLANK_VALUES,
    *NUMBERS,
    *TEXT_VALUES,
    *SQL_LIKE_STRINGS,
    *DATE_STRINGS,
    *INVALID_DATE_STRINGS,
    *TIMESTAMPS,
    *END_TIMESTAMPS,
    "9999-12-31 23:59:59",
    True,
    False,
]

_CODES = [441710, 441711, 441712, 441713, 12345]
_TUPLES = [
    *map(
        valid_tuple,
        [*_CODES, "it''s", "a), (N''b", ",(N''", "NULL", ");", "暫定枠", "x''" * 3000],
    ),
    valid_tuple().replace("N'')", "NULL)"),
    valid_tuple().replace(", ", ","),
    valid_tuple().replace(", ", ",   "),
]
_MALFORMED_TUPLES = [
    valid_tuple()[:40],
    "(N'a')",
    "(N'extra', " + valid_tuple()[1:],
    valid_tuple().replace(", ", " , "),
    "(",
]
_FILE_NAMES = [
    *(f"batch_{n}.sql" for n in (0, 1, 2, 10, 11, "00", "09", "9" * 18, "9" * 19)),
    *(
        "Batch_3.sql",
        "batch_2 - Copy.sql",
        "_prologue.sql",
        ".hidden",
        "old/batch_0.sql",
        "é 100%+[1].txt",
        "7",
        "a.gz",
    ),
]


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    grid_schema = pa.schema(
        {
            "grid_id": pa.int64(),
            "row_no": pa.int64(),
            "col_no": pa.int32(),
            "cell": to_arrow_type(CELL_SCHEMA),
        }
    )
    tables = {
        "sheet_rows": (_generate_sheet_rows(rng), to_arrow_schema(SHEET_ROWS_SCHEMA)),
        "tariff_rules": (
            _generate_tariff_rules(rng),
            to_arrow_schema(TARIFF_RULES_SCHEMA),
        ),
        "grid_cells": (_generate_grid_cells(rng), grid_schema),
        "sheets": (_sheets(rng), None),
        "work_items": (_generate_work_items(), None),
        "heading_criteria": (_generate_heading_criteria(rng), None),
        "workbooks": (_generate_workbooks(rng), None),
        "rows_lines": (_generate_rows_lines(rng), None),
        "script_files": (_generate_script_files(rng), None),
        "orders": (_generate_orders(rng), None),
    }
    for name, (rows, schema) in tables.items():
        rows = list(rows)
        rng.shuffle(rows)
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def _generate_sheet_rows(rng):
    previous_sheets = [[]]
    for sheet_id in [*range(-2, 40), 2**62]:
        row_overrides = list(rng.choice(previous_sheets)) if rng.random() < 0.5 else []
        for _ in range(rng.randint(0, 2) if row_overrides else rng.randint(1, 25)):
            code = (
                rng.choice([*_CODES, 500_000 + rng.randrange(200)])
                if sheet_id % 4
                else 600_000 + sheet_id % 100
            )
            edge_case_cells = {
                name: rng.choice(CELL_VALUES)
                for name in rng.sample(FIELDS, rng.choice([0, 0, 1, 1, 2, 10]))
            }
            blank_cells = (
                {name: rng.choice(BLANK_VALUES[:4]) for name in FIELDS}
                if rng.random() < 0.04
                else {}
            )
            row_overrides.append(
                {"htsnum": rng.choice([code, str(code)])}
                | (edge_case_cells | blank_cells if sheet_id % 4 else {})
            )
        previous_sheets.append(row_overrides)
        work_item_id = rng.choice([1, 1, 1, *range(2, 14)])
        saved_at = rng.choice([*TIMESTAMPS, END_TIMESTAMPS[-1]])
        for row_no, overrides in zip(
            sorted(rng.sample(range(1, 200), len(row_overrides))), row_overrides
        ):
            notes = rng.choice(
                [None, *(value for value in CELL_VALUES if isinstance(value, str))]
            )
            yield make_sheet_row(
                sheet_id, row_no, work_item_id, saved_at, notes, **overrides
            )


def _generate_tariff_rules(rng):
    texts = [
        None,
        "",
        " ",
        "441710\n",
        "441710.0",
        "44.17.10.0",
        "441710.00",
        ".",
        ".0",
        "012345",
        *TEXT_VALUES,
        *SQL_LIKE_STRINGS[:4],
    ]
    for _ in range(250):
        edge_case_fields = rng.sample(FIELDS, rng.choice([0, 1, 1, 2, 10]))
        overrides = {
            name: rng.choice(
                [None, *TIMESTAMPS, *END_TIMESTAMPS] if name in DATE_FIELDS else texts
            )
            for name in edge_case_fields
        }
        rule = make_stored_rule(
            rng.choice([None, 1, 1, 2, 3, 4, 99]),
            **{"htsnum": str(rng.choice(_CODES[:3]))} | overrides,
        )
        yield from [rule] * rng.choice([1, 1, 3])
    yield make_stored_rule(5)


def _generate_grid_cells(rng):
    for grid_id in range(16):
        headers = [rng.choice([name, f" {name}\xa0"]) for name in COLUMNS]
        headers += rng.sample(
            [2026.0, True, START, "2026-5-1", " ", None, "htsnum", "Notes"],
            rng.randint(0, 3),
        )
        headers += ["HTSNum "] if grid_id % 6 == 1 else []
        rng.shuffle(headers)
        for col_no, header in enumerate(headers[2:] if grid_id % 4 == 1 else headers):
            column = {} if grid_id == 3 else {0: header}
            column |= {
                row_no: rng.choice(CELL_VALUES)
                for row_no in (1, 2, 5)
                if grid_id != 2 and rng.random() < 0.8
            }
            column |= (
                {6: rng.choice(BLANK_VALUES)}
                if col_no == 10
                else {8: rng.choice(BLANK_VALUES[:3])}
            )
            for row_no, value in column.items():
                yield dict(
                    grid_id=grid_id, row_no=row_no, col_no=col_no, cell=cell(value)
                )


def _sheets(rng):
    edge_case_parent_ids = {0: None, 1: 1, 2: 3, 3: 4, 4: 2, 5: 4, 6: 777}
    for sheet_id in range(50):
        yield {
            "sheet_id": sheet_id,
            "work_item_id": 1,
            "replaces_id": edge_case_parent_ids.get(
                sheet_id, rng.choice([sheet_id - 1] * 8 + [None, sheet_id - 3])
            ),
            "file_name": "same.xlsx",
            "review": rng.choice(
                ["approved"] * 5 + ["Approved", "rejected", "rejected", None]
            ),
            "received_at": rng.choice(TIMESTAMPS),
        }


def _generate_work_items():
    for i in range(1, 11):
        yield {
            "work_item_id": i,
            "title": [None, "It's {odd} 100%", "one\nDROP TABLE x;\r\nGO"][i % 3],
            "countryoforigin": [None, "QB", "QB "][i % 3],
            "tarifftype": [None, "417"][i % 2],
            "item_state": [None, "deployed", "withdrawn", "deployed", "Withdrawn"][
                i % 5
            ],
            "opened_at": START,
        }


def _generate_heading_criteria(rng):
    for _ in range(30):
        yield {
            "work_item_id": rng.choice([1, 2, 3, 6, 7, 98]),
            "chapter99": rng.choice([None, "", "99401001", "9940.10.01", "it's"]),
            "declared_rows": rng.choice([None, 0, 0, 1]),
        }
    yield from [{"work_item_id": 5, "chapter99": "99401001", "declared_rows": 1}] * 2


def _generate_workbooks(rng):
    contents = [
        build_rule_workbook([1, 2, None, None, "2", 1]),
        build_rule_workbook([1, 2, None, None, "2", 1]),
        build_rule_workbook(
            range(1, 1002), ["Notes", *(f" {name}" for name in reversed(COLUMNS))]
        ),
        build_rule_workbook(["a\nb", "it's", True, START, " "]),
        build_rule_workbook([]),
        build_rule_workbook([1], COLUMNS[2:]),
        build_rule_workbook([1], [*COLUMNS, "HTSNum "]),
        build_rule_workbook([1], tab="insertdata"),
        build_rule_workbook([1])[:-30],
        b"",
    ]
    for workbook_id, content in enumerate(contents, 8):
        received_at = rng.choice(TIMESTAMPS[:2])
        yield dict(
            workbook_id=workbook_id,
            work_item_id=1,
            file_name="a.xlsx",
            received_at=received_at,
            content=content,
        )


def _generate_rows_lines(rng):
    for file_id in range(12):
        for line_no in range(1, rng.choice([2, 3, 30, 30]) if file_id else 1500):
            text = rng.choice(
                [
                    *_TUPLES,
                    *_TUPLES,
                    *_MALFORMED_TUPLES,
                    "",
                    "-- note",
                    "SELECT a",
                    "select a",
                    "FROM (VALUES ",
                ]
            )
            prefix = rng.choice(["\t\t,"] * 6 + ["", " , ", ",,"])
            suffix = rng.choice(["", "", "\r", ");", " );", "); --"])
            yield {
                "file_id": file_id,
                "line_no": line_no,
                "line": text and prefix + text + suffix,
            }


def _generate_script_files(rng):
    paths = [
        (f"loads/{i}", name)
        for i in range(6)
        for name in rng.sample(_FILE_NAMES, rng.randint(1, 15))
    ]
    for script_id, (folder, name) in enumerate(
        [*paths, ("loads", "0/nested.sql"), ("loads/0/old", "batch_0.sql")]
    ):
        tuples = rng.choices(
            [*_TUPLES, *_MALFORMED_TUPLES, valid_tuple("two\nlines")],
            k=rng.choice([0, 1, 5, 5, 40]),
        )
        tuples += [valid_tuple()] * rng.choice([0] * 8 + [1000, 1001])
        prefix = rng.choice(
            [INSERT_PREFIX] * 3 + ["\n" + INSERT_PREFIX, "\ufeff" + INSERT_PREFIX, ""]
        )
        suffix = rng.choice([";", ";\r\n", ";;", ""])
        content = prefix + rng.choice(["\n,", ","]).join(tuples) + suffix
        yield dict(
            script_id=script_id,
            folder=folder,
            file_name=name,
            modified_at=rng.choice(TIMESTAMPS),
            content=content,
        )


def _generate_orders(rng):
    for key in [*range(-5, 1100), 2**53 + 1]:
        yield {
            "o_orderkey": key,
            "o_custkey": rng.choice([None, 7, -(2**63)]),
            "o_orderstatus": rng.choice([None, " ", *TEXT_VALUES, *DATE_STRINGS]),
            "o_totalprice": rng.choice([None, nan, *NUMBERS]),
            "o_orderdate": rng.choice([None, *TIMESTAMPS, *END_TIMESTAMPS]),
            "o_orderpriority": rng.choice(
                [*SQL_LIKE_STRINGS[:5], *INVALID_DATE_STRINGS]
            ),
        }
