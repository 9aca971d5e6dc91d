"""Tests for workbook decoding and the jobs that ingest a folder of workbooks."""

import io
import os
import random
import tracemalloc
import zipfile
from contextlib import suppress
from datetime import datetime

import pytest

from sheetwright.plans import workbooks
from sheetwright.schema import COLUMNS
from sheetwright.sinks.output import OutputVersion
from sheetwright.sources.workbooks import decode_sheet, list_workbooks, read_sheet
from sheetwright.sources.xlsx import UnreadableWorkbookError, Workbook
from tests.helpers import (
    COLUMN_LIST_SQL,
    END,
    read_output_files,
    create_df,
    statement,
    stop_once,
    collect_tuples,
    valid_tuple,
    write_files,
)
from tests.xlsx_builder import RawCell, build_rule_workbook, build_workbook

# The corrupt files are synthetic test data.
REJECTED_WORKBOOKS = {
    "empty.xlsx": b"",
    "cut.xlsx": build_rule_workbook([1])[:-30],
    "flipped.xlsx": build_rule_workbook([1]).replace(b"Relief", b"Belief"),
    "misnamed.xlsx": build_rule_workbook([1], tab="insertdata"),
    "lacking.xlsx": build_rule_workbook([1], ["htsnum", *COLUMNS[1:-1]]),
    "doubled.xlsx": build_rule_workbook([1], [*COLUMNS, " Chapter99"]),
}


def read_workbook_rows(content: bytes, tab: str = "Tab") -> dict:
    return {row.number: row.values for row in Workbook(content).rows(tab)}


def read_first_row(content: bytes) -> dict:
    return read_workbook_rows(content).get(0, {})


def make_bad_checksum_workbook(n_rows: int) -> bytes:
    """Build a workbook with synthetic corruption that only the checksum detects, after the whole tab is read."""
    return build_rule_workbook([*range(1, n_rows), "last"]).replace(
        b">last<", b">lost<"
    )


def test_reads_all_cell_types():
    rich_text = "<r><rPr><b/></rPr><t>ri</t></r><r><t>ch</t></r><rPh><t>guide</t></rPh>"
    cases = [
        (RawCell('t="s"', "<v>0</v>"), "0101"),
        (RawCell('t="s"', "<v>1</v>"), "rich"),
        (RawCell('t="s"', "<v>2</v>"), None),
        (RawCell('t="inlineStr"', f"<is>{rich_text}</is>"), "rich"),
        (RawCell('t="str"', "<f>A1</f><v> NA_x000D__x005F_x0041_</v>"), " NA\r_x0041_"),
        (RawCell("", "<f>1+1</f><v>2</v>"), 2.0),
        (RawCell("", "<f>1+1</f>"), None),
        (RawCell('t="e"', "<v>#N/A</v>"), None),
        (RawCell('s="1"', ""), None),
        (
            RawCell('t="d"', "<v>2026-05-01T07:05:09.9Z</v>"),
            datetime(2026, 5, 1, 7, 5, 9),
        ),
        (False, False),
        (0, 0.0),
    ]
    content = build_workbook(
        {"Tab": [[cell for cell, _ in cases]]},
        shared=["<t>0101</t>", rich_text, "<t/>"],
    )
    assert read_first_row(content) == {
        col_no: value for col_no, (_, value) in enumerate(cases) if value is not None
    }


@pytest.mark.parametrize(
    ("number_format", "is_date"),
    [
        *(
            (code, True)
            for code in (14, 21, 47, r"yyyy\-mm\-dd", "[$-409]D/M/YY", "[h]")
        ),
        *(
            (code, False)
            for code in (
                2,
                49,
                "General",
                '0" days";[Red]\\-0',
                r"0\d",
                "0.00E+00",
                "0_s",
            )
        ),
    ],
)
def test_parses_number_as_date_only_with_date_format(number_format, is_date):
    content = build_workbook(
        {"Tab": [[RawCell('s="2"', "<v>46143</v>")]]}, formats=[number_format]
    )
    assert read_first_row(content) == {0: datetime(2026, 5, 1) if is_date else 46143.0}


@pytest.mark.parametrize(
    ("serial", "date1904", "expected"),
    [
        ("2958465.999988426", False, END),
        ("2957003.999988426", True, END),
        ("46143.0000115", False, datetime(2026, 5, 1)),
        ("1", False, datetime(1900, 1, 1)),
        ("59", False, datetime(1900, 2, 28)),
        ("60", False, datetime(1900, 2, 28)),
        ("61", False, datetime(1900, 3, 1)),
        ("1", True, datetime(1904, 1, 2)),
        ("0.53125", False, "12:45:00"),
        ("2958465.9999999999", False, None),
        ("1e12", False, None),
        ("inf", False, None),
    ],
)
def test_serial_dates_use_workbook_date_system(serial, date1904, expected):
    assert (
        read_first_row(
            build_workbook(
                {"Tab": [[RawCell('s="1"', f"<v>{serial}</v>")]]}, date1904=date1904
            )
        ).get(0)
        == expected
    )


def test_reads_implicit_and_sparse_cell_positions():
    sheet = '<row><c><v>1</v></c><c r="AB1"><v>2</v></c><c><v>3</v></c></row><row r="9"/><row><c><v>4</v></c></row>'
    assert read_workbook_rows(build_workbook({"Tab": sheet})) == {
        0: {0: 1, 27: 2, 28: 3},
        9: {0: 4},
    }


@pytest.mark.parametrize(
    "sheet",
    [
        "<row>",
        '<row r="2000000"/>',
        '<row r="2"/><row r="1"/>',
        '<row><c t="s"><v>5</v></c></row>',
    ],
)
def test_malformed_sheet_raises_unreadable_workbook_error(sheet):
    with pytest.raises(UnreadableWorkbookError):
        read_first_row(build_workbook({"Tab": sheet}))


def test_random_corruption_raises_only_unreadable_workbook_error():
    rng = random.Random(0)
    valid_content = build_rule_workbook([1, "a", True])
    archive = zipfile.ZipFile(io.BytesIO(valid_content))

    def corrupt(content: bytes) -> bytes:
        offset = rng.randrange(len(content))
        return (
            content[:offset]
            + rng.choice([b"", b"9" * 30, b"Z" * 9, b"-", rng.randbytes(1)])
            + content[offset + 1 :]
        )

    for _ in range(2000):
        repacked = io.BytesIO()
        target_part = rng.choice(archive.namelist())
        with zipfile.ZipFile(repacked, "w") as archive_copy:
            for name in archive.namelist():
                archive_copy.writestr(
                    name,
                    (
                        corrupt(archive.read(name))
                        if name == target_part
                        else archive.read(name)
                    ),
                )
        for content in (corrupt(valid_content), repacked.getvalue()):
            with suppress(UnreadableWorkbookError):
                workbook = Workbook(content)
                assert all(
                    0 <= col_no < 2**31
                    for tab in workbook.tabs
                    for row in workbook.rows(tab)
                    for col_no in row.values
                )
                workbook.check_rest()


def test_streams_rows_with_bounded_memory():
    rows = Workbook(make_bad_checksum_workbook(5000)).rows("InsertData")
    tracemalloc.start()
    try:
        assert [row.number for _, row in zip(range(4000), rows)][-1] == 3999
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 3_000_000
    with pytest.raises(UnreadableWorkbookError, match="CRC"):
        list(rows)


def test_workbook_corrupted_near_end_produces_no_rows(spark, tmp_path, output):
    corrupt_other_tab = build_workbook(
        {"InsertData": [list(COLUMNS), [1]], "Other": [["last"]]}
    ).replace(b">last<", b">lost<")
    files = {
        "late.xlsx": make_bad_checksum_workbook(12_000),
        "elsewhere.xlsx": corrupt_other_tab,
        "good.xlsx": build_rule_workbook([1]),
    }
    folder = write_files(tmp_path / "in", files)
    assert (
        decode_sheet(list_workbooks(spark, folder), "InsertData", COLUMNS).count()
        > 10_000
    )
    for job in (workbooks.convert_workbooks, workbooks.extract_cells):
        assert set(collect_tuples(job(spark, folder, output).rows, "workbook_id")) == {
            ("good",)
        }


def test_internal_decoder_error_propagates(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("sheetwright.sources.workbooks._CELL_FIELDS", {})
    folder = write_files(tmp_path, {"a.xlsx": build_rule_workbook([1])})
    with pytest.raises(Exception, match="KeyError"):
        decode_sheet(list_workbooks(spark, folder), "InsertData", COLUMNS).count()


def test_reports_out_of_range_dates_as_lost_cells(spark, tmp_path, output):
    out_of_range_cell = RawCell('s="1"', "<v>99038815</v>")
    folder = write_files(
        tmp_path / "in",
        {
            "a.xlsx": build_workbook(
                {
                    "InsertData": [
                        list(COLUMNS),
                        [7, out_of_range_cell],
                        [out_of_range_cell],
                    ]
                }
            )
        },
    )
    extract_result = workbooks.extract_cells(spark, folder, output)
    assert sorted(
        collect_tuples(
            spark.read.parquet(f"{extract_result.folder}/lost_cells"),
            "row_no",
            "col_no",
        )
    ) == [(1, 1), (2, 0)]
    convert_report = workbooks.convert_workbooks(spark, folder, output).report
    assert (
        extract_result.report["n_lost_cells"],
        convert_report["n_lost_cells"],
        convert_report["n_rows_written"],
    ) == (2, 2, 1)


def test_read_sheet_returns_cells_or_raises_with_file_name(spark, tmp_path):
    folder = write_files(
        tmp_path,
        {
            "a.xlsx": build_rule_workbook([7, "07"]),
            "b.xlsx": REJECTED_WORKBOOKS["lacking.xlsx"],
        },
    )
    columns = {"code": "HTSNum"}
    sheet_df = read_sheet(spark, f"{folder}/a.xlsx", "InsertData", columns)
    assert sorted(collect_tuples(sheet_df, "row_no", "code.n", "code.s")) == [
        (1, 7.0, None),
        (2, None, "07"),
    ]
    with pytest.raises(Exception, match="Cannot read b.xlsx: missing_column HTSNum"):
        read_sheet(spark, folder, "InsertData", columns).count()


def test_check_workbooks_reports_rejection_reasons(spark, tmp_path):
    folder = write_files(
        tmp_path,
        REJECTED_WORKBOOKS
        | {"good.XLSX": build_rule_workbook([1, None, 2, None]), "notes.txt": "x"},
    )
    assert sorted(
        collect_tuples(
            workbooks.check_workbooks(spark, folder),
            "file_name",
            "status",
            "problem_columns",
            "n_rows",
        )
    ) == [
        ("cut.xlsx", "unreadable", None, None),
        ("doubled.xlsx", "repeated_column", "Chapter99", 1),
        ("empty.xlsx", "unreadable", None, None),
        ("flipped.xlsx", "unreadable", None, None),
        ("good.XLSX", "ok", None, 3),
        ("lacking.xlsx", "missing_column", "HTSNum,ExportDate", 1),
        ("misnamed.xlsx", "no_tab", None, None),
        ("notes.txt", "unreadable", None, None),
    ]


def test_catalog_lists_every_tab_in_order(spark):
    content = build_workbook(
        {
            "Q&A ": [[], [], ["x"], [""]],
            "Empty": [],
            "Data": [[" HTSNum", "HTSNum", "chapter99", 7]],
        }
    )
    catalog_df = workbooks.catalog_tabs(
        create_df(spark, [(1, content), (2, b"")], "workbook_id long, content binary")
    )
    assert sorted(collect_tuples(catalog_df)) == [
        (1, 0, "Q&A ", 3, 0),
        (1, 1, "Empty", 0, 0),
        (1, 2, "Data", 1, 1),
    ]


def test_extract_cells_preserves_types_and_reports_invalid_files(
    spark, tmp_path, output
):
    files = {
        "a.xlsx": build_workbook(
            {"Other": [[" 5/1/2026", None, 1e20], [], [END, True]]}
        ),
        "b.xlsx": b"",
        "c.xlsx": build_workbook({}),
    }
    result = workbooks.extract_cells(
        spark, write_files(tmp_path / "in", files), output, tab="Other"
    )
    assert sorted(
        collect_tuples(result.rows, "row_no", "col_no", "kind", "cell_text")
    ) == [
        (0, 0, "text", " 5/1/2026"),
        (0, 2, "number", "1" + "0" * 20),
        (2, 0, "datetime", "9999-12-31 23:59:59"),
        (2, 1, "boolean", "True"),
    ]
    assert result.report == {"n_unreadable": 1, "n_no_tab": 1, "n_lost_cells": 0}


def test_converts_each_workbook_to_terminated_sql_script(spark, tmp_path, output):
    reordered_headers = ["Notes", *(f" {name}\xa0" for name in reversed(COLUMNS))]
    files = {
        "item/_a.xlsx": build_rule_workbook([1, "1", 2, 1], reordered_headers),
        "no rows.xlsx": build_rule_workbook([]),
    }
    result = workbooks.convert_workbooks(
        spark,
        write_files(tmp_path / "in", REJECTED_WORKBOOKS | files),
        output,
        table="t",
    )
    sql_header = f" SELECT [RowId], {COLUMN_LIST_SQL} INTO t \n\t FROM (VALUES \n\t\t"
    assert read_output_files(result.folder, "scripts") == {
        "item/_a.sql": sql_header + "\n\t\t,".join(map(valid_tuple, [1, 1, 2])) + ");"
    }
    read_counts = {
        "n_workbooks": 8,
        "n_rejected": 6,
        "n_rows_read": 4,
        "n_lost_cells": 0,
    }
    assert result.report == read_counts | {
        "n_scripts": 1,
        "n_parts": 1,
        "n_rows_written": 3,
    }
    assert sorted(
        collect_tuples(spark.read.parquet(f"{result.folder}/quarantine"), "file_name")
    ) == sorted(zip(REJECTED_WORKBOOKS))


def test_loads_each_workbook_exactly_once(spark, tmp_path, output, monkeypatch):
    folder = write_files(
        tmp_path / "in", {"a.xlsx": build_rule_workbook([1, None, 1]), "bad.xlsx": b""}
    )
    workbooks.load_workbook_rows(spark, folder, output)
    write_files(tmp_path / "in", {"7/b.xlsx": build_rule_workbook([2])})
    with stop_once(monkeypatch, OutputVersion, "publish"):
        workbooks.load_workbook_rows(spark, folder, output)
    result = workbooks.load_workbook_rows(spark, folder, output)
    file_counts = {"n_workbooks": 2, "n_rejected": 1, "n_changed": 0}
    assert result.report == file_counts | {
        "n_rows_read": 1,
        "n_lost_cells": 0,
        "n_rows": 1,
    }
    assert sorted(
        collect_tuples(result.rows, "workbook_id", "work_item_id", "row_no", "htsnum")
    ) == [
        ("7/b", "7", 1, "2"),
        *(
            ("a", "unassigned", row_no, code)
            for row_no, code in enumerate(["1", "", "1"], 1)
        ),
    ]


def test_loads_rejected_workbook_once_after_repair(spark, tmp_path, output):
    content = build_rule_workbook([1, 2])
    # Truncate the file to simulate a copy that is still in progress.
    folder = write_files(
        tmp_path / "in",
        {
            "7/a.xlsx": content[: len(content) // 2],
            "7/b.xlsx": build_rule_workbook([3]),
        },
    )
    assert collect_tuples(
        workbooks.load_workbook_rows(spark, folder, output).rows, "htsnum"
    ) == [("3",)]
    write_files(tmp_path / "in", {"7/a.xlsx": content})
    for n_added in (2, 0):
        result = workbooks.load_workbook_rows(spark, folder, output)
        assert result.report["n_rows"] == n_added
        assert sorted(collect_tuples(result.rows, "workbook_id", "htsnum")) == [
            ("7/a", "1"),
            ("7/a", "2"),
            ("7/b", "3"),
        ]
    assert sorted(
        collect_tuples(
            workbooks.read_intake_log(spark, output), "file_name", "run", "status"
        )
    ) == [
        ("7/a.xlsx", 1, "unreadable"),
        ("7/a.xlsx", 2, "ok"),
        ("7/b.xlsx", 1, "ok"),
    ]


def test_changed_workbook_is_reported_and_optionally_replaced(spark, tmp_path, output):
    def load(**options) -> tuple[list[str], list[str]]:
        result = workbooks.load_workbook_rows(spark, folder, output, **options)
        changed_files = collect_tuples(
            spark.read.parquet(f"{result.folder}/changed"), "file_name"
        )
        assert result.report["n_changed"] == len(changed_files)
        return sorted(name for (name,) in changed_files), sorted(
            code for (code,) in collect_tuples(result.rows, "htsnum")
        )

    folder = write_files(
        tmp_path / "in",
        {f"{name}.xlsx": build_rule_workbook([i]) for i, name in enumerate("abc", 1)},
    )
    for name in "abc":
        os.utime(f"{folder}/{name}.xlsx", (1000, 1000))
    assert load() == ([], ["1", "2", "3"])
    # Simulate one corrected workbook and one corrupted workbook.
    write_files(
        tmp_path / "in", {"a.xlsx": build_rule_workbook([7, 8]), "b.xlsx": b"cut"}
    )
    assert load() == (["a.xlsx", "b.xlsx"], ["1", "2", "3"])
    assert load(replace_changed=True) == (["a.xlsx", "b.xlsx"], ["2", "3", "7", "8"])
    assert load(replace_changed=True) == (["b.xlsx"], ["2", "3", "7", "8"])


def test_merges_work_item_batches_in_arrival_order(spark, tmp_path, output):
    files = {
        "w/10.xlsx": build_rule_workbook([1]),
        "w/9.xlsx": build_rule_workbook([1, 2, 1, "a\nb"]),
        "w/early.xlsx": build_rule_workbook([4]),
    }
    folder = write_files(tmp_path / "in", files)
    for name, mtime in zip(files, [2000, 2000, 1000]):
        os.utime(f"{folder}/{name}", (mtime, mtime))
    result = workbooks.merge_workbook_batches(spark, folder, output, batch_size=2)
    expected_batches = {
        "w/early/batch_0.sql": [4],
        "w/9/batch_0.sql": [1, 2],
        "w/9/batch_1.sql": ["a\nb"],
        "w/10/batch_0.sql": [1],
    }
    assert read_output_files(result.folder, "batches") == {
        name: statement(codes) for name, codes in expected_batches.items()
    }
    assert read_output_files(result.folder, "scripts") == {
        "w.sql": "\n".join(map(statement, expected_batches.values()))
    }
    assert [
        result.report[name]
        for name in ("n_rows_written", "n_batches", "n_files_merged")
    ] == [5, 4, 4]
