"""Tests for the files written by the export jobs."""

import hashlib

import pytest

import sheetwright as sw
from sheetwright.plans import exports
from sheetwright.sinks.output import OutputFolder, OutputVersion
from tests.helpers import (
    COLUMN_LIST_SQL,
    create_sheet_with_codes,
    read_output_files,
    create_df,
    to_local_path,
    statement,
    stop_once,
    collect_tuples,
    valid_tuple,
    write_files,
)
from tests.xlsx_builder import build_workbook


def test_batch_files_contain_deduplicated_rows_in_source_order(spark, output):
    result = exports.export_insert_batches(
        create_sheet_with_codes(spark, [3, "é", 3, 1, 3]), output, batch_size=2
    )
    assert read_output_files(result.folder, "batches") == {
        "batch_0.sql": statement([3, "é"]),
        "batch_1.sql": statement([1]),
    }
    assert result.report == {"n_batches": 2, "n_rows_written": 3}


def test_smaller_export_has_no_stale_batches_and_interrupted_export_is_not_published(
    spark, output, monkeypatch
):
    exports.export_insert_batches(
        create_sheet_with_codes(spark, [1, 2]), output, batch_size=1
    )
    empty_export = exports.export_insert_batches(
        create_sheet_with_codes(spark, []), output
    )
    with stop_once(monkeypatch, OutputVersion, "publish"):
        exports.export_insert_batches(create_sheet_with_codes(spark, [9]), output)
    assert OutputFolder(spark, output).current().path == empty_export.folder
    assert read_output_files(empty_export.folder, "batches") == {}


def test_export_error_names_missing_column(spark, output):
    with pytest.raises(sw.ColumnError, match="tariffgroup"):
        exports.export_insert_batches(
            create_sheet_with_codes(spark, [1]).drop("tariffgroup"), output
        )


@pytest.mark.parametrize("distinct", [True, False])
def test_export_supports_arbitrary_schema_and_column_names(spark, output, distinct):
    columns = ["batch_id", "row_tuple", "a.b]"]
    df = create_df(
        spark, [(2, "x", 1.0), (1, None, 0.5)], "a long, b string, c double"
    ).toDF(*columns)
    result = exports.export_insert_batches(
        df, output, "t", 5, columns, ["batch_id"], distinct
    )
    expected = "INSERT INTO t ([batch_id], [row_tuple], [a.b]]]) VALUES \n (N'1', N'', N'0.5')\n,(N'2', N'x', N'1');"
    assert collect_tuples(result.rows, "statement") == [(expected,)]


def test_operators_compose_from_workbooks_to_batches(spark, tmp_path, output):
    sheet_data = [["ValidFrom", " Code"], ["5/1/2026", 7], ["n/a", 8], [None, 8]]
    columns = ["Code", "ValidFrom"]
    order_by = ["workbook_id", "row_no"]
    df = sw.read_sheet(
        spark,
        write_files(
            tmp_path / "in", {"a.xlsx": build_workbook({"Prices": sheet_data})}
        ),
        "Prices",
        columns,
    )
    df = sw.blank_to_null(df, columns, na_tokens=["n/a"])
    df = sw.materialize(sw.dedup_keep_first(df, columns, order_by), "distinct-prices")
    result = sw.write_batches(
        sw.insert_batches(df, "t", columns, order_by, batch_size=500), output
    )
    expected_values = "(N'7', CAST(N'2026-05-01 00:00:00' AS DATETIME))\n,(N'8', N'')"
    assert collect_tuples(result.rows, "statement") == [
        (f"INSERT INTO t ([Code], [ValidFrom]) VALUES \n {expected_values};",)
    ]


def test_select_into_script_is_terminated_when_last_row_is_duplicate(spark, output):
    result = exports.export_select_into_scripts(
        create_sheet_with_codes(spark, [7, 8, 7]), output, table="t"
    )
    expected_lines = [
        f" SELECT [RowId], {COLUMN_LIST_SQL} INTO t ",
        "\t FROM (VALUES ",
        f"\t\t(1, {valid_tuple(7)[1:]}",
        f"\t\t,(2, {valid_tuple(8)[1:]}",
        f") AS T([RowId], {COLUMN_LIST_SQL});",
    ]
    assert read_output_files(result.folder, "scripts") == {
        "1.sql": "\n".join(expected_lines)
    }
    manifest_df = spark.read.parquet(f"{result.folder}/scripts_manifest")
    assert collect_tuples(manifest_df, "file_name", "n_rows_written") == [("1.sql", 2)]


def test_resume_keeps_completed_batches_and_rewrites_incomplete_batches(
    spark, output, monkeypatch
):
    df = create_sheet_with_codes(spark, [1, 2, 3, 4])
    with stop_once(monkeypatch, OutputVersion, "publish"):
        exports.export_resumable_batches(df, output, batch_size=1)
    [batch_dir] = to_local_path(output).glob("v*/batches")
    # Simulate a partial write: one batch is missing and another is truncated.
    (batch_dir / "batch_1.sql").unlink()
    (batch_dir / "batch_2.sql").write_text(statement([3])[:-9])
    original_stat = (batch_dir / "batch_0.sql").stat()

    result = exports.export_resumable_batches(df, output, batch_size=1)
    files = read_output_files(result.folder, "batches")
    assert files == {f"batch_{i}.sql": statement([i + 1]) for i in range(4)}
    assert (batch_dir / "batch_0.sql").stat().st_mtime_ns == original_stat.st_mtime_ns
    assert result.report["n_batches_kept"] == 2
    checksums = {
        name: hashlib.sha256(text.encode()).hexdigest() for name, text in files.items()
    }
    assert sorted(collect_tuples(result.rows, "file_name", "sha256")) == sorted(
        checksums.items()
    )


def test_resume_with_fewer_rows_leaves_no_stale_batches(spark, output, monkeypatch):
    with stop_once(monkeypatch, OutputVersion, "publish"):
        exports.export_resumable_batches(
            create_sheet_with_codes(spark, [1, 2]), output, batch_size=1
        )
    result = exports.export_resumable_batches(
        create_sheet_with_codes(spark, [1]), output, batch_size=1
    )
    assert list(read_output_files(result.folder, "batches")) == ["batch_0.sql"]


def test_rejects_path_traversal_in_file_name(spark, output):
    lines_df = create_df(spark, [(1, "x")], "line_no long, line string")
    with pytest.raises(Exception, match="Not a file name within"):
        sw.write_script(lines_df, output, name="../../escaped.sql")
