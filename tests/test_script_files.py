"""Tests for the jobs that transform SQL scripts. The malformed tuples are synthetic test data."""

import pytest

from sheetwright.plans import rows_files, script_folders
from sheetwright.sources.files import read_folder
from tests.helpers import (
    read_output_files,
    statement,
    collect_tuples,
    valid_tuple,
    write_files,
)


def test_indexing_numbers_tuples_rather_than_lines(spark, tmp_path, output):
    template = " SELECT a\n\t FROM (VALUES \n\t\t({}N'a')\r\n\n-- (x)\n ,({}CAST(N',(N''\n,({}N'c'));\n"
    folder = write_files(
        tmp_path / "in", {"ROWS": template.format("", "", ""), "other": "(N'z')"}
    )
    result = rows_files.index_rows_files(spark, f"{folder}/ROWS", output)
    assert read_output_files(result.folder, "scripts") == {
        "ROWS": template.format("1, ", "2, ", "3, ")
    }
    input_metrics = {"n_files_read": 1, "n_lines": 8, "n_bad_lines": 0, "n_tuples": 3}
    assert result.report == input_metrics | {"n_scripts": 1, "n_parts": 1}


def test_batching_writes_complete_statements_and_quarantines_malformed_tuples(
    spark, tmp_path, output
):
    lines = [
        " SELECT a",
        "\t FROM (VALUES ",
        f"\t\t{valid_tuple(1)}\r",
        "\t\t,(N'cut",
        f"\t\t,{valid_tuple(2)});",
        "",
    ]
    result = rows_files.batch_rows_files(
        spark, write_files(tmp_path / "in", {"ROWS": "\n".join(lines)}), output, 2
    )
    assert read_output_files(result.folder, "batches") == {
        "ROWS/batch_0.sql": statement([1, 2])
    }
    input_metrics = {
        "n_files_read": 1,
        "n_lines_read": 6,
        "n_tuples": 2,
        "n_quarantined": 1,
    }
    assert result.report == input_metrics | {
        "n_bad_lines": 0,
        "n_batches": 1,
        "n_rows_written": 2,
    }
    quarantined_df = spark.read.parquet(f"{result.folder}/lines/kind=quarantined")
    assert collect_tuples(quarantined_df, "rows_file", "line_no", "line") == [
        ("ROWS", 4, lines[3])
    ]


def test_merge_concatenates_top_level_files_with_newlines(spark, tmp_path, output):
    files = {
        "batch_10.sql": "same",
        "batch_2.sql": "same\n",
        "_first": "",
        "old/batch_0.sql": "skipped",
    }
    result = script_folders.merge_script_folders(
        spark, write_files(tmp_path / "in", files), output
    )
    assert read_output_files(result.folder, "scripts") == {
        "merged.sql": "\nsame\n\nsame"
    }
    assert result.report["n_files_found"] == 3


def test_large_merge_writes_all_statements_to_one_file(spark, tmp_path, output):
    batches = [statement(range(500 * i, 500 * i + 500)) for i in range(120)]
    folder = write_files(
        tmp_path / "in", {f"batch_{i}.sql": batch for i, batch in enumerate(batches)}
    )
    result = script_folders.merge_script_folders(spark, folder, output)
    assert read_output_files(result.folder, "scripts") == {
        "merged.sql": "\n".join(batches)
    }
    assert [
        result.report[name] for name in ("n_files_found", "n_tuple_lines", "n_parts")
    ] == [120, 60_000, 2]


def test_rejects_inputs_with_colliding_output_paths(spark, tmp_path, output):
    folder = write_files(
        tmp_path / "in",
        {"a": valid_tuple(1), "a.sql": valid_tuple(2), "merged/b": valid_tuple(3)},
    )
    with pytest.raises(ValueError, match="a/batch_0.sql"):
        rows_files.batch_rows_files(spark, folder, output)
    with pytest.raises(ValueError, match="named 'merged'"):
        script_folders.merge_script_folders(spark, folder, output, ["", "merged"])


def test_rebatching_is_idempotent(spark, tmp_path, output):
    files = {
        "batch_10.sql": statement([4, "x\n),("]),
        "batch_9.sql": statement([1, 2, 3]) + "(N'cut",
        "notes": statement([0]),
    }
    folder = write_files(tmp_path / "in", files)
    first = script_folders.rebatch_script_folders(read_folder(spark, folder), output, 4)
    second = script_folders.rebatch_script_folders(
        read_folder(spark, f"{first.folder}/batches"), output, 4
    )
    expected = {
        "batch_0.sql": statement([1, 2, 3, 4]),
        "batch_1.sql": statement(["x\n),("]),
    }
    assert (
        read_output_files(first.folder, "batches")
        == read_output_files(second.folder, "batches")
        == expected
    )
    assert read_output_files(folder, "") == files


def test_loading_batches_reports_files_without_tuples(spark, tmp_path, output):
    folder = write_files(
        tmp_path / "in",
        {"batch_0.sql": statement(["it''s" * 50_000]), "batch_1.sql": ";"},
    )
    result = script_folders.load_batch_scripts(read_folder(spark, folder), output)
    assert collect_tuples(result.rows, "htsnum", "exportdate") == [
        ("it's" * 50_000, "")
    ]
    files_without_tuples_df = spark.read.parquet(
        f"{result.folder}/rows/kind=file_without_tuples"
    )
    assert collect_tuples(files_without_tuples_df, "file_name") == [("batch_1.sql",)]
