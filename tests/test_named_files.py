"""Tests for writing scripts and release bundles to a single file at a caller-specified path."""

import os
from hashlib import sha256

import pytest

from sheetwright import write_script
from sheetwright.cli import main
from sheetwright.plans.bundle import find_batch_at_line, publish_release_file
from sheetwright.queries.inputs import read_staged_rows
from sheetwright.sinks.named_file import write_named_file
from sheetwright.sinks.output import OutputFolder, OutputVersion
from tests.helpers import (
    create_sheet_with_codes,
    read_output_files,
    create_df,
    statement,
    stop_once,
    collect_tuples,
    valid_tuple,
    write_files,
)
from tests.xlsx_builder import build_rule_workbook

# Listed in the order they appear in the release file.
RUNNABLE_FILES = {
    "batch_7.sql": statement([0]),
    "B/batch_3.sql": "\n" + statement(["two\nlines", "Côte\r"]) + "\r\n",
    "a/batch_2.sql": statement(range(1000)),
    "a/batch_10.sql": statement([0]),
    "a b/batch_0.sql": statement(["𝔘"]),
    "a/old/batch_0.sql": statement([1, 2]),
}

# Deliberately invalid batches, each with its expected status.
EXCLUDED_FILES = {
    "a/batch_0.sql": (statement(range(1001)), "over_limit"),
    "a/batch_1.sql": (statement(range(1001)) + ";", "malformed"),
    "a/batch_3.sql": ("", "malformed"),
    "a/batch_4.sql": (statement(["Côte"]).encode("cp1252"), "not_utf8"),
}


@pytest.fixture
def batches(tmp_path) -> str:
    ignored_files = {"a/batch_01.sql": statement([1]), "a/notes.txt": "no batch"}
    return write_files(
        tmp_path / "in",
        RUNNABLE_FILES
        | ignored_files
        | {name: content for name, (content, _) in EXCLUDED_FILES.items()},
    )


def test_cli_commands_chain_through_named_files(spark, tmp_path, monkeypatch):
    monkeypatch.chdir(
        write_files(tmp_path, {"Changes.xlsx": build_rule_workbook(range(1, 12))})
    )
    for command in (
        "convert Changes.xlsx --file ROWS.sql",
        "index ./ROWS.sql --in-parts --file ./ROWS_indexed.sql",
        "batch ./ROWS.sql ./batches --batch-size 1",
        "merge ./batches --file merged.sql",
    ):
        assert main(command.split(), spark) == 0
    assert (tmp_path / "merged.sql").read_text() == "\n".join(
        statement([code]) for code in range(1, 12)
    )
    assert (
        (tmp_path / "ROWS_indexed.sql")
        .read_text()
        .endswith(f",(11, {valid_tuple(11)[1:]});")
    )


def test_multipart_script_is_merged_into_one_named_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("sheetwright.sinks.files.LINES_PER_PART", 7)
    result = write_script(
        spark.range(100).selectExpr("id + 1 AS line_no", "string(id) AS line"),
        file=f"{tmp_path}/x",
    )
    assert result.report["n_parts"] == 15
    assert (tmp_path / "x").read_text() == "\n".join(map(str, range(100)))


@pytest.mark.parametrize(
    "command", ["workflow", "select-into", "deploy-scripts", "verify-scripts"]
)
def test_named_file_matches_published_script(
    spark, small_dir, tmp_path, output, command
):
    source = str(tmp_path / "in")
    options = ["--file", str(tmp_path / "script.sql")]
    if command == "workflow":
        write_files(
            tmp_path / "in",
            {"a.xlsx": build_rule_workbook([1]), "b.xlsx": build_rule_workbook([2])},
        )
    elif command == "select-into":
        create_sheet_with_codes(spark, [1, 2]).write.parquet(source)
    else:
        source = small_dir
        assert main([command, source, output, "--work-item", "-1"], spark) == 1
        options += [
            "--work-item",
            str(read_staged_rows(spark, small_dir).select("work_item_id").first()[0]),
        ]
    assert main([command, source, output, *options], spark) == 0
    [published_script] = read_output_files(
        OutputFolder(spark, output).current().path, "scripts"
    ).values()
    assert (tmp_path / "script.sql").read_bytes().decode() == published_script


def test_named_file_rejects_existing_path_and_multiple_scripts(
    spark, tmp_path, output, capsys
):
    input_dir = write_files(
        tmp_path / "in", {"a.sql": valid_tuple(1), "b.sql": valid_tuple(2)}
    )
    existing_content = f"{valid_tuple(1)}\n{valid_tuple(2)} and more"
    write_files(tmp_path, {"taken.sql": existing_content})
    error_cases = [
        ("merge", "taken.sql", "exists"),
        ("merge", "in", "exists"),
        ("index", "new.sql", "several"),
    ]
    for command, file_name, message in error_cases:
        assert (
            main(
                [command, input_dir, output, "--file", str(tmp_path / file_name)], spark
            )
            == 1
        )
        assert message in capsys.readouterr().err
    assert (tmp_path / "taken.sql").read_text() == existing_content
    assert sorted(os.listdir(tmp_path)) == ["in", "out", "taken.sql"]
    assert OutputFolder(spark, output).current() is None


def test_failed_copy_leaves_no_partial_output(spark, tmp_path):
    parts_dir = write_files(tmp_path / "parts", dict.fromkeys("012", "text"))
    parts = [("x.sql", part, f"file:{parts_dir}/{part}") for part in range(4)]
    with pytest.raises(Exception, match="parts/3"):
        write_named_file(
            create_df(spark, parts, "file_name string, part long, path string"),
            str(tmp_path / "x.sql"),
        )
    assert os.listdir(tmp_path) == ["parts"]


@pytest.mark.parametrize("bytes_per_part", [300, 1 << 20])
def test_release_file_contains_runnable_batches_at_indexed_offsets(
    spark, batches, tmp_path, monkeypatch, bytes_per_part
):
    monkeypatch.setattr("sheetwright.plans.bundle.BYTES_PER_PART", bytes_per_part)
    result = publish_release_file(spark, batches, str(tmp_path / "new" / "release.sql"))
    assert (tmp_path / "new" / "release.sql").read_bytes() == "\n".join(
        RUNNABLE_FILES.values()
    ).encode()

    expected = {
        name: [status, *[None] * 6] for name, (_, status) in EXCLUDED_FILES.items()
    }
    preceding_bytes = b""
    for statement_no, (name, text) in enumerate(RUNNABLE_FILES.items(), 1):
        position = [
            statement_no,
            preceding_bytes.count(b"\n") + 1,
            len(preceding_bytes),
        ]
        content = text.encode()
        expected[name] = [
            "included",
            *position,
            len(content),
            text.count("\n") + 1,
            sha256(content).hexdigest(),
        ]
        preceding_bytes += content + b"\n"
    index_df = spark.read.parquet(f"{result.folder}/index")
    assert {
        f"{folder}/{name}".lstrip("/"): rest
        for folder, name, *rest in collect_tuples(index_df)
    } == expected
    assert (
        result.report.items()
        >= {
            "n_included": 6,
            "n_malformed": 2,
            "n_over_limit": 1,
            "n_not_utf8": 1,
        }.items()
    )
    matches = [
        collect_tuples(find_batch_at_line(index_df, line_no))
        for line_no in (8, 9, 10**6)
    ]
    assert matches == [[("B", "batch_3.sql", 6)], [("a", "batch_2.sql", 1)], []]


def test_interrupted_release_leaves_complete_file_and_can_be_retried(
    spark, batches, tmp_path, monkeypatch
):
    release_path = tmp_path / "release.sql"
    with stop_once(monkeypatch, OutputVersion, "publish"):
        publish_release_file(spark, f"{batches}/a/old", str(release_path))
    assert release_path.read_text() == RUNNABLE_FILES["a/old/batch_0.sql"]
    assert main(["bundle", f"{batches}/a/old", "--file", str(release_path)], spark) == 0
    assert (
        OutputFolder(spark, f"{release_path}.runs").current().report["file"]
        == f"file:{release_path}"
    )


def test_release_file_is_not_written_without_runnable_batches_or_input_dir(
    spark, tmp_path, capsys
):
    input_dir = write_files(tmp_path / "in", {"batch_0.sql": ";"})
    release_path = tmp_path / "release.sql"
    assert collect_tuples(
        publish_release_file(spark, input_dir, str(release_path)).rows,
        "status",
        "sha256",
    ) == [("malformed", None)]
    for source, message in [
        (input_dir, "no runnable batch"),
        (str(tmp_path / "absent"), "No such"),
    ]:
        assert main(["bundle", source, "--file", str(release_path)], spark) == 1
        assert message in capsys.readouterr().err
    assert not release_path.exists()
