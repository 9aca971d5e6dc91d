"""Tests that invalid UTF-8 is reported or rejected, and never modified. All invalid byte sequences are synthetic."""

import random
from collections import Counter

import pytest

from sheetwright.cli import main
from sheetwright.plans.encoding import check_encoding
from sheetwright.sinks.output import OutputFolder
from sheetwright.sources.files import list_files
from sheetwright.sources.lines import SPLIT_BYTES, merge_files, read_lines
from tests.brute_force import find_invalid_utf8_lines, compute_encoding_report
from tests.helpers import (
    collect_multiset,
    to_local_path,
    statement,
    collect_tuples,
    valid_tuple,
    write_files,
)

_BYTE_FRAGMENTS = [
    b"a",
    b"\n",
    b"\r",
    b"\x00",
    "é𝔘�".encode(),
    b"\xf4",
    b"\x80",
    b"\xe6\x9a",
    b"\xc0\xaf",
    b"\xed\xa0\x80",
]

FILES = {
    "empty.sql": b"",
    "fine.sql": "﻿Côte\x00\n�\n".encode(),
    "windows.sql": "first\nCôte\nCôte\n€".encode("cp1252"),
    "_wide.sql": "a\né".encode("utf-16"),
    "sub/cut.sql": "x\n暫定".encode()[:-1],
    "beyond unicode.sql": b"\xf4\x90\x80\x80",
    **{
        f"random {seed}": b"".join(random.Random(seed).choices(_BYTE_FRAGMENTS, k=seed))
        for seed in range(1, 25)
    },
}


def find_all_invalid_lines(files: dict[str, bytes]) -> Counter:
    return Counter(
        (name, *line)
        for name, content in files.items()
        for line in find_invalid_utf8_lines(content)
    )


@pytest.mark.parametrize("split_bytes", [3, SPLIT_BYTES])
def test_detects_invalid_lines_regardless_of_split_size(spark, tmp_path, split_bytes):
    files = FILES | (
        {"long": "é\n".encode() * 100_000 + b"\xe9\nlast"}
        if split_bytes == SPLIT_BYTES
        else {}
    )
    lines = read_lines(
        list_files(spark, write_files(tmp_path, files), recursive=True),
        split_bytes,
        strict=False,
    )
    assert collect_multiset(
        lines.dropna(subset="bad_offset"), "file_name", "line_no", "bad_offset"
    ) == find_all_invalid_lines(files)


@pytest.mark.parametrize("read", [read_lines, merge_files])
def test_reader_raises_with_file_name_and_line_number_by_default(spark, tmp_path, read):
    files = list_files(
        spark, write_files(tmp_path, {"windows.sql": FILES["windows.sql"]})
    )
    with pytest.raises(Exception, match=r"Not UTF-8: windows.sql \(line 2\)"):
        read(files).count()


def test_check_encoding_reports_all_files_and_invalid_lines(spark, tmp_path, output):
    folder = write_files(tmp_path / "in", FILES)
    result = check_encoding(spark, folder, output)
    expected = [
        (name, *compute_encoding_report(content)) for name, content in FILES.items()
    ]
    assert collect_multiset(result.rows.drop("folder")) == Counter(expected)
    assert ("windows.sql", 17, 4, 3, 2, 7, "refused") in expected
    assert ("empty.sql", 0, 1, 0, None, None, "ok") in expected
    assert collect_multiset(
        spark.read.parquet(f"{result.folder}/bad_lines").drop("folder")
    ) == find_all_invalid_lines(FILES)
    assert result.report["n_refused"] == sum(row[-1] == "refused" for row in expected)
    assert {
        name: (to_local_path(folder) / name).read_bytes() for name in FILES
    } == FILES


def test_check_encoding_command_publishes_report_before_failing(
    spark, tmp_path, output, capsys
):
    folder = write_files(tmp_path / "in", FILES)
    assert main(["check-encoding", f"{folder}/fine.sql", output], spark) == 0
    assert main(["check-encoding", folder, output], spark) == 1
    assert (
        "Not UTF-8: _wide.sql (line 1), beyond unicode.sql (line 1)"
        in capsys.readouterr().err
    )
    assert OutputFolder(spark, output).current().report["n_files"] == len(FILES)


@pytest.mark.parametrize("command", ["index", "batch", "merge", "rebatch"])
def test_command_reports_non_utf8_file_and_fails_without_publishing(
    spark, tmp_path, output, capsys, command
):
    text = f"{statement([1])[:-1]}\n,{valid_tuple('Côte')};"
    folder = write_files(
        tmp_path / "in", {"batch_0.sql": text, "batch_1.sql": text.encode("cp1252")}
    )
    assert main([command, folder, output], spark) == 1
    message = capsys.readouterr().err
    assert "Not UTF-8: batch_1.sql (line 3);" in message
    assert collect_tuples(
        spark.read.parquet(message.split()[-1]), "file_name", "line_no"
    ) == [("batch_1.sql", 3)]
    assert OutputFolder(spark, output).current() is None
