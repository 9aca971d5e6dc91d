"""Tests for listing, reading and merging text files."""

from collections import Counter
from hashlib import sha256

import pytest

from sheetwright.sinks.sql import write_script
from sheetwright.sources.files import list_files, list_inputs, read_folder
from sheetwright.sources.lines import SPLIT_BYTES, merge_files, read_lines
from sheetwright.sources.published import get_current_version, list_published_files
from tests.helpers import (
    collect_multiset,
    read_output_files,
    create_df,
    read_output_scripts,
    collect_tuples,
    write_files,
)

FILES = {
    "empty": "",
    "_hidden.sql": "a\n",
    ".newlines": "\n\n\n",
    "not really.gz": "\ufeff暫定枠\r\n\rb c\n" + "long" * 20 + "\n𝔘",
    "sub/nested 100%.sql": "x",
}


def compute_expected_lines(files: dict[str, str]) -> Counter:
    expected = Counter()
    for name, text in files.items():
        offset = 0
        for line_no, line in enumerate(text.split("\n"), 1):
            expected[name, line_no, offset, line] += 1
            offset += len(line.encode()) + 1
    return expected


@pytest.mark.parametrize("split_bytes", [1, 7, SPLIT_BYTES])
def test_read_lines_is_independent_of_split_size(spark, tmp_path, split_bytes):
    files_df = list_files(spark, write_files(tmp_path, FILES), recursive=True)
    assert collect_multiset(
        read_lines(files_df, split_bytes).drop("folder")
    ) == compute_expected_lines(FILES)


def test_read_folder_reads_whole_files_and_skips_subfolders(spark, tmp_path):
    # The last file is deliberately invalid UTF-8.
    folder = write_files(tmp_path, FILES | {"latin": b"caf\xe9"})
    expected = [
        (name, text, True) for name, text in FILES.items() if "/" not in name
    ] + [("latin", "caf�", False)]
    assert collect_multiset(
        read_folder(spark, folder, strict=False), "file_name", "content", "is_utf8"
    ) == Counter(expected)
    with pytest.raises(Exception, match="Not UTF-8: .*/latin"):
        read_folder(spark, folder).collect()


def test_list_files_raises_on_missing_folder(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent"):
        list_files(spark, str(tmp_path / "absent"))
    with pytest.raises(ValueError, match="required"):
        list_files(spark, "")
    with pytest.raises(Exception, match="absent"):
        list_files(spark, str(tmp_path), ["absent"]).count()


@pytest.mark.parametrize(
    ("order", "names"),
    [
        (
            "natural",
            [
                "B_1",
                "b_",
                "b_.",
                "b_02",
                "b_2",
                "b_2 - Copy",
                "b_10",
                "b_" + "9" * 30,
                "b_a",
            ],
        ),
        (
            "name",
            [
                "B_1",
                "b_",
                "b_.",
                "b_02",
                "b_10",
                "b_2",
                "b_2 - Copy",
                "b_" + "9" * 30,
                "b_a",
            ],
        ),
    ],
)
def test_merge_numbers_lines_consecutively_across_files(spark, tmp_path, order, names):
    files_df = list_files(
        spark, write_files(tmp_path, {name: f"{name}\nsame" for name in names})
    )
    expected = [line for name in names for line in (name, "same")]
    merged_df = merge_files(files_df, order, split_bytes=4)
    assert sorted(collect_tuples(merged_df, "line_no", "line")) == list(
        enumerate(expected, 1)
    )


def test_read_lines_is_independent_of_block_boundaries(spark, tmp_path):
    files = {
        "many": "".join(f"{'é' * (i % 50)}\n" for i in range(9000)),
        "long": "x" * 200_000 + "\n\n" + "y" * 65_536,
    }
    assert collect_multiset(
        read_lines(list_files(spark, write_files(tmp_path, files)), 150_000).drop(
            "folder"
        )
    ) == compute_expected_lines(files)


def test_files_with_part_like_names_are_read_separately(spark, tmp_path):
    files = {
        "a.sql": "A1\nA2",
        "a.sql.continued-1": "B1\nB2",
        "a.sql.parts/part-000000001": "C",
        "z.continued-7": "Z",
    }
    folder = write_files(tmp_path, files)
    assert collect_multiset(
        read_lines(list_inputs(spark, folder, recursive=True)).drop("folder")
    ) == compute_expected_lines(files)
    assert collect_multiset(
        read_lines(list_inputs(spark, f"{folder}/a.sql")).drop("folder")
    ) == compute_expected_lines({"a.sql": "A1\nA2"})
    merged_lines = collect_tuples(
        merge_files(list_files(spark, folder)), "line_no", "line"
    )
    assert sorted(merged_lines) == list(enumerate(["A1", "A2", "B1", "B2", "Z"], 1))


def test_write_script_sorts_lines_by_given_columns(spark, output):
    lines_df = create_df(
        spark, [("b", "second"), ("a", "first")], "key string, line string"
    )
    result = write_script(lines_df, output, ["key"], single_file=True)
    assert read_output_files(result.folder, "scripts") == {
        "script.sql": "first\nsecond"
    }


@pytest.mark.parametrize(("n_lines", "n_parts"), [(5, 1), (60_000, 2)])
def test_script_layout_is_independent_of_line_count(spark, output, n_lines, n_parts):
    lines_df = spark.range(n_lines).selectExpr(
        "id + 1 AS line_no", "string(id) AS line"
    )
    text = "\n".join(map(str, range(n_lines)))
    multipart_result, single_file_result = (
        write_script(lines_df, output, name="x.sql", single_file=single_file)
        for single_file in (False, True)
    )
    assert sorted(read_output_files(multipart_result.folder, "scripts")) == [
        f"x.sql.parts/part-{part:09d}" for part in range(n_parts)
    ]
    assert (
        read_output_scripts(multipart_result.folder)
        == read_output_files(single_file_result.folder, "scripts")
        == {"x.sql": text}
    )
    assert (
        multipart_result.report
        == single_file_result.report
        == {"n_scripts": 1, "n_parts": n_parts, "n_lines": n_lines}
    )
    manifest_df = spark.read.parquet(f"{single_file_result.folder}/scripts_manifest")
    assert collect_tuples(manifest_df, "n_bytes", "sha256") == [
        (len(text), sha256(text.encode()).hexdigest())
    ]


@pytest.mark.parametrize("single_file", [False, True])
def test_empty_lines_at_part_boundaries_round_trip(
    spark, output, monkeypatch, single_file
):
    monkeypatch.setattr("sheetwright.sinks.files.LINES_PER_PART", 2)
    lines = ["", "", "", "b\r", "暫", "", ""]
    lines_df = create_df(spark, list(enumerate(lines, 1)), "line_no long, line string")
    assert (
        write_script(lines_df, output, name="x.sql", single_file=single_file).report[
            "n_parts"
        ]
        == 4
    )
    actual_df = read_lines(
        list_published_files(spark, get_current_version(spark, output)), split_bytes=3
    )
    assert collect_multiset(actual_df.drop("folder")) == compute_expected_lines(
        {"x.sql": "\n".join(lines)}
    )
