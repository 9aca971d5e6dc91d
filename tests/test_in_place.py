"""Tests for writing scripts in place, directly from the partitions that hold their lines."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from sheetwright.operators.ordering import add_row_id
from sheetwright.operators.scripts import select_into_script
from sheetwright.plans.exports import export_select_into_scripts
from sheetwright.sinks import files
from sheetwright.sinks.output import OutputFolder
from tests.helpers import (
    COLUMN_LIST_SQL,
    collect_multiset,
    read_output_files,
    create_df,
    read_output_scripts,
    make_sheet_row,
    sheet_rows,
    collect_tuples,
    valid_tuple,
)

# Synthetic scripts: one empty line, exactly one 7-line part, one line over a part, and many parts.
SCRIPTS = {
    "empty.sql": [""],
    "odd/é.sql": [None, "a\nb", "", "Côte", "\r", ";", ""],
    "longer.sql": list("abcdefgh"),
    "long.sql": [f"line {n}" for n in range(40)],
}
SCRIPT_TEXTS = {
    name: "\n".join(line or "" for line in lines) for name, lines in SCRIPTS.items()
}
LINE_ROWS = [
    (name, n, line, n == len(lines))
    for name, lines in SCRIPTS.items()
    for n, line in enumerate(lines, 1)
]


def write_test_scripts(spark, output, lines, single_file, is_last):
    version = OutputFolder(spark, output).begin()
    lines_df = create_df(
        spark, lines, "name string, line_no long, line string, closes boolean"
    )
    _, manifest_df = version.write_scripts(
        lines_df, col("name"), single_file, is_last=is_last, n_chars="length(line)"
    )
    return version, manifest_df.drop("path")


@pytest.mark.parametrize("single_file", [True, False])
@pytest.mark.parametrize(
    ("lines", "held_bytes"),
    [
        (LINE_ROWS, 1000),
        (LINE_ROWS, 1),
        (random.Random(1).sample(LINE_ROWS, len(LINE_ROWS)), 1000),
        ([], 1000),
    ],
    ids=["in order", "too long to hold", "in no order", "none"],
)
def test_files_and_manifest_match_shuffle_based_writer(
    spark, output, monkeypatch, lines, held_bytes, single_file
):
    monkeypatch.setattr("sheetwright.sinks.files.LINES_PER_PART", 7)
    monkeypatch.setattr("sheetwright.sinks.in_place.HELD_BYTES", held_bytes)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    session.conf.set("spark.sql.leafNodeDefaultParallelism", 2)
    version, manifest_df = write_test_scripts(
        session, output, lines, single_file, "closes"
    )
    shuffled_version, shuffled_manifest_df = write_test_scripts(
        session, output, lines, single_file, None
    )

    written_files = read_output_files(version.path, "scripts")
    assert (written_files if single_file else read_output_scripts(version.path)) == (
        SCRIPT_TEXTS if lines else {}
    )
    assert written_files == read_output_files(shuffled_version.path, "scripts")
    assert version.report == shuffled_version.report
    assert (manifest_df.dtypes, collect_multiset(manifest_df)) == (
        shuffled_manifest_df.dtypes,
        collect_multiset(shuffled_manifest_df),
    )
    checksums = [
        (hashlib.sha256(text.encode()).hexdigest(),) for text in written_files.values()
    ]
    assert sorted(collect_tuples(manifest_df, "sha256")) == sorted(checksums)


@pytest.mark.parametrize("groups", [["grp"], []])
def test_is_last_flags_only_final_row_per_group_across_ranges(spark, groups):
    df = spark.range(900).selectExpr("id", "if(id % 3 > 0, NULL, id % 50) AS grp")
    last_rows_df = add_row_id(df, ["id"], groups, is_last="is_last").filter("is_last")
    assert collect_multiset(last_rows_df, *groups, "id", "row_id") == collect_multiset(
        df.groupBy(*groups).agg(F.max("id"), count("*"))
    )


def test_select_into_script_scans_and_sorts_tuples_once(spark, tmp_path, capsys):
    spark.range(500).selectExpr(
        "id", "id % 9 AS key", "'(1)' AS row_tuple"
    ).write.parquet(str(tmp_path / "rows"))
    select_into_script(
        spark.read.parquet(str(tmp_path / "rows")), "t", ["a"], ["id"], ["key"]
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert "Union" not in plan
    assert sorted(re.findall(r"\) (Scan|Exchange|Sort)\b.*\n.*row_tuple", plan)) == [
        "Exchange",
        "Scan",
        "Sort",
    ]


def test_export_merges_only_scripts_that_span_partitions(spark, output, monkeypatch):
    codes_by_item = {0: range(300), **{item: range(3) for item in range(1, 101)}}
    rows = [
        make_sheet_row(item, code + 1, item, htsnum=code)
        for item, codes in codes_by_item.items()
        for code in codes
    ]
    captured_pieces = []
    original_writer = files.writing_pieces

    def spy_writer(pieces_df, *args):
        captured_pieces.extend(collect_tuples(pieces_df, "file_name", "line"))
        return original_writer(pieces_df, *args)

    monkeypatch.setattr(files, "writing_pieces", spy_writer)
    result = export_select_into_scripts(sheet_rows(spark, rows), output, table="t")

    def build_expected_script(codes: range) -> str:
        body = "\n\t\t,".join(f"({code + 1}, {valid_tuple(code)[1:]}" for code in codes)
        return f" SELECT [RowId], {COLUMN_LIST_SQL} INTO t \n\t FROM (VALUES \n\t\t{body}\n) AS T([RowId], {COLUMN_LIST_SQL});"

    assert read_output_files(result.folder, "scripts") == {
        f"{item}.sql": build_expected_script(codes)
        for item, codes in codes_by_item.items()
    }
    assert 0 < len(captured_pieces) <= 2 * max(2, spark.sparkContext.defaultParallelism)
    assert not any(line for _, line in captured_pieces)
