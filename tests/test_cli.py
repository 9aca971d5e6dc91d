import json

import pytest

from sheetwright.cli import main
from sheetwright.schema import COLUMNS
from sheetwright.sinks.output import OutputFolder
from tests.helpers import (
    COLUMN_LIST_SQL,
    create_sheet_with_codes,
    read_output_files,
    to_local_path,
    statement,
    collect_tuples,
    valid_tuple,
    write_files,
)
from tests.xlsx_builder import build_rule_workbook


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a function that runs a CLI command and returns its published output folder."""

    def run_command(command: str, source: str, *options: str) -> str:
        assert main([command, source, str(tmp_path / command), *options], spark) == 0
        return json.loads(capsys.readouterr().out)["folder"]

    return run_command


def test_chained_commands_convert_workbook_to_single_script(tmp_path, run):
    folder = write_files(
        tmp_path / "in", {"rows.xlsx": build_rule_workbook([7, 8], tab="Rules")}
    )
    converted = run("convert", f"{folder}/rows.xlsx", "--tab", "Rules")
    indexed = run("index", f"{converted}/scripts")
    columns = ",".join(["RowId", *COLUMNS])
    batched = run(
        "batch",
        f"{indexed}/scripts/rows.sql",
        "--batch-size",
        "1",
        "--table",
        "t",
        "--columns",
        columns,
    )
    merged = run("merge", f"{batched}/batches/rows")
    statements = [
        f"INSERT INTO t ([RowId], {COLUMN_LIST_SQL}) VALUES \n ({i}, {valid_tuple(i + 6)[1:]};"
        for i in (1, 2)
    ]
    assert read_output_files(merged, "scripts") == {"merged.sql": "\n".join(statements)}


@pytest.mark.parametrize("index_options", [[], ["--in-parts"]])
def test_chained_commands_process_input_directory_via_output_folders(
    spark, tmp_path, capsys, run, index_options
):
    files = {
        "7/a.xlsx": build_rule_workbook(range(1, 12)),
        "7/b.xlsx": build_rule_workbook([5]),
        "8/notes.txt": "no workbook",
    }
    converted = run("convert", write_files(tmp_path / "in", files))
    assert collect_tuples(
        spark.read.parquet(f"{converted}/quarantine"), "file_name"
    ) == [("8/notes.txt",)]
    run(
        "index",
        str((tmp_path / "convert").rename(tmp_path / "handed on")),
        *index_options,
    )
    run("batch", str(tmp_path / "index"), "--batch-size", "1", "--table", "t")
    run("merge", str(tmp_path / "batch"))

    def build_expected_script(codes) -> str:
        rows = (f"({i}, {valid_tuple(code)[1:]}" for i, code in enumerate(codes, 1))
        return "\n".join(
            f"INSERT INTO t ([RowId], {COLUMN_LIST_SQL}) VALUES \n {row};"
            for row in rows
        )

    assert main(["current", str(tmp_path / "merge")], spark) == 0
    current_folder = capsys.readouterr().out.strip()
    assert read_output_files(current_folder, "scripts") == {
        "7/a.sql": build_expected_script(range(1, 12)),
        "7/b.sql": build_expected_script([5]),
    }


# The invalid inputs are synthetic.
@pytest.mark.parametrize(
    ("command", "good", "failures"),
    [
        (
            "convert",
            "ok.xlsx",
            [
                ("ok.xlsx --tab Nope", "no_tab"),
                ("old.xls", "unreadable"),
                ("bad", "cut.sql"),
            ],
        ),
        (
            "index",
            "rows.sql",
            [("old.xls", "Not UTF-8: old.xls"), ("notes", "no tuple in the 1 files")],
        ),
        ("batch", "rows.sql", [("bad", "1 other tuple lines")]),
        ("merge", "bad", []),
        ("rebatch", "batches", [("bad", "no batch file")]),
    ],
)
def test_command_without_valid_input_fails_and_preserves_previous_output(
    spark, tmp_path, capsys, command, good, failures
):
    files = {
        "ok.xlsx": build_rule_workbook([1]),
        "old.xls": build_rule_workbook([1]),
        "rows.sql": valid_tuple(),
        "notes": "text",
    }
    folder = write_files(
        tmp_path / "in",
        files | {"bad/cut.sql": "(N'cut", "batches/batch_0.sql": statement([1])},
    )
    write_files(tmp_path / "in" / "empty", {})
    output = OutputFolder(spark, str(tmp_path / "out"))
    assert main([command, f"{folder}/{good}", output.path], spark) == 0
    last_successful_run = output.current()
    for arguments, message in [*failures, ("empty", "no ")]:
        source, *options = arguments.split()
        assert main([command, f"{folder}/{source}", output.path, *options], spark) == 1
        assert message in capsys.readouterr().err
        assert output.current() == last_successful_run


def test_downstream_commands_reject_output_of_failed_run(
    spark, tmp_path, output, capsys
):
    assert (
        main(
            ["index", write_files(tmp_path / "in", {"notes": "no tuple"}), output],
            spark,
        )
        == 1
    )
    assert (
        main(["merge", output, str(tmp_path / "merged")], spark)
        == main(["current", output], spark)
        == 1
    )
    assert capsys.readouterr().err.count("No run has published") == 2


def test_null_columns_option_writes_blank_export_date_as_null(tmp_path, run):
    folder = write_files(tmp_path / "in", {"rows.xlsx": build_rule_workbook([7])})
    merged = run("workflow", folder, "--null-columns", "ExportDate")
    assert read_output_files(merged, "scripts") == {
        "unassigned.sql": statement([7]).replace("N'')", "NULL)")
    }


def test_exports_and_rebatches_parquet_table(spark, tmp_path, run):
    table_path = str(tmp_path / "table")
    create_sheet_with_codes(spark, [1, 2, 1]).write.parquet(table_path)
    rebatched = run(
        "rebatch", f"{run('export', table_path, '--batch-size', '1')}/batches"
    )
    assert read_output_files(rebatched, "batches") == {"batch_0.sql": statement([1, 2])}
    [script] = read_output_files(
        run("select-into", table_path, "--columns", "[htsnum]"), "scripts"
    ).values()
    assert script.endswith("(1, N'1')\n\t\t,(2, N'2')\n) AS T([RowId], [htsnum]);")


def test_rule_table_changes_are_cumulative(spark, small_dir, output, capsys):
    reports = {}
    for command in ("repair", "rollback", "dedup", "upsert", "insert"):
        assert main([command, small_dir, output], spark) == 0
        reports[command] = json.loads(capsys.readouterr().out)
    assert (
        reports["dedup"]["n_kept"] + reports["dedup"]["n_removed"]
        == reports["rollback"]["n_remaining"]
    )
    assert reports["upsert"]["n_inserted"] > reports["insert"]["n_inserted"] == 0


@pytest.mark.parametrize(
    ("command", "written"),
    [
        ("stage", "rows"),
        ("verify", "report"),
        ("release", "report"),
        ("delta-batches", "batches"),
        ("deploy-scripts", "scripts"),
        ("verify-scripts", "scripts"),
    ],
)
def test_commands_publish_output_for_standard_tables(small_dir, run, command, written):
    assert any((to_local_path(run(command, small_dir)) / written).iterdir())


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("batch", "No such file"),
        ("batch --batch-size 0", "batch size"),
        ("export", "not exist"),
    ],
)
def test_invalid_input_is_reported_without_traceback(
    spark, tmp_path, output, capsys, command, message
):
    assert main([*command.split(), str(tmp_path / "absent"), output], spark) == 1
    assert message in capsys.readouterr().err
