"""Run the jobs from a shell or with spark-submit. Each prints its published folder and its report as JSON.

Commands that read SQL files take the output folder of an earlier command as their source. If the input is empty,
entirely rejected or not valid UTF-8, the command exits with 1 and its last successful output stays current. With
--file, a command that generates a single script also writes it to that new file, and the output folder defaults to
<file>.runs.
"""

import argparse
import json
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from sheetwright.operators.batching import DEFAULT_BATCH_SIZE
from sheetwright.operators.literals import LiteralStyle
from sheetwright.plans import (
    bundle,
    deployment,
    encoding,
    exports,
    release,
    rows_files,
    rule_table,
    script_folders,
    staging,
    verification,
    workbooks,
)
from sheetwright.queries.inputs import read_staged_rows
from sheetwright.schema import DATA_TAB, RULES_TABLE
from sheetwright.session import session_builder
from sheetwright.sinks.output import JobResult, EmptyOutputError
from sheetwright.sources.files import read_texts
from sheetwright.sources.published import get_current_version
from sheetwright.sources.tables import read_table
from sheetwright.storage import scratch_scope

_JobFn = Callable[..., JobResult]

_CURRENT = "current"


def _parse_name_list(text: str) -> list[str]:
    """Parse ``a,b`` or ``[a], [b]`` into a list of names."""
    return [
        name.strip().removeprefix("[").removesuffix("]") for name in text.split(",")
    ]


def _parse_null_style(text: str) -> LiteralStyle:
    """Parse ``--null-columns``. Accepts worksheet casing, although rule column names are lowercase in Spark."""
    return LiteralStyle(
        null_columns={*_parse_name_list(text), *_parse_name_list(text.lower())}
    )


def _with_parquet_input(job: _JobFn) -> _JobFn:
    return lambda spark, source, output, **options: job(
        spark.read.parquet(source), output, **options
    )


def _with_batch_file_input(job: _JobFn) -> _JobFn:
    def wrapper(
        spark: SparkSession, source: str, output: str, **options: object
    ) -> JobResult:
        files_df = script_folders.filter_batch_files(
            script_folders.list_script_folders(spark, source)
        )
        encoding.require_utf8_files(files_df, output)
        return job(read_texts(files_df), output, **options)

    return wrapper


def _run_bundle_job(
    spark: SparkSession, source: str, output: str | None, file: str | None = None
) -> JobResult:
    if not file:
        raise ValueError("Name the release file with --file")
    return bundle.publish_release_file(spark, source, file, output, allow_empty=False)


def _require_input(job: _JobFn) -> _JobFn:
    return partial(job, allow_empty=False)


def _with_standard_tables(job: _JobFn, *table_names: str) -> _JobFn:
    def wrapper(
        spark: SparkSession,
        source: str,
        output: str | None,
        work_item: int | None = None,
        **options: object,
    ) -> JobResult:
        tables = _load_standard_tables(spark, source, table_names)
        if work_item is not None:
            tables = [
                table.filter(table["work_item_id"] == work_item) for table in tables
            ]
            if tables[0].isEmpty():
                raise EmptyOutputError(
                    f"Found nothing to write for work item {work_item}"
                )
        return job(*tables, output, **options)

    return wrapper


def _with_rule_table(job: _JobFn, *table_names: str) -> _JobFn:
    """Wrap a job that modifies the rule table in the output folder, which is initialized from the source table."""

    def wrapper(spark: SparkSession, source: str, output: str) -> JobResult:
        table = rule_table.RuleTable(output, read_table(spark, source, "tariff_rules"))
        return job(table, *_load_standard_tables(spark, source, table_names))

    return wrapper


def _load_standard_tables(
    spark: SparkSession, data_dir: str, table_names: Sequence[str]
) -> list[DataFrame]:
    """Load the named tables from ``data_dir``. The name ``staged`` refers to the deployable worksheet rows."""
    return [
        (
            read_staged_rows(spark, data_dir)
            if name == "staged"
            else read_table(spark, data_dir, name)
        )
        for name in table_names
    ]


_OPTIONS = {
    "tab": {"help": f"the worksheet to read (default: {DATA_TAB})"},
    "table": {"help": f"the target table, written as given (default: {RULES_TABLE})"},
    "batch-size": {
        "type": int,
        "help": f"rows per INSERT (default: {DEFAULT_BATCH_SIZE})",
    },
    "columns": {
        "type": _parse_name_list,
        "help": "comma-separated column names (default: the ten rule columns)",
    },
    "null-columns": {
        "type": _parse_null_style,
        "dest": "style",
        "metavar": "COLUMNS",
        "help": "the columns in which a blank is written as NULL rather than N''",
    },
    "order-by": {
        "type": _parse_name_list,
        "help": "the columns that give the source order (default: sheet_id,row_no)",
    },
    "script-key": {
        "help": "the column with one script per value (default: work_item_id)"
    },
    "order": {
        "choices": ["natural", "name"],
        "help": "natural, the default, puts batch_2 before batch_10",
    },
    "file": {"help": "write the script, if there is exactly one, to this new file"},
    "replace-changed": {
        "action": "store_true",
        "help": "replace the rows of workbooks that were modified after they had been loaded",
    },
    "work-item": {"type": int, "help": "write the script of this work item only"},
    "in-parts": {
        "action": "store_false",
        "dest": "single_file",
        "help": "write each script as a folder of ordered parts, all in parallel, instead of as one file",
    },
}

# Command name -> (job, help text, options other than the source and the output folder).
_COMMANDS: dict[str, tuple[_JobFn, str, Sequence[str]]] = {
    "convert": (
        _require_input(workbooks.convert_workbooks),
        "turn workbooks into rows files",
        ["tab", "table", "null-columns", "file"],
    ),
    "index": (
        _require_input(rows_files.index_rows_files),
        "give the tuples of rows files a RowId",
        ["in-parts", "file"],
    ),
    "batch": (
        _require_input(rows_files.batch_rows_files),
        "cut rows files into INSERT batches",
        ["batch-size", "table", "columns"],
    ),
    "merge": (
        _require_input(script_folders.merge_script_folders),
        "concatenate the files of a folder, or of each folder that batch wrote",
        ["order", "in-parts", "file"],
    ),
    "bundle": (
        _run_bundle_job,
        "join the runnable batches of all folders into one release file, with an index",
        ["file"],
    ),
    "check-encoding": (
        partial(encoding.check_encoding, allow_refused=False),
        "list the lines that are not UTF-8, and fail if there are any",
        [],
    ),
    "workflow": (
        _require_input(workbooks.merge_workbook_batches),
        "turn workbooks into INSERT batches and one merged script per work item",
        ["batch-size", "tab", "table", "null-columns", "in-parts", "file"],
    ),
    "load": (
        workbooks.load_workbook_rows,
        "add new workbooks to a Parquet table",
        ["tab", "replace-changed"],
    ),
    "rebatch": (
        _with_batch_file_input(_require_input(script_folders.rebatch_script_folders)),
        "cut a folder of INSERT batches anew",
        ["batch-size", "table"],
    ),
    "export": (
        _with_parquet_input(exports.export_insert_batches),
        "write the distinct rows of a Parquet table as INSERT batches",
        ["batch-size", "table", "columns", "order-by", "null-columns"],
    ),
    "select-into": (
        _with_parquet_input(exports.export_select_into_scripts),
        "write the distinct rows of a Parquet table as SELECT INTO scripts",
        ["table", "script-key", "columns", "order-by", "in-parts", "file"],
    ),
    "stage": (
        _with_standard_tables(staging.stage_approved_rows, "sheet_rows", "sheets"),
        "stage the valid rows of approved sheets",
        [],
    ),
    "insert": (
        _with_rule_table(rule_table.idempotent_insert, "staged"),
        "insert the rule keys that are new",
        [],
    ),
    "upsert": (
        _with_rule_table(rule_table.upsert_rules, "staged"),
        "merge approved corrections",
        [],
    ),
    "release": (
        _with_rule_table(
            release.release_open_items,
            "sheet_rows",
            "sheets",
            "work_items",
            "heading_criteria",
        ),
        "deploy the open work items in turn, keeping those that pass their checks",
        [],
    ),
    "rollback": (
        _with_rule_table(rule_table.rollback_withdrawn_items, "work_items"),
        "take out the rules of withdrawn work items",
        [],
    ),
    "repair": (
        _with_rule_table(rule_table.repair_rule_table),
        "correct known load faults",
        [],
    ),
    "dedup": (
        _with_rule_table(rule_table.dedup_rule_table),
        "store each rule once",
        [],
    ),
    "verify": (
        _with_standard_tables(
            verification.write_acceptance_report,
            "work_items",
            "tariff_rules",
            "heading_criteria",
        ),
        "run the acceptance checks",
        [],
    ),
    "delta-batches": (
        _with_standard_tables(
            deployment.export_delta_batches, "staged", "tariff_rules"
        ),
        "write INSERT batches of the rules that the table lacks",
        ["batch-size", "table"],
    ),
    "deploy-scripts": (
        _with_standard_tables(
            deployment.export_deployment_scripts, "staged", "work_items"
        ),
        "write each work item's production script",
        ["batch-size", "table", "in-parts", "work-item", "file"],
    ),
    "verify-scripts": (
        _with_standard_tables(
            verification.export_verification_scripts, "work_items", "heading_criteria"
        ),
        "write each work item's verification script",
        ["table", "work-item", "file"],
    ),
}


def run_command(
    spark: SparkSession,
    command: str,
    source: str,
    output: str | None,
    **options: object,
) -> JobResult:
    """Run a command programmatically and clean up its scratch tables."""
    job, _, _ = _COMMANDS[command]
    with scratch_scope():
        return job(spark, source, output, **options)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    options = vars(_build_parser().parse_args(argv))
    try:
        print(_run_query_command(spark or session_builder().getOrCreate(), **options))
    except (AnalysisException, FileExistsError, FileNotFoundError, ValueError) as error:
        print(f"sheetwright: {error}", file=sys.stderr)
        return 1
    return 0


def _run_query_command(
    spark: SparkSession, command: str, output: str | None = None, **options: object
) -> str:
    if command != _CURRENT:
        result = run_command(spark, command, output=output, **options)
        return json.dumps({"folder": result.folder, **result.report})
    if version := get_current_version(spark, output):
        return version.path.removeprefix("file:")
    raise FileNotFoundError(f"Not an output folder: {output}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sheetwright", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command", dest="command")
    subparsers.add_parser(
        _CURRENT, help="print the folder of the current version"
    ).add_argument("output")
    for name, (_, summary, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        subparser.add_argument("source", help="the file or folder to read")
        output_nargs = "?" if "file" in options else None
        subparser.add_argument(
            "output",
            nargs=output_nargs,
            help="the folder in which to publish a new version",
        )
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser
