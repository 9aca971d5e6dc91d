"""Index, batch, parse and lint rows files (text files of bare VALUES tuples)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, regexp_replace, when

from sheetwright.functions import tuples
from sheetwright.functions.text import render_template
from sheetwright.operators.batching import (
    DEFAULT_BATCH_SIZE,
    assign_batches,
    check_batch_size,
    build_insert_statements,
)
from sheetwright.operators.scripts import (
    IS_TERMINATOR_EXPR,
    TUPLE_COUNT_EXPR,
    extract_tuples,
    index_tuples,
    select_into_script,
    split_tuples,
)
from sheetwright.plans.encoding import require_utf8_lines
from sheetwright.schema import COLUMNS, FIELDS, RULES_TABLE
from sheetwright.sinks.output import (
    JobResult,
    EmptyOutputError,
    OutputFolder,
    OutputVersion,
    require_distinct_names,
)
from sheetwright.sources.files import read_texts
from sheetwright.sources.lines import read_lines
from sheetwright.sources.published import get_current_version, list_source_files
from sheetwright.storage import new_scratch_table_path, write_table

_INDEXED_NAME = "indexed"


def index_rows_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    single_file: bool = True,
    allow_empty: bool = True,
    file: str | None = None,
) -> JobResult:
    """Add a RowId to every tuple in the source rows files and write them to ``scripts/<same name>``.

    ``source`` is a file, a folder (read recursively), or the output folder of a job that wrote rows files. If it has
    only one rows file, the result can also be written to a new ``file``. The job fails if any file is not valid UTF-8.
    """
    metrics = {"n_lines": count("*"), "n_bad_lines": count("bad_offset")}
    lines, observed = write_table(
        _read_rows_files(spark, source),
        new_scratch_table_path(spark, "lines"),
        **metrics,
    )
    version = OutputFolder.beside(spark, file, output).begin(_INDEXED_NAME)
    version.report |= observed
    _require_utf8_rows_files(version, lines)
    indexed = index_tuples(
        lines.drop("bad_offset"),
        ["line_no"],
        ["rows_file"],
        observed["n_lines"],
        is_last="is_last",
    )
    counts = {
        "n_files_read": "int(line_no = 1)",
        "n_lines": "1",
        "n_tuples": TUPLE_COUNT_EXPR,
    }
    written_lines, manifest = version.write_scripts(
        indexed, col("rows_file"), single_file, is_last="is_last", **counts
    )
    if not (allow_empty or version.report["n_tuples"]):
        raise EmptyOutputError(
            f"Found no tuple in the {version.report['n_files_read']} files of {source}"
        )
    version.hand_over(manifest, file)
    return version.publish(written_lines.drop("is_last"))


def batch_rows_files(
    spark: SparkSession,
    source: str,
    output: str,
    batch_size: int = DEFAULT_BATCH_SIZE,
    table: str = RULES_TABLE,
    columns: Sequence[str] | None = None,
    allow_empty: bool = True,
) -> JobResult:
    """Split each rows file into INSERT statements, written to ``batches/<name without .sql>/batch_<n>.sql``.

    See ``index_rows_files`` for ``source``. Tuple text is preserved. A tuple line without a complete tuple of
    ``columns`` is quarantined so that it cannot break a whole statement. ``columns`` defaults to the rule columns,
    preceded by ``RowId`` if the source is an ``index_rows_files`` output folder. The job fails on non-UTF-8 files.
    """
    check_batch_size(batch_size)
    lines = _read_rows_files(spark, source)
    if columns is None:
        source_version = get_current_version(spark, source)
        columns = (
            [tuples.ROW_ID_COLUMN, *COLUMNS]
            if source_version and source_version.label == _INDEXED_NAME
            else COLUMNS
        )
    version = OutputFolder(spark, output).begin()
    metrics = {
        "n_files_read": expr("count_if(line_no = 1)"),
        "n_bad_lines": count("bad_offset"),
    }
    written_lines = _write_partitioned_by_kind(
        version, extract_tuples(lines, columns), **metrics
    )
    _require_utf8_rows_files(version, written_lines)
    valid_tuples = _filter_complete_tuples(written_lines.drop("bad_offset"))
    if not (allow_empty or version.report["n_tuples"]):
        summary = (
            "{n_files_read} files and {n_quarantined} other tuple lines".format_map(
                version.report
            )
        )
        raise EmptyOutputError(
            f"Found no complete tuple of {len(columns)} columns in {source}, which has {summary}"
        )
    batched = assign_batches(
        valid_tuples, ["line_no"], batch_size, ["rows_file"], version.report["n_tuples"]
    )
    stem = regexp_replace("rows_file", r"(?<=[^/.])\.sql\z", "")
    manifest = version.write_batches(
        build_insert_statements(batched, table, columns, ["rows_file"]), stem
    )
    require_distinct_names(manifest.filter("batch_id = 0"))
    return version.publish(read_texts(manifest, "statement"))


def make_rows_files_executable(
    lines: DataFrame,
    file_key: str,
    output: str,
    table: str = RULES_TABLE,
    single_file: bool = True,
) -> JobResult:
    """Convert each rows file to an executable SELECT INTO script, written to ``scripts/<file>.sql``.

    A raw rows file has no RowIds or closing alias, and may have lost commas and terminators through editing.
    Only complete tuples are included; malformed ones are quarantined. The result's rows are the script lines.
    """
    version = OutputFolder(lines.sparkSession, output).begin()
    valid_tuples = _filter_complete_tuples(
        _write_partitioned_by_kind(version, extract_tuples(lines, COLUMNS))
    )
    script = select_into_script(
        valid_tuples,
        table,
        COLUMNS,
        ["line_no"],
        [file_key],
        version.report["n_tuples"],
    )
    file_name = render_template("{key}.sql", key=col(file_key))
    written_lines, _ = version.write_scripts(
        script,
        file_name,
        single_file,
        is_last=IS_TERMINATOR_EXPR,
        n_rows_written=TUPLE_COUNT_EXPR,
    )
    return version.publish(written_lines)


def parse_rows_files(lines: DataFrame, output: str) -> JobResult:
    """Parse the lines of rows files into a table of the ten rule columns, quarantining malformed tuples."""
    version = OutputFolder(lines.sparkSession, output).begin()
    written_lines = _write_partitioned_by_kind(
        version, split_tuples(extract_tuples(lines, COLUMNS), FIELDS)
    )
    return version.publish(_filter_complete_tuples(written_lines))


def lint_rows_files(lines: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Check each file's header, commas, tuples and terminator for structural errors that would make it invalid SQL."""
    line = col("line")
    annotated = lines.withColumns(
        {
            "tuple_line_no": when(tuples.is_tuple_line(line), col("line_no")),
            "has_comma": tuples.has_leading_comma(line),
            "is_header": line.rlike(r"\A[ \t]*+SELECT "),
            "row_tuple": tuples.extract_leading_tuple(line, COLUMNS),
        }
    )
    has_terminator = "row_tuple != '' AND substr(line, instr(line, '(') + length(row_tuple), 2) = ');'"
    first_has_comma = "min_by(has_comma, tuple_line_no)"
    n_without_comma = "count(tuple_line_no) FILTER (WHERE NOT has_comma)"
    return annotated.groupBy(*file_key).agg(
        expr("count(*) AS n_lines"),
        expr("count(tuple_line_no) AS n_tuple_lines"),
        expr("count(tuple_line_no) FILTER (WHERE row_tuple = '') AS n_broken"),
        expr("any(is_header) AS has_header"),
        expr(f"{first_has_comma} IS TRUE AS first_has_comma"),
        expr(
            f"{n_without_comma} - int({first_has_comma} IS FALSE) AS n_missing_commas"
        ),
        expr(f"max_by({has_terminator}, tuple_line_no) IS TRUE AS is_terminated"),
    )


def _read_rows_files(spark: SparkSession, source: str) -> DataFrame:
    lines = read_lines(
        list_source_files(spark, source), byte_offsets=False, strict=False
    )
    return lines.selectExpr("file_name AS rows_file", "line_no", "line", "bad_offset")


def _require_utf8_rows_files(version: OutputVersion, lines: DataFrame) -> None:
    require_utf8_lines(
        version, lines.withColumns({"folder": lit(""), "file_name": col("rows_file")})
    )


def _write_partitioned_by_kind(
    version: OutputVersion, lines: DataFrame, **metrics: Column
) -> DataFrame:
    """Write lines partitioned by ``kind`` in a single pass, routing malformed tuples to the quarantine partition."""
    return version.write_table(
        "lines",
        lines.withColumn("kind", expr("if(kind = 'broken', 'quarantined', kind)")),
        partition_by=["kind"],
        **metrics,
        n_lines_read=count("*"),
        n_tuples=expr("count_if(kind = 'tuple')"),
        n_quarantined=expr("count_if(kind = 'quarantined')"),
    )


def _filter_complete_tuples(lines: DataFrame) -> DataFrame:
    return lines.filter("kind = 'tuple'").drop("kind", "line")
