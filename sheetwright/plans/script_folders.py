"""Merge, audit, rebatch and load folders of INSERT batches.

``files`` is a DataFrame with one row per file (``folder``, ``file_name``, ``content``), as returned by ``read_folder``.
A *batch file* is named exactly ``batch_<n>.sql``, without leading zeros.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    expr,
    min_by,
    posexplode_outer,
    regexp_extract,
    when,
)

from sheetwright.functions import tuples
from sheetwright.functions.text import trim_whitespace
from sheetwright.operators.batching import (
    DEFAULT_BATCH_SIZE,
    VALUES_ROW_LIMIT,
    assign_batches_by_row_id,
    check_batch_size,
    build_insert_statements,
)
from sheetwright.operators.joins import lookup_join
from sheetwright.operators.ordering import add_row_id
from sheetwright.operators.scripts import split_tuples
from sheetwright.plans.encoding import require_utf8_lines
from sheetwright.schema import COLUMNS, FIELDS, RULES_TABLE
from sheetwright.sinks.output import JobResult, EmptyOutputError, OutputFolder
from sheetwright.sinks.sql import write_batches
from sheetwright.sources.files import Subfolders, with_parent_folder, list_files
from sheetwright.sources.lines import merge_files
from sheetwright.sources.published import get_current_version, list_published_files
from sheetwright.storage import materialize

_BATCH_FILE_PATTERN = r"\Abatch_(0|[1-9][0-9]{0,17})\.sql\z"


def list_script_folders(
    spark: SparkSession, source: str, subfolders: Subfolders = ("",)
) -> DataFrame:
    """List the files directly in a folder or its named ``subfolders``, or all published files of a job's output folder."""
    current_version = get_current_version(spark, source)
    return (
        with_parent_folder(list_published_files(spark, current_version))
        if current_version
        else list_files(spark, source, subfolders)
    )


def merge_script_folders(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    subfolders: Subfolders = ("",),
    order: Literal["natural", "name"] = "natural",
    single_file: bool = True,
    allow_empty: bool = True,
    file: str | None = None,
) -> JobResult:
    """Concatenate the files directly in a folder into ``scripts/merged.sql``, separated by newlines.

    Each of the named ``subfolders`` is merged into ``scripts/<subfolder>.sql`` instead, as is every subfolder if
    ``folder`` is a job's output folder. If only one script is produced, it can also be written to a new ``file``. The
    job fails if an input is not UTF-8. The result contains the merged lines, each with its source file.
    """
    lines = merge_files(
        list_script_folders(spark, folder, subfolders), order, strict=False
    )
    version = OutputFolder.beside(spark, file, output).begin()
    written_df, manifest = version.write_scripts(
        lines.withColumn("is_tuple_line", tuples.is_tuple_line(col("line"))),
        expr("concat(if(folder = '', 'merged', folder), '.sql')"),
        single_file,
        n_files_found="int(opens_file)",
        n_folders="int(line_no = 1)",
        n_lines="1",
        n_tuple_lines="int(is_tuple_line)",
        n_bad_lines="int(bad_offset IS NOT NULL)",
    )
    require_utf8_lines(version, _with_file_line_numbers(written_df))
    if version.report["n_folders"] > version.report["n_scripts"]:
        raise ValueError(
            "A subfolder named 'merged' cannot be merged together with the folder's own files"
        )
    if not (allow_empty or version.report["n_files_found"]):
        raise EmptyOutputError(f"Found no file directly in {folder}")
    version.hand_over(manifest, file)
    return version.publish(written_df.drop("bad_offset"))


def describe_files(files: DataFrame) -> DataFrame:
    """Return each file's size, line count and checksum, with ``n_files`` and ``n_copies`` counted within its folder."""
    file_stats = files.selectExpr(
        "folder",
        "file_name",
        "bigint(octet_length(content)) AS n_bytes",
        r"octet_length(content) - octet_length(replace(content, '\n')) + 1L AS n_lines",
        "sha2(content, 256) AS sha256",
    )
    file_stats = materialize(file_stats, "file-checksums")
    file_counts = file_stats.groupBy("folder").agg(count("*").alias("n_files"))
    copy_counts = file_stats.groupBy("folder", "sha256").agg(
        count("*").alias("n_copies")
    )
    return lookup_join(
        lookup_join(file_stats, file_counts, ["folder"]),
        copy_counts,
        ["folder", "sha256"],
    )


def audit_batch_folders(files: DataFrame) -> DataFrame:
    """Count the missing, stale, oversized and malformed batches per folder. ``files`` must include ``modified_at``.

    Intended for folders that a tool writes to in order without clearing them first: a batch is stale if it is older
    than the folder's first batch. It is malformed unless it starts with INSERT and ends with a tuple and one semicolon.
    """
    numbered_df = files.withColumn("batch_no", _parse_batch_number())
    batch_time = expr("if(batch_no IS NULL, NULL, modified_at)")
    inspected_df = (
        inspect_batches(numbered_df)
        .drop("content")
        .withColumn("modified_at", batch_time)
    )
    start_times = numbered_df.groupBy("folder").agg(
        min_by("modified_at", "batch_no").alias("started_at")
    )
    return (
        lookup_join(inspected_df, start_times, ["folder"])
        .groupBy("folder")
        .agg(
            expr("count(batch_no) AS n_batches"),
            expr("count_if(batch_no IS NULL) AS n_other_files"),
            expr("coalesce(sum(n_found), 0) AS n_tuples"),
            expr("coalesce(max(batch_no) + 1 - count(batch_no), 0) AS n_missing"),
            expr("count_if(modified_at < started_at) AS n_stale"),
            expr(f"count_if(n_found > {VALUES_ROW_LIMIT}) AS n_over_limit"),
            expr("count_if(NOT is_well_formed) AS n_malformed"),
        )
    )


def inspect_batches(files: DataFrame) -> DataFrame:
    """Add each file's tuple count (``n_found``) and an ``is_well_formed`` flag. Both are null if ``batch_no`` is null."""
    script = when(col("batch_no").isNotNull(), trim_whitespace(col("content")))
    check_columns = {
        "n_found": expr("array_size(gaps) - 1"),
        "is_well_formed": expr(
            "startswith(script, 'INSERT INTO ') AND element_at(gaps, -1) = ';'"
        ),
    }
    split_df = files.withColumn("script", script).withColumn(
        "gaps", tuples.split_on_tuples(col("script"), COLUMNS)
    )
    return split_df.withColumns(check_columns).drop("script", "gaps")


def filter_batch_files(files: DataFrame) -> DataFrame:
    """Keep only the batch files and add their ``batch_no``."""
    return files.withColumn("batch_no", _parse_batch_number()).filter(
        "batch_no IS NOT NULL"
    )


def parse_batch_files(files: DataFrame) -> DataFrame:
    """Parse each tuple in the batch files into its ten values, with a 1-based ``tuple_no`` per file.

    A batch file without tuples produces one row with a null ``tuple_no``.
    """
    tuples_df = filter_batch_files(files).select(
        "*", posexplode_outer(_extract_file_tuples()).alias("tuple_no", "row_tuple")
    )
    return split_tuples(
        tuples_df.drop("content", "batch_no").withColumn(
            "tuple_no", expr("tuple_no + 1L")
        ),
        FIELDS,
    )


def load_batch_scripts(files: DataFrame, output: str) -> JobResult:
    """Load the rows that the batch files would insert into a table, and list the files that contain no tuples."""
    version = OutputFolder(files.sparkSession, output).begin()
    written_df = version.write_table(
        "rows",
        parse_batch_files(files).withColumn(
            "kind", expr("if(tuple_no IS NULL, 'file_without_tuples', 'tuple')")
        ),
        partition_by=["kind"],
        n_rows=count("tuple_no"),
        n_files_without_tuples=expr("count_if(tuple_no IS NULL)"),
    )
    return version.publish(written_df.filter("kind = 'tuple'").drop("kind"))


def rebatch_script_folders(
    files: DataFrame,
    output: str,
    batch_size: int = DEFAULT_BATCH_SIZE,
    table: str = RULES_TABLE,
    allow_empty: bool = True,
) -> JobResult:
    """Rebatch each folder's tuples into complete statements, written to ``batches/<folder>/batch_<n>.sql``.

    Only the per-file tuple counts are sorted; each tuple is then assigned directly to its new batch.
    """
    check_batch_size(batch_size)
    old_batches = filter_batch_files(files).select(
        "folder", "batch_no", _extract_file_tuples().alias("tuples")
    )
    tuple_counts = materialize(
        old_batches.selectExpr("folder", "batch_no", "size(tuples) AS n_tuples"),
        "tuple-counts",
    )
    if not allow_empty and tuple_counts.filter("n_tuples > 0").isEmpty():
        raise EmptyOutputError("Found no batch file with a complete tuple")
    batch_offsets = add_row_id(
        tuple_counts, ["batch_no"], ["folder"], name="first_row_id", weight="n_tuples"
    )
    rows = (
        old_batches.join(batch_offsets, ["folder", "batch_no"], "left")
        .selectExpr("folder", "first_row_id", "posexplode(tuples) AS (pos, row_tuple)")
        .withColumn("row_id", expr("first_row_id + pos"))
    )
    batches = build_insert_statements(
        assign_batches_by_row_id(rows, "row_id", batch_size), table, COLUMNS, ["folder"]
    )
    return write_batches(batches, output, col("folder"))


def _with_file_line_numbers(merged_lines: DataFrame) -> DataFrame:
    file_offsets = merged_lines.filter("opens_file").selectExpr(
        "folder", "file_name", "line_no - 1 AS n_before"
    )
    return merged_lines.join(file_offsets, ["folder", "file_name"]).withColumn(
        "line_no", expr("line_no - n_before")
    )


def _parse_batch_number() -> Column:
    file_name = col("file_name")
    return when(
        file_name.rlike(_BATCH_FILE_PATTERN),
        regexp_extract(file_name, _BATCH_FILE_PATTERN, 1).cast("long"),
    )


def _extract_file_tuples() -> Column:
    return tuples.find_tuples(col("content"), COLUMNS)
