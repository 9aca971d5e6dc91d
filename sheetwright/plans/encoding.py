"""Detect and reject text files that are not valid UTF-8, to prevent silent data corruption.

A script saved as Windows-1252 or UTF-16 still looks like SQL, but decoding it as UTF-8 would corrupt values such as
``Côte``. A line is *bad* if it is not well-formed UTF-8. The actual encoding must be identified manually.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, when

from sheetwright.sinks.output import (
    JobResult,
    OutputFolder,
    OutputVersion,
    count_by_value,
    total,
)
from sheetwright.sources.lines import read_lines
from sheetwright.sources.published import list_source_files
from sheetwright.storage import materialize, materialize_with_count

_FILE_KEY = ("folder", "file_name")
_MAX_FILES_IN_ERROR = 5


class InvalidUtf8Error(ValueError):
    """Raised when input files are not valid UTF-8. The message lists the first few and the ``bad_lines`` table path."""


def check_encoding(
    spark: SparkSession, source: str, output: str, allow_refused: bool = True
) -> JobResult:
    """Validate the encoding of a file, a folder (recursively) or a job's output folder, without modifying the input.

    The result's rows are the ``files`` table: ``folder``, ``file_name``, ``n_bytes``, ``n_lines``, ``n_bad_lines``,
    ``first_bad_line_no``, ``first_bad_offset`` and ``status`` (``ok`` or ``refused``). The ``bad_lines`` table has each
    bad line's ``line_no`` and ``bad_offset``, the file offset at which decoding fails. Both tables are always
    published; if ``allow_refused`` is false, any refused file then raises ``InvalidUtf8Error``.
    """
    files = materialize(list_source_files(spark, source), "listing")
    lines = read_lines(files, byte_offsets=False, strict=False)
    # A file's valid lines are aggregated map-side into one row, so a single pass counts them and lists the bad lines.
    bad_line_no = when(isnotnull("bad_offset"), col("line_no")).alias("line_no")
    line_counts = materialize(
        lines.groupBy(*_FILE_KEY, bad_line_no, "bad_offset").count(), "checked-lines"
    )
    file_stats = line_counts.groupBy(*_FILE_KEY).agg(
        F.sum("count").alias("n_lines"),
        count("line_no").alias("n_bad_lines"),
        F.min("line_no").alias("first_bad_line_no"),
        F.min("bad_offset").alias("first_bad_offset"),
        expr("if(count(line_no) = 0, 'ok', 'refused') AS status"),
    )
    file_summary = (
        files.groupBy(*_FILE_KEY)
        .agg(F.sum("n_bytes").alias("n_bytes"))
        .join(file_stats, list(_FILE_KEY))
    )

    version = OutputFolder(spark, output).begin()
    metrics = {
        "n_files": count("*"),
        **count_by_value("status", "refused"),
        "n_lines": total("n_lines"),
    }
    file_summary = version.write_table("files", file_summary, **metrics)
    bad_lines = _write_bad_lines(version, line_counts)
    result = version.publish(file_summary)
    if version.report["n_refused"] and not allow_refused:
        raise _build_encoding_error(version, bad_lines)
    return result


def require_utf8_lines(version: OutputVersion, lines: DataFrame) -> None:
    """Raise if the version's report has a nonzero ``n_bad_lines``, after writing out all bad lines in the stored ``lines``."""
    if version.report["n_bad_lines"]:
        raise _build_encoding_error(version, _write_bad_lines(version, lines))


def require_utf8_files(files: DataFrame, output: str) -> None:
    """Raise if any file is not valid UTF-8, after writing out all bad lines.

    Runs as a separate pass, ahead of a job that reads these files whole.
    """
    bad_lines = read_lines(files, byte_offsets=False, strict=False).dropna(
        subset="bad_offset"
    )
    bad_lines, n_bad_lines = materialize_with_count(bad_lines, "bad-lines")
    if n_bad_lines:
        version = OutputFolder(files.sparkSession, output).begin()
        raise _build_encoding_error(version, _write_bad_lines(version, bad_lines))


def _write_bad_lines(version: OutputVersion, lines: DataFrame) -> DataFrame:
    bad_lines = lines.dropna(subset="bad_offset").select(
        *_FILE_KEY, "line_no", "bad_offset"
    )
    return version.write_table("bad_lines", bad_lines, n_bad_lines=count("*"))


def _build_encoding_error(
    version: OutputVersion, bad_lines: DataFrame
) -> InvalidUtf8Error:
    relative_path = expr("concat_ws('/', nullif(folder, ''), file_name) AS name")
    first_bad_lines = (
        bad_lines.groupBy(relative_path)
        .agg(F.min("line_no"))
        .orderBy("name")
        .take(_MAX_FILES_IN_ERROR + 1)
    )
    file_list = ", ".join(
        f"{file} (line {line_no})"
        for file, line_no in first_bad_lines[:_MAX_FILES_IN_ERROR]
    )
    suffix = " and more" if len(first_bad_lines) > _MAX_FILES_IN_ERROR else ""
    return InvalidUtf8Error(
        f"Not UTF-8: {file_list}{suffix}; every bad line is listed in {version.path}/bad_lines"
    )
