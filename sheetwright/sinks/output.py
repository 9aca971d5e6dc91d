"""Versioned output folders with atomic publishing.

Each run writes to a new *version* folder, then publishes it by adding a small marker file to ``_published``::

    out/v000001-9f3a61c2/batches/batch_0.sql
    out/v000002-07be44d1/batches/batch_0.sql
    out/_published/v000001.json
    out/_published/v000002.json

The latest published version is the current output. It never contains stale files from an earlier run, and an
interrupted run is invisible to readers. Folders are never renamed or deleted, since object stores cannot do either
atomically. Published version numbers are contiguous, so the latest can be found without a directory listing.
An output folder supports only one writer at a time.
"""

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    format_string,
    lit,
    nullif,
)

from sheetwright.functions.fragments import SqlExpr
from sheetwright.session import temporary_settings
from sheetwright.sinks.files import (
    SMALL_ARROW_BATCH_SETTINGS,
    Destination,
    part_number,
    with_file_writes,
    with_part_writes,
    with_script_writes,
)
from sheetwright.sinks.in_place import with_in_place_writes
from sheetwright.sinks.named_file import write_named_file
from sheetwright.storage import (
    create_folder,
    exists,
    materialize,
    list_folder_names,
    qualify_path,
    read_bytes,
    new_scratch_table_path,
    write_bytes,
    write_table,
)

_log = logging.getLogger(__name__)


class EmptyOutputError(ValueError):
    """Raised when a job has no valid input and is configured not to replace its previous output with an empty one."""


@dataclass(frozen=True)
class JobResult:
    """A job's published ``folder``, its main output ``rows`` (read from that folder) and its ``report``."""

    folder: str
    rows: DataFrame
    report: dict[str, Any]

    def with_rows(self, rows: DataFrame) -> "JobResult":
        return JobResult(self.folder, rows, self.report)


@dataclass
class OutputVersion:
    """The version folder of a single run. Metrics collected during writes accumulate in ``report``.

    ``tables`` maps each incrementally built table to the folders that make it up as of this version.
    """

    root: str
    number: int
    label: str
    name: str
    report: dict[str, Any] = field(default_factory=dict)
    tables: dict[str, list] = field(default_factory=dict)

    @property
    def path(self) -> str:
        return f"{self.root}/{self.name}"

    def write_table(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        **metrics: Column,
    ) -> DataFrame:
        """Write rows as Parquet and return the written data. ``metrics`` are aggregates to add to the report."""
        written_df, observed = write_table(
            rows, f"{self.path}/{name}", partition_by, **metrics
        )
        self.report |= observed
        return written_df

    def write_batches(
        self,
        batches: DataFrame,
        subfolder: Column | None = None,
        keep_finished: bool = False,
    ) -> DataFrame:
        """Write each ``statement`` to ``batches/[subfolder/]batch_<batch_id>.sql`` and return the manifest.

        Use ``keep_finished`` for a version that may be retried; each attempt writes its own manifest.
        """
        file_name = format_string("batch_%d.sql", "batch_id")
        if subfolder is not None:
            file_name = concat_ws(
                "/", nullif(subfolder.cast("string"), lit("")), file_name
            )
        files = batches.withColumn("file_name", file_name).withColumnRenamed(
            "statement", "content"
        )
        manifest_name, metrics = "batches_manifest", {
            "n_batches": count("*"),
            "n_rows_written": total("n_rows"),
        }
        if keep_finished:
            attempt = 1 + sum(
                entry.startswith(manifest_name)
                for entry in list_folder_names(self.path)
            )
            manifest_name = self.report["manifest"] = f"{manifest_name}-{attempt}"
            metrics["n_batches_kept"] = F.expr("count_if(NOT was_written)")
        with temporary_settings(files.sparkSession, SMALL_ARROW_BATCH_SETTINGS):
            return self.write_table(
                manifest_name,
                with_file_writes(files, self._create("batches", keep_finished)),
                **metrics,
            )

    def write_scripts(
        self,
        lines: DataFrame,
        name: Column,
        single_file: bool = False,
        lines_before: SqlExpr = "line_no - 1",
        is_last: SqlExpr | None = None,
        **counts: SqlExpr,
    ) -> tuple[DataFrame, DataFrame]:
        """Write each script's newline-separated lines in ``line_no`` order. Return the stored lines and the manifest.

        Regardless of length, a script is written to the folder ``scripts/<name>.parts`` or, with ``single_file``, to
        the file ``scripts/<name>``. ``counts`` are per-line values, summed per file in the manifest and overall in the
        report. When a ``line`` holds a whole statement, ``lines_before`` estimates the number of preceding text lines.

        Freshly numbered lines are still sorted. If ``is_last`` flags each script's last line, they are written from
        their existing partitions without a shuffle; ``lines_before`` must then keep its default.
        """
        part = part_number(F.expr(lines_before))
        lines, observed = write_table(
            lines, f"{self.path}/script_lines", is_divided=F.max(part) > 0
        )
        count_cols = [F.expr(expr).alias(metric) for metric, expr in counts.items()]
        flag_cols = [F.expr(is_last).alias("is_last")] if is_last else []
        lines_df = lines.select(
            name.alias("file_name"),
            part.alias("part"),
            "line_no",
            "line",
            *count_cols,
            *flag_cols,
        )
        if is_last:
            manifest = with_in_place_writes(
                lines_df, self._create("scripts"), single_file, list(counts)
            )
        elif single_file:
            later_parts = (
                write_scratch_parts(lines_df.filter("part > 0"), list(counts))
                if observed["is_divided"]
                else None
            )
            manifest = with_script_writes(
                lines_df.filter("part = 0"),
                later_parts,
                self._create("scripts"),
                list(counts),
            )
        else:
            manifest = with_part_writes(lines_df, self._create("scripts"), list(counts))
        if single_file:
            metrics = {"n_scripts": count("*"), "n_parts": total("n_parts")}
        else:
            metrics = {"n_scripts": F.expr("count_if(part = 0)"), "n_parts": count("*")}
        totals = {metric: total(metric) for metric in counts}
        return lines, self.write_table(
            "scripts_manifest", manifest, **metrics, **totals
        )

    def hand_over(self, manifest: DataFrame, file: str | None) -> None:
        """If ``file`` is set, also export the manifest's single script to that path with ``write_named_file``."""
        if file:
            self.report["file"] = write_named_file(manifest, file)

    def publish(self, rows: DataFrame) -> JobResult:
        """Write the marker file that makes this the current version."""
        marker = _marker_path(self.root, self.number)
        if exists(marker):
            raise RuntimeError(
                f"{self.root} was changed by another run; nothing was published"
            )
        metadata = {key: value for key, value in asdict(self).items() if key != "root"}
        write_bytes(
            marker, [json.dumps(metadata, indent=2).encode()], f"{self.root}/_drafts"
        )
        _log.info("Published %s: %s", self.path, self.report)
        return JobResult(self.path, rows, self.report)

    def _create(self, name: str, keep_finished: bool = False) -> Destination:
        create_folder(f"{self.path}/{name}")
        return Destination(f"{self.path}/{name}", f"{self.root}/_drafts", keep_finished)


class OutputFolder:
    """Manages the versions under an output path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = qualify_path(spark, path)

    @classmethod
    def beside(
        cls, spark: SparkSession, file: str | None, path: str | None = None
    ) -> "OutputFolder":
        """Return the output folder at ``path``. If only ``file`` is given, use ``<file>.runs`` for the job's reports."""
        return cls(spark, path or file and f"{file}.runs")

    def version(self, number: int) -> OutputVersion:
        if not exists(_marker_path(self.path, number)):
            raise LookupError(f"{self.path} has no published version {number}")
        return OutputVersion(
            self.path, **json.loads(read_bytes(_marker_path(self.path, number)))
        )

    def history(self) -> Iterator[OutputVersion]:
        """Iterate over the published versions, newest first, loading each lazily."""
        return map(self.version, range(self._count_published(), 0, -1))

    def current(self) -> OutputVersion | None:
        return next(self.history(), None)

    def begin(self, label: str = "") -> OutputVersion:
        """Start the next version in a new folder."""
        create_folder(f"{self.path}/_published")
        number = self._count_published() + 1
        return OutputVersion(
            self.path,
            number,
            label,
            _version_prefix(number, label) + uuid.uuid4().hex[:8],
        )

    def resume(self, label: str) -> OutputVersion:
        """Start the next version, reusing the folder of an interrupted run with this label if there is one."""
        version = self.begin(label)
        candidates = (
            name
            for name in list_folder_names(self.path)
            if name.startswith(_version_prefix(version.number, label))
        )
        version.name = next(candidates, version.name)
        return version

    def _count_published(self) -> int:
        upper = 1
        while exists(_marker_path(self.path, upper)):
            upper *= 2
        return bisect_left(
            range(1, upper),
            True,
            upper // 2,
            key=lambda n: not exists(_marker_path(self.path, n)),
        )


def count_by_value(name: str, *values: str) -> dict[str, Column]:
    """Build an ``n_<value>`` metric for each value, counting the rows where column ``name`` equals it."""
    return {f"n_{value}": count_if(col(name) == value) for value in values}


def total(name: str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return F.expr(f"coalesce(sum({name}), 0)")


def require_distinct_names(manifest: DataFrame) -> None:
    """Raise if two inputs map to the same output path, which means one has overwritten the other."""
    if duplicate := manifest.groupBy("path").count().filter("count > 1").first():
        raise ValueError(
            f"Several inputs would be written to {duplicate['path']}; rename one of them"
        )


def write_scratch_parts(lines: DataFrame, counts: Sequence[str] = ()) -> DataFrame:
    """Write part files to a scratch folder using ``with_part_writes`` and return the materialized manifest."""
    folder = new_scratch_table_path(lines.sparkSession, "script-parts")
    return materialize(
        with_part_writes(
            lines, Destination(f"{folder}/parts", f"{folder}/drafts"), counts
        ),
        "parts",
    )


def _version_prefix(number: int, label: str) -> str:
    return f"v{number:06d}-{label}-" if label else f"v{number:06d}-"


def _marker_path(root: str, number: int) -> str:
    return f"{root}/_published/v{number:06d}.json"
