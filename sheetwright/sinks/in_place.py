"""Write scripts directly from partitions whose lines are already sorted, as they are after line numbering.

A *segment* is a sequence of consecutive lines of one file that are adjacent within a partition. A segment that covers
the entire file is written directly. Other segments are spilled to scratch storage and only their paths are sent to the
task that assembles the file, so no text is shuffled. Unsorted input produces the same files, at the cost of an extra
segment for each break in the line sequence.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from sheetwright.sinks import files
from sheetwright.sinks.files import Destination, merge_consecutive_rows
from sheetwright.storage import new_scratch_table_path, write_table

# Bytes a task buffers while checking whether a segment covers an entire file. Larger segments are spilled.
HELD_BYTES = 32 << 20


def with_in_place_writes(
    lines: DataFrame,
    destination: Destination,
    single_file: bool,
    counts: Sequence[str] = (),
) -> DataFrame:
    """Produce the same files and manifest as ``with_script_writes`` if ``single_file``, else ``with_part_writes``.

    ``lines`` must be a materialized table with ``file_name``, ``part``, ``line``, ``is_last`` and a gapless, 1-based
    ``line_no`` per script. Files covered by one buffered segment are written eagerly; the rest are written when the
    manifest is evaluated.
    """
    line_no = col("line_no")
    part = col("part")
    is_last = col("is_last")
    is_part_start = files.part_number(line_no - 2) != part
    is_part_end = files.part_number(line_no) != part
    if single_file:
        file_key = ["file_name"]
        target = col("file_name")
        is_start = line_no == 1
        is_end = is_last
        lines = lines.withColumn("n_parts", is_part_start)
        counts = [*counts, "n_parts"]
    else:
        file_key = ["file_name", "part"]
        target = files.part_name()
        is_start = is_part_start
        is_end = is_part_end | is_last

    folder = new_scratch_table_path(lines.sparkSession, "stretches")
    tagged_lines = lines.withColumns(
        {"target": target, "n_ends": is_start.cast("int") + is_end.cast("int")}
    )
    segments = _with_segment_writes(
        tagged_lines,
        destination,
        Destination(f"{folder}/texts", f"{folder}/drafts"),
        counts,
    )
    segments, metrics = write_table(
        segments, f"{folder}/manifest", n_aside=count_if(~col("is_whole"))
    )
    complete_files = segments.where("is_whole").select(
        *file_key, *counts, *(field.name for field in files.MANIFEST_FIELDS)
    )
    if not metrics.get("n_aside"):
        return complete_files
    spilled_segments = segments.where("NOT is_whole").withColumns(
        {"stored_at": col("path"), "line": lit("")}
    )
    return complete_files.unionByName(
        files.writing_pieces(spilled_segments, destination, file_key, target, counts)
    )


def _with_segment_writes(
    lines: DataFrame,
    destination: Destination,
    spill_destination: Destination,
    counts: Sequence[str],
) -> DataFrame:
    """Write the segments, and return a manifest that identifies each by its first ``line_no``.

    ``is_whole`` is true if the buffered segment includes both the first and last line of its ``target`` file.
    """
    sum_columns = [*counts, "n_ends"]
    buffer_limit = HELD_BYTES
    encoded_lines = lines.select(
        "file_name",
        "part",
        "line_no",
        *files.cast_count_columns(sum_columns),
        "target",
        files.encode_line(),
    )
    manifest_schema = (
        encoded_lines.drop("n_ends", "target", "content")
        .withColumn("is_whole", lit(True))
        .schema
    )
    manifest_schema = StructType([*manifest_schema, *files.MANIFEST_FIELDS])
    arrow_schema = to_arrow_schema(manifest_schema)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = (
            run
            for batch in _with_line_shifts(batches)
            for run in merge_consecutive_rows(batch, ("target", "shift"), sum_columns)
        )
        entries = []
        for (target, _), segment in groupby(runs, itemgetter("target", "shift")):
            buffered_runs, totals = _take_runs(segment, buffer_limit), Counter()
            is_whole = sum(run["counts"]["n_ends"] for run in buffered_runs) == 2
            sink, name = (
                (destination, target)
                if is_whole
                else (spill_destination, f"{target}.from-{buffered_runs[0]['line_no']}")
            )
            write_result = sink.stream(
                name, _iter_file_chunks(chain(buffered_runs, segment), totals)
            )
            entry = (
                buffered_runs[0] | dict(totals) | write_result | {"is_whole": is_whole}
            )
            entries.append({column: entry[column] for column in arrow_schema.names})
        yield pa.RecordBatch.from_pylist(entries, arrow_schema)

    return encoded_lines.mapInArrow(write_partition, manifest_schema)


def _with_line_shifts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``shift``: ``line_no`` minus the row's index in the partition, which is constant for consecutive lines."""
    n_seen = 0
    for batch in filter(len, batches):
        positions = np.arange(n_seen, n_seen := n_seen + len(batch))
        yield batch.append_column(
            "shift", pa.array(batch["line_no"].to_numpy() - positions)
        )


def _take_runs(runs: Iterator[dict], n_bytes: int) -> list[dict]:
    """Buffer runs until their total size reaches ``n_bytes`` or the iterator is exhausted."""
    buffered_runs = []
    for run in runs:
        buffered_runs.append(run)
        if (n_bytes := n_bytes - len(run["content"])) <= 0:
            break
    return buffered_runs


def _iter_file_chunks(runs: Iterable[dict], totals: Counter) -> Iterator[bytes]:
    for run in runs:
        totals.update(run["counts"])
        yield run["content"][1:] if run["line_no"] == 1 else run["content"]
