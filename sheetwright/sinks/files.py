"""Write files with exact names and contents directly from Spark tasks.

Spark's text writer generates its own file names and ends every record with a newline, whereas a DBA expects
``batch_7.sql`` and a matching checksum. Each file is written atomically, and task retries are idempotent.

The writers return a *manifest* with each file's ``file_name``, ``path``, ``n_bytes``, ``sha256`` and
``was_written``. Writes are lazy: they run when the manifest is evaluated.
"""

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, floor, format_string, lit, pmod
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from sheetwright.operators.tasks import get_parallelism
from sheetwright.storage import open_filesystem, read_bytes, read_in_chunks, write_bytes

# Each part is prepared by one task. This affects how work is distributed, not the content of the assembled script.
LINES_PER_PART = 50_000

# Rows containing entire files fill Spark's default 64 MB Arrow batch, and each Python worker buffers several batches.
SMALL_ARROW_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20)
}

MANIFEST_FIELDS = (
    StructField("path", StringType()),
    StructField("n_bytes", LongType()),
    StructField("sha256", StringType()),
    StructField("was_written", BooleanType()),
)


@dataclass(frozen=True)
class Destination:
    """An output ``folder`` and a ``drafts`` folder for temporary files.

    With ``keep_finished``, ``store`` skips files that already exist with identical content.
    """

    folder: str
    drafts: str
    keep_finished: bool = False

    def store(self, name: str, content: bytes) -> dict:
        """Write one file, and return its manifest entry."""
        location = self._locate(name)
        if not (self.keep_finished and _content_matches(location, content)):
            return self.stream(name, [content])
        checksum = hashlib.sha256(content).hexdigest()
        return {
            "path": location,
            "n_bytes": len(content),
            "sha256": checksum,
            "was_written": False,
        }

    def stream(self, name: str, pieces: Iterable[bytes]) -> dict:
        """Write one file in chunks without loading it fully into memory, and return its manifest entry."""
        checksum = hashlib.sha256()

        def iter_and_hash_chunks() -> Iterator[bytes]:
            for chunk in pieces:
                checksum.update(chunk)
                yield chunk

        location = self._locate(name)
        n_bytes = write_bytes(location, iter_and_hash_chunks(), self.drafts)
        return {
            "path": location,
            "n_bytes": n_bytes,
            "sha256": checksum.hexdigest(),
            "was_written": True,
        }

    def _locate(self, name: str) -> str:
        if not name or {"", ".", ".."} & set(name.split("/")):
            raise ValueError(f"Not a file name within the output folder: {name!r}")
        return f"{self.folder}/{name}"


def with_file_writes(files: DataFrame, destination: Destination) -> DataFrame:
    """Write each row's ``content`` (text or bytes) to its ``file_name``. Other columns pass through to the manifest.

    Evaluate the manifest with ``SMALL_ARROW_BATCH_SETTINGS`` so that Python buffers only a few megabytes at a time.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            contents = zip(batch["file_name"], batch["content"])
            entries = pa.RecordBatch.from_pylist(
                [destination.store(n.as_py(), c.as_py()) for n, c in contents]
            )
            metadata = batch.drop_columns(["content"])
            yield pa.record_batch(
                metadata.columns + entries.columns,
                names=metadata.column_names + entries.column_names,
            )

    manifest_schema = StructType([*files.drop("content").schema, *MANIFEST_FIELDS])
    return files.withColumn("content", col("content").cast("binary")).mapInArrow(
        write_partition, manifest_schema
    )


def part_number(lines_before: Column) -> Column:
    return floor(lines_before / LINES_PER_PART)


def part_name() -> Column:
    return format_string("%s.parts/part-%09d", "file_name", "part")


def encode_line() -> Column:
    """Encode ``line`` as bytes with a leading newline."""
    return concat(lit("\n"), coalesce("line", lit(""))).cast("binary").alias("content")


def cast_count_columns(names: Sequence[str]) -> list[Column]:
    return [coalesce(col(name).cast("long"), lit(0)).alias(name) for name in names]


def with_part_writes(
    lines: DataFrame, destination: Destination, counts: Sequence[str] = ()
) -> DataFrame:
    """Write each script in parallel as ``<file_name>.parts/part-<number>`` files that concatenate to the full script.

    ``lines`` must have ``file_name``, ``part``, ``line_no`` and ``line``. The manifest has one row per part, with the
    sum of each column in ``counts``.
    """
    pieces = lines.withColumn("stored_at", lit(None))
    return writing_pieces(
        pieces, destination, ["file_name", "part"], part_name(), counts
    )


def with_script_writes(
    first_part_lines: DataFrame,
    later_parts: DataFrame | None,
    destination: Destination,
    counts: Sequence[str] = (),
) -> DataFrame:
    """Write each script as one file: ``first_part_lines``, then the parts listed in a ``with_part_writes`` manifest.

    A file is a single output stream, so one task must write it. That task only copies the later parts, which were
    sorted and concatenated in parallel, and buffers a few megabytes at a time. The manifest has one row per script,
    including ``n_parts``.
    """
    pieces = first_part_lines.withColumns({"stored_at": lit(None), "n_parts": lit(0)})
    if later_parts is not None:
        stored_parts = later_parts.selectExpr(
            "file_name", "part", *counts, "path AS stored_at", "1 AS n_parts"
        )
        pieces = pieces.unionByName(stored_parts, allowMissingColumns=True)
    manifest = writing_pieces(
        pieces, destination, ["file_name"], col("file_name"), [*counts, "n_parts"]
    )
    return manifest.withColumn("n_parts", col("n_parts") + 1)


def writing_pieces(
    pieces: DataFrame,
    destination: Destination,
    file_key: Sequence[str],
    target: Column,
    counts: Sequence[str],
) -> DataFrame:
    """Write one file per ``file_key``. Each row of ``pieces`` supplies a ``line`` or a ``stored_at`` path to copy."""
    count_exprs = cast_count_columns(counts)
    manifest_schema = StructType(
        [*pieces.select(*file_key, *count_exprs).schema, *MANIFEST_FIELDS]
    )
    arrow_schema = to_arrow_schema(manifest_schema)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run_key = ["target", "part", "stored_at"]
        runs = (
            run
            for batch in filter(len, batches)
            for run in merge_consecutive_rows(batch, run_key, counts)
        )
        entries = []
        for (name, *key), file_runs in groupby(
            runs, lambda run: [run[column] for column in ("target", *file_key)]
        ):
            totals = Counter(dict.fromkeys(counts, 0))
            write_result = destination.stream(
                name, _iter_file_chunks(file_runs, totals)
            )
            entries.append(dict(zip(file_key, key)) | dict(totals) | write_result)
        yield pa.RecordBatch.from_pylist(entries, arrow_schema)

    # Distribute a long script's parts across tasks round-robin. The task count is fixed because data size does not
    # reflect the overhead of opening many small files.
    n_tasks = get_parallelism(pieces.sparkSession)
    partition_id = pmod(
        F.hash("file_name") + (col("part") if "part" in file_key else 0), lit(n_tasks)
    ).cast("int")
    sorted_pieces = pieces.repartitionById(n_tasks, partition_id).sortWithinPartitions(
        "file_name", "part", "line_no"
    )
    columns = [
        target.alias("target"),
        "file_name",
        "part",
        col("stored_at").cast("string"),
        *count_exprs,
        encode_line(),
    ]
    return sorted_pieces.select(*columns).mapInArrow(write_partition, manifest_schema)


def merge_consecutive_rows(
    batch: pa.RecordBatch, key: Sequence[str], counts: Sequence[str]
) -> Iterator[dict]:
    """Merge consecutive rows with the same ``key``, summing ``counts`` and slicing Arrow's contiguous content buffer."""
    run_ends = (
        pc.run_end_encode(batch[column].cast(pa.string())).run_ends for column in key
    )
    row_bounds = reduce(np.union1d, run_ends, np.zeros(1, np.int64))
    _, offsets, data = (contents := batch["content"].cast(pa.large_binary())).buffers()
    byte_bounds = np.frombuffer(offsets, np.int64)[
        contents.offset + row_bounds
    ].tolist()
    sums = {
        name: np.add.reduceat(batch[name].to_numpy(), row_bounds[:-1]).tolist()
        for name in counts
    }
    first_rows = (
        batch.drop_columns(["content", *counts]).take(row_bounds[:-1]).to_pylist()
    )
    for i, (row, (start, stop)) in enumerate(zip(first_rows, pairwise(byte_bounds))):
        yield row | {
            "content": data[start:stop],
            "counts": {name: values[i] for name, values in sums.items()},
        }


def _iter_file_chunks(runs: Iterable[dict], totals: Counter) -> Iterator[bytes]:
    """Yield one file's byte chunks and update ``totals``, stripping the newline before a script's first line."""
    for position, run in enumerate(runs):
        totals.update(run["counts"])
        if run["stored_at"]:
            yield from read_in_chunks(run["stored_at"])
        else:
            yield run["content"][1:] if position == run["part"] == 0 else run["content"]


def _content_matches(location: str, content: bytes) -> bool:
    filesystem, path = open_filesystem(location)
    return (
        filesystem.get_file_info(path).size == len(content)
        and read_bytes(location) == content
    )
