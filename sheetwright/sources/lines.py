"""Read text files losslessly as numbered lines: joining a file's lines with newlines reproduces the file.

Lines are split only on U+000A, so an empty file has one empty line and a trailing newline produces an empty last
line. Large files are read in parallel as byte-range splits. A first pass counts the lines in each split and a second
reads them with known line numbers, so the text itself is never shuffled. Python only fetches blocks of bytes,
because Spark's text source skips empty and hidden files; Spark splits the blocks into lines.

``files`` is a file listing, or a manifest whose ``part`` column orders the parts of each script. Nothing is inferred
from file names. Spark estimates the size of the lines from the size of ``files``, so joins against them need a hint
to prevent them from being broadcast, such as ``shuffle_hash`` on the other side.

Invalid UTF-8 is never silently accepted. By default, evaluating the lines raises an error naming the file and line.
With ``strict=False``, invalid bytes become U+FFFD and ``bad_offset`` holds the file offset of each line's first one.
"""

import io
from collections.abc import Iterator
from functools import partial
from itertools import batched
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, lag, lead, lit
from pyspark.sql.pandas.types import from_arrow_schema

from sheetwright.functions.text import natural_sort_key
from sheetwright.operators.ordering import add_row_id
from sheetwright.operators.tasks import distribute_work
from sheetwright.storage import materialize_with_count, open_file, read_range

SPLIT_BYTES = 32 << 20

# A block of complete lines, its first line number, a start-of-file flag, and per-line start and invalid-byte offsets.
_BLOCK_SCHEMA = pa.schema(
    {
        "folder": pa.string(),
        "file_name": pa.string(),
        "block": pa.binary(),
        "first_line": pa.int64(),
        "opens_file": pa.bool_(),
        "byte_offsets": pa.list_(pa.int64()),
        "bad_offsets": pa.list_(pa.int64()),
    }
)
_BLOCK_BYTES = 1 << 16
_BLOCKS_PER_BATCH = 64


def read_lines(
    files: DataFrame,
    split_bytes: int = SPLIT_BYTES,
    byte_offsets: bool = True,
    strict: bool = True,
) -> DataFrame:
    """Read one row per line: ``folder``, ``file_name``, 1-based ``line_no``, optional ``byte_offset``, and ``line``."""
    splits = _plan_splits(files, split_bytes)
    file_window = Window.partitionBy("folder", "file_name").orderBy("part", "start")
    # No line number depends on the count of a file's last split. Skipping it avoids reading small files twice.
    counts_df = _with_line_counts(splits, only_if="NOT closes_file")
    lines_before = F.sum("n_lines").over(file_window) - col("n_lines")
    return _read_splits(
        counts_df.withColumn("first_line", lines_before + 1), byte_offsets, strict
    ).drop("opens_file")


def merge_files(
    files: DataFrame,
    order: Literal["natural", "name"] = "natural",
    split_bytes: int = SPLIT_BYTES,
    strict: bool = True,
) -> DataFrame:
    """Concatenate the lines of each folder's files, numbering ``line_no`` consecutively within the folder.

    ``batch_2`` sorts before ``batch_10`` in ``natural`` order and after it in ``name`` order. ``opens_file`` marks the
    first line of each file.
    """
    if order not in ("natural", "name"):
        raise ValueError(f"The order must be 'natural' or 'name', not {order!r}")
    sort_key = (
        natural_sort_key(col("file_name")) if order == "natural" else col("file_name")
    )
    splits = _plan_splits(files, split_bytes).withColumn("sort_key", sort_key)
    counts_df, n_splits = materialize_with_count(
        _with_line_counts(splits), "line-counts"
    )
    order_by = ["sort_key", "file_name", "part", "start"]
    numbered_df = add_row_id(
        counts_df,
        order_by,
        ["folder"],
        name="first_line",
        weight="n_lines",
        n_rows=n_splits,
    )
    return _read_splits(numbered_df, byte_offsets=False, strict=strict)


def _plan_splits(files: DataFrame, split_bytes: int) -> DataFrame:
    """Split each ``path`` into ``start`` to ``stop`` byte ranges. ``part_offset`` is the part's offset in its script."""
    if "part" in files.columns:
        part_window = Window.partitionBy("folder", "file_name").orderBy("part")
        part_cols = {
            "part_offset": F.sum("n_bytes").over(part_window) - col("n_bytes"),
            "is_first_part": lag("part").over(part_window).isNull(),
            "is_last_part": lead("part").over(part_window).isNull(),
        }
    else:
        part_cols = {
            "part": lit(0),
            "part_offset": lit(0),
            "is_first_part": lit(True),
            "is_last_part": lit(True),
        }
    start_expr = (
        f"explode(sequence(0L, greatest(n_bytes - 1, 0L), {split_bytes})) AS start"
    )
    return (
        files.withColumns(part_cols)
        .selectExpr("*", start_expr)
        .selectExpr(
            "folder",
            "file_name",
            "part",
            "part_offset",
            "path",
            "start",
            f"least(start + {split_bytes}, n_bytes) AS stop",
            "is_first_part AND start = 0 AS opens_file",
            f"is_last_part AND start + {split_bytes} >= n_bytes AS closes_file",
        )
    )


def _with_line_counts(splits: DataFrame, only_if: str = "true") -> DataFrame:
    """Add ``n_lines``. A split owns the line after each of its newlines; a file's first split also owns line 1."""

    @arrow_udf("long")
    def count_newlines(paths: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
        ranges = zip(paths.to_pylist(), starts.to_pylist(), stops.to_pylist())
        return pa.array(
            [read_range(*byte_range).count(b"\n") for byte_range in ranges], pa.int64()
        )

    n_newlines = count_newlines("path", "start", expr(f"if({only_if}, stop, start)"))
    return distribute_work(splits, "path", "start").withColumn(
        "n_lines", n_newlines + col("opens_file").cast("long")
    )


def _read_splits(splits: DataFrame, byte_offsets: bool, strict: bool) -> DataFrame:
    read_blocks = partial(_read_block_batches, byte_offsets=byte_offsets)
    blocks = distribute_work(splits, "path", "start").mapInArrow(
        read_blocks, from_arrow_schema(_BLOCK_SCHEMA)
    )
    if strict:
        line_no = "first_line + array_position(bad_offsets, array_min(bad_offsets)) - 1"
        error_msg = f"concat('Not UTF-8: ', concat_ws('/', nullif(folder, ''), file_name), ' (line ', {line_no}, ')')"
        blocks = blocks.where(
            f"bad_offsets IS NULL OR boolean(raise_error({error_msg}))"
        )
    return blocks.selectExpr(
        "*", r"posexplode(split(make_valid_utf8(string(block)), '\n')) AS (pos, line)"
    ).selectExpr(
        "folder",
        "file_name",
        "first_line + pos AS line_no",
        *(["byte_offsets[pos] AS byte_offset"] if byte_offsets else []),
        "line",
        *([] if strict else ["bad_offsets[pos] AS bad_offset"]),
        "opens_file AND pos = 0 AS opens_file",
    )


def _read_block_batches(
    batches: Iterator[pa.RecordBatch], byte_offsets: bool
) -> Iterator[pa.RecordBatch]:
    blocks = (
        block
        for batch in batches
        for split in batch.to_pylist()
        for block in _read_split_blocks(split, byte_offsets)
    )
    for chunk in batched(blocks, _BLOCKS_PER_BATCH):
        yield pa.record_batch(list(zip(*chunk)), schema=_BLOCK_SCHEMA)


def _read_split_blocks(split: dict, byte_offsets: bool) -> Iterator[tuple]:
    """Yield the lines owned by a split as blocks of complete lines, excluding each block's terminating newline."""
    content = read_range(split["path"], split["start"], split["stop"])
    if not split["opens_file"] and b"\n" not in content:
        return
    if not split["closes_file"]:
        content += _read_rest_of_line(split["path"], split["stop"])
    start = 0 if split["opens_file"] else content.index(b"\n") + 1
    line_no = split["first_line"]
    while start <= len(content):
        stop = content.find(b"\n", start + _BLOCK_BYTES)
        block = content[start : stop if stop >= 0 else None]
        offset = split["part_offset"] + split["start"] + start
        offsets = offset + _line_start_offsets(block) if byte_offsets else None
        yield split["folder"], split[
            "file_name"
        ], block, line_no, start == 0, offsets, _find_invalid_utf8_offsets(
            block, offset
        )
        start = start + len(block) + 1
        line_no = line_no + block.count(b"\n") + 1


def _line_start_offsets(block: bytes) -> np.ndarray:
    return np.append(0, np.flatnonzero(np.frombuffer(block, np.uint8) == ord("\n")) + 1)


def _find_invalid_utf8_offsets(block: bytes, offset: int) -> list[int | None] | None:
    """Return the offset of the first invalid UTF-8 byte in each line, or None if the whole block is valid."""
    if _find_first_invalid_byte(block, offset) is None:
        return None
    return list(
        map(
            _find_first_invalid_byte,
            block.split(b"\n"),
            offset + _line_start_offsets(block),
        )
    )


def _find_first_invalid_byte(content: bytes, offset: int) -> int | None:
    try:
        content.decode()
    except UnicodeDecodeError as error:
        return offset + error.start
    return None


def _read_rest_of_line(path: str, start: int) -> bytes:
    with open_file(path) as source:
        source.seek(start)
        return io.BufferedReader(source).readline().removesuffix(b"\n")
