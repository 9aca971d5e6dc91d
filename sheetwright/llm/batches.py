"""Utilities for vectorised NumPy processing of text columns in size-bounded slices of Arrow batches."""

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.types import DataType, StructType

from sheetwright.llm.documents import text_or_empty

SLICE_BYTES = 1 << 19
SLICE_ROWS = 1024


def sanitize_utf8(col_name: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD so that Python can decode the column."""
    return make_valid_utf8(text_or_empty(col_name))


def iter_slices(
    sizes: np.ndarray, max_size: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[slice]:
    """Yield consecutive slices of at most ``max_rows`` rows with a total size of at most ``max_size``.

    A row larger than ``max_size`` gets its own slice.
    """
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: DataType | str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Wrap ``func`` in an Arrow UDF for a text column that contains no nulls.

    Batches are processed in slices, so working memory does not grow with Spark's batch size.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                func(texts[row_slice])
                for row_slice in iter_slices(byte_lengths(texts), slice_bytes)
            )

    return arrow_udf(process_batches, return_type)


def with_struct_fields(df: DataFrame, struct: Column, schema: StructType) -> DataFrame:
    """Add each struct field as a top-level column, replacing any existing column with the same name."""
    return df.withColumns({name: struct[name] for name in schema.names})


def cache_per_worker[Built](
    spark: SparkSession, factory: Callable[..., Built], *args: object
) -> Callable[[], Built]:
    """Return a getter that lazily calls ``factory(*args)`` once per Python worker and caches the result.

    Reusing the object preserves its internal caches across tasks. The arguments are broadcast, so they must be
    plain data of a fixed size, such as a vocabulary.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        if "built" not in broadcast_state.value:
            broadcast_state.value["built"] = factory(
                *broadcast_state.value["arguments"]
            )
        return broadcast_state.value["built"]

    return get_or_create


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of contiguous segments to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy()


def char_lengths(texts: pa.Array) -> np.ndarray:
    return pc.utf8_length(texts).to_numpy()


def concatenated_bytes(texts: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the concatenated bytes of all values."""
    values = texts.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    start, stop = np.frombuffer(offsets, np.int64)[
        [values.offset, values.offset + len(values)]
    ]
    return np.frombuffer(data or b"", np.uint8)[start:stop]


def code_points(texts: pa.Array) -> np.ndarray:
    """Return the Unicode code points of all texts as a flat array."""
    return np.frombuffer(
        str(concatenated_bytes(texts), "utf-8").encode("utf-32-le"), np.int32
    )


def char_byte_offsets(utf8: np.ndarray) -> np.ndarray:
    """Return the byte offset of each code point, followed by the final end offset."""
    return np.flatnonzero(np.append((utf8 & 0xC0) != 0x80, True))


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the byte ranges between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def all_characters() -> pa.Array:
    """Return every code point as a string for building lookup tables. Surrogates are replaced with U+FFFD."""
    all_code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_code_points[0xD800:0xE000] = 0xFFFD
    utf8 = np.frombuffer(
        all_code_points.tobytes().decode("utf-32-le").encode(), np.uint8
    )
    return split_bytes(utf8, char_byte_offsets(utf8)).cast(pa.large_string())


def as_mask(flags: pa.Array) -> np.ndarray:
    return flags.to_numpy(zero_copy_only=False)
