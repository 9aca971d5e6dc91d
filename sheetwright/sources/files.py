"""List and read whole files on the executors.

Spark's built-in file sources silently skip empty files and names starting with ``_`` or ``.``. An empty workbook
must be reported and a ``_prologue.sql`` must be merged, so this module builds its own file listing as a DataFrame.
"""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    raise_error,
    regexp_extract,
    substring_index,
    try_validate_utf8,
)

from sheetwright.operators.tasks import distribute_work
from sheetwright.storage import (
    is_folder,
    open_file,
    open_filesystem,
    qualify_path,
    read_bytes,
)

Subfolders = Sequence[str] | DataFrame

_LISTING_SCHEMA = "folder string, file_name string, path string, n_bytes long, modified_at timestamp_ntz, is_file boolean"
_LISTING_ARROW_SCHEMA = pa.schema(
    {
        "folder": pa.string(),
        "file_name": pa.string(),
        "path": pa.string(),
        "n_bytes": pa.int64(),
        "modified_at": pa.timestamp("us"),
        "is_file": pa.bool_(),
    }
)
_ENTRIES_PER_BATCH = 10_000
# A worker holds several copies of each batch of file contents while sending it to Spark, and retains that memory.
_BYTES_PER_BATCH = 2 << 20


def list_files(
    spark: SparkSession,
    root: str,
    subfolders: Subfolders = ("",),
    recursive: bool = False,
) -> DataFrame:
    """Return one row per regular file: ``folder``, ``file_name``, ``path``, ``n_bytes`` and ``modified_at`` (UTC).

    Lists ``root`` itself, or its ``subfolders``, given as a list or a single-column DataFrame. ``file_name``
    is relative to the listed folder. Nested folders are skipped unless ``recursive`` is set.
    Fails if a folder does not exist.
    """
    root = qualify_path(spark, root)
    if not is_folder(root):
        raise FileNotFoundError(f"Folder does not exist: {root}")
    if isinstance(subfolders, DataFrame):
        folders = distribute_work(subfolders.toDF("folder"), "folder")
    else:
        folders = spark.range(1, numPartitions=1).select(
            explode(lit(list(subfolders))).alias("folder")
        )
    path = concat_ws("/", lit(root), expr("nullif(folder, '')"))
    entries = folders.select(
        "folder",
        lit("").alias("file_name"),
        path.alias("path"),
        lit(False).alias("is_file"),
    )
    entries = entries.mapInArrow(
        lambda batches: _expand_folders(batches, recursive=False), _LISTING_SCHEMA
    )
    if recursive:
        entries = distribute_work(entries, "path").mapInArrow(
            lambda batches: _expand_folders(batches, recursive=True), _LISTING_SCHEMA
        )
    return entries.filter("is_file").drop("is_file")


def list_inputs(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """List the files at ``path``, which may be a folder or a single file."""
    path = qualify_path(spark, path)
    if is_folder(path):
        return list_files(spark, path, recursive=recursive)
    filesystem, fs_path = open_filesystem(path)
    if not (info := filesystem.get_file_info(fs_path)).is_file:
        raise FileNotFoundError(f"No such file or folder: {path}")
    entry = {
        "folder": "",
        "file_name": info.base_name,
        "path": path,
        "n_bytes": info.size,
        "modified_at": info.mtime,
    }
    return spark.createDataFrame(
        pa.Table.from_pylist([entry], _LISTING_ARROW_SCHEMA), _LISTING_SCHEMA
    ).drop("is_file")


def with_parent_folder(files: DataFrame) -> DataFrame:
    """Set ``folder`` to each file's parent folder and ``file_name`` to its base name."""
    rel_path = expr("concat_ws('/', nullif(folder, ''), file_name)")
    return files.withColumns(
        {
            "folder": regexp_extract(rel_path, r"(?s)\A(.*)/", 1),
            "file_name": substring_index(rel_path, "/", -1),
        }
    )


def read_texts(
    files: DataFrame, output_col: str = "content", strict: bool = True
) -> DataFrame:
    """Add a column with the full UTF-8 text of the file at each ``path`` in a listing or manifest.

    Evaluating the column for a file with invalid UTF-8 raises an error naming the file. With ``strict=False``, invalid
    bytes are replaced with U+FFFD instead, and ``is_utf8`` flags the files that needed no replacement.
    """
    schema = files.withColumn("_bytes", lit(None).cast("binary")).schema
    raw_df = distribute_work(files, "path").mapInArrow(_with_contents, schema)
    text = col("_bytes").cast("string")
    if strict:
        decode_error = raise_error(concat(lit("Not UTF-8: "), "path"))
        return raw_df.withColumn(
            output_col, coalesce(try_validate_utf8(text), decode_error)
        ).drop("_bytes")
    return raw_df.withColumns(
        {output_col: make_valid_utf8(text), "is_utf8": is_valid_utf8(text)}
    ).drop("_bytes")


def read_folder(
    spark: SparkSession, root: str, subfolders: Subfolders = ("",), strict: bool = True
) -> DataFrame:
    """List a folder non-recursively with ``list_files`` and add each file's ``content`` with ``read_texts``."""
    return read_texts(list_files(spark, root, subfolders), strict=strict)


def hash_byte_ranges(ranges_df: DataFrame, path: str) -> DataFrame:
    """Add the ``sha256`` of each row's byte range (``byte_offset``, ``n_bytes``), reading one file in parallel."""

    @arrow_udf("string")
    def compute_sha256(sizes: pa.Array, offsets: pa.Array) -> pa.Array:
        with open_file(path) as source:
            chunks = map(source.read_at, sizes.to_pylist(), offsets.to_pylist())
            return pa.array(
                [hashlib.sha256(chunk).hexdigest() for chunk in chunks], pa.string()
            )

    return distribute_work(ranges_df, "byte_offset").withColumn(
        "sha256", compute_sha256("n_bytes", "byte_offset")
    )


def _expand_folders(
    batches: Iterator[pa.RecordBatch], recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Pass files through and replace each folder with its entries."""
    inputs = (entry for batch in batches for entry in batch.to_pylist())
    entries = (
        child
        for entry in inputs
        for child in (
            [entry] if entry["is_file"] else _list_folder_entries(entry, recursive)
        )
    )
    for chunk in batched(entries, _ENTRIES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(chunk), _LISTING_ARROW_SCHEMA)


def _list_folder_entries(parent: dict, recursive: bool) -> Iterator[dict]:
    filesystem, base_path = open_filesystem(parent["path"])
    for info in filesystem.get_file_info(
        arrow_fs.FileSelector(base_path, recursive=recursive)
    ):
        rel_path = info.path[len(base_path) :].lstrip("/")
        if info.type in (arrow_fs.FileType.File, arrow_fs.FileType.Directory):
            yield {
                "folder": parent["folder"],
                "file_name": f"{parent['file_name']}/{rel_path}".lstrip("/"),
                "path": f"{parent['path']}/{rel_path}",
                "n_bytes": info.size,
                "modified_at": info.mtime,
                "is_file": info.is_file,
            }


def _with_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        contents, n_bytes = [], 0
        for stop, path in enumerate(batch["path"].to_pylist(), 1):
            contents.append(read_bytes(path))
            n_bytes += len(contents[-1])
            if n_bytes >= _BYTES_PER_BATCH or stop == batch.num_rows:
                yield batch[stop - len(contents) : stop].append_column(
                    "_bytes", pa.array(contents, pa.binary())
                )
                contents, n_bytes = [], 0
