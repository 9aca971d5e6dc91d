"""Shared storage helpers, and scratch tables that truncate a job's lineage."""

import atexit
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from functools import cache, partial
from itertools import chain, islice
from os.path import abspath
from typing import Any

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from sheetwright.session import temporary_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_URI_PATTERN = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*):(?://(?P<authority>[^/]*))?(?P<path>/.*|)",
    re.DOTALL,
)

# Map Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# Object stores have no directories to create, and an object becomes visible only when its upload completes.
_OBJECT_STORES = ("s3", "gcs")

_READ_CHUNK_BYTES = 8 << 20

# By default, a task sorts all its rows and writes partitions sequentially. With concurrent writers, it keeps one file
# open for each of up to three partitions, and falls back to sorting only when it reaches a fourth.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "4"}

_filesystem_cache: dict[str, tuple[arrow_fs.FileSystem, str]] = {}
_scratch_tables: ContextVar[list[str]] = ContextVar("scratch_tables")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI, so that Spark and tasks that open files directly resolve the same location."""
    if not path:
        raise ValueError("A path is required")
    path = str(path)
    if _URI_PATTERN.fullmatch(path):
        return re.sub(r"\Afile:/+", "file:/", path).rstrip("/")
    default_filesystem = spark.sql("SET fs.defaultFS").first()["value"]
    if default_filesystem.startswith("file:"):
        return f"file:{abspath(path)}"
    if not path.startswith("/"):
        raise ValueError(
            f"Use an absolute path or a URI on {default_filesystem}, not {path!r}"
        )
    return default_filesystem.rstrip("/") + path.rstrip("/")


def open_filesystem(location: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a qualified URI to its filesystem and the path within that filesystem."""
    scheme, authority, path = _URI_PATTERN.fullmatch(location).groups()
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), path
    uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}/"
    if uri not in _filesystem_cache:
        _filesystem_cache[uri] = arrow_fs.FileSystem.from_uri(uri)
    filesystem, root = _filesystem_cache[uri]
    return filesystem, root.rstrip("/") + path


def exists(location: str) -> bool:
    filesystem, path = open_filesystem(location)
    return filesystem.get_file_info(path).type != arrow_fs.FileType.NotFound


def is_folder(location: str) -> bool:
    filesystem, path = open_filesystem(location)
    return filesystem.get_file_info(path).type == arrow_fs.FileType.Directory


def create_folder(location: str) -> None:
    filesystem, path = open_filesystem(location)
    filesystem.create_dir(path)


def list_folder_names(location: str) -> list[str]:
    """Return the sorted entry names in a small folder, or an empty list if it does not exist."""
    filesystem, path = open_filesystem(location)
    entries = filesystem.get_file_info(
        arrow_fs.FileSelector(path, allow_not_found=True)
    )
    return sorted(entry.base_name for entry in entries)


def open_file(location: str) -> pa.NativeFile:
    filesystem, path = open_filesystem(location)
    return filesystem.open_input_file(path)


def read_bytes(location: str) -> bytes:
    with open_file(location) as source:
        return source.read()


def read_range(location: str, start: int, stop: int) -> bytes:
    if start == stop:
        return b""
    with open_file(location) as source:
        return source.read_at(stop - start, start)


def read_in_chunks(location: str) -> Iterator[bytes]:
    with open_file(location) as source:
        yield from iter(partial(source.read, _READ_CHUNK_BYTES), b"")


def write_bytes(location: str, chunks: Iterable[bytes], drafts: str) -> int:
    """Write a file atomically, using ``drafts`` as the staging folder, and return its size in bytes."""
    filesystem, path = open_filesystem(location)
    chunks = iter(chunks)
    buffered_chunks = list(islice(chunks, 2))
    # Closing a stream early still commits the upload, so skip staging only when the content is fully buffered.
    if filesystem.type_name in _OBJECT_STORES and len(buffered_chunks) < 2:
        return _write_chunks(filesystem, path, buffered_chunks)
    _, staging_folder = open_filesystem(drafts)
    filesystem.create_dir(staging_folder)
    filesystem.create_dir(path.rpartition("/")[0] or "/")
    staging_path = f"{staging_folder.rstrip('/')}/.draft-{uuid.uuid4().hex}"
    try:
        n_bytes = _write_chunks(
            filesystem, staging_path, chain(buffered_chunks, chunks)
        )
        filesystem.move(staging_path, path)
    except Exception:
        with suppress(OSError):
            filesystem.delete_file(staging_path)
        raise
    return n_bytes


def _write_chunks(
    filesystem: arrow_fs.FileSystem, path: str, chunks: Iterable[bytes]
) -> int:
    with filesystem.open_output_stream(path, compression=None) as sink:
        return sum(map(sink.write, chunks))


def write_table(
    rows: DataFrame, location: str, partition_by: Sequence[str] = (), **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Write rows to a new Parquet folder. Return the stored rows and the metrics observed during the write."""
    observation = Observation()
    if metrics:
        rows = rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    with temporary_settings(
        rows.sparkSession, _CONCURRENT_WRITER_SETTINGS if partition_by else {}
    ):
        rows.write.parquet(
            location, mode="errorifexists", partitionBy=list(partition_by) or None
        )
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(location)
    return stored_df, observation.get if metrics else {}


def scratch_folder(spark: SparkSession, label: str) -> str:
    """An unused location under ``spark.checkpoint.dir``, the folder that all executors share."""
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        root = _get_local_scratch_dir()
    return f"{qualify_path(spark, root)}/{label}-{uuid.uuid4().hex}"


@cache
def _get_local_scratch_dir() -> str:
    """Return a temporary folder, deleted on process exit, for local sessions with no checkpoint directory."""
    folder = tempfile.TemporaryDirectory(
        prefix="sheetwright-", ignore_cleanup_errors=True
    )
    atexit.register(folder.cleanup)
    return f"file:{folder.name}"


def new_scratch_table_path(spark: SparkSession, label: str) -> str:
    """Return a new scratch path, registered for cleanup with the enclosing ``scratch_scope``, if any."""
    location = scratch_folder(spark, label)
    _scratch_tables.get([]).append(location)
    return location


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write rows to a scratch table to avoid recomputation and survive executor loss."""
    return write_table(rows, new_scratch_table_path(rows.sparkSession, label))[0]


def materialize_with_count(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Like ``materialize``, but also return the row count without an extra scan."""
    stored_df, metrics = write_table(
        rows, new_scratch_table_path(rows.sparkSession, label), n_rows=count("*")
    )
    return stored_df, metrics["n_rows"]


def materialize_step(
    spark: SparkSession, label: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build``, then delete the intermediate scratch tables it created."""
    location = new_scratch_table_path(spark, label)
    with scratch_scope():
        return write_table(build(), location)[0]


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete only the scratch tables created within this scope. Published output is unaffected."""
    scratch_paths: list[str] = []
    token = _scratch_tables.set(scratch_paths)
    try:
        yield
    finally:
        _scratch_tables.reset(token)
        for filesystem, path in map(open_filesystem, filter(is_folder, scratch_paths)):
            filesystem.delete_dir(path)
