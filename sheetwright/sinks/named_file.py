"""Write a script as a single file at a caller-specified path."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from sheetwright.storage import (
    exists,
    is_folder,
    open_file,
    qualify_path,
    read_in_chunks,
    write_bytes,
)


def write_named_file(manifest: DataFrame, output_path: str) -> str:
    """Copy the manifest's only script to ``output_path``, concatenating any parts, and return the qualified path.

    The write is atomic and never overwrites. An existing path is an error unless its content is identical, for example
    after a run that was interrupted just before completion. A file is a single output stream, so one task writes it,
    a few megabytes at a time. On a cluster, the path must be on storage shared by the executors.
    """
    names = [
        name
        for (name,) in manifest.select("file_name")
        .distinct()
        .orderBy("file_name")
        .take(2)
    ]
    if len(names) != 1:
        error_detail = (
            f"there are several, such as {' and '.join(names)}"
            if names
            else "there is none"
        )
        raise ValueError(f"{output_path} can hold one script, but {error_detail}")
    target = qualify_path(manifest.sparkSession, output_path)

    def copy_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for path in batch["path"].to_pylist()
            for chunk in read_in_chunks(path)
        )
        if exists(target):
            succeeded = not is_folder(target) and _content_matches(target, chunks)
        else:
            # Create the temporary file in the target folder, since a move is only atomic within one filesystem.
            write_bytes(target, chunks, drafts=target.rpartition("/")[0] + "/")
            succeeded = True
        yield pa.record_batch({"is_there": [succeeded]})

    sorted_parts = manifest.repartition(1).sortWithinPartitions(
        "part" if "part" in manifest.columns else "path"
    )
    [(succeeded,)] = (
        sorted_parts.select("path").mapInArrow(copy_parts, "is_there boolean").collect()
    )
    if not succeeded:
        raise FileExistsError(
            f"{output_path} exists and holds something else; remove it or name another file"
        )
    return target


def _content_matches(location: str, chunks: Iterator[bytes]) -> bool:
    with open_file(location) as existing_file:
        return all(
            existing_file.read(len(chunk)) == chunk for chunk in chunks
        ) and not existing_file.read(1)
