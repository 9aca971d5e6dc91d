"""Parquet tables with atomic commits and full version history."""

import math
from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from sheetwright.sinks.output import JobResult, OutputFolder, OutputVersion
from sheetwright.storage import exists, write_table

PARTS_PER_MERGE = 8
ROWS_PER_BUCKET = 1_000_000
MAX_BUCKETS = 65_536


class TablePart(NamedTuple):
    """One Parquet folder of a table, relative to the output folder. Partitioned by bucket if ``n_buckets > 1``."""

    folder: str
    n_rows: int
    n_buckets: int = 1

    @property
    def magnitude(self) -> int:
        return int(math.log2(self.n_rows) / math.log2(PARTS_PER_MERGE))


class AppendOnlyTable:
    """A table that the versions of an output folder append to, at a cost that scales with the appended rows.

    Uses size-tiered compaction: ``PARTS_PER_MERGE`` parts of similar size are merged into one, so both the part count
    and the write amplification grow only logarithmically with table size. If ``key`` is set, large parts are
    hash-partitioned on it, which lets ``rows_like`` prune most buckets.
    """

    def __init__(
        self,
        output: OutputFolder,
        name: str,
        schema: StructType | str,
        key: Sequence[str] = (),
    ) -> None:
        self._output = output
        self._name = name
        self._schema = schema
        self._key = key

    def parts(self, as_of: int | None = None) -> list[TablePart]:
        version = (
            self._output.current() if as_of is None else self._output.version(as_of)
        )
        return (
            [TablePart(*part) for part in version.tables.get(self._name, ())]
            if version
            else []
        )

    def is_current(self) -> bool:
        """Return whether the current version was published by a job that maintains this table."""
        version = self._output.current()
        return version is not None and self._name in version.tables

    def read(self, as_of: int | None = None) -> DataFrame:
        return self._read([part.folder for part in self.parts(as_of)])

    def rows_like(self, rows: DataFrame) -> DataFrame:
        """Read only the buckets that could contain the keys in ``rows``: at most one bucket per key in each part."""
        parts, folders = self.parts(), []
        max_buckets = max((part.n_buckets for part in parts), default=1)
        bucket_ids = (
            [
                bucket
                for (bucket,) in rows.select(self._bucket(max_buckets))
                .distinct()
                .collect()
            ]
            if max_buckets > 1
            else []
        )
        for part in parts:
            bucket_folders = (
                f"{part.folder}/_bucket={n}"
                for n in {bucket % part.n_buckets for bucket in bucket_ids}
            )
            existing_folders = (
                folder
                for folder in bucket_folders
                if exists(f"{self._output.path}/{folder}")
            )
            folders += existing_folders if part.n_buckets > 1 else [part.folder]
        return self._read(folders)

    def add(
        self,
        version: OutputVersion,
        rows: DataFrame,
        replace: bool = False,
        **metrics: Column,
    ) -> DataFrame:
        """Write rows to an unpublished version and return them. ``metrics`` are added to the version's report."""
        folder = f"{version.name}/{self._name}"
        written_df, observed = write_table(
            rows, f"{self._output.path}/{folder}", _n_added=count("*"), **metrics
        )
        new_part = TablePart(folder, observed.pop("_n_added"))
        version.report |= observed
        parts = [] if replace else self.parts()
        if new_part.n_rows:
            parts_to_merge = [new_part]
            while (
                len(
                    same_tier := [
                        part for part in parts if part.magnitude == new_part.magnitude
                    ]
                )
                + 1
                >= PARTS_PER_MERGE
            ):
                parts, parts_to_merge = [
                    part for part in parts if part not in same_tier
                ], parts_to_merge + same_tier
                new_part = TablePart(
                    f"{folder}_merged", sum(part.n_rows for part in parts_to_merge)
                )
            if self._key and new_part.n_rows > ROWS_PER_BUCKET:
                n_buckets = min(
                    MAX_BUCKETS,
                    1 << ((new_part.n_rows - 1) // ROWS_PER_BUCKET).bit_length(),
                )
                new_part = TablePart(f"{folder}_merged", new_part.n_rows, n_buckets)
            if new_part.folder != folder:
                self._rewrite(parts_to_merge, new_part)
            parts.append(new_part)
        version.tables[self._name] = parts
        return written_df

    def _rewrite(self, parts: Sequence[TablePart], target: TablePart) -> None:
        """Compact ``parts`` into ``target``, preserving columns that are not in the table's schema."""
        part_dfs = (
            self._output.spark.read.parquet(f"{self._output.path}/{part.folder}")
            for part in parts
        )
        rows = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), part_dfs
        ).drop("_bucket")
        partition_by = ["_bucket"] if target.n_buckets > 1 else []
        if partition_by:
            rows = rows.withColumn("_bucket", self._bucket(target.n_buckets))
        write_table(
            rows.hint("rebalance", *partition_by),
            f"{self._output.path}/{target.folder}",
            partition_by,
        )

    def _bucket(self, n_buckets: int) -> Column:
        return pmod(xxhash64(*self._key), lit(n_buckets))

    def _read(self, folders: Sequence[str]) -> DataFrame:
        paths = (f"{self._output.path}/{folder}" for folder in folders)
        return self._output.spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )


class VersionedTable(OutputFolder):
    """An output folder in which each version either overwrites a table or appends to it.

    The table consists of the last overwrite plus all later appends. Versions are immutable, so each serves as a
    point-in-time snapshot. Columns outside ``schema`` hold row-level change metadata; they are stored with their
    version but are not part of the table.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        super().__init__(spark, path)
        self.schema = schema
        self.rows = AppendOnlyTable(self, "rows", schema)

    def parts(self) -> list[TablePart]:
        return self.rows.parts()

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the current table, or its snapshot at version ``as_of``."""
        return self.rows.read(as_of)

    def replace(
        self, version: OutputVersion, rows: DataFrame, **metrics: Column
    ) -> JobResult:
        """Overwrite the table with ``rows`` and publish ``version``."""
        return version.publish(self.rows.add(version, rows, replace=True, **metrics))

    def append(
        self, version: OutputVersion, rows: DataFrame, **metrics: Column
    ) -> JobResult:
        """Append ``rows`` to the table and publish ``version``."""
        return version.publish(self.rows.add(version, rows, **metrics))

    def restore(self, as_of: int) -> JobResult:
        """Restore the table to version ``as_of`` by publishing that snapshot as a new version."""
        return self.replace(self.begin(), self.read(as_of))
