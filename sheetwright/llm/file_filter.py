"""Filter rows against a key set that is too large to broadcast, without shuffling the rows.

Keys are partitioned by the Parquet file that contains their rows and stored in small shards. Each task loads only the
shards for the files it scans, similar to deletion vectors in table formats. Like ``KeyFilter``, this only determines
which rows are shuffled and never changes the result of a join.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, floor, lit, pmod, xxhash64

from sheetwright.operators.joins import lookup_join
from sheetwright.storage import read_bytes, new_scratch_table_path, write_bytes

KEYS_PER_SHARD = 1 << 17

# Treat a very large file as several splits so that its keys do not all land in one shard.
_ROWS_PER_STRETCH = 1 << 20
_MAX_CACHED_SHARDS = 4


def file_split_hash(rows: DataFrame) -> Column | None:
    """Return a hash of each row's Parquet file split (path and row range), or None if file metadata is unavailable."""
    try:
        metadata = rows.metadataColumn("_metadata")
        split_hash = xxhash64(
            metadata["file_path"], floor(metadata["row_index"] / _ROWS_PER_STRETCH)
        )
        return split_hash if rows.select(split_hash).columns else None
    except AnalysisException:
        return None


def split_by_file(
    rows: DataFrame, key: Column, keys: DataFrame, n_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``key`` may be in the single-column DataFrame ``keys``, and all remaining rows.

    ``rows`` must be a direct Parquet scan with only filters or projections applied, so that each row has the same
    ``file_split_hash`` in every scan. Only hashes are shuffled or sent to Python workers.
    """
    spark = rows.sparkSession
    n_shards = 1 + n_keys // KEYS_PER_SHARD
    shard = pmod(file_split_hash(rows), lit(n_shards))
    shard_dir = new_scratch_table_path(spark, "keys-by-file")
    row_hashes = rows.select(
        shard.alias("shard"), xxhash64(key).alias("hash")
    ).distinct()
    matches = lookup_join(
        row_hashes,
        keys.select(xxhash64(*keys.columns).alias("hash")).distinct(),
        ["hash"],
        "left_semi",
    )

    def write_shard(group: pa.Table) -> pa.Table:
        hashes = np.sort(group["hash"].drop_null().to_numpy())
        write_bytes(
            f"{shard_dir}/{group['shard'][0].as_py()}",
            [hashes.tobytes()],
            f"{shard_dir}/drafts",
        )
        return group.select(["shard"])[:0]

    @arrow_udf("boolean")
    def is_in_shard(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        load_shard = lru_cache(_MAX_CACHED_SHARDS)(
            lambda i: np.frombuffer(read_bytes(f"{shard_dir}/{i}"), np.int64)
        )
        for batch in batches:
            shard_ids, hashes = (column.to_numpy() for column in batch)
            is_match = np.zeros(len(hashes), bool)
            for shard_id in np.unique(shard_ids).tolist():
                stored = load_shard(shard_id)
                probes = hashes[shard_ids == shard_id]
                is_match[shard_ids == shard_id] = stored.searchsorted(
                    probes, "right"
                ) > stored.searchsorted(probes, "left")
            yield pa.array(is_match)

    # Write empty shards too, so that a missing shard is always an error and never means "no keys".
    all_shards = matches.unionByName(
        spark.range(n_shards).toDF("shard"), allowMissingColumns=True
    )
    all_shards.groupBy("shard").applyInArrow(write_shard, "shard long").write.format(
        "noop"
    ).mode("append").save()
    is_candidate = is_in_shard(shard, xxhash64(key))
    return rows.filter(is_candidate), rows.filter(~is_candidate)
