"""Joins that stay parallel when join keys are skewed."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    split,
    struct,
    xxhash64,
)

from sheetwright.functions.fragments import identifier
from sheetwright.operators.tasks import get_parallelism

_KEY_HASH_BUCKETS = 4096
_SALT_BUCKETS = 1024


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows with possibly skewed keys to a lookup table with few rows per key, using null-safe equality.

    Adaptive query execution splits skewed partitions only if both sides come directly from a shuffle, and a table
    just aggregated by the join keys would skip its shuffle. Joining on a struct of the keys forces that shuffle.
    Structs sort slowly, so the first key is also used as the leading sort key and should have the highest cardinality.
    """
    key_struct = struct(*map(identifier, keys))
    first_key = map(identifier, keys[:1])
    condition = expr(
        " AND ".join(
            [
                *(f"_key.{name} <=> _their_key.{name}" for name in first_key),
                "_key = _their_key",
            ]
        )
    )
    joined = rows.withColumn("_key", key_struct).join(
        lookup.withColumn("_their_key", key_struct).drop(*keys), condition, how
    )
    return joined.drop("_key", "_their_key")


def salted_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Like ``lookup_join``, but salts hot keys using the ``salt_by`` column, which should vary within a key.

    A first pass counts the rows in a fixed number of key hash buckets. Each bucket gets salt values in proportion to
    its row count, and its lookup rows are replicated once per salt value. This grows the lookup table by at most
    about 25%. ``rows`` is scanned twice.
    """
    bucket = pmod(xxhash64(*map(identifier, keys)), lit(_KEY_HASH_BUCKETS)).cast("int")
    row_counts = dict(rows.groupBy(bucket).count().collect())
    rows_per_salt = max(1, sum(row_counts.values()) / _SALT_BUCKETS)
    salt_counts = ",".join(
        str(math.ceil(row_counts.get(i, 1) / rows_per_salt))
        for i in range(_KEY_HASH_BUCKETS)
    )
    n_salts = split(lit(salt_counts), ",").cast("array<int>")[bucket]
    salted = rows.withColumn("_salt", pmod(F.hash(identifier(salt_by)), n_salts))
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    # The salt already forces a shuffle of the lookup table, so use plain keys: smaller and faster to sort than a struct.
    key_aliases = {name: f"_key_{i}" for i, name in enumerate([*keys, "_salt"])}
    condition = expr(
        " AND ".join(
            f"{identifier(name)} <=> {alias}" for name, alias in key_aliases.items()
        )
    )
    return salted.join(replicated.withColumnsRenamed(key_aliases), condition, how).drop(
        "_salt", *key_aliases.values()
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    size_column: str,
    tile_rows: int = 256,
) -> DataFrame:
    """Inner join on many-to-many keys, where the output is much larger than the input.

    ``size_column`` must exist on both sides and hold the key's row count in ``right``. Those rows are split into tiles
    of about ``tile_rows`` and each left row is replicated to every tile of its key, spreading the output across tasks.
    """
    n_tiles = ceil(col(size_column) / tile_rows)
    join_keys = [*keys, size_column, "_tile"]
    replicated = left.withColumn("_tile", explode(sequence(lit(0), n_tiles - 1)))
    tiled = right.withColumn("_tile", pmod(xxhash64(*right.columns), n_tiles))
    n_partitions = get_parallelism(left.sparkSession)
    return (
        replicated.repartition(n_partitions, *join_keys)
        .join(tiled.repartition(n_partitions, *join_keys), join_keys)
        .drop("_tile")
    )
