"""Parallelize work whose cost Spark cannot estimate from row size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64


def get_parallelism(spark: SparkSession) -> int:
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def distribute_work(rows: DataFrame, *key_columns: str) -> DataFrame:
    """Repartition rows that are small but expensive to process, such as file paths.

    The partition count is fixed because adaptive query execution would coalesce such small partitions into one.
    Hashing the key stops Spark from reusing an earlier shuffle on the same key, which may have been coalesced.
    """
    return rows.repartition(get_parallelism(rows.sparkSession), xxhash64(*key_columns))
