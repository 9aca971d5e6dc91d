"""Tests for per-row group aggregates, compared with a groupBy and join."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from sheetwright.llm.groups import with_group_aggregates
from tests.helpers import collect_multiset


@pytest.mark.parametrize("key", ["id div 2", "if(id % 3 = 0, -1, id % 7000)"])
def test_adds_group_aggregates_in_one_shuffle_without_skew(spark, capsys, key):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    df = session.range(30_000, numPartitions=8).selectExpr("id", f"{key} AS key")
    result_df = with_group_aggregates(
        df, "key", 30_000, size=count("*"), first=F.min("id")
    )
    expected_df = df.join(df.groupBy("key").agg(count("*"), F.min("id")), "key")
    assert collect_multiset(
        result_df, "key", "id", "size", "first"
    ) == collect_multiset(expected_df)

    result_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    partition_sizes = collect_multiset(
        result_df.filter("size > 0").select(spark_partition_id())
    )
    assert max(partition_sizes.values()) < 30_000 / 6
