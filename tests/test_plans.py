"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, spark_partition_id

from sheetwright.operators.joins import lookup_join, salted_lookup, tiled_join
from sheetwright.queries import exports, rules, scripts, values, worksheets
from sheetwright.sources.files import list_files
from tests.helpers import write_files


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        values.blank_to_null,
        values.parse_dates,
        values.sql_literals,
        values.null_aware_tuples,
    ],
)
def test_rendering_avoids_shuffles_and_python_udfs(spark, small_dir, plan_of, query):
    assert not re.search("Exchange|Python|Arrow", plan_of(query(spark, small_dir)))


@pytest.mark.parametrize(
    "query",
    [
        exports.add_row_id,
        exports.assign_batches,
        rules.rule_period_overlaps,
        worksheets.sheet_revision_diff,
    ],
)
def test_plan_avoids_single_partition_and_cross_joins(spark, small_dir, plan_of, query):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Python", plan_of(query(spark, small_dir))
    )


@pytest.mark.parametrize(
    ("query", "unused"),
    [
        (exports.add_row_id, "htsnum"),
        (values.normalize_codes, "notes"),
        (rules.verify_end_dates, "tariffgroup"),
    ],
)
def test_scans_prune_unused_columns(spark, small_dir, plan_of, query, unused):
    assert unused not in plan_of(query(spark, small_dir))


def test_linting_uses_single_shuffle(spark, small_dir, plan_of):
    assert (
        len(
            re.findall(
                r"\(\d+\) Exchange", plan_of(scripts.rows_file_lint(spark, small_dir))
            )
        )
        == 1
    )


def test_file_listing_is_distributed_across_partitions(spark, tmp_path):
    root = write_files(tmp_path, {f"{n}/batch_0.sql": "" for n in range(40)})
    folders_df = spark.range(40).selectExpr("string(id)").distinct()
    assert (
        list_files(spark, root, folders_df)
        .select(spark_partition_id())
        .distinct()
        .count()
        > 1
    )


def test_tiled_join_distributes_single_key_across_partitions(spark):
    df = spark.range(2000, numPartitions=1).selectExpr(
        "id", "id div 2000 AS key", "2000L AS size"
    )
    pairs_df = tiled_join(
        df, df.withColumnRenamed("id", "other_id"), ["key"], "size", tile_rows=20
    )
    partition_counts = [
        n_pairs
        for _, n_pairs in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_counts) == 2000**2
    assert max(partition_counts) < sum(partition_counts) / 3


def test_lookup_join_splits_skewed_key_against_aggregated_table(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = session.range(0, 100_000, 1, 8).withColumn(
        "key", expr("if(id % 10 = 0, id, 0)")
    )
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
    assert joined_df.toArrow().num_rows == 100_000
    assert "skew=true" in plan_of(joined_df)


def test_salted_lookup_distributes_skewed_null_key_without_aqe(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    df = session.range(0, 50_000, 1, 8).withColumn(
        "key", expr("if(id % 2 = 0, id, NULL)")
    )
    joined_df = salted_lookup(df, df.groupBy("key").count(), ["key"], salt_by="id")
    partition_stats = (
        joined_df.groupBy(spark_partition_id())
        .agg(count("*"), F.sum("count"))
        .collect()
    )
    assert sum(total for *_, total in partition_stats) == 25_000 + 25_000**2
    assert max(n_rows for _, n_rows, _ in partition_stats) < 50_000 / 5
