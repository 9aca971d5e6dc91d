"""Add group aggregates to every row in a single shuffle, even when group sizes are skewed.

Aggregating and joining back shuffles nearly all rows twice if most groups are tiny, while a window sends a large group
through one task. Instead, sampling detects the few hot keys, whose aggregates are broadcast, and the rest use a window.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col

from sheetwright.operators.tasks import get_parallelism
from sheetwright.storage import materialize, materialize_with_count

MAX_LARGE_GROUPS = 1 << 18

# A key is hot if its rows would fill one bucket, a fraction of a task that yields about _SAMPLES_PER_BUCKET samples.
_BUCKETS_PER_TASK = 4
_SAMPLES_PER_BUCKET = 20


def with_group_aggregates(
    rows: DataFrame, key: str, n_rows: int, **aggregates: Column
) -> DataFrame:
    """Add a column for each aggregate, computed over all rows with the same ``key``. The key must not be null.

    ``n_rows`` can be an estimate, and sampling never affects the result. ``rows`` is scanned twice, or four times if
    there are hot keys, so it must be deterministic and cheap to compute.
    """
    n_buckets = min(
        MAX_LARGE_GROUPS, _BUCKETS_PER_TASK * get_parallelism(rows.sparkSession)
    )
    sample = rows.select(key).sample(
        min(1.0, _SAMPLES_PER_BUCKET * n_buckets / max(n_rows, 1)), seed=0
    )
    hot_keys = (
        sample.groupBy(key)
        .count()
        .filter(col("count") >= _SAMPLES_PER_BUCKET)
        .select(key)
        .limit(n_buckets)
    )
    hot_keys, n_hot_keys = materialize_with_count(hot_keys, "large-groups")
    window_columns = {
        name: agg.over(Window.partitionBy(key)) for name, agg in aggregates.items()
    }
    if not n_hot_keys:
        return rows.withColumns(window_columns)
    hot_rows, other_rows = (
        rows.join(broadcast(hot_keys), key, how) for how in ("left_semi", "left_anti")
    )
    hot_aggs = hot_rows.groupBy(key).agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    return other_rows.withColumns(window_columns).unionByName(
        rows.join(broadcast(materialize(hot_aggs, "totals")), key)
    )
