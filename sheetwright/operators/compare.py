"""Compare two tables as sets of rows per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def find_mismatched_keys(
    combined: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Return keys whose distinct ``values`` differ between two tables, with distinct counts ``n_left`` and ``n_right``.

    ``combined`` is the union of both tables, with ``is_left`` marking each row's source. Uses two aggregations instead
    of a full outer join, so the rows of a hot key are never shuffled to a single task.
    """
    distinct_rows = combined.groupBy(*keys, *values).agg(
        expr("any(is_left) AS in_left"), expr("any(NOT is_left) AS in_right")
    )
    key_counts = distinct_rows.groupBy(*keys).agg(
        expr("count_if(in_left) AS n_left"),
        expr("count_if(in_right) AS n_right"),
        expr("any(in_left != in_right) AS differs"),
    )
    return key_counts.filter("differs").drop("differs")
