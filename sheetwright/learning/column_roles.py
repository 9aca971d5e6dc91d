"""Predict the correct names of misnamed worksheet columns from their values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, regexp_replace

from sheetwright.functions.cells import Cell, cell_column
from sheetwright.learning.decision_list import DecisionList
from sheetwright.operators.headers import extract_header_cells
from sheetwright.schema import COLUMNS
from sheetwright.sinks.output import JobResult, OutputFolder
from sheetwright.storage import materialize

_COLUMN_KEY = ("grid_id", "col_no")

_BACKOFF_CONTEXTS = (
    ("typical_value", "fullness"),
    ("shape", "opening", "fullness", "variety"),
    ("shape", "opening", "fullness"),
    ("shape", "opening"),
    ("shape", "variety"),
    ("shape",),
)


def learn_column_roles(
    grid_cells_df: DataFrame, is_held_out: Column, output: str
) -> JobResult:
    """Predict one of the ten rule column names for every non-empty column, using only its data cells.

    The model is trained on the columns that have one of those names as their header and are not held out.
    """
    headers_df = extract_header_cells(grid_cells_df, COLUMNS, ["grid_id"]).filter(
        "column_position IS NOT NULL"
    )
    labels_df = headers_df.selectExpr(*_COLUMN_KEY, "header AS known_role")
    features_df = _extract_column_features(grid_cells_df).join(
        labels_df, list(_COLUMN_KEY), "left"
    )
    features_df = materialize(
        features_df.withColumn("held_out", is_held_out), "column-features"
    )

    version = OutputFolder(grid_cells_df.sparkSession, output).begin()
    model = DecisionList.fit(
        features_df.filter("known_role IS NOT NULL AND NOT held_out"),
        "known_role",
        _BACKOFF_CONTEXTS,
    )
    model = DecisionList(model.contexts, version.write_table("model", model.rules))
    predictions_df = model.predict(features_df).selectExpr(
        *_COLUMN_KEY,
        "known_role",
        "held_out",
        f"coalesce(prediction, '{COLUMNS[0]}') AS predicted_role",
        "coalesce(confidence, 0D) AS confidence",
    )
    predictions_df = version.write_table(
        "proposals",
        predictions_df,
        n_held_out=expr("count_if(held_out AND known_role IS NOT NULL)"),
        held_out_accuracy=expr(
            "avg(if(held_out, int(known_role = predicted_role), NULL))"
        ),
    )
    return version.publish(predictions_df)


def _extract_column_features(grid_cells_df: DataFrame) -> DataFrame:
    """Compute per-column features for the classifier.

    These are the most frequent character pattern (``shape``), the most frequent value with that pattern and its
    prefix, and the bucketed fill rate (``fullness``) and cardinality (``variety``).
    """
    data_df = grid_cells_df.filter("row_no >= 1").withColumn(
        "text", cell_column(grid_cells_df, "cell", Cell.clean_text)
    )
    value_counts_df = data_df.groupBy(*_COLUMN_KEY, "text").agg(
        expr("count_if(text != '') AS n"), F.max("row_no").alias("last_row")
    )
    char_pattern = regexp_replace(regexp_replace("text", r"\p{L}", "a"), r"\p{Nd}", "9")
    shape_stats_df = value_counts_df.groupBy(
        *_COLUMN_KEY,
        regexp_replace(char_pattern, "(?s).*a{4}.*", "words").alias("shape"),
    ).agg(
        expr("max(struct(n, text)).text AS typical_value"),
        expr("count_if(n > 0) AS n_values"),
        F.sum("n").alias("n"),
        F.max("last_row").alias("last_row"),
    )
    column_stats_df = shape_stats_df.groupBy(*_COLUMN_KEY).agg(
        expr("max(struct(n, shape, typical_value)) AS commonest"),
        F.sum("n_values").alias("n_values"),
        F.sum("n").alias("n"),
        F.max("last_row").alias("last_row"),
    )
    return column_stats_df.filter("n > 0").selectExpr(
        *_COLUMN_KEY,
        "commonest.shape",
        "commonest.typical_value",
        "left(commonest.typical_value, 2) AS opening",
        "CASE WHEN n >= 0.9 * last_row THEN 'full' WHEN n > 0.5 * last_row THEN 'gappy' ELSE 'sparse' END AS fullness",
        """CASE WHEN n = 1 THEN 'single' WHEN n_values = 1 THEN 'constant'
                WHEN n_values <= 0.5 * n THEN 'repeating' ELSE 'varied' END AS variety""",
    )
