"""Predict a rule's tariff group from its code, type and status."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, regexp_replace

from sheetwright.learning.decision_list import DecisionList
from sheetwright.plans.worksheets import select_rows_with_code
from sheetwright.schema import SHEET_ORDER
from sheetwright.sinks.output import JobResult, OutputFolder
from sheetwright.storage import materialize

_BACKOFF_CONTEXTS = (
    ("chapter", "tarifftype", "requiredstatuscode"),
    ("chapter", "tarifftype"),
    ("chapter", "requiredstatuscode"),
    ("tarifftype", "requiredstatuscode"),
    ("chapter",),
    ("requiredstatuscode",),
)


def learn_tariff_group(
    rows_df: DataFrame, is_holdout: Column, output_path: str
) -> JobResult:
    """Predict a tariff group for each row with a code, training on the labelled rows outside the holdout set."""
    coded_rows_df = select_rows_with_code(
        rows_df.withColumn("held_out", is_holdout),
        *SHEET_ORDER,
        "held_out",
        fields=["htsnum", "tarifftype", "requiredstatuscode", "tariffgroup"],
    )
    digits = regexp_replace("htsnum", r"\.0\z|[^0-9]", "")
    features_df = coded_rows_df.withColumn("digits", digits).selectExpr(
        *SHEET_ORDER,
        "nullif(tariffgroup, '') AS known_group",
        "held_out",
        # The chapter is the code's first two digits. Pad odd-length codes, which have lost their leading zero.
        "left(concat(repeat('0', length(digits) % 2), digits), 2) AS chapter",
        "upper(tarifftype) AS tarifftype",
        "upper(requiredstatuscode) AS requiredstatuscode",
    )
    features_df = materialize(features_df, "rule-features")

    version = OutputFolder(rows_df.sparkSession, output_path).begin()
    model = DecisionList.fit(
        features_df.filter("known_group IS NOT NULL AND NOT held_out"),
        "known_group",
        _BACKOFF_CONTEXTS,
    )
    model = DecisionList(model.contexts, version.write_table("model", model.rules))
    suggestions_df = version.write_table(
        "suggestions",
        model.predict(features_df).selectExpr(
            *SHEET_ORDER, "known_group", "held_out", "prediction AS suggested_group"
        ),
        n_held_out=expr("count_if(held_out AND known_group IS NOT NULL)"),
        held_out_accuracy=expr(
            "avg(if(held_out, int(known_group = suggested_group), NULL))"
        ),
    )
    return version.publish(suggestions_df)
