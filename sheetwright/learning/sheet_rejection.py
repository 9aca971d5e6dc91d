"""Score worksheet rejection risk so that the highest-risk pending sheets are reviewed first."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from sheetwright.plans.staging import check_rows
from sheetwright.sinks.output import JobResult, OutputFolder

# SQL predicates that flag each type of fault on a validated row.
_FAULT_INDICATORS = {
    "blank_code": "htsnum = ''",
    "dotted_code": "contains(htsnum, '.')",
    "bad_code": "array_contains(faulty_columns, 'HTSNum')",
    "bad_start": "array_contains(faulty_columns, 'StartEffDate')",
    "bad_end": "array_contains(faulty_columns, 'EndEffDate')",
    "bad_export": "array_contains(faulty_columns, 'ExportDate')",
    "incomplete_key": "chapter99 = '' OR countryoforigin = '' OR tarifftype = ''",
    "invalid": "NOT is_valid",
}


def learn_sheet_rejection(
    rows_df: DataFrame, sheets_df: DataFrame, is_holdout: Column, output_path: str
) -> JobResult:
    """Compute a ``risk`` score for each non-empty sheet using logistic regression on its fault rates.

    Trains on the approved and rejected sheets outside the holdout set. Reports ROC AUC on the holdout set: the
    probability that a rejected sheet ranks above an approved one.
    """
    was_rejected_sql = (
        "CASE review WHEN 'rejected' THEN true WHEN 'approved' THEN false END"
    )
    labels_df = sheets_df.selectExpr(
        "sheet_id",
        f"{was_rejected_sql} AS was_rejected",
        f"double({was_rejected_sql}) AS label",
    )
    version = OutputFolder(rows_df.sparkSession, output_path).begin()
    features_df = version.write_table(
        "features",
        _extract_sheet_features(rows_df)
        .join(labels_df, "sheet_id")
        .withColumn("held_out", is_holdout),
        could_learn=_has_both_classes("NOT held_out"),
        could_evaluate=_has_both_classes("held_out"),
    )

    intercept, weights = (
        _fit_logistic_regression(features_df.filter("NOT held_out"))
        if version.report["could_learn"]
        else (0.0, [])
    )
    log_odds_sql = " + ".join(
        [
            f"{intercept!r}D",
            *(f"{weight!r}D * signs[{i}]" for i, weight in enumerate(weights)),
        ]
    )
    scored_df = features_df.withColumn(
        "risk", expr(f"1 / (1 + exp(-({log_odds_sql})))")
    )
    risks_df = version.write_table("risks", scored_df.drop("signs"))

    holdout_df = risks_df.filter("held_out AND label IS NOT NULL")
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
    auc = evaluator.evaluate(holdout_df) if version.report["could_evaluate"] else None
    version.report |= {"intercept": intercept, "weights": weights, "held_out_auc": auc}
    return version.publish(
        risks_df.select("sheet_id", "was_rejected", "held_out", "risk")
    )


def _fit_logistic_regression(train_df: DataFrame) -> tuple[float, list[float]]:
    labelled_df = train_df.filter("label IS NOT NULL").withColumn(
        "features", array_to_vector("signs")
    )
    model = LogisticRegression(regParam=0.02, maxIter=30, tol=1e-4).fit(labelled_df)
    return model.intercept, model.coefficients.toArray().tolist()


def _extract_sheet_features(rows_df: DataFrame) -> DataFrame:
    """Build two features per sheet and fault: a presence flag and the rate's square root, which amplifies low rates."""
    checked_df = check_rows(rows_df).withColumn(
        "faulty_columns", col("faults.column_name")
    )
    fault_rates_df = checked_df.groupBy("sheet_id").agg(
        *(
            expr(f"avg(int({predicate})) AS {name}")
            for name, predicate in _FAULT_INDICATORS.items()
        )
    )
    features_sql = ", ".join(
        f"double({name} > 0), sqrt({name})" for name in _FAULT_INDICATORS
    )
    return fault_rates_df.selectExpr("sheet_id", f"array({features_sql}) AS signs")


def _has_both_classes(predicate: str) -> Column:
    return expr(
        f"count_if({predicate} AND was_rejected) > 0 AND count_if({predicate} AND NOT was_rejected) > 0"
    )
