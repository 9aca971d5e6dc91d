"""Validation rules for worksheet rows, and the jobs that separate valid rows from invalid ones.

A valid row has a digits-only code, a start date, an end date of ``OPEN_END_DATE``, and an export date that is blank or
valid. Values are never corrected automatically: the author must fix a dotted code or an end date at midnight.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from sheetwright.functions.dates import is_date_text
from sheetwright.functions.text import is_digits
from sheetwright.operators.cleaning import clean_text, filter_without_pushdown
from sheetwright.plans.worksheets import filter_approved_rows
from sheetwright.schema import (
    DATE_FIELDS,
    FIELD_TO_COLUMN,
    FIELDS,
    OPEN_END_DATE,
    SHEET_ORDER,
)
from sheetwright.sinks.output import (
    JobResult,
    OutputFolder,
    OutputVersion,
    count_by_value,
)

STAGED_COLUMNS = (*SHEET_ORDER, "work_item_id", *FIELDS)


def check_rows(rows: DataFrame) -> DataFrame:
    """Clean and validate each row, adding ``is_valid`` and a ``faults`` array of (column_name, reason, cell_text)."""
    cleaned_df = clean_text(rows.select(*STAGED_COLUMNS), FIELDS)
    reasons = _fault_reasons()
    fault_structs_sql = ", ".join(
        f"struct('{FIELD_TO_COLUMN[name]}' AS column_name, {name}_fault AS reason, {name} AS cell_text)"
        for name in reasons
    )
    return cleaned_df.withColumns(
        {f"{name}_fault": reason for name, reason in reasons.items()}
    ).selectExpr(
        *STAGED_COLUMNS,
        f"filter(array({fault_structs_sql}), finding -> finding.reason IS NOT NULL) AS faults",
        f"coalesce({', '.join(f'{name}_fault' for name in reasons)}) IS NULL AS is_valid",
    )


def select_staged_rows(rows: DataFrame, sheets: DataFrame) -> DataFrame:
    """Return the valid rows of approved sheets as cleaned text. These rows are eligible for deployment."""
    return filter_without_pushdown(
        check_rows(filter_approved_rows(rows, sheets)), col("is_valid")
    ).select(*STAGED_COLUMNS)


def with_typed_dates(staged_df: DataFrame) -> DataFrame:
    """Cast the date columns of valid rows from cleaned text to timestamps; blanks become null."""
    return staged_df.withColumns(
        {
            name: expr(f"CAST(nullif({name}, '') AS TIMESTAMP_NTZ)")
            for name in DATE_FIELDS
        }
    )


def validate_sheet_rows(rows: DataFrame, output: str) -> JobResult:
    """Write each row to either ``rows/status=valid`` or ``rows/status=quarantined``, and list every fault."""
    version = OutputFolder(rows.sparkSession, output).begin()
    written_df = write_by_status(version, "rows", check_rows(rows))
    return version.publish(
        written_df.filter("status = 'quarantined'").selectExpr(
            *SHEET_ORDER, "inline(faults)"
        )
    )


def stage_approved_rows(rows: DataFrame, sheets: DataFrame, output: str) -> JobResult:
    """Overwrite the staging table with the valid rows of approved sheets, casting their dates to timestamps.

    Invalid rows from those sheets go to the quarantined partition, with their dates kept as text in ``dates_as_typed``.
    """
    validated_df = check_rows(filter_approved_rows(rows, sheets)).withColumns(
        {
            "dates_as_typed": expr(
                f"if(is_valid, NULL, struct({', '.join(DATE_FIELDS)}))"
            ),
            **{name: expr(f"if(is_valid, {name}, '')") for name in DATE_FIELDS},
        }
    )
    version = OutputFolder(rows.sparkSession, output).begin()
    written_df = write_by_status(version, "rows", with_typed_dates(validated_df))
    return version.publish(
        written_df.filter("status = 'valid'").select(*STAGED_COLUMNS)
    )


def write_by_status(
    version: OutputVersion, table_name: str, validated_df: DataFrame
) -> DataFrame:
    """Write valid and quarantined rows in one pass, partitioned by status."""
    rows = validated_df.withColumn(
        "status", expr("if(is_valid, 'valid', 'quarantined')")
    ).drop("is_valid")
    return version.write_table(
        table_name,
        rows,
        partition_by=["status"],
        **count_by_value("status", "valid", "quarantined"),
    )


def _fault_reasons() -> dict[str, Column]:
    """Map each validated column to an expression that gives the failure reason, or null if the cell is valid."""
    code = col("htsnum")

    def check_required_date(name: str) -> Column:
        return when(col(name) == "", "blank").when(
            ~expr(is_date_text(name)), "not_a_date"
        )

    return {
        "htsnum": when(code == "", "blank")
        .when(code.contains("."), "dot")
        .when(~is_digits(code), "not_digits"),
        "starteffdate": check_required_date("starteffdate"),
        "endeffdate": check_required_date("endeffdate").when(
            col("endeffdate") != OPEN_END_DATE, "wrong_end"
        ),
        "exportdate": when(
            expr(f"exportdate != '' AND NOT {is_date_text('exportdate')}"), "not_a_date"
        ),
    }
