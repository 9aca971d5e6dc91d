"""Post-deployment acceptance checks, run on Spark or exported as a SQL script for the database.

The checks apply to rules that have a work item and compare values as stored: untrimmed, with null as an empty string.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, format_string, lit, when

from sheetwright.functions.dates import OPEN_END_TIMESTAMP, timestamp_text
from sheetwright.functions.text import render_template, is_digits
from sheetwright.functions.tsql import (
    sanitize_comment,
    binary_collated_text,
    string_literal,
)
from sheetwright.operators.joins import lookup_join
from sheetwright.operators.ordering import (
    RunningAggregate,
    add_row_id,
    with_running_aggregates,
)
from sheetwright.plans.rule_table import stored_text
from sheetwright.schema import (
    FIELD_TO_COLUMN,
    FIELDS,
    OPEN_END_DATE,
    RULE_KEY,
    RULES_TABLE,
)
from sheetwright.sinks.output import JobResult, OutputFolder, total
from sheetwright.storage import materialize

_HEADING_KEY = ("work_item_id", "chapter99")
_FAULT_COUNT_COLUMNS = (
    "n_bad_headings",
    "n_bad_end_dates",
    "n_duplicate_keys",
    "n_bad_codes",
)

# Conflicting criteria yield a null declared count; duplicate criteria are not summed.
_DECLARED_ROWS_EXPR = "if(min(declared_rows) = max(declared_rows), min(declared_rows), NULL) AS declared_rows"

_SCRIPT_HEADER = """\
-- Verifies work item {work_item_id}: {title}
-- Read-only. Returns one row per check, and an overall PASS or FAIL.
-- Lengths are compared too, because even a binary collation ignores trailing spaces.
WITH loaded AS (
    SELECT {htsnum} AS code,
           {chapter99} AS heading,
           {countryoforigin} AS country,
           {tarifftype} AS tariff_type,
           [EndEffDate] AS end_date
    FROM {table} WITH (NOLOCK)
    WHERE [work_item_id] = {work_item_id}
), declared AS (
    SELECT heading, n_rules FROM (VALUES
         (CAST(NULL AS NVARCHAR(4000)), CAST(NULL AS BIGINT))"""

_SCRIPT_FOOTER = """\
    ) AS criteria (heading, n_rules)
    WHERE heading IS NOT NULL
), checks AS (
    SELECT 1 AS step, N'Rules were loaded' AS check_name, CAST(NULL AS BIGINT) AS expected, COUNT_BIG(*) AS actual
    FROM loaded
    UNION ALL
    SELECT 2, CONCAT(N'Rules under heading ', COALESCE(declared.heading, counted.heading)),
           declared.n_rules, COALESCE(counted.n_rules, 0)
    FROM declared
    FULL JOIN (SELECT heading, COUNT_BIG(*) AS n_rules FROM loaded GROUP BY heading, DATALENGTH(heading)) AS counted
        ON counted.heading = declared.heading AND DATALENGTH(counted.heading) = DATALENGTH(declared.heading)
    UNION ALL
    SELECT 3, N'Rules that do not end at {open_end}', 0, COUNT_BIG(*)
    FROM loaded WHERE end_date IS NULL OR end_date <> CAST(N'{open_end}' AS DATETIME)
    UNION ALL
    SELECT 4, N'Rule keys loaded more than once', 0, COUNT_BIG(*)
    FROM (
        SELECT code FROM loaded
        GROUP BY code, heading, country, tariff_type,
                 DATALENGTH(code), DATALENGTH(heading), DATALENGTH(country), DATALENGTH(tariff_type)
        HAVING COUNT_BIG(*) > 1
    ) AS repeated
    UNION ALL
    SELECT 5, N'Codes with a dot or anything else but digits', 0, COUNT_BIG(*)
    FROM loaded WHERE code = N'' OR code LIKE N'%[^0-9]%'
), verdicts AS (
    SELECT step, check_name, expected, actual,
           CASE WHEN actual = expected OR (step = 1 AND actual > 0) THEN N'PASS' ELSE N'FAIL' END AS verdict
    FROM checks
)
SELECT step, check_name, expected, actual, verdict FROM verdicts
UNION ALL
SELECT 6, N'Overall', NULL, NULL, MIN(verdict) FROM verdicts
ORDER BY step, check_name;"""


def verify_heading_counts(rules: DataFrame, criteria: DataFrame) -> DataFrame:
    """Check that the loaded rule count matches the requester's declared count for each work item and heading."""
    loaded_rules = stored_text(
        _filter_rules_with_work_item(rules), "work_item_id", fields=["chapter99"]
    ).withColumn("n_rules", lit(1))
    heading_counts = _aggregate_by_heading(
        loaded_rules, criteria, total("n_rules").alias("actual_rows")
    )
    return heading_counts.withColumn(
        "verdict", _verdict_column("declared_rows = actual_rows")
    )


def verify_end_dates(rules: DataFrame) -> DataFrame:
    """Check per work item that every rule ends exactly at ``OPEN_END_DATE``. Midnight indicates a date-only cell."""
    end_date_counts = (
        _filter_rules_with_work_item(rules)
        .groupBy("work_item_id")
        .agg(
            count("*").alias("n_rows"),
            expr(f"count_if(endeffdate = {OPEN_END_TIMESTAMP}) AS n_correct"),
            expr(
                f"count_if(endeffdate = CAST(date({OPEN_END_TIMESTAMP}) AS TIMESTAMP_NTZ)) AS n_midnight"
            ),
            expr("count_if(endeffdate IS NULL) AS n_null"),
        )
    )
    return end_date_counts.withColumns(
        {
            "n_other": expr("n_rows - n_correct - n_midnight - n_null"),
            "verdict": _verdict_column("n_correct = n_rows"),
        }
    )


def verify_duplicate_keys(rules: DataFrame) -> DataFrame:
    """Find duplicate rule keys within each work item. ``n_variants > 1`` means the duplicates have different values."""
    variants = (
        stored_text(_filter_rules_with_work_item(rules), "work_item_id")
        .groupBy("work_item_id", *FIELDS)
        .count()
    )
    key_counts = variants.groupBy("work_item_id", *RULE_KEY).agg(
        F.sum("count").alias("n_rows"), count("*").alias("n_variants")
    )
    return key_counts.filter("n_rows > 1")


def verify_code_digits(rules: DataFrame) -> DataFrame:
    """Find each work item's codes that are not digits-only, with the ``reason``: empty, dot or other."""
    invalid_df = stored_text(
        _filter_rules_with_work_item(rules), "work_item_id", fields=["htsnum"]
    ).filter(~is_digits(col("htsnum")))
    reason = expr(
        "CASE WHEN htsnum = '' THEN 'empty' WHEN contains(htsnum, '.') THEN 'dot' ELSE 'other' END AS reason"
    )
    return invalid_df.groupBy("work_item_id", "htsnum").agg(
        reason, count("*").alias("n_rows")
    )


def acceptance_rollup(
    work_items: DataFrame, rules: DataFrame, criteria: DataFrame
) -> DataFrame:
    """Run all four checks in one pass over the rules. A work item passes if it loaded rules and no check fails."""
    return evaluate_work_items(work_items, compute_heading_findings(rules, criteria))


def compute_heading_findings(rules: DataFrame, criteria: DataFrame) -> DataFrame:
    """Compute ``declared_rows``, ``n_rules`` and the error counts per work item and loaded or declared heading."""
    key_counts = (
        stored_text(
            _filter_rules_with_work_item(rules),
            "work_item_id",
            "endeffdate",
            fields=RULE_KEY,
        )
        .groupBy("work_item_id", *RULE_KEY)
        .agg(
            count("*").alias("n_rules"),
            expr(
                f"count_if(NOT endeffdate <=> {OPEN_END_TIMESTAMP}) AS n_bad_end_dates"
            ),
        )
        .withColumns(
            {
                "n_duplicate_keys": expr("int(n_rules > 1)"),
                "n_bad_codes": when(~is_digits(col("htsnum")), col("n_rules")),
            }
        )
    )
    return _aggregate_by_heading(key_counts, criteria, *_finding_aggregates())


def add_valid_rules_to_findings(findings: DataFrame, new_rules: DataFrame) -> DataFrame:
    """Update the output of ``compute_heading_findings`` with new rules that are valid and add no duplicate keys."""
    combined_df = findings.unionByName(
        new_rules.selectExpr(*_HEADING_KEY, "1L AS n_rules"), allowMissingColumns=True
    )
    return combined_df.groupBy(*_HEADING_KEY).agg(
        F.max("declared_rows").alias("declared_rows"), *_finding_aggregates()
    )


def evaluate_work_items(work_items: DataFrame, findings: DataFrame) -> DataFrame:
    """Roll up the output of ``compute_heading_findings`` to ``n_rules``, error counts and a ``verdict`` per work item."""
    item_counts = (
        findings.withColumn("is_as_declared", expr("declared_rows <=> n_rules"))
        .groupBy("work_item_id")
        .agg(
            *_finding_aggregates(),
            expr("count_if(NOT is_as_declared) AS n_bad_headings"),
        )
    )
    count_columns = ["n_rules", *_FAULT_COUNT_COLUMNS]
    all_items = (
        work_items.select("work_item_id")
        .join(item_counts, "work_item_id", "left")
        .select("work_item_id", *count_columns)
    )
    no_errors_sql = " AND ".join(f"{name} = 0" for name in _FAULT_COUNT_COLUMNS)
    return all_items.fillna(0, count_columns).withColumn(
        "verdict", _verdict_column(f"n_rules > 0 AND {no_errors_sql}")
    )


def write_acceptance_report(
    work_items: DataFrame, rules: DataFrame, criteria: DataFrame, output: str
) -> JobResult:
    """Write the ``acceptance_rollup`` results and report an overall verdict: PASS if work items exist and all pass."""
    version = OutputFolder(rules.sparkSession, output).begin()
    report = version.write_table(
        "report",
        acceptance_rollup(work_items, rules, criteria),
        n_work_items=count("*"),
        n_failed=expr("count_if(verdict = 'FAIL')"),
        verdict=_verdict_column("every(verdict = 'PASS')"),
    )
    return version.publish(report)


def find_rule_period_overlaps(rules: DataFrame) -> DataFrame:
    """Find rule keys with distinct but overlapping effective periods, across all work items.

    Sorted by start date, a period overlaps another if it starts before an earlier one has ended, or ends after the next
    has started. This avoids a pairwise self-join.
    """
    period_columns = ["starteffdate", "endeffdate"]
    periods = stored_text(
        rules.filter("starteffdate <= endeffdate"), *period_columns, fields=RULE_KEY
    ).distinct()
    running_aggregates = {
        "earlier_end": RunningAggregate("max", "endeffdate"),
        "next_start": RunningAggregate("min", "starteffdate", following=True),
    }
    return (
        with_running_aggregates(
            materialize(periods, "periods"),
            period_columns,
            RULE_KEY,
            running_aggregates,
        )
        .groupBy(*RULE_KEY)
        .agg(
            count("*").alias("n_periods"),
            expr(
                "count_if(starteffdate <= earlier_end OR next_start <= endeffdate) AS n_overlapping"
            ),
            expr(
                "min(starteffdate) FILTER (WHERE starteffdate <= earlier_end) AS first_overlap"
            ),
        )
        .filter("n_overlapping > 0")
        .withColumn("first_overlap", expr(timestamp_text("first_overlap")))
    )


def export_verification_scripts(
    work_items: DataFrame,
    criteria: DataFrame,
    output: str | None = None,
    table: str = RULES_TABLE,
    single_file: bool = True,
    file: str | None = None,
) -> JobResult:
    """Write ``scripts/verify_<work item>.sql``: one read-only query that runs the same checks on the database.

    A single script can also be written to a new ``file``. The result contains each script's sections in order: a
    header, one section per declared heading, and a footer.
    """
    declared_headings = (
        _normalize_criteria(criteria)
        .groupBy(*_HEADING_KEY)
        .agg(expr(_DECLARED_ROWS_EXPR))
    )
    declared_headings = materialize(
        lookup_join(
            declared_headings, work_items.select("work_item_id"), ["work_item_id"]
        ),
        "declared-headings",
    )
    criterion_sql = render_template(
        "        ,({heading}, {n_rules})",
        heading=expr(string_literal("chapter99")),
        n_rules=expr("coalesce(string(declared_rows), 'NULL')"),
    )
    body_df = add_row_id(
        declared_headings.withColumn("sql_text", criterion_sql),
        ["chapter99"],
        ["work_item_id"],
    ).selectExpr(
        "work_item_id", "row_id + 1 AS section_no", "'criterion' AS section", "sql_text"
    )

    template_values = {
        "work_item_id": col("work_item_id"),
        "title": sanitize_comment(col("title")),
        "table": table,
        "open_end": OPEN_END_DATE,
        **{
            name: binary_collated_text(f"[{FIELD_TO_COLUMN[name]}]")
            for name in RULE_KEY
        },
    }
    header_footer_df = (
        work_items.join(
            declared_headings.groupBy("work_item_id").count(), "work_item_id", "left"
        )
        .withColumns(
            {
                "opening": render_template(_SCRIPT_HEADER, **template_values),
                "closing": render_template(_SCRIPT_FOOTER, **template_values),
            }
        )
        .selectExpr(
            "work_item_id",
            "stack(2, 1L, 'opening', opening, coalesce(count, 0) + 2, 'closing', closing)",
        )
    )

    version = OutputFolder.beside(work_items.sparkSession, file, output).begin()
    lines = body_df.union(header_footer_df).withColumnsRenamed(
        {"section_no": "line_no", "sql_text": "line"}
    )
    written_df, manifest = version.write_scripts(
        lines, format_string("verify_%s.sql", "work_item_id"), single_file
    )
    version.hand_over(manifest, file)
    return version.publish(written_df.toDF(*body_df.columns))


def _finding_aggregates() -> list[Column]:
    return [total(name).alias(name) for name in ("n_rules", *_FAULT_COUNT_COLUMNS[1:])]


def _filter_rules_with_work_item(rules: DataFrame) -> DataFrame:
    return rules.filter("work_item_id IS NOT NULL")


def _normalize_criteria(criteria: DataFrame) -> DataFrame:
    return stored_text(criteria, "work_item_id", "declared_rows", fields=["chapter99"])


def _aggregate_by_heading(
    loaded_rules: DataFrame, criteria: DataFrame, *aggregates: Column
) -> DataFrame:
    """Return one row per work item and loaded or declared heading, with ``declared_rows`` and the aggregates."""
    combined_df = loaded_rules.unionByName(
        _normalize_criteria(criteria), allowMissingColumns=True
    )
    return combined_df.groupBy(*_HEADING_KEY).agg(
        expr(_DECLARED_ROWS_EXPR), *aggregates
    )


def _verdict_column(pass_condition: str) -> Column:
    return expr(f"if({pass_condition}, 'PASS', 'FAIL')")
