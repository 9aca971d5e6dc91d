"""Profile worksheet rows before sizing or running an export."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    octet_length,
    percentile_approx,
    struct,
    xxhash64,
)

from sheetwright.functions.cells import Cell, cell_column
from sheetwright.functions.dates import is_date_text
from sheetwright.functions.fragments import string
from sheetwright.operators.cleaning import DEFAULT_NA_TOKENS, clean_text
from sheetwright.operators.literals import row_tuple
from sheetwright.plans.worksheets import filter_approved_rows, select_rows_with_code
from sheetwright.schema import (
    DATE_FIELDS,
    FIELD_TO_COLUMN,
    FIELDS,
    RULE_KEY,
    SHEET_ORDER,
)

# 2^15 HyperLogLog registers give a standard error of 0.6% and near-exact counts at low cardinality.
_SKETCH_BITS = 15

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000

# Tariff codes have 6, 8 or 10 digits, so a number that is one digit short has probably lost a leading zero.
_SHORTENED_CODE_LENGTHS = (5, 7, 9)

# Minimum SQL Server DATETIME value (the first full year of the Gregorian calendar in Britain).
_MIN_SQL_DATETIME = "1753-01-01"

# Sequences interpreted even inside string literals: T-SQL drops a backslash and the line break after it, and
# sqlcmd substitutes $(name) and treats a GO line as a batch separator.
_HAZARD_PATTERNS = {
    "line_continuation": r"\\\r?\n",
    "sqlcmd_variable": r"\$\(",
    "batch_separator": r"(?i)\n[ \t]*GO[ \t]*\r?\n",
}

# Cheap prefilter: every hazard pattern requires a newline or a dollar sign, and date text contains a colon.
_HAZARD_PREFILTER_PATTERN = r"[\n$:]"


def profile_column_types(rows: DataFrame) -> DataFrame:
    """Return the cell count, sheet count and min/max cleaned text length per column and cell type."""
    cells = _unpivot_cells(rows)
    cell = Cell.of(cells, "cell")
    cell_profiles = cells.selectExpr(
        "sheet_id",
        "column_name",
        f"{cell.kind()} AS kind",
        f"length({cell.clean_text()}) AS length",
    )
    return cell_profiles.groupBy("column_name", "kind").agg(
        count("*").alias("n_cells"),
        count_distinct("sheet_id").alias("n_sheets"),
        F.min("length").alias("min_length"),
        F.max("length").alias("max_length"),
    )


def find_na_token_collisions(
    rows: DataFrame, tokens: Collection[str] = DEFAULT_NA_TOKENS
) -> DataFrame:
    """Find values, such as the country code NA, that would be lost if ``tokens`` were parsed as missing values."""
    text_cells = _unpivot_cells(
        rows.selectExpr("sheet_id", *(f"{name}.s AS {name}" for name in FIELDS))
    )
    return (
        text_cells.filter(col("cell").isin(*tokens))
        .groupBy("column_name", col("cell").alias("token"))
        .agg(count("*").alias("n_cells"), count_distinct("sheet_id").alias("n_sheets"))
    )


def find_lost_leading_zeros(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Find codes that lost a leading zero when stored as numbers, and look up the padded code in the rule table."""
    numeric_codes = rows.selectExpr("sheet_id", "htsnum.n AS code").filter(
        "code = rint(code)"
    )
    is_short = " OR ".join(
        f"(code >= 1e{digits - 1} AND code < 1e{digits})"
        for digits in _SHORTENED_CODE_LENGTHS
    )
    candidates = (
        numeric_codes.filter(is_short)
        .groupBy(expr("string(bigint(code)) AS htsnum"))
        .agg(count("*").alias("n_rows"), count_distinct("sheet_id").alias("n_sheets"))
        .withColumn("proposed_code", expr("concat('0', htsnum)"))
    )
    known_codes = (
        rules.filter("htsnum LIKE '0%'")
        .selectExpr("htsnum AS proposed_code", "true AS is_known")
        .distinct()
    )
    return candidates.join(known_codes, "proposed_code", "left").selectExpr(
        "htsnum", "proposed_code", "n_rows", "n_sheets", "is_known IS TRUE AS is_known"
    )


def rollup_heading_counts(rows: DataFrame, sheets: DataFrame) -> DataFrame:
    """Count approved rows, rules and codes by work item, heading and country, with exact subtotals at each level."""
    levels = ["work_item_id", "chapter99", "countryoforigin"]
    approved = select_rows_with_code(
        filter_approved_rows(rows, sheets), "work_item_id", fields=RULE_KEY
    )
    key_counts = (
        approved.groupBy("work_item_id", *RULE_KEY)
        .count()
        .withColumn("rule", struct(*RULE_KEY))
    )
    subtotals = key_counts.rollup(*levels).agg(
        expr(f"{len(levels)} - bit_count(grouping_id()) AS group_depth"),
        F.sum("count").alias("n_rows"),
        count_distinct("rule").alias("n_rules"),
        count_distinct("htsnum").alias("n_codes"),
    )
    return subtotals.filter("n_rows > 0").select(
        "group_depth", *levels, "n_rows", "n_rules", "n_codes"
    )


def approx_distinct_rules(rows: DataFrame) -> DataFrame:
    """Count rows and estimate distinct rule keys and codes per heading. Only HyperLogLog sketches are shuffled."""

    def estimate_distinct(*columns: str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(xxhash64(*columns), _SKETCH_BITS))

    return (
        select_rows_with_code(rows, fields=RULE_KEY)
        .groupBy("chapter99")
        .agg(
            count("*").alias("n_rows"),
            estimate_distinct(*RULE_KEY).alias("approx_rules"),
            estimate_distinct("htsnum").alias("approx_codes"),
        )
    )


def approx_tuple_sizes(rows: DataFrame) -> DataFrame:
    """Return approximate percentiles and the exact maximum of tuple size in UTF-8 bytes, per tariff type."""
    sizes = rows.select(
        cell_column(rows, "tarifftype", Cell.clean_text).alias("tarifftype"),
        octet_length(row_tuple(rows, FIELDS)).cast("long").alias("n_bytes"),
    )
    summary = sizes.groupBy("tarifftype").agg(
        count("*").alias("n_rows"),
        percentile_approx("n_bytes", [0.5, 0.99, 0.999], _PERCENTILE_ACCURACY).alias(
            "at"
        ),
        F.max("n_bytes").alias("max_bytes"),
    )
    return summary.selectExpr(
        "tarifftype",
        "n_rows",
        "at[0] AS p50_bytes",
        "at[1] AS p99_bytes",
        "at[2] AS p999_bytes",
        "max_bytes",
    )


def find_literal_hazards(rows: DataFrame) -> DataFrame:
    """Find cells whose literal is well formed but would be rejected or silently altered on load into SQL Server."""
    cells = _unpivot_cells(clean_text(rows.select(*SHEET_ORDER, *FIELDS), FIELDS))
    conditions = {
        hazard: f"cell RLIKE {string(pattern)}"
        for hazard, pattern in _HAZARD_PATTERNS.items()
    }
    date_columns = ", ".join(string(FIELD_TO_COLUMN[name]) for name in DATE_FIELDS)
    is_date = is_date_text("cell")
    in_date_column = f"column_name IN ({date_columns})"
    conditions |= {
        "date_out_of_range": f"cell < '{_MIN_SQL_DATETIME}' AND {is_date}",
        "date_in_text_column": f"NOT {in_date_column} AND {is_date}",
        "text_in_date_column": f"{in_date_column} AND cell != '' AND NOT {is_date}",
    }
    candidates = cells.filter(
        f"{in_date_column} OR cell RLIKE {string(_HAZARD_PREFILTER_PATTERN)}"
    )
    label_exprs = ", ".join(
        f"if({condition}, '{hazard}', NULL)" for hazard, condition in conditions.items()
    )
    hazard_expr = f"explode(array_compact(array({label_exprs}))) AS hazard"
    return candidates.selectExpr(
        *SHEET_ORDER, "column_name", hazard_expr, "cell AS cell_text"
    )


def _unpivot_cells(rows: DataFrame) -> DataFrame:
    structs = ", ".join(
        f"struct('{column}' AS column_name, {name} AS cell)"
        for name, column in FIELD_TO_COLUMN.items()
    )
    return rows.selectExpr(
        *(name for name in rows.columns if name not in FIELDS),
        f"inline(array({structs}))",
    )
