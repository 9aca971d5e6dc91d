"""Preview the deployment of staged rows to SQL Server and generate the scripts for a DBA to run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    format_string,
    lit,
    monotonically_increasing_id,
    replace,
    when,
)

from sheetwright.functions.cells import Cell, cell_column
from sheetwright.functions.text import render_template
from sheetwright.functions.tsql import (
    format_column_list,
    sanitize_comment,
    exact_match_predicate,
    format_values_tuple,
)
from sheetwright.operators.batching import (
    DEFAULT_BATCH_SIZE,
    VALUES_ROW_LIMIT,
    assign_batches,
    check_batch_size,
    insert_batches,
    build_insert_statements,
)
from sheetwright.operators.dedup import first_per_key
from sheetwright.operators.literals import LiteralStyle
from sheetwright.plans.rule_table import (
    deduplicate_by_rule_key,
    filter_new_rules,
    stored_text,
)
from sheetwright.schema import (
    COLUMNS,
    FIELD_TO_COLUMN,
    FIELDS,
    RULE_KEY,
    RULES_TABLE,
    SHEET_ORDER,
)
from sheetwright.sinks.output import JobResult, OutputFolder
from sheetwright.sinks.sql import write_batches
from sheetwright.sources.files import read_texts
from sheetwright.storage import materialize

BACKUP_TABLE = "[dbo].[tariff_rules_backup]"

_TEMP_TABLE = "#approved_rules"

_SCRIPT_HEADER = """\
-- Deploys work item {work_item_id}: {title}
-- Of its {n_rows} approved rules, inserts those whose rule key the table lacks. Safe to run again.
SET NOCOUNT ON;
SET XACT_ABORT ON;
{refusal}
DECLARE @inserted BIGINT;
DROP TABLE IF EXISTS {work_table};

BEGIN TRY
SELECT TOP (0) {columns} INTO {work_table} FROM {table} WITH (NOLOCK);"""

_SCRIPT_FOOTER = """\
IF (SELECT COUNT_BIG(*) FROM {work_table}) <> {n_rows}
    THROW 50001, N'This script has lost or gained rows since it was generated.', 1;

IF OBJECT_ID(N'{backup_name}', N'U') IS NULL
    SELECT * INTO {backup} FROM {table};

BEGIN TRANSACTION;
INSERT INTO {table} ({columns}, [work_item_id])
SELECT {columns}, {work_item_id}
FROM {work_table} AS approved
WHERE NOT EXISTS (
    SELECT 1 FROM {table} AS existing WITH (UPDLOCK, HOLDLOCK)
    WHERE {same_key}
);
SET @inserted = ROWCOUNT_BIG();
COMMIT TRANSACTION;
PRINT CONCAT(N'Work item {work_item_id}: inserted ', @inserted, N', skipped ', {n_rows} - @inserted, N'.');
END TRY
BEGIN CATCH
IF @@TRANCOUNT > 0 ROLLBACK TRANSACTION;
THROW;
END CATCH;"""

_WITHDRAWN_GUARD_SQL = (
    "THROW 50000, N'This work item is withdrawn and must not be deployed.', 1;\n"
)


def preview_deployment(staged: DataFrame, rules: DataFrame) -> DataFrame:
    """Count each work item's staged rows by the outcome an insert-if-not-exists would have.

    A row is *repeated* if an earlier row has the same rule key, *new* if no stored rule has that key, and *identical*
    if a stored rule matches on every field. Otherwise it is *conflicting*: it would be skipped even though it differs
    from the stored rule.
    """
    deduplicated = first_per_key(
        staged, [*RULE_KEY, "work_item_id"], SHEET_ORDER, count_column="n_rows"
    )
    deduplicated = materialize(deduplicated, "staged-keys")
    stored_keys = (
        stored_text(rules, fields=RULE_KEY).distinct().withColumn("has_key", lit(True))
    )
    stored_rules = stored_text(rules).distinct().withColumn("has_rule", lit(True))
    classified = (
        deduplicate_by_rule_key(deduplicated.drop("n_rows"))
        .join(stored_keys, list(RULE_KEY), "left")
        .join(stored_rules, list(FIELDS), "left")
        .selectExpr(
            "work_item_id",
            "CASE WHEN has_rule THEN 'identical' WHEN has_key THEN 'conflicting' ELSE 'new' END AS fate",
        )
    )
    return (
        classified.unionByName(
            deduplicated.select("work_item_id", "n_rows"), allowMissingColumns=True
        )
        .groupBy("work_item_id")
        .agg(
            expr("sum(n_rows) AS n_staged"),
            expr("sum(n_rows) - count(fate) AS n_repeated"),
            *(
                expr(f"count_if(fate = '{outcome}') AS n_{outcome}")
                for outcome in ("new", "identical", "conflicting")
            ),
        )
    )


def export_delta_batches(
    staged: DataFrame,
    rules: DataFrame,
    output: str,
    table: str = RULES_TABLE,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> JobResult:
    """Write INSERT batches for the rule keys missing from the table to ``batches/<work item>/batch_<n>.sql``."""
    check_batch_size(batch_size)
    new_rules = materialize(
        filter_new_rules(deduplicate_by_rule_key(staged), rules), "new-rules"
    )
    return write_batches(
        _build_work_item_batches(new_rules, table, batch_size),
        output,
        col("work_item_id"),
    )


def export_deployment_scripts(
    staged: DataFrame,
    work_items: DataFrame,
    output: str | None = None,
    table: str = RULES_TABLE,
    batch_size: int = DEFAULT_BATCH_SIZE,
    single_file: bool = True,
    file: str | None = None,
) -> JobResult:
    """Write ``scripts/deploy_<work item>.sql`` with a backup, idempotent insert, transaction and error handling.

    Each script contains its work item's first staged row per rule key. The script for a withdrawn work item throws
    an error when run. A single script can also be written to a new ``file``. The result's rows are the script sections
    in order: the header (``opening``), the INSERT batches (``rows``) and the footer (``closing``).
    """
    check_batch_size(batch_size)
    approved = materialize(
        first_per_key(staged, [*RULE_KEY, "work_item_id"], SHEET_ORDER),
        "approved-rules",
    )
    body = _build_work_item_batches(approved, _TEMP_TABLE, batch_size).selectExpr(
        "work_item_id",
        "batch_id + 2 AS section_no",
        "'rows' AS section",
        "n_rows",
        "statement AS sql_text",
    )

    script_metadata = (
        approved.groupBy("work_item_id")
        .count()
        .join(work_items, "work_item_id", "left")
    )
    values = _template_values(table)
    headers_and_footers = script_metadata.withColumns(
        {
            "opening": render_template(_SCRIPT_HEADER, **values),
            "closing": render_template(_SCRIPT_FOOTER, **values),
        }
    ).selectExpr(
        "work_item_id",
        f"stack(2, 1L, 'opening', 0L, opening, (count - 1) div {batch_size} + 3, 'closing', 0L, closing)",
    )
    sections = body.union(headers_and_footers)

    version = OutputFolder.beside(staged.sparkSession, file, output).begin()
    stored_sections, manifest = version.write_scripts(
        sections.withColumnsRenamed({"section_no": "line_no", "sql_text": "line"}),
        format_string("deploy_%s.sql", "work_item_id"),
        single_file,
        lines_before=f"(line_no - 1) * {batch_size}",
        n_rows_written="n_rows",
    )
    version.hand_over(manifest, file)
    return version.publish(stored_sections.toDF(*sections.columns))


def export_backup_script(
    rules: DataFrame,
    output: str,
    table: str = BACKUP_TABLE,
    batch_size: int = VALUES_ROW_LIMIT,
) -> JobResult:
    """Dump the rule table as INSERT batches that restore it, preserving nulls, padding and milliseconds.

    Tuples are sorted by their text, so identical tables produce identical files. The output is published only if the
    number of rows written matches the table's row count.
    """
    check_batch_size(batch_size)
    row_tuple = format_values_tuple(
        cell_column(rules, name, Cell.exact_literal) for name in FIELDS
    ).alias("row_tuple")
    # The order of duplicate tuples is irrelevant; a unique tiebreaker lets a heavily duplicated tuple span several tasks.
    tuples = materialize(
        rules.select(row_tuple, monotonically_increasing_id().alias("copy")),
        "rule-tuples",
    )
    batched = assign_batches(tuples, ["row_tuple", "copy"], batch_size)
    version = OutputFolder(rules.sparkSession, output).begin()
    manifest = version.write_batches(build_insert_statements(batched, table, COLUMNS))
    n_written = version.report["n_rows_written"]
    n_stored = rules.count()
    if n_written != n_stored:
        raise RuntimeError(
            f"The backup holds {n_written} rows, but the table has {n_stored}"
        )
    return version.publish(read_texts(manifest, "statement"))


def _build_work_item_batches(
    staged: DataFrame, table: str, batch_size: int
) -> DataFrame:
    # SQL Server would store N'' in a DATETIME column as 1900-01-01, so a missing export date must be a true NULL.
    style = LiteralStyle(null_columns=["exportdate"])
    return insert_batches(
        staged, table, FIELD_TO_COLUMN, SHEET_ORDER, batch_size, ["work_item_id"], style
    )


def _template_values(table: str) -> dict[str, Column | str]:
    stem, bracket = (table[:-1], "]") if table.endswith("]") else (table, "")
    backup_table = concat(
        lit(f"{stem}_backup_"), col("work_item_id").cast("string"), lit(bracket)
    )
    key_columns = (FIELD_TO_COLUMN[name] for name in RULE_KEY)
    key_predicates = (
        exact_match_predicate(f"existing.[{name}]", f"approved.[{name}]")
        for name in key_columns
    )
    return {
        "work_item_id": col("work_item_id"),
        "title": sanitize_comment(col("title")),
        "n_rows": col("count"),
        "refusal": when(
            col("item_state") == "withdrawn", _WITHDRAWN_GUARD_SQL
        ).otherwise(""),
        "table": table,
        "work_table": _TEMP_TABLE,
        "columns": format_column_list(COLUMNS),
        "backup": backup_table,
        "backup_name": replace(backup_table, lit("'"), lit("''")),
        "same_key": "\n      AND ".join(key_predicates),
    }
