"""Queries that stage, deploy, repair and verify rules. Changes are applied to a copy of ``tariff_rules``."""

from pyspark.sql import DataFrame, SparkSession

from sheetwright.operators.cleaning import parse_dates
from sheetwright.plans import (
    deployment,
    reconciliation,
    release,
    rule_table,
    staging,
    verification,
)
from sheetwright.queries.inputs import read_sheet_rows, read_staged_rows
from sheetwright.schema import DATE_FIELDS, FIELDS
from sheetwright.sources.tables import read_table
from sheetwright.storage import scratch_folder


def stage_approved_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid rows of approved sheets into a typed staging table, and return them as text."""
    sheets = read_table(spark, data_dir, "sheets")
    job = staging.stage_approved_rows(
        read_sheet_rows(spark, data_dir), sheets, scratch_folder(spark, "staging")
    )
    return _format_dates_as_text(job.rows)


def idempotent_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert approved rules whose keys are not yet in the rule table, and return the updated table."""
    job = rule_table.idempotent_insert(
        _create_scratch_rule_table(spark, data_dir), read_staged_rows(spark, data_dir)
    )
    return _format_dates_as_text(job.rows)


def upsert_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the approved corrections, and return the updated rule table."""
    job = rule_table.upsert_rules(
        _create_scratch_rule_table(spark, data_dir), read_staged_rows(spark, data_dir)
    )
    return _format_dates_as_text(job.rows)


def verified_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy open work items sequentially, keep those that pass their checks, and return the verification report."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("sheet_rows", "sheets", "work_items", "heading_criteria")
    )
    return release.release_open_items(
        _create_scratch_rule_table(spark, data_dir), *tables
    ).rows


def rollback_withdrawn_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the rules of withdrawn work items, and return the updated rule table."""
    work_items = read_table(spark, data_dir, "work_items")
    return _format_dates_as_text(
        rule_table.rollback_withdrawn_items(
            _create_scratch_rule_table(spark, data_dir), work_items
        ).rows
    )


def repair_rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct known load errors, and return the updated rule table."""
    return _format_dates_as_text(
        rule_table.repair_rule_table(_create_scratch_rule_table(spark, data_dir)).rows
    )


def dedup_rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated rule table."""
    deduped_rules = rule_table.dedup_rule_table(
        _create_scratch_rule_table(spark, data_dir)
    ).rows
    return rule_table.stored_text(deduped_rules, "work_item_id", "n_copies").select(
        *FIELDS, "work_item_id", "n_copies"
    )


def deployment_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the inserts, skips and conflicts of an idempotent insert for each work item."""
    return deployment.preview_deployment(
        read_staged_rows(spark, data_dir), _read_rules(spark, data_dir)
    )


def delta_insert_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export approved rules missing from the table as INSERT batches per work item, and return the statements."""
    output_dir = scratch_folder(spark, "delta-batches")
    job = deployment.export_delta_batches(
        read_staged_rows(spark, data_dir), _read_rules(spark, data_dir), output_dir
    )
    return job.rows.select("work_item_id", "batch_id", "n_rows", "statement")


def deployment_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each work item's production script, and return the script sections."""
    work_items = read_table(spark, data_dir, "work_items")
    output_dir = scratch_folder(spark, "deployment-scripts")
    return deployment.export_deployment_scripts(
        read_staged_rows(spark, data_dir), work_items, output_dir
    ).rows


def rule_backup_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the rule table as INSERT batches, and return the statements."""
    job = deployment.export_backup_script(
        _read_rules(spark, data_dir), scratch_folder(spark, "backup-script")
    )
    return job.rows.select("batch_id", "n_rows", "statement")


def verify_heading_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each work item loaded the expected number of rules under each heading."""
    return verification.verify_heading_counts(
        _read_rules(spark, data_dir), read_table(spark, data_dir, "heading_criteria")
    )


def verify_end_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each work item's rules all use the open-ended sentinel end date."""
    return verification.verify_end_dates(_read_rules(spark, data_dir))


def verify_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rule keys that a work item loaded more than once."""
    return verification.verify_duplicate_keys(_read_rules(spark, data_dir))


def verify_code_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loaded codes that do not consist solely of digits."""
    return verification.verify_code_digits(_read_rules(spark, data_dir))


def acceptance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the verification report, and return each work item's error counts and acceptance status."""
    work_items = read_table(spark, data_dir, "work_items")
    criteria = read_table(spark, data_dir, "heading_criteria")
    output_dir = scratch_folder(spark, "acceptance-report")
    return verification.write_acceptance_report(
        work_items, _read_rules(spark, data_dir), criteria, output_dir
    ).rows


def verification_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each work item's read-only verification script, and return the script sections."""
    work_items = read_table(spark, data_dir, "work_items")
    criteria = read_table(spark, data_dir, "heading_criteria")
    output_dir = scratch_folder(spark, "verification-scripts")
    return verification.export_verification_scripts(
        work_items, criteria, output_dir
    ).rows


def rule_period_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rule keys with overlapping effective periods."""
    return verification.find_rule_period_overlaps(_read_rules(spark, data_dir))


def reconcile_sheets_with_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find discrepancies between the rule table and the approved rows of deployed work items."""
    work_items = read_table(spark, data_dir, "work_items")
    return reconciliation.reconcile_sheets_with_rules(
        read_staged_rows(spark, data_dir), _read_rules(spark, data_dir), work_items
    )


def _read_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tariff_rules")


def _create_scratch_rule_table(
    spark: SparkSession, data_dir: str
) -> rule_table.RuleTable:
    return rule_table.RuleTable(
        scratch_folder(spark, "rule-table"), _read_rules(spark, data_dir)
    )


def _format_dates_as_text(rules: DataFrame) -> DataFrame:
    """Format date columns as text, since the year 9999 overflows timestamps in some clients, including pandas."""
    return parse_dates(rules, DATE_FIELDS)
