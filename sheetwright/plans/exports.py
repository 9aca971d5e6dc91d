"""Export tables as SQL INSERT batches and SELECT INTO scripts."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    octet_length,
    struct,
    xxhash64,
)

from sheetwright.functions.fragments import identifier
from sheetwright.functions.text import render_template
from sheetwright.functions.tsql import Columns
from sheetwright.operators import packing
from sheetwright.operators.batching import (
    DEFAULT_BATCH_SIZE,
    VALUES_ROW_LIMIT,
    assign_batches,
    build_batches_from_tuples,
    check_batch_size,
    insert_batches,
    build_insert_statements,
    aliased_order_columns,
    render_tuples_with_order,
)
from sheetwright.operators.dedup import dedup_keep_first, raw_row_hash
from sheetwright.operators.headers import normalize_headers, select_contract
from sheetwright.operators.literals import (
    DEFAULT_STYLE,
    LiteralStyle,
    row_tuple,
    values_tuples,
)
from sheetwright.operators.scripts import (
    IS_TERMINATOR_EXPR,
    TUPLE_COUNT_EXPR,
    select_into_script,
)
from sheetwright.schema import FIELD_TO_COLUMN, FIELDS, RULES_TABLE, SHEET_ORDER
from sheetwright.sinks.output import JobResult, OutputFolder
from sheetwright.sinks.sql import write_batches
from sheetwright.storage import materialize_with_count

# Default limit on the total size of a batch's tuples, in bytes.
DEFAULT_BATCH_BYTES = 122_880


def export_insert_batches(
    rows: DataFrame,
    output: str,
    table: str = RULES_TABLE,
    batch_size: int = DEFAULT_BATCH_SIZE,
    columns: Columns = FIELD_TO_COLUMN,
    order_by: Sequence[str] = SHEET_ORDER,
    distinct: bool = True,
    style: LiteralStyle = DEFAULT_STYLE,
) -> JobResult:
    """Export any table in source order to ``batches/batch_<n>.sql``, one INSERT of ``batch_size`` rows per file.

    If ``distinct`` is set, rows are deduplicated, keeping the first occurrence. The result's rows are the manifest
    entries, each including its file's ``statement``.
    """
    check_batch_size(batch_size)
    rows = select_contract(normalize_headers(rows), columns, keep=order_by)
    if distinct:
        tuples, order_columns, n_rows = _materialize_distinct_tuples(
            rows, columns, order_by, (), style
        )
        batches = build_insert_statements(
            assign_batches(tuples, order_columns, batch_size, n_rows=n_rows),
            table,
            columns,
        )
    else:
        batches = insert_batches(
            rows, table, columns, order_by, batch_size, style=style
        ).drop("first_row")
    return write_batches(batches, output)


def export_resumable_batches(
    rows: DataFrame,
    output: str,
    table: str = RULES_TABLE,
    batch_size: int = VALUES_ROW_LIMIT,
    columns: Columns = FIELD_TO_COLUMN,
    order_by: Sequence[str] = SHEET_ORDER,
) -> JobResult:
    """Export all rows as INSERT batches with a manifest, resuming an interrupted run if possible.

    A restart skips files that already contain exactly the expected statement and writes the rest. An interrupted
    run's folder is reused only if its planned batch count matches, so no stale batch files can remain.
    Each attempt writes its own manifest; the report identifies the authoritative one.
    """
    check_batch_size(batch_size)
    rows = select_contract(normalize_headers(rows), columns, keep=order_by)
    tuples, n_rows = materialize_with_count(
        render_tuples_with_order(rows, columns, order_by), "tuples"
    )
    version = OutputFolder(rows.sparkSession, output).resume(
        f"{-(-n_rows // batch_size)}-batches"
    )
    batches = build_batches_from_tuples(
        tuples, table, columns, order_by, batch_size, n_rows=n_rows
    )
    return version.publish(version.write_batches(batches, keep_finished=True))


def export_select_into_scripts(
    rows: DataFrame,
    output: str | None = None,
    table: str = RULES_TABLE,
    script_key: str = "work_item_id",
    columns: Columns = FIELD_TO_COLUMN,
    order_by: Sequence[str] = SHEET_ORDER,
    single_file: bool = True,
    file: str | None = None,
) -> JobResult:
    """Write one executable SELECT INTO script of distinct rows per ``script_key`` to ``scripts/<key>.sql``.

    If only one script is produced, it can also be written to a new ``file``. The manifest records the row count per
    script. The result's rows are the script lines.
    """
    rows = select_contract(
        normalize_headers(rows), columns, keep=[script_key, *order_by]
    )
    keyed = rows.withColumn("_script", rows[script_key])
    tuples, order_columns, n_rows = _materialize_distinct_tuples(
        keyed, columns, order_by, ["_script"]
    )
    lines = select_into_script(
        tuples, table, columns, order_columns, ["_script"], n_rows
    )
    version = OutputFolder.beside(rows.sparkSession, file, output).begin()
    file_name = render_template("{key}.sql", key=col(script_key))
    lines = lines.withColumnRenamed("_script", script_key)
    written_lines, manifest = version.write_scripts(
        lines,
        file_name,
        single_file,
        is_last=IS_TERMINATOR_EXPR,
        n_rows_written=TUPLE_COUNT_EXPR,
    )
    version.hand_over(manifest, file)
    return version.publish(written_lines)


def summarize_export(
    rows: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Return a one-row summary of what ``export_insert_batches`` would read, drop and write."""
    check_batch_size(batch_size)
    input_counts = rows.agg(
        count_distinct("sheet_id").alias("n_sheets"), count("*").alias("n_rows_read")
    )
    # Count distinct hashes so that only 128 bits per row are shuffled.
    hashes = rows.select(
        *(raw_row_hash(rows, FIELDS, seed).alias(f"hash_{seed}") for seed in range(2))
    )
    output_counts = hashes.distinct().agg(count("*").alias("n_rows_written"))
    counts = input_counts.unionByName(output_counts, allowMissingColumns=True)
    return counts.agg(*(F.sum(name).alias(name) for name in counts.columns)).selectExpr(
        "*",
        "n_rows_read - n_rows_written AS n_duplicates",
        f"(n_rows_written + {batch_size - 1}) div {batch_size} AS n_batches",
        f"if(n_rows_written = 0, 0, (n_rows_written - 1) % {batch_size} + 1) AS last_batch_rows",
    )


def dedup_rendered_tuples(rows: DataFrame) -> DataFrame:
    """Deduplicate tuples per work item, keeping the first position and adding ``n_copies`` and ``n_spellings``.

    ``n_spellings > 1`` indicates rows that were entered differently, and so survive deduplication on raw cells,
    but insert the same values.
    """
    rows = rows.select(*SHEET_ORDER, "work_item_id", *FIELDS)
    raw_variants = dedup_keep_first(
        rows, FIELDS, SHEET_ORDER, ["work_item_id"], render=values_tuples
    )
    # Tuples share long prefixes; a leading hash lets the aggregate's sort distinguish them by an 8-byte prefix.
    tuples = raw_variants.groupBy(
        xxhash64("row_tuple"), "work_item_id", "row_tuple"
    ).agg(
        F.min(struct(*SHEET_ORDER)).alias("first"),
        F.sum("n_copies").alias("n_copies"),
        count("*").alias("n_spellings"),
    )
    return tuples.select(
        "first.*", "work_item_id", "row_tuple", "n_copies", "n_spellings"
    )


def plan_work_item_batches(
    rows: DataFrame,
    max_rows: int = DEFAULT_BATCH_SIZE,
    max_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Plan batches per work item, limited by row count and total tuple size in UTF-8 bytes."""
    sized_rows = rows.withColumn("n_bytes", octet_length(row_tuple(rows, FIELDS)))
    batches = packing.plan_size_limited_batches(
        sized_rows, "n_bytes", SHEET_ORDER, max_rows, max_bytes, ["work_item_id"]
    )
    return batches.withColumnsRenamed({name: f"first_{name}" for name in SHEET_ORDER})


def _materialize_distinct_tuples(
    rows: DataFrame,
    columns: Columns,
    order_by: Sequence[str],
    partition_by: Sequence[str],
    style: LiteralStyle = DEFAULT_STYLE,
) -> tuple[DataFrame, list[str], int]:
    """Deduplicate, render and materialize rows. Return the tuples, their order column names and the row count."""
    order_columns = aliased_order_columns(order_by)
    render = partial(values_tuples, style=style)
    projected = rows.withColumns(order_columns).select(
        *partition_by, *order_columns, *map(identifier, columns)
    )
    deduplicated = dedup_keep_first(
        projected, list(columns), list(order_columns), partition_by, render
    )
    tuples, n_rows = materialize_with_count(
        deduplicated.drop("n_copies"), "distinct-rows"
    )
    return tuples, list(order_columns), n_rows
