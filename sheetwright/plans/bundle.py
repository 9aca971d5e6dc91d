"""Bundle the runnable batches of many folders into one release file, with an index of their source files.

When the database reports an error at a line of the release file, the index identifies the source folder and batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sheetwright.operators.batching import VALUES_ROW_LIMIT
from sheetwright.operators.ordering import RunningAggregate, with_running_aggregates
from sheetwright.plans.script_folders import filter_batch_files, inspect_batches
from sheetwright.sinks.named_file import write_named_file
from sheetwright.sinks.output import (
    JobResult,
    EmptyOutputError,
    OutputFolder,
    count_by_value,
    write_scratch_parts,
    total,
)
from sheetwright.sources.files import (
    Subfolders,
    with_parent_folder,
    hash_byte_ranges,
    list_files,
    read_texts,
)
from sheetwright.sources.published import list_source_files
from sheetwright.storage import materialize, qualify_path

# Target number of bytes of the release file that each task writes.
BYTES_PER_PART = 16 << 20

_BATCH_KEY = ("folder", "file_name")
_POSITION_COLUMNS = (
    "statement_no",
    "first_line_no",
    "byte_offset",
    "n_bytes",
    "n_lines",
)

_STATUS_EXPR = f"""CASE WHEN NOT is_utf8 THEN 'not_utf8' WHEN NOT is_well_formed THEN 'malformed'
                   WHEN n_found > {VALUES_ROW_LIMIT} THEN 'over_limit' ELSE 'included' END AS status"""


def publish_release_file(
    spark: SparkSession,
    folder: str,
    file: str,
    output: str | None = None,
    subfolders: Subfolders | None = None,
    allow_empty: bool = True,
) -> JobResult:
    """Concatenate the runnable batch files under ``folder`` into a new ``file``, unchanged and newline-separated.

    Reads batches from all subfolders, or only those directly in the given ``subfolders``, ordered by folder and batch
    number. ``folder`` may be a job's output folder. If no batch is runnable, no file is written.

    The result's rows are the ``index`` table, published to ``output`` (default ``<file>.runs``). It records each batch
    file's ``status``: ``included``, or excluded as ``not_utf8``, ``malformed`` or ``over_limit``. Included batches also
    have a 1-based ``statement_no`` and ``first_line_no``, ``byte_offset``, ``n_bytes``, ``n_lines``, and the ``sha256``
    of their byte range as read back from the release file.
    """
    listing = (
        with_parent_folder(list_source_files(spark, folder))
        if subfolders is None
        else list_files(spark, folder, subfolders)
    )
    version = OutputFolder.beside(spark, file, output).begin()
    validated = inspect_batches(
        read_texts(filter_batch_files(listing), strict=False)
    ).selectExpr(
        *_BATCH_KEY,
        "batch_no",
        _STATUS_EXPR,
        "content",
        "bigint(octet_length(content)) AS n_bytes",
        r"octet_length(content) - octet_length(replace(content, '\n')) + 1L AS n_lines",
    )
    # Snapshot the validated content so that later changes to a batch file cannot reach the release file.
    validated = materialize(validated, "judged-batches")
    included = validated.filter("status = 'included'")
    excluded = validated.filter("status != 'included'")
    positions = materialize(_place(included.drop("content")), "placed-batches")

    if not positions.isEmpty():
        statements = positions.join(
            included.select(*_BATCH_KEY, "content"), list(_BATCH_KEY)
        )
        part_expr = f"byte_offset div {BYTES_PER_PART} AS part"
        lines = statements.selectExpr(
            "'release' AS file_name",
            part_expr,
            "statement_no AS line_no",
            "content AS line",
        )
        version.report["file"] = write_named_file(write_scratch_parts(lines), file)
    index = hash_byte_ranges(
        positions.select(*_BATCH_KEY, "status", *_POSITION_COLUMNS),
        qualify_path(spark, file),
    )
    index = version.write_table(
        "index",
        index.unionByName(
            excluded.select(*_BATCH_KEY, "status"), allowMissingColumns=True
        ),
        **count_by_value("status", "included", "not_utf8", "malformed", "over_limit"),
        n_lines=total("n_lines"),
    )
    if not (allow_empty or version.report["n_included"]):
        raise EmptyOutputError(
            f"Found no runnable batch in {folder}; the reasons are in {version.path}/index"
        )
    return version.publish(index)


def find_batch_at_line(index: DataFrame, line_no: int) -> DataFrame:
    """Map a line of the release file to its source ``folder``, ``file_name`` and ``line_no`` within that batch."""
    batch_line_no = line_no - col("first_line_no") + 1
    return index.filter(batch_line_no.between(1, col("n_lines"))).select(
        *_BATCH_KEY, batch_line_no.alias("line_no")
    )


def _place(batches: DataFrame) -> DataFrame:
    """Compute each batch's statement number, first line number and byte offset in the release file.

    Only the sizes are sorted, using range partitioning, so any number of batches can be processed in parallel.
    """
    increments = {
        "statement_no": "1",
        "first_line_no": "n_lines",
        "byte_offset": "n_bytes + 1",
    }
    running_sums = {
        name: RunningAggregate("sum", increment)
        for name, increment in increments.items()
    }
    offsets = with_running_aggregates(
        batches, ["folder", "batch_no"], [], running_sums
    ).fillna(0, list(running_sums))
    return offsets.withColumns(
        {name: col(name) + 1 for name in ("statement_no", "first_line_no")}
    )
