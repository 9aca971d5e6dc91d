"""Read an upstream job's output folder as input, so commands can be chained using stable paths."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, instr, lit, substr

from sheetwright.sinks.output import OutputFolder, OutputVersion
from sheetwright.sources.files import list_inputs
from sheetwright.storage import exists


def get_current_version(spark: SparkSession, source: str) -> OutputVersion | None:
    """Return the current version if ``source`` is an output folder, or None for any other path.

    Raises if every run in the folder has failed, since their partial output must not be read.
    """
    output = OutputFolder(spark, source)
    version = output.current()
    if version is None and exists(f"{output.path}/_published"):
        raise FileNotFoundError(f"No run has published anything in {output.path}")
    return version


def list_source_files(spark: SparkSession, source: str) -> DataFrame:
    """List a single file, a folder recursively, or the files published in a job's output folder."""
    version = get_current_version(spark, source)
    return (
        list_published_files(spark, version)
        if version
        else list_inputs(spark, source, recursive=True)
    )


def list_published_files(spark: SparkSession, version: OutputVersion) -> DataFrame:
    """List a version's scripts, falling back to its batches. Reads the manifest instead of listing the filesystem."""
    if "n_scripts" in version.report:
        subfolder = "scripts"
        manifest_name = "scripts_manifest"
    elif "n_batches" in version.report:
        subfolder = "batches"
        manifest_name = version.report.get("manifest", "batches_manifest")
    else:
        raise FileNotFoundError(f"{version.path} holds neither scripts nor batches")
    manifest = spark.read.parquet(f"{version.path}/{manifest_name}")
    # Rebase paths onto the current root: the folder may have been moved or copied since the manifest was written.
    rel_path = substr("path", instr("path", f"/{version.name}/{subfolder}/"))
    path = concat(lit(version.root), rel_path).alias("path")
    part_cols = {"part"} & set(manifest.columns)
    return manifest.select(
        lit("").alias("folder"), "file_name", *part_cols, path, "n_bytes"
    )
