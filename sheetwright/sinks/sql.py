"""Sinks that publish a pipeline's statements or lines as SQL files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from sheetwright.operators.ordering import add_row_id
from sheetwright.sinks.output import JobResult, OutputFolder
from sheetwright.sources.files import read_texts
from sheetwright.sources.lines import read_lines
from sheetwright.sources.published import list_published_files


def write_batches(
    batches: DataFrame, output_path: str, subfolder: Column | None = None
) -> JobResult:
    """Write each ``statement`` to ``batches/[subfolder/]batch_<batch_id>.sql``.

    The result's rows are the manifest, with each file's contents in a ``statement`` column.
    """
    version = OutputFolder(batches.sparkSession, output_path).begin()
    return version.publish(
        read_texts(version.write_batches(batches, subfolder), "statement")
    )


def write_script(
    lines: DataFrame,
    output_path: str | None = None,
    order_by: Sequence[str] = (),
    name: str = "script.sql",
    single_file: bool = False,
    file: str | None = None,
) -> JobResult:
    """Write the ``line`` column as a script, sorted by ``order_by`` if given, otherwise by a 1-based ``line_no``.

    Regardless of length, the script is written as ordered part files in ``scripts/<name>.parts`` or, with
    ``single_file``, as ``scripts/<name>``. It can also be exported to a new ``file`` at any path. The result's rows are
    the lines read back from the output.
    """
    spark = lines.sparkSession
    if order_by:
        numbered_df = add_row_id(lines, order_by, name="line_no", is_last="_is_last")
        is_last = "_is_last"
        numbered_df = numbered_df.select("line_no", "line", is_last)
    else:
        numbered_df = lines.select("line_no", "line")
        is_last = None
    version = OutputFolder.beside(spark, file, output_path).begin()
    _, manifest = version.write_scripts(
        numbered_df, lit(name), single_file, is_last=is_last, n_lines="1"
    )
    version.hand_over(manifest, file)
    return version.publish(
        read_lines(list_published_files(spark, version), byte_offsets=False)
    )
