"""Build SQL scripts from tuples, and index and parse the lines of existing scripts.

A script is a DataFrame with one row per line: the script's key columns, a 1-based ``line_no``, and ``line``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    transform,
    when,
)

from sheetwright.functions import tuples
from sheetwright.functions.tsql import Columns, format_column_list
from sheetwright.operators.ordering import add_row_id

HEADER_LINE_COUNT = 2

# 1 for a tuple line of a generated or indexed script, otherwise 0.
TUPLE_COUNT_EXPR = "int(row_id IS NOT NULL)"

# True on the last line of a generated script. All its other lines end in a space or a parenthesis.
IS_TERMINATOR_EXPR = "endswith(line, ';')"


def select_into_script(
    rows: DataFrame,
    table: str,
    columns: Columns,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    n_rows: int | None = None,
) -> DataFrame:
    """Build one executable ``SELECT ... INTO table FROM (VALUES ...)`` script per partition.

    Adds a RowId to every ``row_tuple``; ``row_id`` is null on non-tuple lines. Empty input produces no script. The
    header and footer are emitted with the first and last rows, so each task's lines stay in order.
    """
    numbered = add_row_id(
        rows, order_by, partition_by, name="_row_id", n_rows=n_rows, is_last="_is_last"
    )
    row_id = col("_row_id")
    line = _format_tuple_line(tuples.insert_row_id(col("row_tuple"), row_id), row_id)
    footer = f") AS T([{tuples.ROW_ID_COLUMN}], {format_column_list(columns)});"
    lines = [
        *(
            when(row_id == 1, header_line)
            for header_line in _build_header_lines(table, columns)
        ),
        struct(*_line_columns(row_id + HEADER_LINE_COUNT, line, row_id)),
        when(
            col("_is_last"),
            struct(*_line_columns(row_id + HEADER_LINE_COUNT + 1, lit(footer))),
        ),
    ]
    return numbered.select(*partition_by, inline(array(*lines))).filter(
        isnotnull("line_no")
    )


def build_rows_script(
    numbered: DataFrame, table: str, columns: Columns, partition_by: Sequence[str]
) -> DataFrame:
    """Build one rows file per partition: a header and unindexed tuples, ready to index, batch or paste elsewhere.

    ``numbered`` must have ``row_tuple``, a 1-based ``row_id``, and ``is_last``.
    """
    row_id = col("row_id")
    line = concat(
        _format_tuple_line(col("row_tuple"), row_id), expr("if(is_last, ');', '')")
    )
    tuple_line = struct(*_line_columns(row_id + HEADER_LINE_COUNT, line, row_id))
    lines = when(
        row_id == 1, array(*_build_header_lines(table, columns), tuple_line)
    ).otherwise(array(tuple_line))
    return numbered.select(*partition_by, inline(lines))


def index_tuples(
    lines: DataFrame,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    n_rows: int | None = None,
    is_last: str | None = None,
) -> DataFrame:
    """Assign a 1-based ``row_id`` to each script's tuple lines and insert it as the tuple's first value.

    Other lines pass through unchanged, with a null ``row_id``. See ``add_row_id`` for ``is_last``.
    """
    line, row_id = col("line"), col("row_id")
    flagged = lines.withColumn("_is_tuple", tuples.is_tuple_line(line))
    numbered = add_row_id(
        flagged,
        order_by,
        partition_by,
        weight="int(_is_tuple)",
        n_rows=n_rows,
        is_last=is_last,
    )
    return numbered.withColumns(
        {
            "line": when(
                col("_is_tuple"), tuples.insert_row_id(line, row_id)
            ).otherwise(line),
            "row_id": when(col("_is_tuple"), row_id),
        }
    ).drop("_is_tuple")


def extract_tuples(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Extract complete tuples into ``row_tuple`` and classify each line in ``kind``.

    ``kind`` is ``tuple``, ``broken`` (a tuple line without a complete tuple) or ``other``. When a tuple is extracted,
    ``line`` becomes null and the rest of its text is dropped.
    """
    line = col("line")
    is_complete = col("row_tuple") != ""
    return lines.withColumn(
        "row_tuple", tuples.extract_leading_tuple(line, columns)
    ).withColumns(
        {
            "line": when(~is_complete, line),
            "row_tuple": when(is_complete, col("row_tuple")),
            "kind": when(is_complete, "tuple")
            .when(tuples.is_tuple_line(line), "broken")
            .otherwise("other"),
        }
    )


def split_tuples(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``row_tuple``, which must be a complete tuple, with one string column per value."""
    values = transform(
        tuples.extract_value_tokens(col("row_tuple")), tuples.token_value
    )
    value_columns = {name: expr(f"_values[{i}]") for i, name in enumerate(columns)}
    return (
        rows.withColumn("_values", values)
        .withColumns(value_columns)
        .drop("row_tuple", "_values")
    )


def _build_header_lines(table: str, columns: Columns) -> list[Column]:
    header_lines = [
        f" SELECT [{tuples.ROW_ID_COLUMN}], {format_column_list(columns)} INTO {table} ",
        "\t FROM (VALUES ",
    ]
    return [
        struct(*_line_columns(lit(line_no), lit(text)))
        for line_no, text in enumerate(header_lines, 1)
    ]


def _format_tuple_line(text: Column, row_id: Column) -> Column:
    return concat(when(row_id == 1, "\t\t").otherwise("\t\t,"), text)


def _line_columns(
    line_no: Column, text: Column, row_id: Column | None = None
) -> list[Column]:
    return [
        line_no.cast("long").alias("line_no"),
        lit(row_id).cast("long").alias("row_id"),
        text.alias("line"),
    ]
