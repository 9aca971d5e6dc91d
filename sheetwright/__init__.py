"""Convert worksheets of tariff rules into clean tables and T-SQL load scripts with Spark.

Compose the sources, operators and sinks exported here to build a custom export. End-to-end jobs are in ``plans``.
"""

import sys

from pyspark import cloudpickle

from sheetwright.functions.cells import ColumnError
from sheetwright.operators.batching import assign_batches, insert_batches
from sheetwright.operators.cleaning import (
    blank_to_null,
    clean_text,
    normalize_codes,
    parse_dates,
)
from sheetwright.operators.dedup import dedup_keep_first
from sheetwright.operators.headers import normalize_headers, select_contract
from sheetwright.operators.literals import (
    LiteralStyle,
    datetime_literals,
    sql_literals,
    string_literals,
    values_tuples,
)
from sheetwright.operators.ordering import add_row_id
from sheetwright.operators.scripts import index_tuples, select_into_script
from sheetwright.sinks.sql import write_batches, write_script
from sheetwright.sources.files import list_files, read_folder
from sheetwright.sources.lines import merge_files, read_lines
from sheetwright.sources.workbooks import read_sheet
from sheetwright.storage import materialize, scratch_scope

__version__ = "0.3.0"

__all__ = [
    "ColumnError",
    "LiteralStyle",
    "add_row_id",
    "assign_batches",
    "blank_to_null",
    "clean_text",
    "datetime_literals",
    "dedup_keep_first",
    "index_tuples",
    "insert_batches",
    "list_files",
    "materialize",
    "merge_files",
    "normalize_codes",
    "normalize_headers",
    "parse_dates",
    "read_folder",
    "read_lines",
    "read_sheet",
    "scratch_scope",
    "select_contract",
    "select_into_script",
    "sql_literals",
    "string_literals",
    "values_tuples",
    "write_batches",
    "write_script",
]

# Pickle the few functions that run in tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
