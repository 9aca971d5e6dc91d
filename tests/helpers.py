"""Helpers for building small test inputs and inspecting results."""

from collections import Counter, defaultdict
from contextlib import contextmanager
from datetime import datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sheetwright.schema import COLUMNS, FIELDS, SHEET_ROWS_SCHEMA, TARIFF_RULES_SCHEMA

COLUMN_LIST_SQL = ", ".join(f"[{name}]" for name in COLUMNS)
INSERT_PREFIX = f"INSERT INTO [dbo].[tariff_rules] ({COLUMN_LIST_SQL}) VALUES \n "
START = datetime(2026, 5, 1)
END = datetime(9999, 12, 31, 23, 59, 59)

VALID_ROW = dict(
    zip(
        FIELDS,
        [441710.0, 99401001.0, "QB", START, END, 417.0, "Relief", "A", "S", None],
    )
)
STORED_RULE = dict(
    zip(
        FIELDS,
        ["441710", "99401001", "QB", START, END, "417", "Relief", "A", "S", None],
    )
)


def valid_tuple(code: int | str = 441710) -> str:
    """Return the SQL VALUES tuple for ``VALID_ROW`` with the given HTS code."""
    dates = "CAST(N'2026-05-01 00:00:00' AS DATETIME), CAST(N'9999-12-31 23:59:59' AS DATETIME)"
    return (
        f"(N'{code}', N'99401001', N'QB', {dates}, N'417', N'Relief', N'A', N'S', N'')"
    )


def statement(codes) -> str:
    return INSERT_PREFIX + "\n,".join(map(valid_tuple, codes)) + ";"


def cell(value) -> dict | None:
    """Convert a Python value to a cell struct. Dicts and ``None`` are returned unchanged."""
    if value is None or isinstance(value, dict):
        return value
    field = {str: "s", float: "n", int: "n", datetime: "ts", bool: "b"}[type(value)]
    return {field: float(value) if field == "n" else value}


def make_sheet_row(
    sheet_id: int,
    row_no: int,
    work_item_id: int = 1,
    saved_at=START,
    notes=None,
    **overrides,
) -> dict:
    cells = {name: cell(value) for name, value in (VALID_ROW | overrides).items()}
    return dict(
        sheet_id=sheet_id,
        row_no=row_no,
        work_item_id=work_item_id,
        saved_at=saved_at,
        notes=notes,
        **cells,
    )


def make_stored_rule(work_item_id: int | None = 1, **overrides) -> dict:
    return STORED_RULE | overrides | {"work_item_id": work_item_id}


def create_df(spark, rows, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from dicts or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def sheet_rows(spark, rows) -> DataFrame:
    return create_df(spark, rows, SHEET_ROWS_SCHEMA)


def create_sheet_with_codes(spark, codes) -> DataFrame:
    """Create a single-sheet DataFrame with one valid row per HTS code."""
    return sheet_rows(
        spark,
        [
            make_sheet_row(1, row_no, htsnum=code)
            for row_no, code in enumerate(codes, 1)
        ],
    )


def rules(spark, rows) -> DataFrame:
    return create_df(spark, rows, TARIFF_RULES_SCHEMA)


def collect_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    table = (rows.select(*columns) if columns else rows).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_multiset(rows: DataFrame, *columns: str) -> Counter:
    return Counter(collect_tuples(rows, *columns))


def to_local_path(location: str) -> Path:
    return Path(location.removeprefix("file:"))


def read_output_files(folder: str, name: str) -> dict[str, str]:
    """Return the text of every file under ``folder/name``, keyed by relative path."""
    root = to_local_path(folder) / name
    return {
        str(path.relative_to(root)): path.read_bytes().decode()
        for path in root.rglob("*")
        if path.is_file()
    }


def read_output_scripts(folder: str) -> dict[str, str]:
    """Return the text of each script, concatenated from its part files."""
    scripts = defaultdict(str)
    for name, text in sorted(read_output_files(folder, "scripts").items()):
        scripts[name.rpartition(".parts/")[0]] += text
    return scripts


def write_files(folder: Path, files: dict[str, str | bytes]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


@contextmanager
def stop_once(monkeypatch, owner: type, method: str, after: bool = False):
    """Inject a failure into ``method`` and expect the enclosed job to raise. If ``after`` is set, the method runs first."""
    original = getattr(owner, method)

    def inject_failure(*args):
        if after:
            original(*args)
        raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(owner, method, inject_failure)
        yield


@cache
def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
        )
    return connection


def read_table_records(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
