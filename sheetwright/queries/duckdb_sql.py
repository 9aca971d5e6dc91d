"""DuckDB SQL equivalents of the queries, run against the same tables registered as views with matching names."""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"

# Shared CTEs, defined in sql/shared. Each may depend on those listed before it.
_SHARED_RELATIONS = (
    "sheet_cells",
    "grid_values",
    "order_cells",
    "clean_rows",
    "staged_rows",
    "stored_rules",
    "line_tuples",
    "file_tuples",
)

# DESCRIBE_CELLS(source) expands to a query that adds kind, cleaned text and literal to a relation with a cell column.
_DESCRIBE_CALL_PATTERN = re.compile(r"DESCRIBE_CELLS\((\w+)\)")


def list_statement_names() -> list[str]:
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_statement(name: str, folder: Path = _SQL_DIR) -> str:
    return with_shared_relations((folder / f"{name}.sql").read_text(encoding="utf-8"))


def with_shared_relations(query: str) -> str:
    """Make a query self-contained by prepending the shared relations it references as CTEs."""
    ctes = []
    for relation in reversed(_SHARED_RELATIONS):
        if any(re.search(rf"\b{relation}\b", sql) for sql in (query, *ctes)):
            ctes.insert(
                0, f"{relation} AS MATERIALIZED (\n{_load_shared_relation(relation)})"
            )
    statement = f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})" if ctes else query
    return _DESCRIBE_CALL_PATTERN.sub(
        lambda match: f"({_load_shared_relation('describe_cells').replace('$source', match[1])})",
        statement,
    )


def _load_shared_relation(name: str) -> str:
    return (_SQL_DIR / "shared" / f"{name}.sql").read_text(encoding="utf-8")
