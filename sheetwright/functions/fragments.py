"""Helpers for building expressions as Spark SQL strings.

Rendering one cell takes well over a hundred expression nodes. With the Column API, each node costs several JVM
calls, which adds seconds of planning time for ten columns; a SQL string is parsed in a single call.
"""

from collections.abc import Iterable

SqlExpr = str


def identifier(name: str) -> SqlExpr:
    return "`" + name.replace("`", "``") + "`"


def string(value: str) -> SqlExpr:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def case_when(
    branches: Iterable[tuple[SqlExpr, SqlExpr]], otherwise: SqlExpr = "NULL"
) -> SqlExpr:
    """Build a CASE expression from ``(condition, value)`` pairs. The first matching branch is used."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {value}" for condition, value in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END" if when_clauses else otherwise


def wrap_text(prefix: str, value: SqlExpr, suffix: str) -> SqlExpr:
    return f"concat({string(prefix)}, {value}, {string(suffix)})"
