"""Helpers for building Spark SQL expressions from caller-supplied column names.

The library builds most expressions as SQL strings. That takes a single JVM call, whereas the same
expression built from `Column` objects takes several calls per node.
"""

from __future__ import annotations

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column_list_sql(names: Iterable[str]) -> str:
    """Format column names as a comma-separated SQL argument list."""
    return ", ".join(map(quoted, names))


def all_non_empty_sql(names: Iterable[str]) -> str:
    """Return a SQL predicate that checks that none of the columns is null or an empty string."""
    return " AND ".join(f"string({quoted(name)}) != ''" for name in names)


def other(name: str) -> str:
    """Return the name of a right-side column in the output of a pair-matching operator."""
    return f"other_{name}"
