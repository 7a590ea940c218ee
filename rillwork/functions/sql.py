"""Helpers for quoting SQL identifiers and string literals.

Longer expressions in this package are written as SQL. Spark parses one in a single JVM call, whereas
building it from Column operators takes hundreds, and streaming jobs rebuild their plans for every batch.
"""

from __future__ import annotations


def quoted(name: str) -> str:
    """Quote a column, view or function name with backticks."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
