"""Text sinks that output one line per row."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_lines(df: DataFrame, path: str, column: str = "line") -> None:
    """Write a string column as text files in a new directory."""
    df.select(column).write.text(path)


def print_lines(df: DataFrame, column: str = "line") -> None:
    """Print a string column to standard output, fetching one partition at a time.

    Intended for inspecting results; use ``write_lines`` for large outputs.
    """
    for (line,) in df.select(column).toLocalIterator():
        print(line)
