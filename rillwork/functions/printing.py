"""Expressions that format rows as text lines for printing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, TimestampNTZType, TimestampType

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def format_double(name: str) -> Column:
    """Format a double as the shortest decimal that round-trips: ``20.0``, ``1.5E-4``, ``NaN``.

    Uses the JVM's string representation, except in scientific notation, where older JVMs emit extra digits
    (``1.9999999999999998E23`` for ``2.0E23``). In that case the fewest digits that round-trip are used.
    """
    value = F.col(name)
    text = value.cast("string")
    candidates = [F.format_string(f"%.{decimals}e", value) for decimals in (14, 15, 16)]
    shortest = F.coalesce(
        *[
            F.when(candidate.try_cast("double") == value, candidate)
            for candidate in candidates
        ]
    )
    normalized = F.regexp_replace(shortest, r"(\.\d\d*?)0*e\+?(-?)0*(\d)", "$1E$2$3")
    return F.when(text.contains("E") & (F.length(text) > 17), normalized).otherwise(
        text
    )


def format_timestamp(name: str) -> Column:
    """Format a timestamp in UTC with at least one fractional digit: ``2019-01-17 09:43:19.0``."""
    return _format_with_fraction(
        F.timestamp_add("MICROSECOND", F.unix_micros(name), F.expr(_EPOCH))
    )


def _format_with_fraction(timestamp_ntz: Column) -> Column:
    text = timestamp_ntz.cast("string")
    return F.when(text.contains("."), text).otherwise(F.concat(text, F.lit(".0")))


def _format_field(rows: DataFrame, name: str) -> Column:
    data_type = rows.schema[name].dataType
    if isinstance(data_type, DoubleType):
        text = format_double(name)
    elif isinstance(data_type, TimestampType):
        text = format_timestamp(name)
    elif isinstance(data_type, TimestampNTZType):
        text = _format_with_fraction(F.col(name))
    else:
        text = F.col(name).cast("string")
    return F.coalesce(text, F.lit("null"))


def _prefix_label(line: Column, label: str | None) -> Column:
    return F.concat(F.lit(f"{label}> "), line) if label else line


def format_row(
    rows: DataFrame, columns: Sequence[str], label: str | None = None
) -> Column:
    """Format a row as ``label> a,b,c``. Values are not quoted, and nulls print as ``null``."""
    return _prefix_label(
        F.concat_ws(",", *[_format_field(rows, name) for name in columns]), label
    )


def format_changelog_row(
    rows: DataFrame,
    columns: Sequence[str],
    label: str | None = None,
    nested: bool = True,
) -> Column:
    """Format a changelog row with its ``is_add`` flag first: ``(true,(a,b))``, or ``(true,a,b)`` if not nested."""
    fields = format_row(rows, columns)
    payload = F.concat(F.lit("("), fields, F.lit(")")) if nested else fields
    return _prefix_label(
        F.concat(
            F.lit("("), _format_field(rows, "is_add"), F.lit(","), payload, F.lit(")")
        ),
        label,
    )
