"""Numeric expressions over named columns."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from rillwork.functions.sql import quoted

# Sentinel for an unfilled rank: the lowest finite double, -1.7976931348623157E308.
MIN_DOUBLE = -sys.float_info.max


def is_finite_sql(value: str) -> str:
    return f"({value} >= {MIN_DOUBLE!r} AND {value} <= {sys.float_info.max!r})"


def is_finite(name: str) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null."""
    return F.expr(is_finite_sql(quoted(name)))


def finite_or_null(name: str) -> Column:
    return F.expr(f"if({is_finite_sql(quoted(name))}, {quoted(name)}, NULL)")


def rankable_or_null(name: str) -> Column:
    """Replace NaN and negative infinity with null, since they are excluded from ranking."""
    value = quoted(name)
    return F.expr(
        f"if(NOT isnan({value}) AND {value} >= {MIN_DOUBLE!r}, {value}, NULL)"
    )


def band_low(name: str, width: float) -> Column:
    """Round the value down to a multiple of ``width``. Works for doubles of any magnitude."""
    if not width > 0:
        raise ValueError(f"a band must have a positive width, not {width}")
    remainder = f"{quoted(name)} % {float(width)!r}D"
    return F.expr(
        f"{quoted(name)} - {remainder} - if({remainder} < 0, {float(width)!r}D, 0D)"
    )
