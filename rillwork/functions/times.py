"""Event-time expressions over epoch-second columns. All are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rillwork.functions.sql import quoted

TEN_SECONDS = 10
TEN_MINUTES = 600
DAY = 86_400

# Faulty clocks report -1 or milliseconds. Timestamps up to the year 2096 are considered valid.
MAX_EPOCH_S = 4_000_000_000


def is_valid_epoch(epoch_s: str) -> Column:
    return F.expr(f"{quoted(epoch_s)} >= 0 AND {quoted(epoch_s)} <= {MAX_EPOCH_S}")


def event_time(epoch_s: Column | str) -> Column:
    """Convert epoch seconds to a timestamp."""
    return F.timestamp_seconds(epoch_s)


def event_time_or_null(epoch_s: str) -> Column:
    return F.when(is_valid_epoch(epoch_s), event_time(epoch_s))


def window_end_sql(epoch_s: str, size_s: int) -> str:
    if size_s <= 0:
        raise ValueError(f"a window must be at least one second long, not {size_s}")
    return f"({epoch_s} - pmod({epoch_s}, {size_s:d}) + {size_s:d})"


def window_end_s(epoch_s: str, size_s: int) -> Column:
    """Return the exclusive end of the epoch-aligned tumbling window. A time on a boundary is in the later window."""
    return F.expr(window_end_sql(quoted(epoch_s), size_s))


def utc_date(epoch_s: str) -> Column:
    return F.expr(
        f"date_from_unix_date(int({window_end_sql(quoted(epoch_s), DAY)} div {DAY}) - 1)"
    )
