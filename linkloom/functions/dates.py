"""Column expressions for UTC days, months and time buckets, independent of the session time zone.

Python code represents days as epoch days (days since 1970-01-01), because ``date`` only supports
the years 1 to 9999.
"""

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    lit,
    timestamp_micros,
    trunc,
    unix_micros,
)

from linkloom.functions.integers import floor_div


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def time_bucket(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the ``duration``-wide bucket of ``timestamp``, counted from the epoch."""
    return floor_div(unix_micros(timestamp), to_micros(duration))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(epoch_day(timestamp).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the UTC month of ``timestamp``."""
    return trunc(utc_day(timestamp), "month")


def epoch_day(timestamp: Column | str) -> Column:
    """Return the UTC day of ``timestamp`` as days since the Unix epoch."""
    return time_bucket(timestamp, timedelta(days=1))


def within_days(time_col: str, first_day: int, last_day: int) -> Column:
    """Build a pushdown predicate for timestamps in an inclusive range of UTC epoch days."""
    micros_per_day = to_micros(timedelta(days=1))
    start, end = (
        timestamp_micros(lit(day * micros_per_day)) for day in (first_day, last_day + 1)
    )
    return (col(time_col) >= start) & (col(time_col) < end)


def _is_in(column: str, template: str, days: Iterable[int]) -> Column:
    """Build a SQL ``IN`` predicate whose values are constant-folded before the scan.

    This is faster to construct than ``isin``.
    """
    constants = ", ".join(map(template.format, days))
    return expr(f"{column} IN ({constants})" if constants else "false")


def is_in_days(day_col: str, days: Iterable[int]) -> Column:
    """Return whether a date column matches one of the given epoch days."""
    return _is_in(day_col, "date_from_unix_date({})", days)


def is_in_months(month_col: str, days: Iterable[int]) -> Column:
    """Return whether a date column matches the month start of one of the given epoch days."""
    return _is_in(month_col, "trunc(date_from_unix_date({}), 'month')", days)
