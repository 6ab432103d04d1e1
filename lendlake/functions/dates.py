"""Date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_date(day: Column | str) -> Column:
    return F.date_format(day, "yyyy-MM-dd")


def format_month(day: Column | str) -> Column:
    return F.date_format(day, "yyyy-MM")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the month. Grouping on this is cheaper than on a formatted string."""
    return F.trunc(day, "month")


def calendar_months_between(end: Column | str, start: Column | str) -> Column:
    """Count the month boundaries between two dates."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def explode_date_range(start: date | Column, end: date | Column) -> Column:
    """Generate one row per day from `start` to `end`, inclusive."""
    return F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY")))


def hour_start(ts: Column) -> Column:
    """Truncate a local timestamp to the hour. `date_trunc` would use the session time zone."""
    day = ts.cast("date")
    zero = F.lit(0)
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.day(day), F.hour(ts), zero, zero
    )


def time_bucket(ts: Column, interval: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains a local timestamp.

    `timestamp_diff` would use the session time zone and skip an hour at a DST transition.
    """
    elapsed = ts - F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    return F.call_function("div", elapsed, F.lit(interval))
