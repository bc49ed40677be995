"""Date and time expressions. Dates are in UTC, the session time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_trunc,
    datediff,
    lit,
    pmod,
    to_date,
    trunc,
    unix_micros,
)


def sale_date() -> Column:
    """Return the date of a sale."""
    return to_date("transaction_date").alias("sale_date")


def sale_month() -> Column:
    """Truncate the sale date to the first day of the month."""
    return trunc(to_date("transaction_date"), "month").alias("sale_month")


def sale_hour() -> Column:
    """Truncate the sale timestamp to the hour."""
    return date_trunc("hour", "transaction_date").alias("sale_hour")


def days_until(day: date, timestamp: Column | str) -> Column:
    """Count calendar days from a date or timestamp to ``day``; 23:59 the day before gives 1."""
    return datediff(lit(day), to_date(timestamp))


def micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact elapsed time from ``start`` to ``end`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def count_whole_intervals(microseconds: Column, interval: timedelta) -> Column:
    """Floor-divide ``microseconds`` by ``interval`` using exact integer arithmetic."""
    width = lit(micros(interval))
    return call_function("div", microseconds - pmod(microseconds, width), width)


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains ``timestamp``."""
    return count_whole_intervals(unix_micros(timestamp), width)
