"""Date arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    lit,
    month,
    replace,
    substring,
    to_date,
    trunc,
    when,
    year,
)

from parcelflow.functions.columns import as_column

_SECONDS_PER_DAY = 86_400


def as_date(timestamp: Column | str) -> Column:
    return as_column(timestamp).cast("date")


def month_start(timestamp: Column | str) -> Column:
    return trunc(as_date(timestamp), "month")


def month_key(timestamp: Column | str) -> Column:
    """Format the calendar month as `yyyy-MM`."""
    return substring(as_date(timestamp).cast("string"), 1, 7)


def file_month_key(timestamp: Column | str) -> Column:
    """Format the calendar month as `yyyyMM`, as used in file names."""
    return replace(month_key(timestamp), lit("-"))


def file_month_start(file_month: Column | str) -> Column:
    """Return the first day of a `yyyyMM` month, or null if the string is invalid."""
    text = as_column(file_month)
    return when(text.rlike(r"^\d{4}(0[1-9]|1[0-2])\z"), to_date(text, "yyyyMM"))


def month_number(timestamp: Column | str) -> Column:
    """Return the number of months since year zero, so consecutive months differ by one."""
    date = as_date(timestamp)
    return year(date) * 12 + month(date) - 1


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Return the 24-hour days between two timestamps, rounded down (-12 hours gives -1)."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return floor(floor(seconds).cast("long") / _SECONDS_PER_DAY)
