"""Date arithmetic that is independent of the session time zone and locale."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_from_unix_date,
    day,
    get,
    lit,
    month,
    substring,
    trunc,
    weekday,
    year,
)

# English weekday and month names for the date dimension, in calendar order.
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)


def date_literal(value: dt.date | None) -> Column:
    """Build a date literal via its ISO string, because ``lit`` fails on years below 1000."""
    return lit(value and value.isoformat()).cast("date")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return the number of months since January 1970, so consecutive months differ by one."""
    return (year(date_col) - 1970) * 12 + month(date_col) - 1


def month_from_index(index: Column | str) -> Column:
    """Convert a :func:`month_index` value to the first day of that month."""
    return add_months(date_from_unix_date(lit(0)), index)


def format_month(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring(month_start(date_col).cast("string"), 1, 7)


def calendar_attributes(date_col: Column) -> list[Column]:
    """Derive the date dimension columns from ``date_col``."""
    return [
        (year(date_col) * 10_000 + month(date_col) * 100 + day(date_col))
        .cast("long")
        .alias("date_id"),
        date_col.cast("string").alias("date"),
        get(lit(list(WEEKDAYS)), weekday(date_col)).alias("day_of_week"),
        get(lit(list(MONTHS)), month(date_col) - 1).alias("month"),
        year(date_col).alias("year"),
    ]
