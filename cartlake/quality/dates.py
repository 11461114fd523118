"""Date quality checks: strings that silver cannot parse, and missing or incorrect date dimension rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    isnotnull,
    isnull,
    lit,
    lower,
    lpad,
    regexp_extract,
    struct,
    when,
)

from cartlake.functions.dates import calendar_attributes
from cartlake.functions.money import to_cents, from_cents
from cartlake.functions.parsing import parse_date
from cartlake.operators.calendars import fill_missing_days
from cartlake.plans.star import lookup_date

# Formats that sources use instead of yyyy-MM-dd, with the capture groups for year, month and day.
DATE_FORMATS = {
    "unpadded": (r"(\d{4})-(\d\d?)-(\d\d?)", (1, 2, 3)),
    "stray_spaces": (r" *(\d{4})-(\d\d?)-(\d\d?) *", (1, 2, 3)),
    "with_time": (r"(\d{4})-(\d\d)-(\d\d)[ T][\d:]+", (1, 2, 3)),
    "digits_only": (r"(\d{4})(\d\d)(\d\d)", (1, 2, 3)),
    "day_first": (r"(\d\d?)/(\d\d?)/(\d{4})", (3, 2, 1)),
}


def find_unparseable_dates(df: DataFrame, table: str, column: str) -> DataFrame:
    """Return each date string that silver parses to null, with its row count and the likely intended date.

    ``notation`` and ``repaired_date`` are null for unrecognised formats and dates that do not exist.
    """
    date_text = col("date_text")
    value_counts = df.groupBy(col(column).alias("date_text")).agg(
        count("*").alias("row_count")
    )
    candidates = []
    for format_name, (pattern, groups) in DATE_FORMATS.items():
        year, month, day = (
            regexp_extract(date_text, rf"\A{pattern}\z", group) for group in groups
        )
        parsed_date = parse_date(
            concat_ws("-", year, lpad(month, 2, "0"), lpad(day, 2, "0"))
        )
        candidate = struct(
            lit(format_name).alias("notation"), parsed_date.alias("repaired_date")
        )
        candidates.append(when(parsed_date.isNotNull(), candidate))
    return (
        value_counts.filter(date_text.isNotNull() & parse_date(date_text).isNull())
        .withColumn("reading", coalesce(*candidates))
        .select(
            lit(table).alias("table_name"),
            lit(column).alias("column_name"),
            date_text,
            "row_count",
            "reading.*",
        )
    )


def audit_calendar(dates: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the date dimension status, order count and order amount for each day in the orders' date range.

    Orders on a ``missing`` or ``wrong`` day have null or incorrect date attributes in gold.
    """
    daily = orders.filter(isnotnull("order_date")).groupBy("order_date")
    daily = daily.agg(
        count("*").alias("order_count"), F.sum(to_cents("total_amount")).alias("cents")
    )
    date_spine = fill_missing_days(daily, "order_date").select(
        "*", *calendar_attributes(col("order_date"))
    )
    attributes_match = (
        (col("order_day_of_week") == lower("day_of_week"))
        & (col("order_month") == lower("month"))
        & (col("order_year") == col("year"))
    )
    status = (
        when(isnull("order_year"), "missing")
        .when(attributes_match, "ok")
        .otherwise("wrong")
    )
    return lookup_date(date_spine, dates).select(
        "order_date",
        status.alias("status"),
        "order_count",
        from_cents("cents").alias("order_amount"),
    )
