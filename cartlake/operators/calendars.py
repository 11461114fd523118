"""Date spines and gap filling. Output size is bounded by the date range, not by the data volume."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_from_unix_date,
    explode,
    lit,
    sequence,
    unix_date,
)

from cartlake.functions.dates import calendar_attributes
from cartlake.sources.scratch import materialize


def explode_date_range(df: DataFrame, date_col: str, *keys: str) -> DataFrame:
    """Generate one row per date from each group's earliest to its latest ``date_col``."""
    ranges = df.groupBy(*keys).agg(
        sequence(unix_date(F.min(date_col)), unix_date(F.max(date_col))).alias("_days")
    )
    return ranges.select(*keys, explode("_days").alias(date_col)).withColumn(
        date_col, date_from_unix_date(date_col)
    )


def fill_missing_days(daily: DataFrame, date_col: str, *keys: str) -> DataFrame:
    """Fill date gaps with zeros in a table that has one row per group and day."""
    daily = materialize(daily)
    return (
        explode_date_range(daily, date_col, *keys)
        .join(daily, [*keys, date_col], "left")
        .fillna(0)
    )


def calendar_between(
    spark: SparkSession, start_date: dt.date, end_date: dt.date
) -> DataFrame:
    """Build the ``dates`` table from ``start_date`` to ``end_date``, inclusive."""
    offsets = spark.range(max((end_date - start_date).days + 1, 0))
    return offsets.select(
        *calendar_attributes(date_add(lit(start_date), col("id").cast("int")))
    )


def calendar_covering(df: DataFrame, date_col: str) -> DataFrame:
    """Build the ``dates`` table from the earliest to the latest date in ``date_col``."""
    return explode_date_range(df, date_col).select(*calendar_attributes(col(date_col)))
