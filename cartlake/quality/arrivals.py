"""Arrival metrics for drops: volume, late-arriving data and its impact on incremental loads."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    unix_date,
    when,
)

from cartlake.functions.dates import month_start
from cartlake.functions.parsing import parse_date
from cartlake.operators.calendars import fill_missing_days
from cartlake.operators.joins import skew_join, union_by_name
from cartlake.operators.ordered import add_preceding_max
from cartlake.plans.fact_loads import MIN_HIGH_WATER_MARK


def drop_volumes(
    tables: Mapping[str, DataFrame],
    lookback_days: int = 28,
    high_ratio: float = 1.75,
    low_ratio: float = 0.5,
) -> DataFrame:
    """Compare each table's daily row count with the median of the preceding ``lookback_days`` days.

    A day without rows is ``missing``. Other days are ``warming_up`` until the lookback window is
    full, and then ``high``, ``low`` or ``ok`` based on their ratio to the median.
    """
    drops = union_by_name(
        df.select(lit(name).alias("table_name"), "drop_date")
        for name, df in tables.items()
    )
    daily_counts = drops.groupBy("table_name", "drop_date").agg(
        count("*").alias("row_count")
    )
    lookback_window = (
        Window.partitionBy("table_name")
        .orderBy("drop_date")
        .rowsBetween(-lookback_days, -1)
    )
    recent_counts = col("recent")
    row_count = col("row_count")
    baseline = col("usual_count")
    median = (
        recent_counts[(lookback_days - 1) // 2] + recent_counts[lookback_days // 2]
    ) / 2
    status = (
        when(row_count == 0, "missing")
        .when(baseline.isNull(), "warming_up")
        .when(row_count > high_ratio * baseline, "high")
        .when(row_count < low_ratio * baseline, "low")
        .otherwise("ok")
    )
    return (
        fill_missing_days(daily_counts, "drop_date", "table_name")
        .withColumn("recent", sort_array(collect_list(row_count).over(lookback_window)))
        .withColumn("usual_count", when(size(recent_counts) == lookback_days, median))
        .select(
            "table_name",
            "drop_date",
            "row_count",
            "usual_count",
            status.alias("status"),
        )
    )


def arrival_delays(df: DataFrame, table: str, key: str, date_column: str) -> DataFrame:
    """Summarise the days from event date to first arrival, per month. Resends are ignored."""
    events = df.select(
        key, parse_date(col(date_column)).alias("day"), "drop_date"
    ).dropna()
    delays = events.groupBy(key, "day").agg(
        datediff(F.min("drop_date"), "day").alias("delay")
    )
    delay = col("delay")
    return delays.groupBy(
        lit(table).alias("table_name"), month_start("day").alias("month_start")
    ).agg(
        count("*").alias("event_count"),
        count_if(delay < 0).alias("early"),
        count_if(delay.between(0, 1)).alias("on_time"),
        count_if(delay.between(2, 7)).alias("late_week"),
        count_if(delay.between(8, 30)).alias("late_month"),
        count_if(delay > 30).alias("late_longer"),
        F.max(delay).alias("max_delay_days"),
    )


def count_high_water_skips(raw_orders: DataFrame) -> DataFrame:
    """Count the rows in each drop that a daily high-water-mark load would include or skip.

    ``missed_new_orders`` counts the orders that are skipped on their first delivery.
    """
    orders = raw_orders.select(
        "order_id", "drop_date", parse_date(col("order_date")).alias("day")
    )
    row_counts = orders.groupBy("drop_date", "day").agg(count("*").alias("rows"))
    # An order passes the filter if its latest date within its first drop does.
    first_arrival = F.max(
        struct((-unix_date("drop_date")).alias("earliness"), "drop_date", "day")
    )
    first_arrivals = (
        orders.filter(isnotnull("order_id"))
        .groupBy("order_id")
        .agg(first_arrival.alias("debut"))
    )
    new_orders = first_arrivals.groupBy("debut.drop_date", "debut.day").agg(
        count("*").alias("new_orders")
    )

    max_dates = row_counts.groupBy("drop_date").agg(F.max("day").alias("day"))
    high_water_marks = add_preceding_max(
        max_dates, [], ["drop_date"], mark=col("day")
    ).select(
        "drop_date", coalesce("mark", lit(MIN_HIGH_WATER_MARK)).alias("high_water_mark")
    )
    order_date = col("day")
    high_water_mark = col("high_water_mark")
    metrics = {
        "passed_rows": (order_date > high_water_mark, "rows"),
        "same_day_rows": (order_date == high_water_mark, "rows"),
        "late_rows": (order_date < high_water_mark, "rows"),
        "undated_rows": (order_date.isNull(), "rows"),
        "missed_new_orders": (
            order_date.isNull() | (order_date <= high_water_mark),
            "new_orders",
        ),
    }
    agg_exprs = [
        F.sum(when(condition, col(column))).alias(name)
        for name, (condition, column) in metrics.items()
    ]
    joined_df = skew_join(
        union_by_name([row_counts, new_orders]), high_water_marks, "drop_date"
    )
    return joined_df.groupBy("drop_date", "high_water_mark").agg(*agg_exprs).fillna(0)
