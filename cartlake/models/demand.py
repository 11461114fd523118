"""Category-level demand models: unit sales forecasting and discount response."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from statistics import median

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    floor,
    lit,
    posexplode,
    regr_intercept,
    regr_slope,
    sort_array,
    when,
)

from cartlake.operators.joins import skew_join
from cartlake.reports.grains import filter_dated_orders, with_category
from cartlake.reports.revenue import DAYS_IN_52_WEEKS
from cartlake.sources.scratch import materialize

WEEKS_AHEAD = 4
_BASELINE_WEEKS = 4


def forecast_units(
    orders: DataFrame, items: DataFrame, products: DataFrame, cutoff: dt.date
) -> DataFrame:
    """Return forecast and actual daily units per category for the four weeks after ``cutoff``.

    The baseline is the median of the category's recent weekly sales. It is distributed by the
    shop-wide day-of-week profile and scaled by the shop-wide change over the same weeks last year.
    Medians prevent a one-day promotion from inflating the forecast.
    """
    lines = with_category(items.filter(col("quantity") > 0), products, "inner")
    order_units = lines.groupBy("order_id", "category").agg(
        F.sum("quantity").alias("units")
    )
    daily_units = materialize(
        skew_join(
            order_units,
            filter_dated_orders(orders).select("order_id", "order_date"),
            "order_id",
        )
        .groupBy("category", datediff("order_date", lit(cutoff)).alias("ahead"))
        .agg(F.sum("units").alias("units"))
    )
    day_offset = col("ahead")
    history = daily_units.filter(day_offset <= 0)
    last_year = (
        history.filter(day_offset > -DAYS_IN_52_WEEKS - 7 * _BASELINE_WEEKS)
        .groupBy("ahead")
        .sum("units")
    )
    seasonal_factors = _daily_seasonal_factors(Counter(dict(last_year.collect())))

    weeks_ago = floor(-day_offset / 7)
    weekly_units = [
        F.sum(when(weeks_ago == week, col("units")).otherwise(0))
        for week in range(_BASELINE_WEEKS)
    ]
    sorted_units = sort_array(array(*weekly_units))
    weekly_median = (
        sorted_units[(_BASELINE_WEEKS - 1) // 2] + sorted_units[_BASELINE_WEEKS // 2]
    ) / 2
    return (
        history.groupBy("category")
        .agg(weekly_median.alias("week"))
        .select(
            "category",
            "week",
            posexplode(lit(seasonal_factors)).alias("ahead", "share"),
        )
        .withColumn("ahead", day_offset + 1)
        .join(daily_units, ["category", "ahead"], "left")
        .select(
            "category",
            date_add(lit(cutoff), day_offset).alias("forecast_date"),
            coalesce("units", lit(0)).alias("actual_units"),
            (col("week") * col("share")).alias("forecast_units"),
        )
    )


def discount_response(
    priced_items: DataFrame,
    products: DataFrame,
    min_items: int = 30,
    min_discount_range: float = 0.001,
) -> DataFrame:
    """Fit a least-squares regression of quantity on the discount off ``list_price`` for each category.

    Slope and intercept are null if there are too few items or the discount range is too narrow.
    """
    sales = priced_items.filter(
        (col("quantity") > 0) & (col("price") > 0) & (col("list_price") > 0)
    )
    sales = sales.withColumn("discount", 1 - col("price") / col("list_price"))
    can_fit = (count("*") >= min_items) & (
        F.max("discount") - F.min("discount") >= min_discount_range
    )
    return (
        with_category(sales, products, "inner")
        .groupBy("category")
        .agg(
            count("*").alias("item_count"),
            when(can_fit, regr_slope("quantity", "discount")).alias("slope"),
            when(can_fit, regr_intercept("quantity", "discount")).alias("intercept"),
        )
    )


def _daily_seasonal_factors(units: Counter[int]) -> list[float]:
    """Return each forecast day's multiplier of the weekly baseline, given shop-wide units by day offset."""

    def get_weekly_median(first_day: int, num_weeks: int) -> float:
        return median(
            sum(units[first_day + 7 * week + day] for day in range(7))
            for week in range(num_weeks)
        )

    oldest = max(min(units, default=0), 1 - DAYS_IN_52_WEEKS)
    dow_weights = [
        median([units[day] for day in range(start - 7, oldest - 1, -7)] or [0]) + 1
        for start in range(1, 8)
    ]
    last_year_baseline = get_weekly_median(
        1 - DAYS_IN_52_WEEKS - 7 * _BASELINE_WEEKS, _BASELINE_WEEKS
    )
    last_year_horizon = get_weekly_median(1 - DAYS_IN_52_WEEKS, WEEKS_AHEAD)
    seasonal_index = (
        last_year_horizon / last_year_baseline
        if last_year_baseline and last_year_horizon
        else 1.0
    )
    return [
        seasonal_index * weight / sum(dow_weights) for weight in dow_weights
    ] * WEEKS_AHEAD
