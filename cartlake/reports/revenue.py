"""Revenue reports by time period, category and location."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    greatest,
    isnotnull,
    lit,
    lower,
    nullif,
    row_number,
    stack,
    trim,
    try_divide,
    when,
)

from cartlake.functions.dates import month_start
from cartlake.functions.money import to_cents, from_cents, prorate, sum_money
from cartlake.operators.calendars import fill_missing_days
from cartlake.operators.cleaning import UNKNOWN_ID, UNKNOWN_TEXT
from cartlake.operators.dedup import dedup_by_key
from cartlake.operators.joins import skew_join, union_by_name
from cartlake.operators.ordered import exact_percentiles
from cartlake.plans.star import lookup_date
from cartlake.reports.grains import (
    NO_MATCH,
    TOTAL,
    filter_dated_orders,
    items_per_order,
    filter_known_ids,
    with_category,
)

# Offset in days to the same weekday in the prior year.
DAYS_IN_52_WEEKS = 364


def daily_trend(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return daily orders, units and revenue, with rolling, year-to-date and prior-year revenue.

    Revenue comes from item totals, not order totals. Days without sales are zero-filled, and
    prior-year revenue is taken from the same weekday 52 weeks earlier.
    """
    sales = filter_dated_orders(orders).join(items_per_order(items), "order_id")
    daily = sales.groupBy("order_date").agg(
        count("*").alias("order_count"),
        F.sum("units").alias("units"),
        F.sum("item_cents").alias("cents"),
    )
    lag_days = col("age")
    # Explode each day into one row per date whose lookback includes it.
    exploded = fill_missing_days(daily, "order_date").withColumn(
        "age", explode(lit([*range(28), DAYS_IN_52_WEEKS]))
    )

    def sum_if(col_name: str, condition: Column) -> Column:
        return F.sum(when(condition, col(col_name)))

    trend = exploded.groupBy(date_add("order_date", lag_days).alias("order_date")).agg(
        sum_if("order_count", lag_days == 0).alias("order_count"),
        sum_if("units", lag_days == 0).alias("units"),
        sum_if("cents", lag_days == 0).alias("revenue"),
        sum_if("cents", lag_days < 7).alias("revenue_7d"),
        sum_if("cents", lag_days < 28).alias("revenue_28d"),
        sum_if("cents", lag_days == DAYS_IN_52_WEEKS).alias("revenue_prior_year"),
    )
    ytd_window = Window.partitionBy(F.year("order_date")).orderBy("order_date")
    revenue_cols = (
        "revenue",
        "revenue_7d",
        "revenue_28d",
        "revenue_ytd",
        "revenue_prior_year",
    )
    return (
        trend.filter(isnotnull("order_count"))
        .withColumn("revenue_ytd", F.sum("revenue").over(ytd_window))
        .select(
            "order_date",
            "order_count",
            "units",
            *[from_cents(name).alias(name) for name in revenue_cols],
        )
    )


def monthly_kpis(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute KPIs for each month that has a dated order or payment.

    Buyer counts exclude guests, and a buyer is new in the month of their first dated order. Cash is
    attributed to the payment month, whether or not the payment matches an order.
    """
    grouped_orders = filter_dated_orders(orders).groupBy(
        "customer_id", month_start("order_date").alias("month_start")
    )
    buyer_months = grouped_orders.agg(
        count("*").alias("orders"), F.sum(to_cents("total_amount")).alias("cents")
    )
    is_guest = col("customer_id") == UNKNOWN_ID
    monthly_orders = (
        buyer_months.withColumn(
            "first_month", F.min("month_start").over(Window.partitionBy("customer_id"))
        )
        .groupBy("month_start")
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("cents").alias("cents"),
            F.sum(when(is_guest, col("orders"))).alias("guest_orders"),
            count_if(~is_guest).alias("buyers"),
            count_if(~is_guest & (col("month_start") == col("first_month"))).alias(
                "new_buyers"
            ),
        )
    )
    payment_cents = to_cents("payment_amount")
    cash_flows = payments.filter(isnotnull("payment_date")).select(
        month_start("payment_date").alias("month_start"),
        greatest(payment_cents, lit(0)).alias("collected"),
        greatest(-payment_cents, lit(0)).alias("refunded"),
    )
    prior = buyer_months.select(
        add_months("month_start", 1).alias("month_start"), col("cents").alias("prior")
    )
    metrics = union_by_name([monthly_orders, cash_flows, prior])
    monthly_totals = metrics.groupBy("month_start").agg(
        *[F.sum(name).alias(name) for name in metrics.columns[1:]]
    )
    order_cents = col("cents")
    return (
        monthly_totals.dropna(how="all", subset=["order_count", "collected"])
        .fillna(0)
        .select(
            "month_start",
            "order_count",
            from_cents(order_cents).alias("order_amount"),
            try_divide(order_cents, col("order_count") * 100).alias("avg_order_value"),
            "guest_orders",
            "buyers",
            "new_buyers",
            when(col("prior") > 0, order_cents / col("prior")).alias("amount_vs_prior"),
            from_cents("collected").alias("collected"),
            from_cents("refunded").alias("refunded"),
        )
    )


def cube(
    orders: DataFrame, items: DataFrame, products: DataFrame, dates: DataFrame
) -> DataFrame:
    """Build a cube of lines, distinct orders, units and revenue by year, month, weekday and category.

    Each order has one date, so order counts are additive across dates but not across categories.
    An order is therefore counted in each of its categories, but only its first category contributes
    to the total. Rows are pre-aggregated by day before being expanded into grouping sets.
    """
    order_categories = (
        with_category(items, products)
        .groupBy("order_id", "category")
        .agg(
            count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            F.sum(to_cents("item_total")).alias("revenue"),
        )
        .withColumn(
            "is_first",
            row_number().over(Window.partitionBy("order_id").orderBy("category")) == 1,
        )
    )
    sum_exprs = {
        name: F.sum(name).alias(name)
        for name in ("line_count", "order_count", "units", "revenue")
    }
    stacked_counts = stack(lit(2), "category", "in_category", lit(TOTAL), "in_total")
    daily = (
        order_categories.join(orders, "order_id")
        .groupBy("order_date", "category")
        .agg(
            count("*").alias("in_category"),
            count_if("is_first").alias("in_total"),
            *[sum_exprs[name] for name in ("line_count", "units", "revenue")],
        )
        .select("*", stacked_counts.alias("product_category", "order_count"))
    )
    date_cols = ("order_year", "order_month", "order_day_of_week")
    labels = {
        name: coalesce(col(name).cast("string"), lit(NO_MATCH)) for name in date_cols
    }
    grouping_sets = [
        [*subset, "product_category"]
        for size in range(4)
        for subset in combinations(date_cols, size)
    ]
    return (
        lookup_date(daily, dates)
        .withColumns(labels)
        .groupingSets(grouping_sets, *date_cols, "product_category")
        .agg(*sum_exprs.values())
        .fillna(TOTAL, date_cols)
        .withColumn("revenue", from_cents("revenue"))
    )


def price_volume_bridge(
    orders: DataFrame, items: DataFrame, products: DataFrame, year: int
) -> DataFrame:
    """Split each category's year-over-year revenue change into components that reconcile to the cent.

    For a product sold in both years, ``volume_effect`` is its change in units at the prior year's average
    price, and ``price_effect`` is the remainder. Only lines with a positive quantity are included.
    """
    in_range = col("order_date").between(dt.date(year - 1, 1, 1), dt.date(year, 12, 31))
    periods = orders.filter(in_range).select(
        "order_id", (F.year("order_date") == year).alias("is_current")
    )
    sum_exprs = [
        F.sum(when(col("is_current") == is_current, value)).alias(f"{period}_{name}")
        for period, is_current in (("old", False), ("new", True))
        for name, value in (
            ("units", col("quantity")),
            ("cents", to_cents("item_total")),
        )
    ]
    sales = (
        skew_join(items.filter(col("quantity") > 0), periods, "order_id")
        .groupBy("product_id")
        .agg(*sum_exprs)
    )
    prior_cents = col("old_cents")
    current_cents = col("new_cents")
    cents_at_prior_price = prorate(prior_cents, col("new_units"), col("old_units"))
    return (
        with_category(sales, products)
        .groupBy("category")
        .agg(
            sum_money(prior_cents).alias("prior_revenue"),
            sum_money(cents_at_prior_price - prior_cents).alias("volume_effect"),
            sum_money(current_cents - cents_at_prior_price).alias("price_effect"),
            sum_money(when(prior_cents.isNull(), current_cents)).alias("new_products"),
            sum_money(when(current_cents.isNull(), -prior_cents)).alias(
                "lost_products"
            ),
            sum_money(current_cents).alias("revenue"),
        )
    )


def by_state_and_city(orders: DataFrame, profiles: DataFrame) -> DataFrame:
    """Aggregate yearly orders, buyers and order value by each customer's latest ingested address.

    State and city are trimmed and lower-cased. Guests and customers with no profile or location
    are grouped under ``na``.
    """
    geo_cols = ("state", "city")
    unknown = UNKNOWN_TEXT.lower()
    cleaned = [
        coalesce(nullif(lower(trim(name)), lit("")), lit(unknown)).alias(name)
        for name in geo_cols
    ]
    addresses = filter_known_ids(profiles, "customer_id").select(
        "customer_id", *cleaned, "ingestion_timestamp"
    )
    latest_addresses = dedup_by_key(
        addresses, "customer_id", newest="ingestion_timestamp"
    )
    buyer_years = (
        filter_dated_orders(orders)
        .groupBy("customer_id", F.year("order_date").alias("order_year"))
        .agg(count("*").alias("orders"), F.sum(to_cents("total_amount")).alias("cents"))
    )
    return (
        buyer_years.join(latest_addresses, "customer_id", "left")
        .fillna(unknown, geo_cols)
        .groupBy("order_year", *geo_cols)
        .agg(
            F.sum("orders").alias("order_count"),
            count_if(col("customer_id") != UNKNOWN_ID).alias("buyers"),
            sum_money("cents").alias("order_amount"),
        )
    )


def order_value_percentiles(
    orders: DataFrame, percents: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute exact percentiles and the maximum of order totals per month, for guests and known buyers."""
    buyer_kind = when(col("customer_id") == UNKNOWN_ID, "guest").otherwise("known")
    totals = filter_dated_orders(orders).withColumns(
        {"month_start": month_start("order_date"), "buyer_kind": buyer_kind}
    )
    percentiles = exact_percentiles(
        totals, ["month_start", "buyer_kind"], "total_amount", [*percents, 100]
    )
    return percentiles.withColumnsRenamed(
        {"row_count": "order_count", "p100": "max_amount"}
    )
