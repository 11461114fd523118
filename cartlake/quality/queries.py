"""Data quality reports, exposed as named queries over a folder of shop data."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cartlake.config import DEFAULT_CONFIG
from cartlake.operators.checks import run_checks
from cartlake.operators.joins import union_by_name
from cartlake.plans import fact_loads, star
from cartlake.plans.queries import QUARTER_ENDS
from cartlake.plans.silver import RULES
from cartlake.quality import (
    arrivals,
    corrections,
    dates,
    landing,
    profiles,
    quarantine,
    reconciliation,
)
from cartlake.shop import FACTS, SILVER, Shop
from cartlake.sources.scratch import scratch_folder

# The date string column of each table.
DATE_COLUMNS = {
    "customers": "join_date",
    "dates": "date",
    "orders": "order_date",
    "payments": "payment_date",
}


def quarantine_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine orders with no customer or a negative total; return clean and dirty rows with the reason."""
    return _build_quarantine_report(spark, folder, "orders")


def quarantine_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine items with a non-positive quantity; return clean and dirty rows."""
    return _build_quarantine_report(spark, folder, "order_items").drop("reason")


def quarantine_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine payments with a non-positive amount; return clean and dirty rows."""
    return _build_quarantine_report(spark, folder, "payments").drop("reason")


def keep_valid_parents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw items and payments that belong to a clean order."""
    shop = Shop(spark, folder)
    child_df = union_by_name(
        shop.raw(name).select(
            lit(name).alias("child_table"),
            col(RULES[name].key).alias("child_id"),
            "order_id",
            col(amount_column).alias("amount"),
            "drop_date",
        )
        for name, amount_column in (
            ("order_items", "price"),
            ("payments", "payment_amount"),
        )
    )
    return quarantine.filter_by_valid_parent(child_df, shop.raw("orders"))


def key_check_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the configured key checks on the bronze and silver layers."""
    shop = Shop(spark, folder)
    layers = {"bronze": shop.raw_tables(), "silver": shop.silver_tables()}
    return union_by_name(
        run_checks(tables, DEFAULT_CONFIG.checks()).select(
            lit(layer).alias("layer"), "*"
        )
        for layer, tables in layers.items()
    )


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate raw keys, distinguishing exact duplicates from conflicting versions."""
    tables = Shop(spark, folder).raw_tables()
    return union_by_name(
        profiles.find_duplicate_keys(df, name, RULES[name].key)
        for name, df in tables.items()
    )


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the nulls, distinct values, skew and range of every source column."""
    tables = Shop(spark, folder).raw_tables()
    return profiles.profile_columns(
        {name: df.drop("drop_date") for name, df in tables.items()}
    )


def landing_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """List every landing file, flagging unrecognized files, empty files and unexpected headers."""
    return landing.audit_files(Shop(spark, folder).landing_lines())


def malformed_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the CSV lines that bronze pads, truncates or nulls, with their source and error."""
    table = landing.malformed_line_table(spark, scratch_folder(spark, "quarantine"))
    table.replace(landing.find_malformed_lines(Shop(spark, folder).landing_lines()))
    return table.read()


def referential_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the unmatched silver rows in each join of the fact table."""
    return reconciliation.check_referential_integrity(
        Shop(spark, folder).silver_tables()
    )


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile row counts and amounts across bronze, silver and gold."""
    shop = Shop(spark, folder)
    return reconciliation.reconcile_layers(
        shop.raw_tables(*FACTS), shop.silver_tables(*FACTS)
    )


def drop_volume_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Flag daily fact drops that are missing or have unusually low or high volume."""
    return arrivals.drop_volumes(Shop(spark, folder).raw_tables(*FACTS))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report first-arrival delays of orders and payments, to help size the lookback window."""
    tables = Shop(spark, folder).raw_tables("orders", "payments")
    return union_by_name(
        arrivals.arrival_delays(df, name, RULES[name].key, DATE_COLUMNS[name])
        for name, df in tables.items()
    )


def high_water_loss_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the order rows per drop that a high-water mark load without lookback would skip."""
    return arrivals.count_high_water_skips(Shop(spark, folder).raw("orders"))


def parent_wait_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how late orders, products and customers arrive after the rows that reference them."""
    return reconciliation.measure_parent_delays(Shop(spark, folder).raw_tables())


def repeated_drop_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each fact drop is new, to detect duplicate deliveries."""
    tables = Shop(spark, folder).raw_tables(*FACTS)
    return union_by_name(
        corrections.count_duplicates_per_drop(df, name) for name, df in tables.items()
    )


def correction_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report which fact columns are corrected by later drops, how often and how late."""
    tables = Shop(spark, folder).raw_tables(*FACTS)
    return union_by_name(
        corrections.count_corrections_per_column(SILVER[name], df)
        for name, df in tables.items()
    )


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Show how late orders and corrections changed each month's previously reported totals."""
    return corrections.revenue_restatements(
        SILVER["orders"], Shop(spark, folder).raw("orders")
    )


def date_repair_report(spark: SparkSession, folder: str) -> DataFrame:
    """List the unparseable date strings that become null in silver, each with a suggested date."""
    shop = Shop(spark, folder)
    return union_by_name(
        dates.find_unparseable_dates(shop.raw(name), name, column)
        for name, column in DATE_COLUMNS.items()
    )


def calendar_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing or incorrect days in the source calendar, with the affected orders."""
    shop = Shop(spark, folder)
    return dates.audit_calendar(shop.silver("dates"), shop.silver("orders"))


def fact_drift_report(
    spark: SparkSession, folder: str, earlier_runs: Sequence[dt.date] = QUARTER_ENDS
) -> DataFrame:
    """Count missing, stale and surplus orders per month in the incrementally loaded fact table.

    Uses the warehouse's fact table if it exists. For a folder of raw tables, the loads are replayed.
    """
    shop = Shop(spark, folder)
    table = fact_loads.fact_table(spark, f"{folder}/gold")
    current_silver = shop.stored_silver()
    if not table.exists:
        scratch_table = fact_loads.fact_table(spark, scratch_folder(spark, "gold"))
        table = shop.replayed_facts(earlier_runs) if earlier_runs else scratch_table
        fact_loads.load(table, current_silver)
    return reconciliation.detect_fact_drift(
        table.read(), star.fact_orders(current_silver)
    )


def _build_quarantine_report(spark: SparkSession, folder: str, name: str) -> DataFrame:
    clean_df, dirty_df = quarantine.write_clean_and_dirty(
        Shop(spark, folder).raw(name), name, scratch_folder(spark, "quarantine")
    )
    return union_by_name(
        [
            clean_df.withColumn("is_dirty", lit(False)),
            dirty_df.withColumn("is_dirty", lit(True)),
        ]
    )
