"""Named queries that run the layer jobs over a directory of shop data.

Each query runs its job in a new scratch warehouse and returns the job's output, so a job can be
tested on real historical data without touching a live warehouse. Incremental jobs are replayed:
earlier runs see only the drops up to a cutoff date.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping, Sequence
from contextlib import suppress
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
)

from cartlake.config import DEFAULT_CONFIG, Config, TableKind
from cartlake.functions.money import to_cents, from_cents
from cartlake.functions.parsing import parse_date
from cartlake.operators.calendars import calendar_covering
from cartlake.operators.cleaning import LINEAGE_SCHEMA, stamp_lineage
from cartlake.operators.joins import union_by_name
from cartlake.operators.keys import KeySet
from cartlake.plans import customers, export, fact_loads, silver
from cartlake.plans.daily import run_all, run_ingestion, run_log_table, run_logged
from cartlake.plans.runs import ChecksFailed, Run, RunStopped, reload_tables
from cartlake.quality import quarantine
from cartlake.session import map_concurrently, run_concurrently
from cartlake.shop import BRONZE, FACTS, SILVER, Shop
from cartlake.sources.landing_lines import restore_landing
from cartlake.sources.scratch import create_local_dataframe, materialize, scratch_folder
from cartlake.sources.tables import Table, require_layer_table

log = logging.getLogger(__name__)

MID_YEAR = dt.date(2023, 6, 30)
QUARTER_ENDS = (MID_YEAR, dt.date(2023, 9, 30))
LANDING_RUNS = (dt.date(2024, 4, 30), dt.date(2024, 6, 30))


def silver_dimension_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the silver dimension job and return per-table metrics, including a table with no source data yet."""
    config = DEFAULT_CONFIG.with_table(
        "silver_dimensions", "stores", {"store_id": "long"}, after="customers"
    )
    has_null_exprs = {
        name: array_contains(array(*map(isnull, spec.schema.names)), True).cast("long")
        for name, spec in DEFAULT_CONFIG.silver(TableKind.DIMENSION).items()
    }
    return _run_silver_job(
        spark,
        folder,
        TableKind.DIMENSION,
        config,
        "incomplete_rows_written",
        has_null_exprs,
    )


def silver_fact_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the silver fact job and return per-table metrics, including a table with no source data yet."""
    config = DEFAULT_CONFIG.with_table(
        "silver_facts", "shipments", {"shipment_id": "long"}, after="orders"
    )
    amount_exprs = {
        name: to_cents(column) for name, column in silver.AMOUNT_COLUMNS.items()
    }
    report_df = _run_silver_job(
        spark, folder, TableKind.FACT, config, "amount_written", amount_exprs
    )
    return report_df.withColumn("amount_written", from_cents("amount_written"))


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per customer, with split and title-cased names."""
    return Shop(spark, folder).stored_silver("customers")["customers"]


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per product, with lower-cased name and category."""
    return Shop(spark, folder).stored_silver("products")["products"]


def silver_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per date string in the source calendar."""
    return Shop(spark, folder).stored_silver("dates")["dates"]


def silver_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return one typed row per order."""
    return Shop(spark, folder).stored_silver("orders")["orders"]


def silver_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return one typed row per order item, with its line total."""
    return Shop(spark, folder).stored_silver("order_items")["order_items"]


def silver_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return one typed row per payment."""
    return Shop(spark, folder).stored_silver("payments")["payments"]


def conform_drifted_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Build silver customers from the profile feed, whose schema has drifted from the declared one."""
    return silver.clean(
        SILVER["customers"], Shop(spark, folder).side_table("customer_profiles")
    )


def repair_line_total(spark: SparkSession, folder: str) -> DataFrame:
    """Build silver order items from the marketplace feed, which supplies line totals for only some rows."""
    spec = SILVER["order_items"]
    items_df = silver.deduplicate_versions(
        spec, Shop(spark, folder).side_table("priced_order_items")
    )
    return items_df.select(*spec.schema.names, "repaired")


def calendar_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Build a contiguous date dimension that covers every order and payment date in the raw data."""
    shop = Shop(spark, folder)
    raw_dates_df = (
        shop.raw("orders")
        .select("order_date")
        .union(shop.raw("payments").select("payment_date"))
    )
    return calendar_covering(
        raw_dates_df.select(parse_date(col("order_date")).alias("day")), "day"
    )


def customer_history(
    spark: SparkSession, folder: str, first_run: dt.date = MID_YEAR
) -> DataFrame:
    """Return the SCD Type 2 customer history, merged in two runs."""
    table = customers.history_table(spark, scratch_folder(spark, "gold"))
    for cutoff in (first_run, None):
        customers.merge_history(
            table,
            Shop(spark, folder).raw_tables("customers", until=cutoff)["customers"],
        )
    return table.read()


def orders_customer_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order with its customer's name and email as of the order date."""
    shop = Shop(spark, folder)
    history_table = customers.history_table(spark, scratch_folder(spark, "gold"))
    customers.merge_history(history_table, shop.raw("customers"))
    return customers.with_customer_as_of(
        shop.silver("orders").drop(*LINEAGE_SCHEMA.names), history_table.read()
    )


def dim_customers_inferred_members(
    spark: SparkSession, folder: str, first_run: dt.date = MID_YEAR
) -> DataFrame:
    """Return the customer dimension after two runs, with inferred members for late-arriving customers."""
    table = customers.customer_dimension_table(spark, scratch_folder(spark, "gold"))
    for snapshot in _build_silver_snapshots(
        spark, folder, first_run, "customers", "orders"
    ):
        customers.merge_with_inferred_members(
            table, snapshot["customers"], snapshot["orders"]
        )
    return table.read()


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Build the denormalized order fact table in full, with one row per item and payment of an order."""
    return Shop(spark, folder).replayed_facts([None]).read()


def fact_orders_incremental(
    spark: SparkSession, folder: str, earlier_runs: Sequence[dt.date] = QUARTER_ENDS
) -> DataFrame:
    """Return the fact table after successive incremental loads based on the high-water mark."""
    return Shop(spark, folder).replayed_facts([*earlier_runs, None]).read()


def fact_orders_lookback(
    spark: SparkSession,
    folder: str,
    earlier_runs: Sequence[dt.date] = QUARTER_ENDS,
    lookback_days: int = 30,
) -> DataFrame:
    """Return the fact table after successive incremental loads with a lookback window."""
    return (
        Shop(spark, folder).replayed_facts([*earlier_runs, None], lookback_days).read()
    )


def fact_orders_backfill(
    spark: SparkSession,
    folder: str,
    first: dt.date = dt.date(2023, 4, 1),
    last: dt.date = MID_YEAR,
) -> DataFrame:
    """Build the fact table as of ``last``, then backfill the orders dated ``first`` through ``last`` from all drops."""
    shop = Shop(spark, folder)
    table, current_silver = run_concurrently(
        spark, lambda: shop.replayed_facts([last]), shop.stored_silver
    )
    fact_loads.backfill(table, current_silver, first, last)
    return table.read()


def fact_orders_change_merge(
    spark: SparkSession, folder: str, built_on: dt.date = dt.date(2023, 11, 30)
) -> DataFrame:
    """Build the fact table as of ``built_on``, apply all later drops and return the change feed."""
    shop = Shop(spark, folder)
    table, current_silver = run_concurrently(
        spark, lambda: shop.replayed_facts([built_on]), shop.stored_silver
    )
    return fact_loads.apply_changes(
        table, current_silver, shop.raw_tables(after=built_on)
    )


def fact_orders_validated(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact table from valid rows only, quarantining invalid and orphaned rows."""
    warehouse = scratch_folder(spark, "warehouse")
    raw_tables = Shop(spark, folder).raw_tables()
    raw_tables |= quarantine.validate_facts(
        spark, {name: raw_tables[name] for name in FACTS}, f"{warehouse}/quarantine"
    )
    table = fact_loads.fact_table(spark, f"{warehouse}/gold")
    fact_loads.load(
        table, silver.store_silver(spark, raw_tables, f"{warehouse}/silver")
    )
    return table.read()


def landing_to_gold_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the pipeline from landing CSV files through the data quality checks and return the fact table."""
    warehouse = scratch_folder(spark, "warehouse")
    try:
        run_all(spark, Shop(spark, folder).restored_landing(), warehouse)
    except ChecksFailed as error:
        log.warning("%s", error)
    return fact_loads.fact_table(spark, f"{warehouse}/gold").read()


def csv_drop_export(
    spark: SparkSession, folder: str, day: dt.date = dt.date(2024, 2, 1)
) -> DataFrame:
    """Export all six tables as CSV drops for ``day`` and return the control totals of each drop."""
    landing = scratch_folder(spark, "landing")
    return export.compute_drop_control_totals(
        spark,
        landing,
        export.export_drops(spark, Shop(spark, folder).raw_tables(), landing, day),
    )


def scheduled_run_log(
    spark: SparkSession, folder: str, earlier_runs: Sequence[dt.date] = LANDING_RUNS
) -> DataFrame:
    """Replay scheduled runs as the files in ``landing_history`` arrive and return the log of rows read and written."""
    lines_df = Shop(spark, folder).side_table("landing_history")
    file_arrivals_df = materialize(
        lines_df.groupBy("file_path").agg(F.min("landed_on").alias("landed_on"))
    )
    file_run_index = sum(
        ((col("landed_on") > run_date).cast("int") for run_date in earlier_runs), lit(0)
    )
    landing = scratch_folder(spark, "landing")
    warehouse = scratch_folder(spark, "warehouse")
    for run_index in range(len(earlier_runs) + 1):
        restore_landing(
            KeySet.of(
                file_arrivals_df.filter(file_run_index == run_index), "file_path"
            ).keep(lines_df),
            landing,
        )
        try:
            run_logged(spark, landing, warehouse)
        except ChecksFailed as error:
            log.warning("%s", error)
    return run_log_table(spark, warehouse).read()


def _build_silver_snapshots(
    spark: SparkSession, folder: str, first_run: dt.date, *names: str
) -> list[dict[str, DataFrame]]:
    shop = Shop(spark, folder)
    return map_concurrently(
        spark,
        lambda cutoff: shop.stored_silver(*names, until=cutoff),
        (first_run, None),
    )


def _run_silver_job(
    spark: SparkSession,
    folder: str,
    kind: TableKind,
    config: Config,
    figure: str,
    terms: Mapping[str, Column],
) -> DataFrame:
    """Load the raw tables into bronze, run a silver job and return per-table metrics.

    ``terms`` maps each table to an expression summed over its silver rows, and ``figure`` names
    the output column for that sum.
    """
    warehouse = scratch_folder(spark, "warehouse")
    bronze_run = Run()
    bronze_path = f"{warehouse}/bronze"
    silver_path = f"{warehouse}/silver"
    bronze_tables = {
        name: stamp_lineage(Shop(spark, folder).raw(name), name, bronze_run.started_at)
        for name in terms
    }
    reload_tables(
        spark, "bronze", bronze_path, bronze_tables, bronze_tables.get, bronze_run
    )
    results = silver.run_silver(spark, bronze_path, silver_path, kind, config)

    def compute_metrics(name: str) -> DataFrame:
        input_metrics_df = require_layer_table(spark, bronze_path, name).agg(
            count("*").alias("rows_read"),
            count_if(isnull(silver.RULES[name].key)).alias("null_keys_read"),
        )
        output_metrics_df = require_layer_table(spark, silver_path, name).agg(
            count("*").alias("rows_written"), F.sum(terms[name]).alias(figure)
        )
        return union_by_name([input_metrics_df, output_metrics_df]).withColumn(
            "table_name", lit(name)
        )

    metric_columns = ("rows_read", "null_keys_read", "rows_written", figure)
    status_df = create_local_dataframe(
        spark, [(r.step, r.status) for r in results], "table_name string, status string"
    )
    metric_dfs = [
        compute_metrics(result.step) for result in results if result.status == "written"
    ]
    return (
        union_by_name(
            [status_df.withColumns(dict.fromkeys(metric_columns, lit(0))), *metric_dfs]
        )
        .groupBy("table_name")
        .agg(
            F.max("status").alias("status"),
            *[F.sum(column).alias(column) for column in metric_columns],
        )
    )


def _compute_key_stats(df: DataFrame, layer: str, name: str) -> DataFrame:
    key_column = silver.RULES[name].key
    return df.agg(
        lit(layer).alias("layer"),
        lit(name).alias("table_name"),
        count("*").alias("row_count"),
        count_distinct(key_column).alias("distinct_keys"),
        count_if(isnull(key_column)).alias("null_keys"),
    )
