"""Individual steps of the layer jobs, exposed as named queries.

Use these to debug an unexpected value in silver or gold. Each shows the result of one step,
usually with its input columns alongside its output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, initcap, lit

from cartlake.config import Model
from cartlake.functions import dates, money, names, parsing
from cartlake.operators import checks, cleaning, dedup, joins, merge
from cartlake.plans import fact_loads, silver, star
from cartlake.plans.queries import MID_YEAR
from cartlake.plans.sql_models import build_model
from cartlake.shop import BRONZE, FACTS, SILVER, Shop
from cartlake.sources import csv_drops
from cartlake.sources.scratch import scratch_folder
from cartlake.sources.tables import Table, read_layer_table

ORDER_SIZES_SQL = "SELECT order_id, count(*) AS item_count, sum(quantity) AS units FROM {order_items} GROUP BY order_id"


def csv_glob_scan(spark: SparkSession, folder: str, table: str = "orders") -> DataFrame:
    """Read all of a table's CSV drops as typed rows, including invalid ones."""
    spec = BRONZE[table]
    return csv_drops.read_drops(
        spark, Shop(spark, folder).restored_landing(spec.kind), spec
    )


def layer_scan(spark: SparkSession, folder: str, table: str = "payments") -> DataFrame:
    """Write a raw table to a layer and read it back by name."""
    layer_path = scratch_folder(spark, "bronze")
    Table(spark, f"{layer_path}/{table}").replace(Shop(spark, folder).raw(table))
    return read_layer_table(spark, layer_path, table)


def overwrite_sink(
    spark: SparkSession,
    folder: str,
    table: str = "products",
    first_run: dt.date = MID_YEAR,
) -> DataFrame:
    """Return a raw table after a second load has overwritten the first."""
    target = Table(spark, scratch_folder(spark, table))
    for cutoff in (first_run, None):
        df = Shop(spark, folder).raw_tables(table, until=cutoff)[table]
        target.replace(df, unless_empty=True)
    return target.read_or_empty(df.schema)


def full_refresh(
    spark: SparkSession, folder: str, sql: str = ORDER_SIZES_SQL
) -> DataFrame:
    """Run a full refresh of a SQL model on the silver tables, to test it before adding it to the configuration."""
    sources = Shop(spark, folder).silver_tables()
    return build_model(
        spark,
        Model("trial", sql),
        sources,
        scratch_folder(spark, "gold"),
        full_refresh=True,
    ).read()


def merge_by_key(
    spark: SparkSession, folder: str, first_run: dt.date = MID_YEAR
) -> DataFrame:
    """Load the items delivered by ``first_run``, then merge in later ones, replacing rows by ``order_id``."""
    items = Shop(spark, folder).raw("order_items")
    target = Table(spark, scratch_folder(spark, "order_items"))
    for batch_filter in (col("drop_date") <= first_run, col("drop_date") > first_run):
        merge.merge_by_key(target, items.filter(batch_filter), "order_id")
    return target.read()


def row_count_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that the silver jobs read and write for each table."""
    shop = Shop(spark, folder)
    stages = {"rows_read": shop.raw_tables(), "rows_written": shop.silver_tables()}
    counts = joins.union_by_name(
        df.agg(lit(name).alias("table_name"), count("*").alias(stage))
        for stage, tables in stages.items()
        for name, df in tables.items()
    )
    return counts.groupBy("table_name").agg(
        *[F.sum(stage).alias(stage) for stage in stages]
    )


def stamp_lineage(spark: SparkSession, folder: str, table: str = "orders") -> DataFrame:
    """Add the ingestion timestamp and source table name to a raw table."""
    return cleaning.stamp_lineage(Shop(spark, folder).raw(table), table)


def fill_nulls_by_type(
    spark: SparkSession, folder: str, table: str = "products"
) -> DataFrame:
    """Fill nulls in the string and integer columns of a raw table."""
    return cleaning.fill_nulls_by_type(Shop(spark, folder).raw(table))


def default_missing_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Add any bronze customer columns missing from the profile feed, as nulls."""
    defaults = {
        field.name: lit(None).cast(field.dataType)
        for field in BRONZE["customers"].schema
    }
    return cleaning.default_missing_columns(
        Shop(spark, folder).side_table("customer_profiles"), defaults
    )


def conform_to_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Conform raw orders to the silver schema without filling nulls."""
    return cleaning.conform_to_schema(
        Shop(spark, folder).raw("orders"), SILVER["orders"].schema
    )


def drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Prune raw customers to the columns that deduplication needs, dropping the unsplit name."""
    return silver.normalize_versions(
        SILVER["customers"], Shop(spark, folder).raw("customers")
    )


def cast_with_default(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the quantity and price of raw items, defaulting nulls to 0."""
    types = {
        name: SILVER["order_items"].schema[name].dataType
        for name in ("quantity", "price")
    }
    return cleaning.cast_with_default(Shop(spark, folder).raw("order_items"), types)


def dedup_by_key(
    spark: SparkSession, folder: str, table: str = "order_items"
) -> DataFrame:
    """Return the latest raw row for each key, without cleaning it."""
    return dedup.dedup_by_key(
        Shop(spark, folder).raw(table), silver.RULES[table].key, newest="drop_date"
    )


def parse_date(spark: SparkSession, folder: str) -> DataFrame:
    """Add the parsed order date to raw orders."""
    return (
        Shop(spark, folder)
        .raw("orders")
        .withColumn("parsed_date", parsing.parse_date(col("order_date")))
    )


def split_name(spark: SparkSession, folder: str) -> DataFrame:
    """Split each raw customer name into first and last name."""
    first_name, last_name = names.split_name(col("customer_name"))
    customers = Shop(spark, folder).raw("customers")
    return customers.select(
        "customer_id",
        "customer_name",
        first_name.alias("first_name"),
        last_name.alias("last_name"),
    )


def compose_full_name(spark: SparkSession, folder: str) -> DataFrame:
    """Split each raw customer name and recombine the parts into a full name."""
    full_name = names.compose_full_name(col("first_name"), col("last_name"))
    return split_name(spark, folder).withColumn("full_name", full_name)


def title_case(spark: SparkSession, folder: str) -> DataFrame:
    """Title-case each raw customer name; hyphens and apostrophes are not word boundaries."""
    customers = Shop(spark, folder).raw("customers")
    return customers.select(
        "customer_id", "customer_name", initcap("customer_name").alias("titled_name")
    )


def lower_case(spark: SparkSession, folder: str) -> DataFrame:
    """Fill nulls and lower-case the name and category of every raw product version."""
    return silver.normalize_versions(
        SILVER["products"], Shop(spark, folder).raw("products")
    )


def line_total(spark: SparkSession, folder: str) -> DataFrame:
    """Add quantity times price, to the cent, to raw items; null if either input is null."""
    total = money.line_total(col("quantity"), col("price"))
    return Shop(spark, folder).raw("order_items").withColumn("item_total", total)


def calendar_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the calendar columns from each raw order's date."""
    return parse_date(spark, folder).select(
        "order_id", *dates.calendar_attributes(col("parsed_date"))
    )


def project_rename(spark: SparkSession, folder: str) -> DataFrame:
    """Return silver items with their columns renamed for the fact table."""
    return star.order_lines(Shop(spark, folder).silver("order_items"))


def lookup_product(spark: SparkSession, folder: str) -> DataFrame:
    """Left-join the product name, category and list price to silver items."""
    return star.lookup_product(
        project_rename(spark, folder), Shop(spark, folder).silver("products")
    )


def lookup_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Left-join the customer attributes to silver orders."""
    shop = Shop(spark, folder)
    return star.lookup_customer(
        _order_headers_without_lineage(shop.silver("orders")), shop.silver("customers")
    )


def lookup_date(spark: SparkSession, folder: str) -> DataFrame:
    """Left-join the date dimension attributes to silver orders."""
    shop = Shop(spark, folder)
    return star.lookup_date(
        _order_headers_without_lineage(shop.silver("orders")), shop.silver("dates")
    )


def join_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Inner-join silver orders to their items, dropping orders without items and orphaned items."""
    headers = _order_headers_without_lineage(Shop(spark, folder).silver("orders"))
    return joins.skew_join(headers, project_rename(spark, folder), "order_id")


def join_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Join orders, items and payments at the fact table's grain, before the dimensions are added."""
    orders, items, payments = Shop(spark, folder).stored_silver(*FACTS).values()
    lines = star.order_lines(items)
    payments = star.order_payments(payments)
    salt_grid = joins.compute_salt_grid(lines, payments, "order_id")
    return joins.join_children(
        _order_headers_without_lineage(orders), lines, payments, "order_id", salt_grid
    )


def high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Return the high-water mark that the next incremental load would read from a fully built fact table."""
    return fact_loads.high_water_mark(Shop(spark, folder).replayed_facts([None]))


def high_water_filter(
    spark: SparkSession, folder: str, built_on: dt.date = MID_YEAR
) -> DataFrame:
    """Return the orders that an incremental load would add to the fact table as built on ``built_on``."""
    shop = Shop(spark, folder)
    return _order_headers_without_lineage(
        fact_loads.filter_after_high_water_mark(
            shop.silver("orders"), shop.replayed_facts([built_on])
        )
    )


def check_unique(
    spark: SparkSession, folder: str, table: str = "order_items"
) -> DataFrame:
    """Return the keys of a raw table that fail the ``unique`` check."""
    return checks.find_duplicate_values(
        Shop(spark, folder).raw(table), silver.RULES[table].key
    )


def check_not_null(
    spark: SparkSession, folder: str, table: str = "order_items"
) -> DataFrame:
    """Return the rows of a raw table that fail the ``not_null`` check."""
    return checks.find_null_rows(
        Shop(spark, folder).raw(table), silver.RULES[table].key
    )


def _order_headers_without_lineage(orders: DataFrame) -> DataFrame:
    return star.order_headers(orders).drop(*cleaning.LINEAGE_SCHEMA.names)
