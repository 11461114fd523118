"""Export tables as CSV drops for bronze ingestion, and gold tables as plain Parquet for external tools."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    count,
    count_distinct,
    count_if,
    isnull,
    length,
    lit,
)
from pyspark.sql.types import StringType, StructType

from cartlake.config import DEFAULT_CONFIG, Config
from cartlake.functions.dates import month_start, format_month
from cartlake.functions.money import to_cents, sum_money
from cartlake.operators.joins import union_by_name
from cartlake.plans.gold import STAR
from cartlake.quality import quarantine
from cartlake.session import map_concurrently
from cartlake.sources.csv_drops import CSV_OPTIONS, drop_path, write_drop
from cartlake.sources.files import STAGING, FileSystem
from cartlake.sources.scratch import create_local_dataframe
from cartlake.sources.tables import require_layer_table, write_table_files

CONTROL_TOTALS_SCHEMA = "drop_path string, header string, row_count long, empty_fields long, text_chars long"
EXPORT_MONTH = "order_year_month"

# Key column and optional amount column used for each gold table's control totals.
_CONTROL_COLUMNS = {
    "dim_customers": ("customer_id", None),
    "dim_products": ("product_id", "product_price"),
    "dim_dates": ("date_key", None),
    "fact_orders": ("order_id", "order_item_total_amount"),
}


def export_drops(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    landing: str,
    drop_date: dt.date,
    config: Config = DEFAULT_CONFIG,
) -> dict[str, StructType]:
    """Write each table's declared columns as a CSV drop for ``drop_date``.

    Fact rows that violate a quarantine rule go to a separate drop marked ``_dirty_``.
    Returns the schema of each non-empty drop, keyed by path.
    """
    specs = config.bronze()
    drops = {}
    for name, df in tables.items():
        spec = specs[name]
        if name in quarantine.RULES:
            df, invalid_df = quarantine.split(df, name)
            drops[drop_path(spec, drop_date, dirty=True)] = invalid_df.select(
                *spec.schema.names
            )
        drops[drop_path(spec, drop_date)] = df.select(*spec.schema.names)
    row_counts = map_concurrently(
        spark, lambda path: write_drop(drops[path], landing, path), drops
    )
    return {
        path: df.schema
        for (path, df), row_count in zip(drops.items(), row_counts)
        if row_count
    }


def compute_drop_control_totals(
    spark: SparkSession, landing: str, drop_schemas: Mapping[str, StructType]
) -> DataFrame:
    """Compute control totals from the exported CSV files for downstream reconciliation."""

    def compute_totals(path: str) -> DataFrame:
        df = spark.read.options(**CSV_OPTIONS).csv(f"{landing}/{path}")
        string_columns = [
            field.name for field in drop_schemas[path] if field.dataType == StringType()
        ]
        return df.agg(
            lit(path).alias("drop_path"),
            lit(",".join(df.columns)).alias("header"),
            count("*").alias("row_count"),
            sum(count_if(isnull(column)) for column in df.columns).alias(
                "empty_fields"
            ),
            F.sum(length(concat_ws("", *string_columns))).alias("text_chars"),
        )

    return union_by_name(
        [
            create_local_dataframe(spark, [], CONTROL_TOTALS_SCHEMA),
            *map_concurrently(spark, compute_totals, drop_schemas),
        ]
    )


def export_gold(spark: SparkSession, gold: str, target: str) -> dict[str, int]:
    """Export the current star schema to ``target``, one plain Parquet directory per table, and return the row counts.

    The fact table is partitioned by ``order_year_month``, such as ``2023-06`` or ``undated``. The source
    is already partitioned by date, so no shuffle is needed. All four tables are staged before any is
    swapped in, and an interrupted export is safe to retry. Previous exports are retained under
    ``_superseded`` until they expire.
    """
    fs = FileSystem(spark, target)
    tables = {name: require_layer_table(spark, gold, name) for name in STAR}

    def write_table(name: str, path: str) -> int:
        df = tables[name]
        # A partitioned write of an empty DataFrame would leave no file to read the schema from.
        if name != "fact_orders" or df.isEmpty():
            return write_table_files(df, path)
        with_month_df = df.withColumn(
            EXPORT_MONTH, coalesce(format_month("order_date"), lit("undated"))
        )
        return write_table_files(with_month_df, path, EXPORT_MONTH)

    with fs.temporary_folder(f"{target}/{STAGING}") as staging_path:
        row_counts = map_concurrently(
            spark, lambda name: write_table(name, f"{staging_path}/{name}"), STAR
        )
        for name in STAR:
            fs.swap_in(f"{staging_path}/{name}", target, name)
    return dict(zip(STAR, row_counts))


def compute_gold_control_totals(spark: SparkSession, target: str) -> DataFrame:
    """Compute control totals per table and order month, reading the gold export as an external consumer would."""

    def compute_totals(name: str) -> DataFrame:
        df, (key_column, amount_column) = (
            spark.read.parquet(f"{target}/{name}", recursiveFileLookup=True),
            _CONTROL_COLUMNS[name],
        )
        month = (
            month_start("order_date")
            if name == "fact_orders"
            else lit(None).cast("date")
        )
        return df.groupBy(
            lit(name).alias("table_name"), month.alias("month_start")
        ).agg(
            count("*").alias("row_count"),
            count_distinct(key_column).alias("distinct_keys"),
            F.sum(sum(isnull(column).cast("int") for column in df.columns)).alias(
                "null_fields"
            ),
            sum_money(to_cents(amount_column or lit(0))).alias("amount"),
        )

    return union_by_name(map_concurrently(spark, compute_totals, STAR))
