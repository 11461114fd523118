"""Silver layer: one cleaned, typed row per business key.

The order of the steps matters. Nulls are filled first, so all rows without an id are deduplicated
under id 0. Values are normalised next, so that tie-breaking uses the values that consumers will
see. Then the version from the latest drop is kept, derived columns are added, and the declared
schema is applied. Unless quarantine is enabled, nothing is filtered out: negative amounts and rows
with null dates are retained.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, initcap, lit, lower
from pyspark.sql.types import DateType, DoubleType, IntegerType, StructType

from cartlake.config import DEFAULT_CONFIG, Config, TableKind, TableSpec
from cartlake.functions.money import line_total, repair_line_total
from cartlake.functions.names import compose_full_name, split_name
from cartlake.operators import cleaning
from cartlake.operators.dedup import dedup_by_key, dedup_stored
from cartlake.plans.runs import StepResult, Run, reload_tables
from cartlake.quality import quarantine as validation
from cartlake.sources.tables import Table, read_layer_table, require_layer_table

Step = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def _split_customer_name(rows: DataFrame) -> DataFrame:
    rows = cleaning.default_missing_columns(
        rows, {"customer_name": lit(None).cast("string")}
    )
    first_name, last_name = split_name(initcap("customer_name"))
    return rows.withColumns({"first_name": first_name, "last_name": last_name})


def _add_full_name(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "full_name", compose_full_name(col("first_name"), col("last_name"))
    )


def _parse_calendar_date(rows: DataFrame) -> DataFrame:
    """Parse ``date`` after deduplication, so each invalid string yields a null that ``not_null`` reports."""
    return rows.withColumn("date", cleaning.try_cast_column(rows, "date", DateType()))


def _fill_item_defaults(rows: DataFrame) -> DataFrame:
    rows = cleaning.default_missing_columns(
        rows, {"quantity": lit(0), "price": lit(0.0)}
    )
    return cleaning.cast_with_default(rows, {"quantity": IntegerType()})


def _add_item_total(rows: DataFrame) -> DataFrame:
    """Compute ``item_total``. Source totals are kept unless zero; ``repaired`` flags the recomputed ones."""
    quantity = col("quantity")
    price = col("price")
    source_total = col("item_total")
    if "item_total" in rows.columns:
        return rows.withColumns(
            {
                "item_total": repair_line_total(source_total, quantity, price),
                "repaired": source_total == 0,
            }
        )
    return rows.withColumn("item_total", line_total(quantity, price))


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning rules for one table. ``prepare`` runs before deduplication and ``finish`` after it."""

    key: str
    tie_breakers: tuple[str, ...]
    lower_case: tuple[str, ...] = ()
    dates: tuple[str, ...] = ()
    amounts: tuple[str, ...] = ()
    prepare: Step = _identity
    finish: Step = _identity


RULES = {
    "customers": CleaningRules(
        key="customer_id",
        tie_breakers=("first_name", "last_name", "email", "join_date"),
        lower_case=("email",),
        dates=("join_date",),
        prepare=_split_customer_name,
        finish=_add_full_name,
    ),
    "products": CleaningRules(
        key="product_id",
        tie_breakers=("product_name", "category", "price"),
        lower_case=("product_name", "category"),
    ),
    "dates": CleaningRules(
        key="date",
        tie_breakers=("day_of_week", "month", "year"),
        lower_case=("day_of_week", "month"),
        finish=_parse_calendar_date,
    ),
    "orders": CleaningRules(
        key="order_id",
        tie_breakers=("order_date", "customer_id", "total_amount"),
        dates=("order_date",),
        amounts=("total_amount",),
    ),
    "order_items": CleaningRules(
        key="order_item_id",
        tie_breakers=("order_id", "product_id", "quantity", "price", "item_total"),
        amounts=("price", "item_total"),
        prepare=_fill_item_defaults,
        finish=_add_item_total,
    ),
    "payments": CleaningRules(
        key="payment_id",
        tie_breakers=("order_id", "payment_date", "payment_amount"),
        dates=("payment_date",),
        amounts=("payment_amount",),
    ),
}

# The monetary amount column of each fact table.
AMOUNT_COLUMNS = {
    "orders": "total_amount",
    "order_items": "item_total",
    "payments": "payment_amount",
}


def silver_schema(spec: TableSpec) -> StructType:
    """Return the schema of a stored silver table: the declared columns plus the lineage columns."""
    return StructType([*spec.schema, *cleaning.LINEAGE_SCHEMA])


def recency_column(bronze: DataFrame) -> str | None:
    """Return the column that orders a key's versions: the drop date, falling back to the ingestion time."""
    return next(
        (
            name
            for name in ("drop_date", "ingestion_timestamp")
            if name in bronze.columns
        ),
        None,
    )


def normalize_versions(spec: TableSpec, bronze: DataFrame) -> DataFrame:
    """Fill nulls and normalise every bronze row, keeping only the columns needed downstream."""
    rules = RULES[spec.name]
    cleaning.require_columns(bronze, rules.key)
    df = rules.prepare(cleaning.fill_nulls_by_type(bronze))
    columns = set(df.columns)
    df = cleaning.cast_with_default(
        df, {name: DoubleType() for name in rules.amounts if name in columns}
    )
    df = df.withColumns(
        {name: lower(name) for name in rules.lower_case if name in columns}
        | {
            name: cleaning.try_cast_column(df, name, DateType())
            for name in rules.dates
            if name in columns
        }
    )
    output_columns = [
        rules.key,
        *rules.tie_breakers,
        *spec.schema.names,
        recency_column(bronze),
    ]
    if spec.kind is TableKind.DIMENSION:
        output_columns.append("ingestion_timestamp")
    return cleaning.select_columns(
        df, *[name for name in dict.fromkeys(output_columns) if name in columns]
    )


def deduplicate_versions(
    spec: TableSpec, bronze: DataFrame, *extra_keys: str, stored: bool = False
) -> DataFrame:
    """Return the latest version for each business key and any ``extra_keys``, with derived columns.

    With ``stored``, fact tables are scanned several times so that most rows avoid the shuffle.
    Dimensions do not benefit from this, since they are often resent in full.
    """
    rules = RULES[spec.name]
    recency = recency_column(bronze)
    dedup = dedup_stored if stored and spec.kind is TableKind.FACT else dedup_by_key
    df = dedup(
        normalize_versions(spec, bronze),
        rules.key,
        *extra_keys,
        newest=None if recency in extra_keys else recency,
    )
    return rules.finish(df)


def clean(
    spec: TableSpec,
    bronze: DataFrame,
    ingested_at: dt.datetime | None = None,
    *,
    stored: bool = False,
) -> DataFrame:
    """Transform a bronze table to silver. A table without :data:`RULES` is only null-filled and cast.

    Facts are restamped with ``ingested_at``; dimensions keep their bronze ingestion timestamp. For
    ``stored``, see :func:`deduplicate_versions`.
    """
    df = (
        deduplicate_versions(spec, bronze, stored=stored)
        if spec.name in RULES
        else cleaning.fill_nulls_by_type(bronze)
    )
    if spec.kind is TableKind.DIMENSION and "ingestion_timestamp" in bronze.columns:
        df = df.withColumn("source_table", lit(spec.name))
    else:
        df = cleaning.stamp_lineage(df, spec.name, ingested_at)
    return cleaning.conform_to_schema(df, silver_schema(spec))


def run_silver(
    spark: SparkSession,
    bronze: str,
    silver: str,
    kind: TableKind,
    config: Config = DEFAULT_CONFIG,
    run: Run | None = None,
    *,
    quarantine: str | None = None,
) -> list[StepResult]:
    """Rebuild the configured dimension or fact tables in ``silver`` from those in ``bronze``.

    If a ``quarantine`` folder is given, invalid and orphaned fact rows are written there instead of to silver.
    """
    specs = config.silver(kind)
    run = run or Run()

    def build_table(name: str) -> DataFrame | None:
        df = read_layer_table(spark, bronze, name)
        if df is None:
            return None
        if quarantine and name in validation.RULES:
            df = validation.validate(
                df, name, require_layer_table(spark, bronze, "orders"), quarantine
            )
        return clean(specs[name], df, run.started_at, stored=True)

    def count_source_rows(name: str) -> int:
        table = Table(spark, f"{bronze}/{name}")
        return (
            table.row_count
            if table.exists
            else require_layer_table(spark, bronze, name).count()
        )

    return reload_tables(
        spark,
        f"silver_{kind.value}",
        silver,
        specs,
        build_table,
        run,
        count_source_rows,
    )


def store_silver(
    spark: SparkSession,
    bronze: Mapping[str, DataFrame],
    silver: str,
    config: Config = DEFAULT_CONFIG,
) -> dict[str, DataFrame]:
    """Clean the given bronze DataFrames, write them to the ``silver`` layer and return the stored tables."""
    specs, run = config.silver(), Run()

    def build_table(name: str) -> DataFrame:
        return clean(specs[name], bronze[name], run.started_at, stored=True)

    reload_tables(spark, "silver", silver, bronze, build_table, run)
    return {
        name: Table(spark, f"{silver}/{name}").read_or_empty(silver_schema(specs[name]))
        for name in bronze
    }
