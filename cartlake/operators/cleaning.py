"""Row-level cleaning transformations applied to every table before the silver layer. None requires a shuffle."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, current_timestamp, lit
from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from cartlake.functions.parsing import safe_cast

log = logging.getLogger(__name__)

# Sentinel values for missing strings and missing IDs or counts in the silver layer and downstream.
UNKNOWN_TEXT = "Na"
UNKNOWN_ID = 0

LINEAGE_SCHEMA = (
    StructType()
    .add("ingestion_timestamp", TimestampType())
    .add("source_table", StringType())
)


class MissingColumnError(ValueError):
    """Raised when a required column is missing from the input and has no default."""


def select_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Equivalent to ``df.select(*columns)``, but makes one JVM call instead of several per column."""
    return (
        df
        if list(columns) == df.columns
        else df.selectExpr(*[f"`{name}`" for name in columns])
    )


def stamp_lineage(
    df: DataFrame, source_table: str, ingested_at: dt.datetime | None = None
) -> DataFrame:
    """Add or replace the lineage columns. ``ingested_at`` defaults to the query's current timestamp."""
    timestamp = current_timestamp() if ingested_at is None else lit(ingested_at)
    return df.withColumns(
        {"ingestion_timestamp": timestamp, "source_table": lit(source_table)}
    )


def fill_nulls_by_type(df: DataFrame) -> DataFrame:
    """Fill nulls in string and integer columns, including keys. Double and date columns are left unchanged."""
    defaults = {
        StringType(): UNKNOWN_TEXT,
        IntegerType(): UNKNOWN_ID,
        LongType(): UNKNOWN_ID,
    }
    return df.fillna(
        {
            field.name: defaults[field.dataType]
            for field in df.schema
            if field.dataType in defaults
        }
    )


def default_missing_columns(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add the columns in ``defaults`` that are missing from ``df``, logging a warning for each."""
    missing = {
        name: value for name, value in defaults.items() if name not in df.columns
    }
    for name in missing:
        log.warning("column %s is absent and gets its default", name)
    return df.withColumns(missing) if missing else df


def require_columns(df: DataFrame, *columns: str) -> None:
    """Raise :class:`MissingColumnError` if any of ``columns`` is missing from ``df``."""
    if missing := [name for name in columns if name not in df.columns]:
        raise MissingColumnError(
            f"no default for the absent columns {', '.join(missing)}"
        )


def try_cast_column(df: DataFrame, name: str, data_type: DataType) -> Column:
    """Cast column ``name`` to ``data_type``, returning null for values that cannot be cast."""
    require_columns(df, name)
    return safe_cast(df.schema[name], data_type)


def cast_with_default(df: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Cast columns to the given numeric types, replacing nulls and failed casts with 0."""
    casts = {
        name: coalesce(try_cast_column(df, name, data_type), lit(0))
        for name, data_type in types.items()
    }
    return df.withColumns(casts) if casts else df


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match ``schema``."""
    require_columns(df, *schema.names)
    casts = {
        field.name: try_cast_column(df, field.name, field.dataType)
        for field in schema
        if df.schema[field.name].dataType != field.dataType
    }
    return select_columns(df.withColumns(casts) if casts else df, *schema.names)


def select_and_rename(df: DataFrame, *columns: str, **aliases: str) -> DataFrame:
    """Select ``columns`` unchanged, followed by columns renamed with ``new_name="old_name"`` pairs."""
    return df.selectExpr(
        *[f"`{name}`" for name in columns],
        *[f"`{old}` AS `{new}`" for new, old in aliases.items()],
    )
