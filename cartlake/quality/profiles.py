"""Duplicate key detection and column profiling for the raw tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    isnotnull,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import IntegralType, NumericType, StructField

from cartlake.operators.joins import union_by_name
from cartlake.sources.scratch import create_local_dataframe


def find_duplicate_keys(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Return each duplicate key with its number of distinct ``versions`` (1 means exact duplicates)."""
    data_columns = [name for name in df.columns if name != "drop_date"]
    versions = (
        df.filter(isnotnull(key))
        .groupBy(*data_columns)
        .agg(
            F.count("*").alias("row_count"),
            F.min("drop_date").alias("first_drop"),
            F.max("drop_date").alias("last_drop"),
        )
    )
    key_stats = versions.groupBy(
        lit(table_name).alias("table_name"), col(key).alias("key_value")
    ).agg(
        F.sum("row_count").alias("row_count"),
        F.count("*").alias("versions"),
        F.min("first_drop").alias("first_drop"),
        F.max("last_drop").alias("last_drop"),
    )
    return key_stats.filter(col("row_count") > 1).withColumn(
        "key_value", col("key_value").cast("string")
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's null count, exact distinct count, top value count, and range or max length.

    Each table is scanned once, and values are pre-aggregated before the only large shuffle.
    """
    spark = next(iter(tables.values())).sparkSession
    columns = [
        (table_name, column)
        for table_name, df in tables.items()
        for column in df.columns
    ]
    unpivoted = union_by_name(
        df.select(
            inline(
                array(
                    *[
                        _to_typed_struct(field, columns.index((table_name, field.name)))
                        for field in df.schema
                    ]
                )
            )
        )
        for table_name, df in tables.items()
    )
    is_not_null = isnotnull("whole") | isnotnull("number") | isnotnull("text")
    count = col("count")
    numeric_value = coalesce("number", col("whole").cast("double"))
    count_metrics = {
        "row_count": F.sum(count),
        "null_count": F.sum(when(~is_not_null, count)),
        "distinct_count": count_if(is_not_null),
        "top_count": F.max(when(is_not_null, count)),
    }
    range_metrics = {
        "min_number": F.min(numeric_value),
        "max_number": F.max(numeric_value),
        "max_length": F.max(length("text")),
    }
    agg_exprs = [
        metric.alias(name) for name, metric in (count_metrics | range_metrics).items()
    ]
    profiles = (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .groupBy("position")
        .agg(*agg_exprs)
    )
    indexed_columns = [(position, *column) for position, column in enumerate(columns)]
    columns_df = create_local_dataframe(
        spark, indexed_columns, "position int, table_name string, column_name string"
    )
    return (
        columns_df.join(profiles, "position", "left")
        .fillna(0, list(count_metrics))
        .drop("position")
    )


def _to_typed_struct(field: StructField, position: int) -> Column:
    """Wrap a value in a struct with one field per type, so large ids do not lose precision and collide."""
    field_types = {"whole": "long", "number": "double", "text": "string"}
    target_field = "text"
    if isinstance(field.dataType, NumericType):
        target_field = "whole" if isinstance(field.dataType, IntegralType) else "number"
    values = [
        (col(field.name) if name == target_field else lit(None)).cast(dtype).alias(name)
        for name, dtype in field_types.items()
    ]
    return struct(lit(position).alias("position"), *values)
