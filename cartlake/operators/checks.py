"""Declarative ``unique`` and ``not_null`` data quality checks."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    posexplode,
    when,
)
from pyspark.sql.types import IntegralType

from cartlake.config import Check
from cartlake.operators.joins import union_by_name

_COUNTERS_PER_ROW = 8


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the ``unique`` check's failures: each duplicated non-null value with its ``row_count``."""
    return _value_counts(df.filter(col(column).isNotNull()), column).filter(
        col("row_count") > 1
    )


def find_null_rows(df: DataFrame, column: str) -> DataFrame:
    """Return the rows that fail the ``not_null`` check."""
    return df.filter(col(column).isNull())


def run_checks(tables: Mapping[str, DataFrame], checks: Iterable[Check]) -> DataFrame:
    """Return one row per check: ``table_name``, ``column_name``, ``check_name``, ``failures``, ``passed``.

    Failures are reported rather than raised, so every check runs. Checks on the same column share a scan.
    """
    checks_by_column = defaultdict(list)
    for check in checks:
        checks_by_column[check.table, check.column].append(check.name)
    report = union_by_name(
        _count_failures(tables[table], column, check_names).select(
            lit(table).alias("table_name"), lit(column).alias("column_name"), "*"
        )
        for (table, column), check_names in checks_by_column.items()
    )
    return report.withColumn("passed", col("failures") == 0)


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return each value's ``row_count``. Counters for consecutive integers are packed into one shuffle row."""
    value = col(column)
    data_type = df.select(column).schema[0].dataType
    if not isinstance(data_type, IntegralType):
        return df.groupBy(column).agg(count("*").alias("row_count"))
    start = value.bitwiseAND(-_COUNTERS_PER_ROW)
    offset = coalesce(value.bitwiseAND(_COUNTERS_PER_ROW - 1), lit(0))
    counters = array(*[count_if(offset == index) for index in range(_COUNTERS_PER_ROW)])
    return (
        df.groupBy(start.alias("start"))
        .agg(counters.alias("counters"))
        .select("start", posexplode("counters").alias("offset", "row_count"))
        .filter(col("row_count") > 0)
        .select(
            (col("start") + col("offset")).cast(data_type).alias(column), "row_count"
        )
    )


def _count_failures(df: DataFrame, column: str, check_names: list[str]) -> DataFrame:
    values = df.select(col(column).alias("value"))
    is_null = isnull("value")
    row_count = col("row_count")
    if "unique" in check_names:
        totals = _value_counts(values, "value").agg(
            count_if(~is_null & (row_count > 1)).alias("unique"),
            coalesce(F.sum(when(is_null, row_count)), lit(0)).alias("not_null"),
        )
    else:
        totals = values.agg(count_if(is_null).alias("not_null"))
    return totals.unpivot([], check_names, "check_name", "failures")
