"""Reports on how later drops affect previously delivered rows: resends, corrections and restated revenue.

Rows are first reduced to one per key and drop, so every window partition is bounded by the number of drop dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    first,
    inline,
    isnotnull,
    lag,
    last_day,
    lit,
    struct,
    when,
)

from cartlake.config import TableSpec
from cartlake.functions.dates import month_start
from cartlake.functions.money import to_cents, from_cents
from cartlake.operators.dedup import dedup_by_key
from cartlake.plans import silver


def count_duplicates_per_drop(df: DataFrame, table: str) -> DataFrame:
    """Count each drop's new rows, rows resent from earlier drops and duplicates within the drop.

    ``is_repeated`` flags drops in which at most half the rows are new, such as a file delivered twice.
    """
    data_columns = [name for name in df.columns if name != "drop_date"]
    first_seen = F.min("drop_date").over(Window.partitionBy(*data_columns))
    distinct_df = (
        df.groupBy(*df.columns)
        .count()
        .withColumn("is_new", col("drop_date") == first_seen)
    )
    return distinct_df.groupBy(lit(table).alias("table_name"), "drop_date").agg(
        F.sum("count").alias("row_count"),
        count_if("is_new").alias("new_rows"),
        count_if(~col("is_new")).alias("resent_rows"),
        F.sum(col("count") - 1).alias("copied_rows"),
        (count_if("is_new") * 2 <= F.sum("count")).alias("is_repeated"),
    )


def count_corrections_per_column(spec: TableSpec, bronze: DataFrame) -> DataFrame:
    """Count the changes to each column's cleaned value, and the days since the key first arrived."""
    key = silver.RULES[spec.name].key
    columns = [name for name in spec.schema.names if name != key]
    key_window = Window.partitionBy(key).orderBy("drop_date")
    changed_columns = [
        when(~col(name).eqNullSafe(lag(name).over(key_window)), name)
        for name in columns
    ]
    changes = silver.deduplicate_versions(spec, bronze, "drop_date").select(
        key,
        datediff("drop_date", first("drop_date").over(key_window)).alias("age"),
        array(*changed_columns).alias("changed"),
    )
    return (
        changes.filter(col("age") > 0)
        .withColumn("column_name", explode("changed"))
        .filter(isnotnull("column_name"))
        .groupBy(lit(spec.name).alias("table_name"), "column_name")
        .agg(
            count("*").alias("corrections"),
            count_distinct(key).alias("corrected_keys"),
            avg("age").alias("avg_days_after"),
            F.max("age").alias("max_days_after"),
        )
    )


def revenue_restatements(spec: TableSpec, bronze_orders: DataFrame) -> DataFrame:
    """Return each order month's totals as of the end of every month in which they changed.

    This shows how long a month's totals keep changing. Each order version is added once and
    reversed when superseded, which avoids recomputing history for every month end.
    """

    def build_delta(version_column: str, sign: int) -> Column:
        amount = sign * to_cents(f"{version_column}.total_amount")
        month = month_start(f"{version_column}.order_date")
        return struct(
            month.alias("order_month"), lit(sign).alias("orders"), amount.alias("cents")
        )

    versions = silver.normalize_versions(spec, bronze_orders).withColumn(
        "reported_on", last_day("drop_date")
    )
    version = struct("order_date", "total_amount")
    month_end_versions = dedup_by_key(
        versions, "order_id", "reported_on", newest="drop_date"
    ).withColumns(
        {
            "new": version,
            "old": lag(version).over(
                Window.partitionBy("order_id").orderBy("reported_on")
            ),
        }
    )
    deltas = (
        month_end_versions.select(
            "reported_on", inline(array(build_delta("new", 1), build_delta("old", -1)))
        )
        .filter(isnotnull("order_month"))
        .groupBy("order_month", "reported_on")
        .agg(F.sum("orders").alias("orders"), F.sum("cents").alias("cents"))
        .filter((col("orders") != 0) | (col("cents") != 0))
    )
    cumulative_window = Window.partitionBy("order_month").orderBy("reported_on")
    return deltas.select(
        "order_month",
        "reported_on",
        F.sum("orders").over(cumulative_window).alias("order_count"),
        from_cents(F.sum("cents").over(cumulative_window)).alias("order_amount"),
        col("orders").alias("count_change"),
        from_cents("cents").alias("amount_change"),
    )
