"""Check the scan counts, write amplification and task skew of loads using their query plans and output files."""

from __future__ import annotations

from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from cartlake.operators.keys import KeySet
from cartlake.operators.merge import merge_by_key, read_rows_by_key
from cartlake.plans import fact_loads, star
from cartlake.plans.silver import clean
from cartlake.shop import FACTS, Shop
from cartlake.sources.tables import DAY_PARTITION_BYTES, DatedTable
from tests.helpers import (
    assert_same_rows,
    day,
    create_df,
    recorded_writes,
    build_silver_tables,
    values,
)

EVE = day("2023-12-13")
ORDINARY_DAY = day("2023-12-14")


@pytest.fixture(scope="module")
def grown(spark):
    """Return a session that treats small tables as large, forcing daily partitions and key-range lookups."""
    session = spark.newSession()
    session.conf.set(DAY_PARTITION_BYTES, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    session.conf.set("spark.sql.sources.parallelPartitionDiscovery.threshold", "5000")
    return session


def count_parquet_rows(files):
    return sum(
        pq.read_metadata(str(file).removeprefix("file://")).num_rows for file in files
    )


def list_parquet_files(folders):
    return [file for folder in folders for file in Path(folder).glob("*.parquet")]


@contextmanager
def rewriting_at_most(table, rows):
    folders_before = set(table.folders())
    yield
    assert (
        0
        < count_parquet_rows(list_parquet_files(folders_before - set(table.folders())))
        <= rows
    )


def test_daily_fact_load_rewrites_few_partitions(grown, data_dir, tmp_path):
    shop = Shop(grown, str(data_dir / "sf0.1"))
    table = fact_loads.fact_table(grown, str(tmp_path))
    silver = shop.stored_silver(until=EVE)
    fact_loads.load(table, silver)
    silver |= shop.stored_silver(*FACTS, until=ORDINARY_DAY)
    # The day's corrections and payments affect orders in 56 daily partitions, which hold an eighth of the rows.
    with rewriting_at_most(table, 0.13 * table.row_count):
        fact_loads.rebuild_affected(
            table, silver, shop.raw_tables(*FACTS, after=EVE, until=ORDINARY_DAY)
        )
    assert_same_rows(
        *[
            df.drop("ingestion_timestamp").toArrow()
            for df in (table.read(), star.fact_orders(silver))
        ]
    )


def test_large_table_splits_rewritten_monthly_partitions_by_day(spark, grown, tmp_path):
    rows = [
        (key, date_str and day(date_str))
        for key, date_str in enumerate([None, "2023-01-05", "2023-02-05", "2023-02-06"])
    ]
    DatedTable(spark, str(tmp_path), "on").replace(
        create_df(spark, "k int, on date", *rows)
    )
    table = DatedTable(grown, str(tmp_path), "on")
    merge_by_key(table, create_df(grown, "k int, on date", (2, day("2023-01-09"))), "k")
    assert table.partitions == ["none", "2023-01", "2023-01-09", "2023-02-06"]
    assert table.between(day("2023-01-10"), day("2023-02-06")) == [
        "2023-01",
        "2023-02-06",
    ]
    merge_by_key(table, create_df(grown, "k int, on date", *rows), "k")
    assert values(table.read()) == rows


def test_incremental_load_scans_silver_items_and_payments_once(
    spark, awkward_shop, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    shop = Shop(session, awkward_shop)
    table = fact_loads.fact_table(session, str(tmp_path))
    fact_loads.load(table, shop.stored_silver(until=day("2023-06-30")))
    silver = shop.stored_silver()
    with recorded_writes() as plans:
        assert fact_loads.load(table, silver)
    assert [
        "".join(plans).count(f"/{name}/data-") for name in ("order_items", "payments")
    ] == [1, 1]


def test_high_fan_out_order_does_not_skew_join_or_write(spark, tmp_path):
    silver = build_silver_tables(
        spark,
        orders=[(1, "2023-01-01", 1, 1.0, "2023-01-01")],
        order_items=[(item_id, 1, 1, 1, 1.0, "2023-01-01") for item_id in range(2000)],
        payments=[
            (payment_id, 1, None, 1.0, "2023-01-01") for payment_id in range(2000)
        ],
    )
    partition_counts_df = star.fact_orders(silver).groupBy(spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count")).first()[0] <= 1_000_000
    table = fact_loads.fact_table(spark, str(tmp_path))
    assert fact_loads.load(table, silver) == 4_000_000
    assert (
        max(count_parquet_rows([file]) for file in list_parquet_files(table.folders()))
        <= 1_000_000
    )
