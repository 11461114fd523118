"""Test silver layer cleaning and maintenance. All customer data is synthetic."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql.functions import unix_seconds

from cartlake.config import Config, TableKind
from cartlake.functions.money import to_cents, sum_money
from cartlake.operators.cleaning import MissingColumnError, stamp_lineage
from cartlake.plans import customers
from cartlake.plans.runs import JobFailed, Run
from cartlake.plans.silver import clean, run_silver
from cartlake.shop import SILVER, Shop
from cartlake.sources.tables import Table, read_layer_table
from tests.helpers import column, day, create_df, write_landing_files, raw, values

DROP_DATE = "2024-01-01"


def test_names_are_filled_split_and_title_cased(spark):
    expected = {
        "mary ann o'NEIL-jones": ("Mary", "Ann O'neil-jones", "Mary Ann O'neil-jones"),
        " bob lee": ("", "Bob Lee", " Bob Lee"),
        "bob ": ("Bob", "", "Bob"),
        "bob  lee": ("Bob", " Lee", "Bob  Lee"),
        "иван ŁÜM": ("Иван", "Łüm", "Иван Łüm"),
        None: ("Na", None, "Na"),
    }
    df = raw(
        spark,
        "customers",
        *[(n, name, None, None, DROP_DATE) for n, name in enumerate(expected)],
    )
    cleaned = values(clean(SILVER["customers"], df))
    assert [row[1:6] for row in cleaned] == [
        (*parts, "na", None) for parts in expected.values()
    ]


def test_null_ids_default_to_zero_and_are_deduplicated(spark):
    df = raw(
        spark,
        "orders",
        (None, "bad", None, None, DROP_DATE),
        (None, "2023-01-02", 4, 1.0, "2023-01-02"),
    )
    assert values(clean(SILVER["orders"], df), *SILVER["orders"].schema.names) == [
        (0, None, 0, 0.0)
    ]


def test_null_price_is_preserved_for_products_and_zero_filled_for_items(spark):
    assert column(
        clean(
            SILVER["products"], raw(spark, "products", (1, "A", "B", None, DROP_DATE))
        ),
        "price",
    ) == [None]
    assert column(
        clean(
            SILVER["order_items"],
            raw(spark, "order_items", (1, 1, 1, 2, None, DROP_DATE)),
        ),
        "price",
    ) == [0.0]


def test_each_distinct_invalid_date_string_yields_a_null_date(spark):
    df = raw(
        spark,
        "dates",
        *[
            (1, text, "Friday", "May", 2023, DROP_DATE)
            for text in ("soon", "soon", "later", None)
        ],
    )
    assert column(clean(SILVER["dates"], df), "date") == [None] * 3


def test_missing_quantity_and_price_default_with_a_warning(spark, caplog):
    df = create_df(
        spark,
        "order_item_id int, order_id long, product_id long, colour string",
        (1, 2, 3, "red"),
    )
    cleaned = clean(SILVER["order_items"], df)
    assert values(cleaned.drop("ingestion_timestamp")) == [
        (1, 2, 3, 0, 0.0, 0.0, "order_items")
    ]
    assert dict(cleaned.dtypes)["order_item_id"] == "bigint"
    assert [
        record.args for record in caplog.records if record.levelname == "WARNING"
    ] == [("quantity",), ("price",)]


@pytest.mark.parametrize("absent", ["customer_id", "email"])
def test_missing_column_without_default_raises(spark, absent):
    with pytest.raises(MissingColumnError, match=absent):
        clean(SILVER["customers"], raw(spark, "customers").drop(absent))


def test_config_defines_schema_for_existing_and_new_tables(spark):
    schemas = {
        "orders": {"channel": "string", "order_id": "integer"},
        "returns": {"note": "string", "on": "date"},
    }
    specs = Config({"silver_facts": schemas}).silver(TableKind.FACT)
    orders = create_df(
        spark,
        "order_id long, total_amount double, channel string",
        (1, 9.0, "app"),
        (1, 2.0, "web"),
    )
    assert values(clean(specs["orders"], orders).drop("ingestion_timestamp")) == [
        ("web", 1, "orders")
    ]
    returns = create_df(spark, "on string, note string", *[("2024-01-01", None)] * 2)
    assert (
        values(clean(specs["returns"], returns), "note", "on")
        == [("Na", day("2024-01-01"))] * 2
    )


def test_dimensions_keep_ingestion_timestamp_and_facts_use_run_timestamp(
    spark, tmp_path
):
    ingested_at, run_started_at = (
        dt.datetime.fromtimestamp(seconds, dt.UTC) for seconds in (1000, 2000)
    )
    for name, row in {
        "products": (1, "a", "b", 1.0, DROP_DATE),
        "orders": (1, None, 1, 1.0, DROP_DATE),
    }.items():
        Table(spark, f"{tmp_path}/bronze/{name}").replace(
            stamp_lineage(raw(spark, name, row), name, ingested_at)
        )
    for kind in TableKind:
        run_silver(
            spark,
            f"{tmp_path}/bronze",
            f"{tmp_path}/silver",
            kind,
            run=Run(started_at=run_started_at),
        )
    silver_dfs = [
        read_layer_table(spark, f"{tmp_path}/silver", name)
        for name in ("products", "orders")
    ]
    assert [
        df.select(unix_seconds("ingestion_timestamp")).first()[0] for df in silver_dfs
    ] == [1000, 2000]


def test_empty_and_corrupt_bronze_tables_leave_silver_unchanged(spark, tmp_path):
    bronze = f"{tmp_path}/bronze"
    silver = f"{tmp_path}/silver"
    Table(spark, f"{silver}/orders").replace(spark.range(5))
    Table(spark, f"{bronze}/orders").replace(raw(spark, "orders"))
    write_landing_files(
        tmp_path,
        {"bronze/order_items/part-0.parquet": "corrupted on purpose for the test"},
    )
    Table(spark, f"{bronze}/payments").replace(
        raw(spark, "payments", (1, 1, None, 1.0, DROP_DATE))
    )
    with pytest.raises(JobFailed) as exc_info:
        run_silver(spark, bronze, silver, TableKind.FACT)
    assert [outcome.status for outcome in exc_info.value.outcomes] == [
        "skipped",
        "failed",
        "written",
    ]
    assert read_layer_table(spark, silver, "orders").count() == 5


def test_incremental_history_merge_matches_full_load(spark, awkward_shop, tmp_path):
    shop = Shop(spark, awkward_shop)
    full_table, incremental_table = (
        customers.history_table(spark, f"{tmp_path}/{name}") for name in ("a", "b")
    )
    customers.merge_history(full_table, shop.raw("customers"))
    for cutoff in (day("2023-03-08"), day("2023-09-30"), day("2023-09-30"), None):
        customers.merge_history(
            incremental_table, shop.raw_tables("customers", until=cutoff)["customers"]
        )
    assert values(incremental_table.read()) == values(full_table.read())
