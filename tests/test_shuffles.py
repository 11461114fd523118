"""Test shuffle and write behavior when tables and key sets are too large to broadcast."""

from __future__ import annotations

import datetime as dt
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from cartlake.catalog import QUERIES
from cartlake.config import Check
from cartlake.models import recommendations
from cartlake.operators import checks, joins, merge
from cartlake.operators.baskets import Baskets
from cartlake.operators.common_rows import DeferredLookup
from cartlake.operators.keys import KEY_BROADCAST_BYTES, KeySet
from cartlake.plans import star
from cartlake.plans.silver import clean, store_silver
from cartlake.quality import quarantine
from cartlake.reports import revenue
from cartlake.shop import SILVER
from cartlake.sources import landing_lines
from cartlake.sources.tables import DatedTable, Table
from tests.helpers import (
    day,
    create_df,
    raw,
    recorded_shuffles,
    get_shuffle_columns,
    values,
)


@pytest.fixture
def large(spark):
    """Return a session with automatic broadcast joins disabled and key broadcasts limited to ten keys."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(KEY_BROADCAST_BYTES, "320")
    return session


def filter_fact_shuffles(shuffles):
    return [
        columns for columns in shuffles if {"product_name", "customer_email"} <= columns
    ]


def test_change_feed_does_not_shuffle_value_columns(spark):
    schema = "k int, a string, b string, x double, list array<int>"
    unchanged_rows = [(1, "u", None, float("nan"), [1, None]), (1, "v", "w", 1.0, None)]
    row_pairs = {
        2: (("u", None, 0.0, None), (None, "u", 0.0, None)),
        3: (("uv", "w", 0.0, None), ("u", "vw", 0.0, None)),
        4: (("u", "v", 0.0, [None, 1]), ("u", "v", 0.0, [1, None])),
        5: (("u", "v", 0.0, None), ("u", "v", -0.0, None)),
    }
    snapshots = [
        create_df(
            spark,
            schema,
            *unchanged_rows,
            *[(key, *pair[side]) for key, pair in row_pairs.items()] * 2,
        )
        for side in (0, 1)
    ]
    feed = merge.compute_change_feed(*snapshots, "k")
    assert get_shuffle_columns(feed) and not [
        columns for columns in get_shuffle_columns(feed) if "a" in columns
    ]
    assert values(feed) == [(key, "update", 2, 2) for key in (2, 3, 4)]


def test_drift_report_does_not_rescan_raw_data_or_shuffle_fact_rows(
    spark, awkward_shop
):
    report = QUERIES["fact_drift_report"](spark, awkward_shop, earlier_runs=())
    assert not [file for file in report.inputFiles() if "/raw_" in file]
    assert not filter_fact_shuffles(get_shuffle_columns(report))


def test_large_key_set_merges_by_month_without_shuffling_retained_rows(large, tmp_path):
    schema = "k long, on date, v string"
    table = DatedTable(large, str(tmp_path), "on")
    rows = {
        key: (key, dt.date(2023, 1 + key % 4, 1 + key % 9), "old") for key in range(60)
    }
    table.replace(create_df(large, schema, *rows.values()))
    updates = {key: (key, None, "new") for key in range(20)}
    with recorded_shuffles() as shuffles:
        merge.merge_by_key(
            table, create_df(large, schema, *updates.values()), "k", arranged=True
        )
    assert not [columns for columns in shuffles if "v" in columns]
    assert values(table.read()) == sorted((rows | updates).values())

    # The null-date rows alone now exceed the key broadcast limit, and partitioning is about to go from monthly to daily.
    large.conf.set("spark.cartlake.dayPartitionBytes", "0")
    table = DatedTable(large, str(tmp_path), "on")
    restated_rows = [rows[key] for key in range(25)]
    feed = merge.restate(
        table,
        KeySet.of(large.range(40).toDF("k"), "k"),
        create_df(large, schema, *restated_rows),
        arranged=True,
    )
    assert values(feed.groupBy("change_type").count()) == [
        ("delete", 15),
        ("update", 20),
    ]
    assert values(table.read()) == [
        *restated_rows,
        *[rows[key] for key in range(40, 60)],
    ]


def test_large_key_set_reads_stored_rows_without_shuffling_them(large, tmp_path):
    table = DatedTable(large, str(tmp_path), "on")
    rows = [(key, dt.date(2023, 1 + key % 4, 1), "stored") for key in range(60)]
    table.replace(create_df(large, "id long, on date, v string", *rows))
    with recorded_shuffles() as shuffles:
        matched = merge.read_rows_by_key(table, KeySet.of(large.range(44, 500), "id"))
    assert not [
        columns for columns in shuffles + get_shuffle_columns(matched) if "v" in columns
    ]
    assert values(matched) == rows[44:]
    assert merge.read_rows_by_key(
        table, KeySet.of(large.range(100, 500), "id")
    ).isEmpty()


def test_segmentation_does_not_shuffle_per_customer_candidates(large):
    purchases = (
        large.range(600)
        .selectExpr("id % 100 AS customer_id", "pmod(hash(id), 40) AS item")
        .distinct()
    )
    with recorded_shuffles() as shuffles:
        result = recommendations.segment_by_purchases(purchases, segments=128, passes=1)
    assert not [columns for columns in shuffles if {"customer_id", "option"} <= columns]
    large.conf.set("spark.cartlake.hotGroupRows", "5")
    assert values(result) == values(
        recommendations.segment_by_purchases(purchases, segments=128, passes=1)
    )


def test_skew_join_has_low_shuffle_overhead(large):
    def measure_shuffle_bytes(df):
        df.collect()
        stages = (
            df._jdf.queryExecution()
            .executedPlan()
            .context()
            .stageCache()
            .values()
            .toList()
        )
        metrics = [stages.apply(i).shuffle().metrics() for i in range(stages.size())]
        return sum(
            stage_metrics.apply("shuffleBytesWritten").value()
            for stage_metrics in metrics
        )

    left = large.range(100_000)
    right = large.range(99_990, 200_000)
    assert measure_shuffle_bytes(
        joins.skew_join(left, right, "id")
    ) < 1.4 * measure_shuffle_bytes(left.join(right, "id"))


@pytest.mark.parametrize("orphans", [3, 30])
def test_quarantine_shuffles_rows_only_when_orphans_exceed_broadcast_limit(
    large, tmp_path, orphans
):
    drop_date = "2023-01-01"
    order_rows = [(key, drop_date, 1, 1.0, drop_date) for key in (None, *range(40))]
    orders = raw(large, "orders", *order_rows, (40, drop_date, None, 1.0, drop_date))
    order_ids = [*range(40 + orphans), None]
    payments = raw(
        large,
        "payments",
        *[
            (key, order_id, drop_date, 1.0, drop_date)
            for key, order_id in enumerate(order_ids)
        ],
    )
    with recorded_shuffles() as shuffles:
        valid_df = quarantine.validate(payments, "payments", orders, str(tmp_path))
    assert any(
        "payment_amount" in columns
        for columns in shuffles + get_shuffle_columns(valid_df)
    ) == (orphans > 10)
    assert values(valid_df) == values(payments.filter("order_id < 40"))
    quarantined_rows = values(
        Table(large, f"{tmp_path}/payments").read(), "payment_id", "reason"
    )
    assert quarantined_rows == [
        (key, quarantine.ORPHAN_REASON) for key in range(40, len(order_ids))
    ]


def test_page_rank_edge_shuffle_count_is_independent_of_iterations(large):
    basket_items = (
        large.range(90)
        .selectExpr("id % 30 AS basket", "CAST(pmod(hash(id), 12) AS long) AS item")
        .distinct()
    )
    baskets = Baskets(basket_items)

    def run_page_rank(iterations, broadcast_bytes):
        large.conf.set(KEY_BROADCAST_BYTES, broadcast_bytes)
        with recorded_shuffles() as shuffles:
            ranks = baskets.page_rank(iterations, 0.85)
        return sum(
            "share" in columns for columns in shuffles + get_shuffle_columns(ranks)
        ), dict(values(ranks, "item", "score"))

    (baseline_shuffle_count, _), (_, expected) = run_page_rank(1, "320"), run_page_rank(
        3, "0"
    )
    for broadcast_bytes in ("320", "32000"):
        assert run_page_rank(3, broadcast_bytes) == (
            baseline_shuffle_count,
            pytest.approx(expected, rel=1e-12),
        )


def max_shuffle_row_count(df):
    """Execute ``df`` and return the number of rows written by its largest shuffle."""
    df.collect()
    stages = (
        df._jdf.queryExecution().executedPlan().context().stageCache().values().toList()
    )
    metrics = [
        stages.apply(i).plan().metrics().get("shuffleRecordsWritten")
        for i in range(stages.size())
    ]
    return max(
        (metric.get().value() for metric in metrics if metric.isDefined()), default=0
    )


@pytest.fixture
def written(monkeypatch):
    """Record every DataFrame written to Parquet."""
    original_parquet = DataFrameWriter.parquet
    written_dfs = []

    def write_and_record(self, *args, **kwargs):
        original_parquet(self, *args, **kwargs)
        written_dfs.append(self._df)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record)
    return written_dfs


@pytest.mark.parametrize("broadcast_bytes", ["0", "48", "320"])
def test_large_key_set_lookup_is_exact_for_any_prefilter_size(large, broadcast_bytes):
    large.conf.set(KEY_BROADCAST_BYTES, broadcast_bytes)
    keys = KeySet.of(create_df(large, "k int", *zip([None, *range(-90, 90, 3)])), "k")
    df = create_df(large, "k long", *zip([None, 2**40, *range(-100, 100)] * 2))
    assert values(keys.find(df)) == values(keys.keep(df))
    assert values(keys.omit(df)) == values(keys.drop(df))


def test_filter_to_sparse_orders_prunes_child_rows_without_shuffle(large):
    children = large.range(9000).selectExpr("id div 3 AS order_id")
    silver = {
        "orders": large.range(3000).toDF("order_id"),
        "order_items": children,
        "payments": children,
    }
    rebuild_keys = KeySet.of(large.range(0, 3000, 30).toDF("order_id"), "order_id")
    filtered = star.filter_to_orders(silver, rebuild_keys)
    for name in ("order_items", "payments"):
        assert not get_shuffle_columns(filtered[name])
        assert (
            rebuild_keys.keep(filtered[name]).count() == 300
            and filtered[name].count() < 2500
        )


@pytest.mark.parametrize(
    ("data_type", "limit"), [("long", 2**63), ("int", 2**31), ("byte", 2**7)]
)
def test_duplicate_check_buckets_adjacent_ids_and_counts_exactly(
    large, data_type, limit
):
    assert (
        max_shuffle_row_count(
            checks.find_duplicate_values(large.range(0, 8000, 1, 2), "id")
        )
        == 1000
    )
    counts = {-limit: 2, -9: 1, -8: 3, -1: 2, 0: 2, 1: 1, 7: 5, 8: 2, limit - 1: 2}
    df = create_df(
        large,
        f"id {data_type}",
        *zip([None] * 3),
        *[(key,) for key in counts for _ in range(counts[key])],
    )
    duplicates = checks.find_duplicate_values(df, "id")
    assert values(duplicates) == [
        (key, count) for key, count in counts.items() if count > 1
    ]
    assert duplicates.dtypes[0] == df.dtypes[0]
    report = checks.run_checks(
        {"t": df}, [Check("t", "id", name) for name in ("unique", "not_null")]
    )
    assert values(report, "check_name", "failures") == [("not_null", 3), ("unique", 7)]


def test_deferred_lookup_does_not_shuffle_hot_key_rows(large):
    dim_rows = [
        (1, "twice"),
        (2, None),
        (None, "no key"),
        *[(key, f"name {key}") for key in (1, *range(10, 900, 10))],
    ]
    dim_df = create_df(large, "k long, name string", *dim_rows)
    fact_df = large.range(1000).selectExpr(
        "id", "IF(id % 10 = 0, nullif(id, 0), 1 + id % 2) AS k"
    )
    lookup = DeferredLookup.of(dim_df, "k", fact_df, 1000)
    result = lookup.look_up_common(lookup.look_up_rare(fact_df))
    assert max_shuffle_row_count(result) <= 100
    assert values(result) == values(joins.lookup(fact_df, dim_df, "k"))


def test_cube_shuffles_at_most_one_row_per_order_and_category(large):
    orders = large.range(2000).selectExpr(
        "id AS order_id", "DATE '2023-01-01' AS order_date"
    )
    items = large.range(4000).selectExpr(
        "id div 2 AS order_id", "id % 3 AS product_id", "1 quantity", "1D item_total"
    )
    products = create_df(
        large, "product_id long, category string", (0, "toys"), (1, "toys")
    )
    cube = revenue.cube(
        orders, items, products, clean(SILVER["dates"], raw(large, "dates"))
    )
    assert max_shuffle_row_count(cube) <= 4000
    counts = set(values(cube, "product_category", "line_count", "order_count"))
    assert counts == {
        ("ALL", 4000, 2000),
        ("toys", 2667, 2000),
        ("UNKNOWN", 1333, 1333),
    }


def test_store_silver_avoids_shuffling_most_non_duplicate_facts(
    large, written, tmp_path
):
    initial_rows = [(key, key // 3, 1, 1, 2.0, "2023-01-01") for key in range(4000)]
    updates = [
        (key or None, 7, None, 1, price, "2023-01-02")
        for key in range(0, 4000, 200)
        for price in (8.0, 9.0)
    ]
    spec = SILVER["order_items"]
    bronze = raw(large, "order_items", *initial_rows, *updates, initial_rows[1])
    items = store_silver(large, {"order_items": bronze}, str(tmp_path))["order_items"]
    assert (
        max(max_shuffle_row_count(df) for df in written if get_shuffle_columns(df))
        < 800
    )
    assert values(items, *spec.schema.names) == values(
        clean(spec, bronze), *spec.schema.names
    )
