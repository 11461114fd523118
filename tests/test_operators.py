"""Test the generic operators against plain Python references, including hot keys and nulls."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id, when, xxhash64

from cartlake.config import Check
from cartlake.operators import calendars, checks, joins, ordered, skew
from cartlake.operators.as_of import join_as_of
from cartlake.operators.dedup import dedup_by_key
from cartlake.operators.keys import KeySet
from tests.helpers import column, day, executed_plan, create_df, values


def largest_task_share(df):
    sizes = column(df.groupBy(spark_partition_id()).count(), "count")
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("partitions", [1, 5])
def test_dedup_is_deterministic_across_partitionings(spark, partitions):
    old, new = day("2023-01-01"), day("2023-01-02")
    versions = [
        (1, "a", 0, old),
        (1, None, 0, new),
        (1, "c", 1, new),
        (1, "b", None, new),
        (1, "b", 2, new),
    ]
    versions += [(1, "", 0, None), (None, None, None, old), (None, None, None, old)]
    random.Random(partitions).shuffle(versions)
    df = create_df(spark, "k long, s string, n int, at date", *versions).repartition(
        partitions
    )
    deduped = dedup_by_key(df, "k", newest="at")
    assert (
        values(deduped)
        == values(dedup_by_key(deduped, "k", newest="at"))
        == [(None, None, None, old), (1, "b", 2, new)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_when_plain_join_does_not(cramped, how):
    key = when(col("id") % 3 == 0, 0).when(col("id") % 50 != 1, col("id") % 700)
    fact_df = cramped.range(20_000, numPartitions=8).select(
        key.alias("k"), xxhash64("id").alias("v")
    )
    dim_df = (
        cramped.range(1000)
        .groupBy((col("id") % 500).alias("k"))
        .agg(F.max("id").alias("w"))
    )
    plain_join_df, skew_join_df = (
        joined.groupBy("k").agg(F.count("*"), *map(F.max, joined.columns))
        for joined in (
            fact_df.join(dim_df, "k", how),
            joins.skew_join(fact_df, dim_df, "k", how),
        )
    )
    assert "skew=true" not in executed_plan(plain_join_df)
    assert "skew=true" in executed_plan(skew_join_df)
    assert values(skew_join_df) == values(plain_join_df)


def test_skew_join_widens_integer_keys_and_rejects_incompatible_types(spark):
    int_key_df = create_df(spark, "k int", (1,), (2,))
    assert values(
        joins.skew_join(int_key_df, create_df(spark, "k long, v int", (1, 5)), "k")
    ) == [(1, 5)]
    with pytest.raises(TypeError, match="cannot join"):
        joins.skew_join(int_key_df, create_df(spark, "k string", ("1",)), "k")


def test_small_key_set_filters_large_table_without_shuffle(cramped):
    large_df = cramped.range(10_000)
    batch = create_df(cramped, "id long", (3,), (3,), (None,), (10_001,))
    matched = KeySet.of(batch, "id").keep(large_df)
    assert values(matched) == [(3,)]
    assert "hashpartitioning" not in executed_plan(matched)
    assert not KeySet.of(batch.selectExpr("string(id) AS id"), "id").is_broadcast


def test_key_set_respects_broadcast_limit_and_ranges_exclude_gaps(spark):
    session = spark.newSession()
    session.conf.set("spark.cartlake.keyBroadcastBytes", "3200")
    assert [
        KeySet.stored(session.range(count), "id").is_broadcast for count in (100, 101)
    ] == [True, False]
    target_ids = [-5, 0, *range(1000, 50_000, 2000), *range(90_000, 90_500)]
    candidate_ids = column(
        spark.range(-9, 100_000).filter(
            KeySet.of(create_df(spark, "id long", *zip(target_ids)), "id").ranges
        ),
        "id",
    )
    assert set(target_ids) <= set(candidate_ids) and len(candidate_ids) < 10_000
    assert (
        spark.range(9)
        .filter(KeySet.of(create_df(spark, "id long", (None,)), "id").ranges)
        .isEmpty()
    )


def test_as_of_join_matches_each_event_to_effective_version(cramped):
    rng = random.Random(9)
    days = [day("1969-06-01") + dt.timedelta(offset) for offset in range(0, 700, 16)]
    versions = [
        (key, start, rng.random())
        for key in (None, 1, 2, 3)
        for start in rng.sample(days[5:-9], key or 20)
    ]
    versions += [(4, start, rng.random()) for start in days[2:30]]
    events = [
        (key, event_date)
        for key in (None, 1, 2, 3, 4, 5)
        for event_date in (None, day("9999-12-31"), *days)
    ]

    def get_effective_version(key, event_date):
        candidates = [
            version[1:]
            for version in versions
            if key and event_date and version[0] == key and version[1] <= event_date
        ]
        return max(candidates, default=(None, None))

    inputs = create_df(cramped, "k long, on date", *events), create_df(
        cramped, "k long, start date, v double", *versions
    )
    joined = values(join_as_of(*inputs, "k", "on", "start"))
    assert sorted(joined, key=repr) == sorted(
        ((*event, *get_effective_version(*event)) for event in events), key=repr
    )


def test_salted_child_join_matches_plain_join_and_balances_partitions(cramped):
    child_counts = {
        1: (120, 90),
        2: (60, 0),
        3: (1, 50),
        4: (2, 3),
        5: (0, 40),
        6: (30, 2),
        7: (30, 30),
    }
    parents = create_df(cramped, "k long", *[(key,) for key in range(7)])
    items = create_df(
        cramped,
        "k long, i int",
        *[(k, i) for k, (count, _) in child_counts.items() for i in range(count)],
    )
    payments = create_df(
        cramped,
        "k long, p int",
        *[(k, p) for k, (_, count) in child_counts.items() for p in range(count)],
    )
    salt_grid = joins.compute_salt_grid(items, payments, "k")
    joined = joins.join_children(parents, items, payments, "k", salt_grid)
    assert values(joined) == values(
        parents.join(items, "k").join(payments, "k", "left")
    )
    assert 4 not in column(salt_grid, "k")
    assert largest_task_share(joined) < 0.5


def test_uniform_data_is_not_salted(spark):
    df = spark.range(50_000).select((col("id") % 10_000).alias("k"))
    assert joins.compute_salt_grid(df, df, "k") is None
    assert skew.find_hot_groups(df, "k") is None


@pytest.mark.parametrize("keys", [[], ["k"]], ids=["whole table", "groups"])
@pytest.mark.parametrize("most_hot_groups", [1, 10])
def test_running_aggregates_accumulate_across_slices(
    cramped, monkeypatch, keys, most_hot_groups
):
    monkeypatch.setattr(skew, "MAX_HOT_GROUPS", most_hot_groups)
    rng = random.Random(3)
    data = [
        (rng.choice([None, 1, 1, rng.randrange(400)]), n, rng.choice([None, -5, 2, n]))
        for n in range(3000)
    ]
    df = create_df(cramped, "k int, n int, v long", *data)

    def get_group_key(row):
        return repr(row[0]) if keys else ""

    sums, maxima, totals = {}, {}, {}
    for group_key, group_rows in groupby(
        sorted(data, key=lambda row: (get_group_key(row), -row[1])), get_group_key
    ):
        seen = []
        for _, n, v in group_rows:
            sums[n], maxima[n] = sum(seen), max(seen, default=None)
            seen += [] if v is None else [v]
        totals[group_key] = sum(seen)
    preceding_sums_df = ordered.add_preceding_sums(df, keys, [desc("n")], out=col("v"))
    assert dict(values(preceding_sums_df, "n", "out")) == sums
    assert (
        dict(
            values(
                ordered.add_preceding_max(df, keys, [desc("n")], out=col("v")),
                "n",
                "out",
            )
        )
        == maxima
    )
    assert "_slice" in executed_plan(preceding_sums_df)
    group_sums_df = ordered.add_group_sums(
        df, keys, ["n"], before={}, overall={"out": col("v")}
    )
    assert dict(values(group_sums_df, "n", "out")) == {
        row[1]: totals[get_group_key(row)] for row in data
    }


def test_exact_percentiles_use_nearest_rank(cramped):
    rng = random.Random(4)
    groups = {
        "one": [7],
        "ties": [1, 1, 1, 2],
        "hot": [rng.randrange(-900, 900) for _ in range(3000)],
    }
    df = create_df(
        cramped,
        "k string, v int",
        *[(k, v) for k, group_values in groups.items() for v in group_values],
    )
    percentiles = [1, 25, 75, 99, 100]
    expected = [
        (k, len(v), *[sorted(v)[math.ceil(p * len(v) / 100) - 1] for p in percentiles])
        for k, v in groups.items()
    ]
    assert values(ordered.exact_percentiles(df, ["k"], "v", percentiles)) == sorted(
        expected
    )


def test_all_checks_are_reported_when_some_fail(spark):
    df = create_df(
        spark, "a int, b int", (1, 1), (1, None), (1, 2), (None, 3), (None, 4)
    )
    check_specs = [
        Check(*name.split("."))
        for name in ("t.a.unique", "t.a.not_null", "t.b.not_null", "u.b.unique")
    ]
    assert values(checks.run_checks({"t": df, "u": df}, check_specs)) == [
        ("t", "a", "not_null", 2, False),
        ("t", "a", "unique", 1, False),
        ("t", "b", "not_null", 1, False),
        ("u", "b", "unique", 0, True),
    ]


def test_calendar_has_one_row_per_day_in_range(cramped):
    date_ids = column(
        calendars.calendar_between(cramped, day("2024-01-01"), day("2024-12-31")),
        "date_id",
    )
    assert (len(set(date_ids)), len(date_ids), date_ids[0], date_ids[-1]) == (
        366,
        366,
        20240101,
        20241231,
    )
    assert calendars.calendar_between(
        cramped, day("2024-01-02"), day("2024-01-01")
    ).isEmpty()
