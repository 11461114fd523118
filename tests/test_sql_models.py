"""Test gold tables defined as SQL models."""

from __future__ import annotations

import pytest

from cartlake.config import DEFAULT_CONFIG, Config, Model
from cartlake.plans.silver import store_silver
from cartlake.plans.sql_models import build_model
from tests.helpers import create_df, raw, values

SCHEMA = "k int, seen int"


def config_with_overrides(**overrides):
    return Config({**DEFAULT_CONFIG.document, **overrides})


@pytest.fixture(scope="module")
def silver(spark, tmp_path_factory):
    silver_dir = str(tmp_path_factory.mktemp("silver"))
    drop_date = "2024-01-01"
    orders = raw(
        spark,
        "orders",
        (1, drop_date, 7, 3.0, drop_date),
        (2, drop_date, 7, 4.0, drop_date),
    )
    items = raw(
        spark,
        "order_items",
        (1, 1, 1, 1, 1.0, drop_date),
        (2, 1, 1, 1, 2.0, drop_date),
        (3, 2, 1, 1, 4.0, drop_date),
    )
    store_silver(spark, {"orders": orders, "order_items": items}, silver_dir)
    return silver_dir


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        ({}, [(2, 9), (3, 5), (4, 6)]),
        ({"unique_key": "k"}, [(1, 5), (2, 9), (3, 5), (4, 6)]),
        ({"unique_key": "k", "high_water": "seen"}, [(1, 5), (2, 9), (4, 6)]),
    ],
    ids=["rebuilt", "merged", "past the mark"],
)
def test_rerun_respects_incremental_settings_and_full_refresh(
    spark, tmp_path, settings, expected
):
    model = Model("m", "SELECT * FROM {t}", **settings)
    second_batch = create_df(spark, SCHEMA, (2, 9), (3, 5), (4, 6))
    build_model(
        spark, model, {"t": create_df(spark, SCHEMA, (1, 5), (2, None))}, str(tmp_path)
    )
    assert (
        values(build_model(spark, model, {"t": second_batch}, str(tmp_path)).read())
        == expected
    )
    assert values(
        build_model(
            spark, model, {"t": second_batch}, str(tmp_path), full_refresh=True
        ).read()
    ) == values(second_batch)
