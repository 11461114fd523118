from __future__ import annotations

import json

import pytest

from cartlake.config import DEFAULT_CONFIG, Config, ConfigError, TableKind


def test_default_config_declares_six_tables_and_twelve_checks():
    tables = ["customers", "products", "dates", "orders", "order_items", "payments"]
    assert list(DEFAULT_CONFIG.bronze()) == list(DEFAULT_CONFIG.silver()) == tables
    assert len(DEFAULT_CONFIG.checks()) == 12


def test_verbose_and_shorthand_schemas_are_equivalent(tmp_path):
    columns = [
        {"column_name": "id", "data_type": "INTEGER"},
        {"column_name": "fee", "data_type": "Float"},
    ]
    (tmp_path / "long.json").write_text(
        json.dumps({"facts": [{"table_name": "fees", "schema": columns, "owner": "x"}]})
    )
    shorthand_config = Config({"facts": {"fees": {"id": "integer", "fee": "double"}}})
    assert Config.load(tmp_path / "long.json").bronze(
        TableKind.FACT
    ) == shorthand_config.bronze(TableKind.FACT)


@pytest.mark.parametrize(
    ("document", "message"),
    [
        ({"dimensions": {}}, "no section 'facts'"),
        ({"facts": "orders"}, "must be an object"),
        ({"facts": [{"table_name": "orders"}]}, "must be an object"),
        (
            {"facts": {"orders": {"paid": "boolean"}}},
            "unknown type 'boolean' for orders.paid",
        ),
        ({"facts": {"orders": {}}}, "no columns"),
    ],
)
def test_invalid_table_definitions_are_rejected(document, message):
    with pytest.raises(ConfigError, match=message):
        Config(document).bronze(TableKind.FACT)


def test_unknown_checks_are_rejected():
    with pytest.raises(ConfigError, match="unknown check"):
        Config({"checks": {"orders": {"order_id": ["positive"]}}}).checks()


def test_single_silver_job_config_does_not_require_section():
    sectionless_config = Config({"fees": [{"column_name": "id", "data_type": "long"}]})
    assert sectionless_config.silver(TableKind.FACT) == Config(
        {"silver_facts": {"fees": {"id": "long"}}}
    ).silver(TableKind.FACT)
    with pytest.raises(ConfigError, match="no section"):
        sectionless_config.silver()


def test_load_merges_multiple_config_files(tmp_path):
    documents = {
        "a.json": {"facts": {"old": {"id": "long"}}, "dimensions": {}},
        "b.json": {"facts": {}},
        "c.json": [],
    }
    for name, document in documents.items():
        (tmp_path / name).write_text(json.dumps(document))
    assert Config.load(tmp_path / "a.json", tmp_path / "b.json").bronze() == {}
    with pytest.raises(ConfigError, match="must hold an object"):
        Config.load(tmp_path / "c.json")


def test_with_table_preserves_order_and_does_not_mutate_original():
    extended_config = DEFAULT_CONFIG.with_table(
        "facts", "returns", {"return_id": "long"}, after="orders"
    )
    assert list(extended_config.bronze(TableKind.FACT)) == [
        "orders",
        "returns",
        "order_items",
        "payments",
    ]
    assert "returns" not in DEFAULT_CONFIG.bronze()
