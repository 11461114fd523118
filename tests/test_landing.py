"""CSV drops: loading, exporting and auditing them. The broken lines are made up for the tests."""

from __future__ import annotations

from pathlib import Path

import pytest
from cartlake.plans.export import export_drops
from cartlake.quality import quarantine
from cartlake.quality.queries import landing_file_audit, malformed_line_quarantine
from cartlake.shop import BRONZE, FACTS, Shop
from cartlake.sources.csv_drops import read_drops, write_drop
from cartlake.sources.landing_lines import SCHEMA, read_landing, restore_landing
from cartlake.sources.tables import read_layer_table
from tests.helpers import column, day, create_df, write_landing_files, raw, values

ORDERS_HEADER = "order_id,order_date,customer_id,total_amount\n"


def statuses(outcomes):
    return {outcome.step: (outcome.status, outcome.row_count) for outcome in outcomes}


def test_fields_map_by_position_and_invalid_values_are_null(spark, tmp_path):
    landing = write_landing_files(
        tmp_path,
        {
            "fact/orders_2024-02-01.csv": "total_amount,x\n1,2024-01-05,7,9.5\n\n2,2024-1-5\n3,,two,1.5,extra\n",
            "fact/orders_dirty_2024-02-02.csv": ORDERS_HEADER + "4,2024-01-06,,-10\r\n",
            "fact/orders_2024-02-03.csv.tmp": ORDERS_HEADER + "5,,,\n",
            "fact/preorders_2024-02-03.csv": ORDERS_HEADER + "6,,,\n",
        },
    )
    first_drop_metadata = ("fact/orders_2024-02-01.csv", day("2024-02-01"))
    assert values(read_drops(spark, landing, BRONZE["orders"])) == [
        (1, day("2024-01-05"), 7, 9.5, *first_drop_metadata),
        (2, None, None, None, *first_drop_metadata),
        (3, None, None, 1.5, *first_drop_metadata),
        (
            4,
            day("2024-01-06"),
            None,
            -10.0,
            "fact/orders_dirty_2024-02-02.csv",
            day("2024-02-02"),
        ),
    ]


def test_exported_drops_round_trip(spark, awkward_shop, tmp_path):
    tables = Shop(spark, awkward_shop).raw_tables(
        "customers", "products", "order_items"
    )
    export_drops(spark, tables, str(tmp_path), day("2024-02-01"))
    for name, df in tables.items():
        columns = BRONZE[name].schema.names
        loaded_df = read_drops(spark, str(tmp_path), BRONZE[name])
        assert values(loaded_df, *columns) == values(df.replace("", None), *columns)


def test_reexport_replaces_drops_for_same_date(spark, tmp_path):
    clean_row = (1, None, 7, 1.0, "2024-01-01")
    dirty_row = (2, None, None, 1.0, "2024-01-01")
    tables = {
        "orders": raw(spark, "orders", clean_row, dirty_row),
        "payments": raw(spark, "payments"),
    }
    drop_paths = export_drops(spark, tables, str(tmp_path), day("2024-02-01"))
    assert sorted(drop_paths) == [
        "fact/orders_2024-02-01.csv",
        "fact/orders_dirty_2024-02-01.csv",
    ]
    assert sorted(
        f"fact/{path.name}" for path in (tmp_path / "fact").iterdir()
    ) == sorted(drop_paths)
    export_drops(
        spark,
        {"orders": raw(spark, "orders", clean_row)},
        str(tmp_path),
        day("2024-02-01"),
    )
    assert column(read_drops(spark, str(tmp_path), BRONZE["orders"]), "order_id") == [1]
    assert sorted(
        f"fact/{path.name}" for path in tmp_path.glob("_superseded/*/fact/*")
    ) == sorted(drop_paths)


@pytest.mark.parametrize("name", ["two\nlines", "two\rlines"])
def test_export_rejects_values_with_line_breaks(spark, tmp_path, name):
    products_df = raw(spark, "products", (1, name, "toys", 1.0, "2024-01-01"))
    with pytest.raises(ValueError, match="product_name"):
        export_drops(spark, {"products": products_df}, str(tmp_path), day("2024-02-01"))
    assert not (tmp_path / "dim").exists()


def test_failed_export_preserves_existing_drop_and_cleans_up_staging(spark, tmp_path):
    orders_df = raw(spark, "orders", (1, None, 7, 1.0, "2024-01-01"))
    drop_path = "fact/orders_2024-02-01.csv"
    assert write_drop(orders_df, str(tmp_path), drop_path) == 1
    with pytest.raises(Exception, match="made up"):
        write_drop(
            orders_df.selectExpr("string(raise_error('made up')) AS order_id"),
            str(tmp_path),
            drop_path,
        )
    assert column(read_drops(spark, str(tmp_path), BRONZE["orders"]), "order_id") == [1]
    assert not list((tmp_path / "_staging").iterdir())


def test_large_file_is_restored_as_part_files_with_headers(spark, tmp_path):
    path = "fact/orders_2024-02-01.csv"
    lines_df = create_df(
        spark,
        SCHEMA,
        (path, 1, ORDERS_HEADER.strip()),
        *[(path, n, f"{n},,,") for n in range(2, 200)],
    )
    restore_landing(lines_df, str(tmp_path), lines_per_run=10)
    parts = list((tmp_path / path).glob("part-*"))
    assert len(parts) == 8 and all(
        part.read_text().startswith(ORDERS_HEADER) for part in parts
    )
    assert column(
        read_drops(spark, str(tmp_path), BRONZE["orders"]), "order_id"
    ) == list(range(2, 200))
    restored_df = read_landing(spark, str(tmp_path))
    assert values(restored_df, "file_path", "line_no") == values(
        lines_df, "file_path", "line_no"
    )
    assert column(restored_df, "line_text") == column(lines_df, "line_text")


def test_restore_landing_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(ValueError, match="outside"):
        restore_landing(
            create_df(spark, SCHEMA, ("../escape.csv", 1, "h")), f"{tmp_path}/landing"
        )
    assert not (tmp_path / "escape.csv").exists()


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "100")
    files = {"fact/a b+c.csv": ["h", "", *map(str, range(150))], "notes.txt": ["only"]}
    landing = write_landing_files(
        tmp_path / "drop zone",
        {name: "\n".join(lines) + "\n" for name, lines in files.items()},
    )
    expected = [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    assert values(read_landing(session, landing)) == expected


def test_audits_landing_dir_on_disk(spark, tmp_path):
    reordered_csv = "order_id,order_date,total_amount,customer_id\n1,2024-01-05,7,2.5\n\n2,2024-01-05,9.5,7\n"
    landing = write_landing_files(
        tmp_path, {"fact/orders_2024-02-01.csv": reordered_csv}
    )
    audit_df = landing_file_audit(spark, landing)
    assert values(audit_df, "data_lines", "blank_lines", "header_status") == [
        (2, 1, "reordered")
    ]
    assert values(
        malformed_line_quarantine(spark, landing), "line_no", "bad_column"
    ) == [(4, "customer_id")]


def test_zero_is_valid_for_order_total_but_not_quantity_or_payment(spark):
    zero_rows = {
        "orders": (1, None, 7, 0.0),
        "order_items": (1, 1, 1, 0, 1.0),
        "payments": (1, 1, None, 0.0),
    }
    dirty_counts = {
        name: quarantine.split(raw(spark, name, (*row, "2024-01-01")), name)[1].count()
        for name, row in zero_rows.items()
    }
    assert dirty_counts == {"orders": 0, "order_items": 1, "payments": 1}


def test_empty_split_creates_no_table_but_clears_existing_rows(spark, tmp_path):
    clean_row = (1, 1, None, 5.0, "2024-01-01")
    dirty_row = (2, 1, None, -5.0, "2024-01-01")
    quarantine.write_clean_and_dirty(
        raw(spark, "payments", clean_row), "payments", str(tmp_path)
    )
    assert [path.name for path in Path(tmp_path).iterdir()] == ["clean"]
    clean_df, dirty_df = quarantine.write_clean_and_dirty(
        raw(spark, "payments", dirty_row), "payments", str(tmp_path)
    )
    assert (clean_df.count(), values(dirty_df, "payment_id", "reason")) == (
        0,
        [(2, "non_positive_amount")],
    )


def test_union_of_valid_and_quarantined_rows_equals_input(
    spark, awkward_shop, tmp_path
):
    facts = Shop(spark, awkward_shop).raw_tables(*FACTS)
    valid_facts = quarantine.validate_facts(spark, facts, str(tmp_path))
    for name, df in facts.items():
        quarantined_df = read_layer_table(spark, str(tmp_path), name)
        assert values(valid_facts[name].union(quarantined_df.drop("reason"))) == values(
            df
        )
        orphan_reasons = [] if name == "orders" else [quarantine.ORPHAN_REASON]
        assert set(column(quarantined_df, "reason")) == {
            *quarantine.RULES[name],
            *orphan_reasons,
        }
