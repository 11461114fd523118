"""End-to-end tests of the library API and the CLI. All customer data is synthetic."""

from __future__ import annotations

import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cartlake.catalog import parse_parameters
from cartlake.cli import main
from cartlake.config import DEFAULT_CONFIG, Config
from cartlake.plans.daily import run_all, run_ingestion
from cartlake.plans.runs import JobFailed, Run, RunStopped
from cartlake.session import map_concurrently
from cartlake.sources.tables import Table, read_layer_table
from cartlake.sources.warehouse import create_views, discover_tables
from cartlake.streaming import live
from tests.helpers import column, day, failing_publish, write_landing_files, values

FIRST_DAY = {
    "dim/customers_2024-02-01.csv": "h\n1,ann LEE,ANN@example.test,2024-01-01\n",
    "dim/products_2024-02-01.csv": 'h\n1,"Pot, big",Kitchen,4.5\n',
    "dim/dates_2024-02-01.csv": "h\n20240201,2024-02-01,Thursday,February,2024\n",
    "fact/orders_2024-02-01.csv": "h\n1,2024-02-01,1,9.0\n",
    "fact/order_items_2024-02-01.csv": "h\n1,1,1,2,4.5\n",
    "fact/payments_2024-02-01.csv": "h\n1,1,2024-02-01,4.0\n",
}
SECOND_DAY = {
    "dim/dates_2024-02-02.csv": "h\n0,tomorrow,Friday,February,2024\n",
    "fact/orders_dirty_2024-02-02.csv": "h\n2,2024-02-02,,-10\n",
    "fact/order_items_2024-02-02.csv": "h\n2,2,1,1,4.5\n",
    "fact/payments_2024-02-02.csv": "h\n2,1,2024-02-02,5.0\n",
}


@pytest.fixture
def landing(tmp_path):
    return write_landing_files(tmp_path / "landing", FIRST_DAY)


@pytest.fixture
def warehouse(tmp_path):
    return str(tmp_path / "warehouse")


@pytest.fixture
def command(spark, capsys):
    def run_cli(command_line):
        exit_code = main(command_line.split())
        return exit_code, capsys.readouterr().out.splitlines()

    return run_cli


def test_restart_resumes_from_stopped_step(spark, landing, warehouse):
    run = Run()
    with pytest.raises(RunStopped) as exc_info:
        run_ingestion(
            spark,
            landing,
            warehouse,
            run=replace(run, stop_before="silver.order_items"),
        )
    assert (len(exc_info.value.outcomes), exc_info.value.outcomes[-1][:3]) == (
        10,
        ("silver_facts", "orders", "written"),
    )
    assert read_layer_table(spark, f"{warehouse}/silver", "order_items") is None
    outcomes = run_ingestion(spark, landing, warehouse, run=run)
    assert [(o.status, o.row_count) for o in outcomes] == [("resumed", 1)] * 10 + [
        ("written", 1)
    ] * 2


def test_job_is_retried_once_before_failing_the_run(spark, landing, warehouse):
    with failing_publish("bronze/orders", times=2), pytest.raises(
        JobFailed
    ) as exc_info:
        run_all(spark, landing, warehouse)
    assert {outcome.job for outcome in exc_info.value.outcomes} == {
        "bronze_dimensions",
        "bronze_facts",
    }
    assert read_layer_table(spark, f"{warehouse}/bronze", "orders") is None
    with failing_publish("bronze/orders"):
        outcomes = run_all(spark, landing, warehouse)
    assert [outcome.status for outcome in outcomes[12:]] == ["built"] * 4 + [
        "passed"
    ] * 12


def test_cli_processes_two_days_end_to_end(
    spark, command, landing, warehouse, tmp_path
):
    def collect_facts():
        facts_df = read_layer_table(spark, f"{warehouse}/gold", "fact_orders")
        return values(facts_df, "order_id", "payment_id", "order_month")

    assert command(f"run --landing {landing} --warehouse {warehouse}")[0] == 0
    write_landing_files(tmp_path / "landing", SECOND_DAY)
    exit_code, lines = command(f"run --landing {landing} --warehouse {warehouse}")
    failed_steps = [
        outcome["step"]
        for outcome in map(json.loads, lines)
        if outcome["status"] == "failed"
    ]
    assert (exit_code, len(lines), failed_steps) == (1, 28, ["dates.date.not_null"])
    assert collect_facts() == [(1, 1, "february"), (2, None, None)]

    assert command(f"catch-up --warehouse {warehouse} --after 2024-02-01")[0] == 0
    assert collect_facts() == [(1, 1, "february"), (1, 2, "february"), (2, None, None)]
    _, lines = command(
        f"backfill --warehouse {warehouse} --first 2024-02-01 --last 2024-02-29"
    )
    assert [json.loads(line)["row_count"] for line in lines] == [0, 0, 0]

    assert command(
        f"query order_settlement --data {warehouse} --output {tmp_path}/settled"
    ) == (0, [])
    assert column(spark.read.parquet(f"{tmp_path}/settled"), "status") == [
        "overpaid",
        "settled",
    ]
    assert (
        len(
            command(
                f"export --data {warehouse} --landing {tmp_path}/out --day 2024-03-01"
            )[1]
        )
        == 7
    )
    assert any(
        "/bronze/orders/data-" in path
        for path in command(f"retired --warehouse {warehouse}")[1]
    )


def test_cli_quarantines_invalid_rows_and_builds_customer_history(
    spark, command, landing, warehouse, tmp_path
):
    name_change_files = {
        "dim/customers_2024-02-02.csv": "h\n1,ann ROE,ann@example.test,2024-01-01\n"
    }
    write_landing_files(tmp_path / "landing", SECOND_DAY | name_change_files)
    assert (
        command(f"ingest --landing {landing} --warehouse {warehouse} --validate")[0]
        == 0
    )
    assert command(f"history --warehouse {warehouse}")[0] == 0
    create_views(spark, warehouse)
    assert column(spark.table("silver_orders"), "order_id") == [1]
    assert values(spark.table("quarantine_order_items"), "order_id", "reason") == [
        (2, "no_valid_order")
    ]
    statement = "SELECT full_name, is_current FROM gold_customer_history"
    assert (
        main(
            [
                "sql",
                statement,
                "--warehouse",
                warehouse,
                "--output",
                f"{tmp_path}/names",
            ]
        )
        == 0
    )
    assert values(spark.read.parquet(f"{tmp_path}/names")) == [
        ("Ann Lee", False),
        ("Ann Roe", True),
    ]


def test_individual_streams_run_concurrently_on_one_landing_dir(
    spark, command, landing, warehouse, tmp_path
):
    later_files = {"fact/orders_2024-04-01.csv": "h\n3,2024-04-01,1,5.0\n"}
    write_landing_files(tmp_path / "landing", SECOND_DAY | later_files)
    options = f"--landing {landing} --warehouse {warehouse}"
    assert (
        command(f"bronze dimensions {options}")[0]
        == command(f"silver dimensions --warehouse {warehouse}")[0]
        == 0
    )
    jobs = live.JOBS.keys() - {"warehouse"}
    assert set(
        map_concurrently(
            spark, lambda job: main(f"stream {job} {options} --complete".split()), jobs
        )
    ) == {0}
    expected_counts = {
        "bronze/orders": 3,
        "live/silver_orders/orders": 3,
        "live/fact_orders/fact_orders": 3,
        "live/daily_revenue/daily_revenue": 3,
        "live/category_revenue/category_revenue": 4,
        "live/unpaid_alerts/unpaid_alerts": 1,
        "live/payment_quarantine/clean/payments": 2,
    }
    tables = discover_tables(spark, warehouse)
    assert {name: tables[name].row_count for name in expected_counts} == expected_counts
    assert column(tables["live/payment_matches/matches"].read(), "wait_days") == [0, 1]


def test_appended_drops_can_be_compacted(spark, command, warehouse, tmp_path):
    for i in range(1, 5):
        landing = write_landing_files(
            tmp_path / "landing", {f"fact/orders_2024-02-0{i}.csv": f"h\n{i}\n"}
        )
        assert command(
            f"stream bronze --landing {landing} --warehouse {warehouse}"
        ) == (0, [])
    _, lines = command(f"compact --warehouse {warehouse}")
    assert [
        (outcome["step"], outcome["row_count"]) for outcome in map(json.loads, lines)
    ] == [("bronze/orders", 4)]
    retired_paths = command(f"retired --warehouse {warehouse}")[1]
    assert [path.endswith(".json") for path in retired_paths] == [False] * 4 + [
        True
    ] * 4


def test_stream_rejects_append_to_batch_loaded_table(command, landing, warehouse):
    assert command(f"bronze facts --landing {landing} --warehouse {warehouse}")[0] == 0
    for job in ("bronze", "warehouse"):
        assert command(f"stream {job} --landing {landing} --warehouse {warehouse}") == (
            2,
            [],
        )


def test_warehouse_stream_matches_full_reload_after_crash_and_late_drop(
    spark, command, tmp_path
):
    landing = f"{tmp_path}/landing"
    stream_warehouse = f"{tmp_path}/streamed"
    batch_warehouse = f"{tmp_path}/reloaded"
    stream_cmd = f"stream warehouse --landing {landing} --warehouse {stream_warehouse}"
    for prefix in ("dim/", "fact/"):
        write_landing_files(
            tmp_path / "landing",
            {name: text for name, text in FIRST_DAY.items() if name.startswith(prefix)},
        )
        assert command(stream_cmd) == (0, [])
    price_change_files = {"dim/products_2024-02-02.csv": "h\n1,Pot,Kitchen,6.0\n"}
    late_files = {"fact/orders_2024-01-15.csv": "h\n1,2024-01-15,1,99.0\n"}
    write_landing_files(
        tmp_path / "landing", SECOND_DAY | price_change_files | late_files
    )
    with failing_publish("fact_orders"), pytest.raises(
        StreamingQueryException, match="made up"
    ):
        command(stream_cmd)
    assert command(stream_cmd) == (0, [])
    command(f"run --landing {landing} --warehouse {batch_warehouse}")
    actual = discover_tables(spark, stream_warehouse)
    expected = discover_tables(spark, batch_warehouse)
    del expected["logs/runs"]
    assert list(actual) == list(expected)
    for name, table in expected.items():
        expected_df = table.read().drop("ingestion_timestamp")
        assert values(actual[name].read(), *expected_df.columns) == values(expected_df)
    assert command(
        f"stream bronze --landing {landing} --warehouse {stream_warehouse}"
    ) == (2, [])


def test_only_changed_dimensions_update_streamed_fact_table(
    spark, command, landing, warehouse, tmp_path
):
    stream_cmd = f"stream warehouse --landing {landing} --warehouse {warehouse}"
    path = f"{warehouse}/gold/fact_orders"
    command(stream_cmd)
    resent_files = {
        name.replace("02-01", "02-02"): text
        for name, text in FIRST_DAY.items()
        if name.startswith("dim/")
    }
    write_landing_files(tmp_path / "landing", resent_files)
    command(stream_cmd)
    assert Table(spark, path).version == 1
    write_landing_files(
        tmp_path / "landing", {"dim/products_2024-02-03.csv": "h\n1,Pot,Kitchen,6.0\n"}
    )
    with failing_publish("fact_orders"), pytest.raises(
        StreamingQueryException, match="made up"
    ):
        command(stream_cmd)
    command(stream_cmd)
    assert column(Table(spark, path).read(), "product_list_price") == [6.0]


def test_stream_publishes_only_affected_dimensions_without_reading_bronze(
    spark, command, landing, warehouse, tmp_path, monkeypatch
):
    def stream_and_get_versions(files):
        write_landing_files(tmp_path / "landing", files)
        command(f"stream warehouse --landing {landing} --warehouse {warehouse}")
        return [
            Table(spark, f"{warehouse}/gold/dim_{name}").version
            for name in ("customers", "products", "dates")
        ]

    original_read, read_paths = Table.read, []
    monkeypatch.setattr(
        Table,
        "read",
        lambda table, *args: read_paths.append(table.path)
        or original_read(table, *args),
    )
    assert (
        stream_and_get_versions({})
        == stream_and_get_versions({"fact/payments_2024-02-02.csv": "h\n2,1,,5.0\n"})
        == [1, 1, 1]
    )
    assert stream_and_get_versions(
        {"dim/products_2024-01-01.csv": "h\n1,Old pot,Kitchen,1.0\n2,Pan,Kitchen,3.0\n"}
    ) == [1, 2, 1]
    assert column(
        Table(spark, f"{warehouse}/gold/dim_products").read(), "product_price"
    ) == [3.0, 4.5]
    assert not [path for path in read_paths if "/bronze/" in path]


@pytest.mark.parametrize("loader", ["run", "stream warehouse"])
def test_withdraw_restores_prior_state_on_retry_and_is_idempotent(
    spark, command, landing, warehouse, loader
):
    def snapshot_tables():
        tables = {
            name: table
            for name, table in discover_tables(spark, warehouse).items()
            if name != "logs/runs"
        }
        return {
            name: values(table.read().drop("ingestion_timestamp"))
            for name, table in tables.items()
        }

    command(f"{loader} --landing {landing} --warehouse {warehouse}")
    first_day_snapshot = snapshot_tables()
    bad_files = {
        "fact/orders_2024-02-02.csv": "h\n1,2024-03-09,1,99.0\n",
        "fact/payments_2024-02-02.csv": "h\n2,1,,5.0\n",
    }
    command(
        f"{loader} --landing {write_landing_files(Path(landing), bad_files)} --warehouse {warehouse}"
    )
    withdraw_cmd = (
        f"withdraw --warehouse {warehouse} --first 2024-02-02 --last 2024-02-02"
    )
    with failing_publish("fact_orders"), pytest.raises(OSError):
        command(withdraw_cmd)
    assert command(withdraw_cmd)[0] == 0 and snapshot_tables() == first_day_snapshot
    versions = [table.version for table in discover_tables(spark, warehouse).values()]
    assert command(withdraw_cmd) == (0, [])
    assert [
        table.version for table in discover_tables(spark, warehouse).values()
    ] == versions


def test_run_logs_row_counts_and_gold_exports_as_plain_parquet(
    spark, command, landing, warehouse, tmp_path
):
    write_landing_files(
        Path(landing), {"fact/orders_2024-02-02.csv": "h\n1,2024-02-01,1,9.0\n"}
    )
    command(f"run --landing {landing} --warehouse {warehouse}")
    run_log_df = read_layer_table(spark, f"{warehouse}/logs", "runs").filter(
        "table_name = 'orders'"
    )
    assert values(run_log_df, "layer", "rows_read", "rows_written") == [
        ("bronze", 2, 2),
        ("silver", 2, 1),
    ]
    publish_cmd = f"publish --warehouse {warehouse} --to {tmp_path}/out"
    export_path = f"{tmp_path}/out/fact_orders"
    assert command(publish_cmd) == command(publish_cmd)
    assert values(spark.read.parquet(export_path), "order_id", "order_year_month") == [
        (1, "2024-02")
    ]
    fact_table = Table(spark, f"{warehouse}/gold/fact_orders")
    fact_table.replace(fact_table.read().limit(0))
    command(publish_cmd)
    assert (
        spark.read.parquet(export_path).isEmpty()
        and spark.read.parquet(export_path).columns == fact_table.read().columns
    )


def test_integer_ids_and_string_dates_produce_same_facts(cramped, landing, tmp_path):
    narrow_config = json.loads(
        json.dumps(DEFAULT_CONFIG.document).replace('"long"', '"integer"')
    )
    narrow_config["facts"]["orders"]["order_date"] = "string"
    narrow_config["silver_dimensions"]["products"]["product_id"] = "long"

    def run_and_collect_facts(config):
        warehouse = f"{tmp_path}/{'default' if config is DEFAULT_CONFIG else 'narrow'}"
        run_all(cramped, landing, warehouse, config)
        return values(
            read_layer_table(cramped, f"{warehouse}/gold", "fact_orders").drop(
                "ingestion_timestamp"
            )
        )

    actual, expected = map_concurrently(
        cramped, run_and_collect_facts, [Config(narrow_config), DEFAULT_CONFIG]
    )
    assert actual == expected and None not in actual[0]


def test_generated_calendar_replaces_source_dates(spark, command, landing, warehouse):
    assert (
        command(
            f"calendar --landing {landing} --first 2024-01-31 --last 2024-02-02 --day 2024-02-02"
        )[0]
        == 0
    )
    assert command(f"ingest --landing {landing} --warehouse {warehouse}")[0] == 0
    days = values(
        read_layer_table(spark, f"{warehouse}/silver", "dates"),
        "date",
        "day_of_week",
        "month",
    )
    assert [names for _, *names in days] == [
        ["wednesday", "january"],
        ["thursday", "february"],
        ["friday", "february"],
    ]


def test_query_parameters_are_parsed_and_validated(
    spark, command, awkward_shop, tmp_path
):
    query_cmd = f"query consistent_order_sample --data {awkward_shop}"
    assert command(
        f"{query_cmd} --set rate=0 --set seed=3 --output {tmp_path}/none"
    ) == (0, [])
    assert spark.read.parquet(f"{tmp_path}/none").isEmpty()
    assert (
        command(f"{query_cmd} --set rate=half")
        == command(f"{query_cmd} --set size=3")
        == (2, [])
    )
    params = parse_parameters(
        "fact_orders_lookback", ["earlier_runs=2024-01-01,2024-02-01"]
    )
    assert params == {"earlier_runs": (day("2024-01-01"), day("2024-02-01"))}


def test_individual_jobs_accept_config_file(spark, command, warehouse, tmp_path):
    landing = write_landing_files(tmp_path, {"dim/stores_2024-02-01.csv": "h\n1,\n"})
    schemas = {"stores": {"store_id": "long", "city": "string"}}
    (tmp_path / "stores.json").write_text(
        json.dumps({"dimensions": schemas, "silver_dimensions": schemas})
    )
    options = f"--warehouse {warehouse} --config {tmp_path}/stores.json"
    assert command(f"bronze dimensions --landing {landing} {options}")[0] == 0
    assert command(f"silver dimensions {options}")[0] == 0
    assert values(
        read_layer_table(spark, f"{warehouse}/silver", "stores"), "store_id", "city"
    ) == [(1, "Na")]
    assert command(f"silver facts {options}") == (2, [])


def test_cli_rejects_invalid_paths_and_steps(command, landing, warehouse):
    assert command(f"gold --warehouse {warehouse}") == (2, [])
    assert command(
        f"ingest --landing {landing} --warehouse {warehouse} --stop-before silver.nothing"
    ) == (2, [])


def test_cli_lists_queries_with_descriptions(command):
    exit_code, lines = command("queries")
    assert (
        exit_code == 0
        and len(lines) > 100
        and all(line.endswith(".") for line in lines)
    )
