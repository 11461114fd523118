"""Run warehouse jobs and queries.

Jobs print one JSON line per table and check. The exit code is 0 on success, 1 if a table or
check failed or the run was stopped, and 2 for invalid arguments, configuration or paths.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import logging
import sys
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cartlake.catalog import QUERIES, parameters, parse_parameters
from cartlake.config import DEFAULT_CONFIG, Config, ConfigError, TableKind
from cartlake.operators.calendars import calendar_between
from cartlake.plans import customers, fact_loads
from cartlake.plans.bronze import run_bronze
from cartlake.plans.daily import run_ingestion, run_logged
from cartlake.plans.export import export_drops, export_gold, compute_drop_control_totals
from cartlake.plans.gold import read_silver, run_gold
from cartlake.plans.rollback import withdraw_drops
from cartlake.plans.runs import StepResult, Run, RunError
from cartlake.plans.silver import run_silver
from cartlake.session import start_session
from cartlake.shop import FACTS, Shop
from cartlake.sources.csv_drops import drop_path, write_drop
from cartlake.sources.scratch import scratch_scope
from cartlake.sources.warehouse import create_views, discover_tables
from cartlake.streaming import live
from cartlake.streaming.batches import drain, keep_running
from cartlake.streaming.payments import finalize_alerts

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], list[StepResult]]


def _run_bronze(spark: SparkSession, args: Arguments) -> list[StepResult]:
    """Reload bronze dimensions or facts from the landing folder."""
    return run_bronze(
        spark,
        args.landing,
        f"{args.warehouse}/bronze",
        TableKind(args.kind),
        _load_config(args),
    )


def _run_silver(spark: SparkSession, args: Arguments) -> list[StepResult]:
    """Rebuild silver dimensions or facts from bronze."""
    bronze_path = f"{args.warehouse}/bronze"
    silver_path = f"{args.warehouse}/silver"
    quarantine_path = f"{args.warehouse}/quarantine" if args.validate else None
    return run_silver(
        spark,
        bronze_path,
        silver_path,
        TableKind(args.kind),
        _load_config(args),
        quarantine=quarantine_path,
    )


def _run_gold(spark: SparkSession, args: Arguments) -> list[StepResult]:
    """Build the star schema from silver and run the data quality checks."""
    return run_gold(
        spark,
        f"{args.warehouse}/silver",
        f"{args.warehouse}/gold",
        _load_config(args),
        **_get_load_kwargs(args),
    )


def _ingest(spark: SparkSession, args: Arguments) -> list[StepResult]:
    """Run the bronze and silver jobs in order."""
    return run_ingestion(
        spark,
        args.landing,
        args.warehouse,
        _load_config(args),
        **_get_ingestion_kwargs(args),
    )


def _run_pipeline(spark: SparkSession, args: Arguments) -> list[StepResult]:
    """Run the full pipeline, from ingestion to quality checks, and record the run in the logs/runs table."""
    return run_logged(
        spark,
        args.landing,
        args.warehouse,
        _load_config(args),
        **_get_ingestion_kwargs(args),
        **_get_load_kwargs(args),
    )


def _backfill(spark: SparkSession, args: Arguments) -> list[StepResult]:
    """Backfill the fact table for a range of order dates."""
    silver_tables = read_silver(spark, f"{args.warehouse}/silver", _load_config(args))
    fact_table = fact_loads.fact_table(spark, f"{args.warehouse}/gold")
    return _summarize_order_changes(
        "backfill",
        fact_loads.backfill(fact_table, silver_tables, args.first, args.last),
    )


def _catch_up(spark: SparkSession, args: Arguments) -> list[StepResult]:
    """Update the fact table with all changes delivered after the given date."""
    shop = Shop(spark, args.warehouse)
    fact_table = fact_loads.fact_table(spark, f"{args.warehouse}/gold")
    changes_df = fact_loads.apply_changes(
        fact_table, shop.silver_tables(), shop.raw_tables(after=args.after)
    )
    return _summarize_order_changes("catch_up", changes_df)


def _update_history(spark: SparkSession, args: Arguments) -> list[StepResult]:
    """Merge new drops into the customer history, and into the dimension with inferred members for unknown customers."""
    shop = Shop(spark, args.warehouse)
    gold_path = f"{args.warehouse}/gold"
    history = customers.history_table(spark, gold_path)
    dimension = customers.customer_dimension_table(spark, gold_path)
    customers.merge_history(
        history, shop.stored("bronze", "customers"), _load_config(args)
    )
    customers.merge_with_inferred_members(
        dimension, shop.stored("silver", "customers"), shop.stored("silver", "orders")
    )
    tables = {"customer_history": history, "customer_members": dimension}
    return [
        StepResult("history", name, "built", table.row_count)
        for name, table in tables.items()
    ]


def _export(spark: SparkSession, args: Arguments) -> list[StepResult]:
    """Export the raw tables as CSV drops for the given date."""
    drops = export_drops(
        spark, Shop(spark, args.data).raw_tables(), args.landing, args.day
    )
    control_totals = compute_drop_control_totals(spark, args.landing, drops).collect()
    return [
        StepResult("export", row.drop_path, "written", row.row_count)
        for row in control_totals
    ]


def _publish(spark: SparkSession, args: Arguments) -> list[StepResult]:
    """Export the star schema as plain Parquet folders for dashboards and other tools."""
    row_counts = export_gold(spark, f"{args.warehouse}/gold", args.to)
    return [
        StepResult("publish", name, "written", row_count)
        for name, row_count in row_counts.items()
    ]


def _retract_drops(spark: SparkSession, args: Arguments) -> list[StepResult]:
    """Roll back the fact drops in a date range from bronze, silver and the fact table."""
    layer_paths = [
        f"{args.warehouse}/{layer}" for layer in ("bronze", "silver", "gold")
    ]
    report_df = withdraw_drops(
        spark,
        *layer_paths,
        args.table or FACTS,
        args.first,
        args.last,
        _load_config(args),
    )
    return [
        StepResult("withdraw", *row)
        for row in sorted(report_df.groupBy("table_name", "outcome").count().collect())
    ]


def _write_calendar(spark: SparkSession, args: Arguments) -> list[StepResult]:
    """Write a contiguous calendar as the given day's dates drop, to be loaded by the next run."""
    calendar_df = calendar_between(spark, args.first, args.last)
    path = drop_path(DEFAULT_CONFIG.bronze()["dates"], args.day)
    row_count = write_drop(calendar_df.coalesce(1), args.landing, path)
    return [
        StepResult("calendar", path, "written" if row_count else "skipped", row_count)
    ]


def _stream(spark: SparkSession, args: Arguments) -> list[StepResult]:
    """Run a streaming job on drops that arrived since its last run, either once or continuously."""
    writers = live.build_stream_writers(
        args.job,
        live.StreamSources(spark, args.landing, args.warehouse, _load_config(args)),
    )
    if args.every is None:
        drain(*writers)
    else:
        keep_running(*writers, every_seconds=args.every)
    if args.complete and args.job == "unpaid_alerts":
        finalize_alerts(spark, f"{args.warehouse}/live/{args.job}")
    return []


def _run_query(spark: SparkSession, args: Arguments) -> list[StepResult]:
    """Run a named query and show its first rows, or write the result to a new Parquet folder."""
    return _show_or_write(
        QUERIES[args.name](spark, args.data, **parse_parameters(args.name, args.set)),
        args,
    )


def _run_sql(spark: SparkSession, args: Arguments) -> list[StepResult]:
    """Run Spark SQL against views of the warehouse tables, such as gold_fact_orders."""
    create_views(spark, args.warehouse)
    return _show_or_write(spark.sql(args.statement), args)


def _compact(spark: SparkSession, args: Arguments) -> list[StepResult]:
    """Compact the small files left by repeated loads. Must not run concurrently with other writers."""
    tables = discover_tables(spark, args.warehouse)
    return [
        StepResult("compact", name, "written", table.row_count)
        for name, table in tables.items()
        if table.compact()
    ]


def _list_unused_paths(spark: SparkSession, args: Arguments) -> list[StepResult]:
    """List the folders and version files no longer used by any warehouse table."""
    for table in discover_tables(spark, args.warehouse).values():
        for path in table.retired_folders() + table.retired_versions():
            print(path)
    return []


_DATE_ARGUMENT = {
    "type": dt.date.fromisoformat,
    "required": True,
    "metavar": "YYYY-MM-DD",
}
_OPTIONS: dict[str, dict[str, Any]] = {
    "kind": {"choices": [kind.value for kind in TableKind]},
    "job": {"choices": list(live.JOBS)},
    "name": {
        "choices": list(QUERIES),
        "metavar": "name",
        "help": "see the command 'queries'",
    },
    "statement": {"help": "a SELECT statement"},
    "--landing": {"required": True, "help": "folder with the dim/ and fact/ CSV drops"},
    "--warehouse": {
        "required": True,
        "help": "folder for the bronze, silver and gold layers",
    },
    "--data": {
        "required": True,
        "help": "a warehouse, or a folder of raw_<table>.parquet",
    },
    "--config": {
        "action": "append",
        "metavar": "FILE",
        "help": "JSON that declares tables and checks; repeatable",
    },
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a parameter of the query",
    },
    "--to": {"required": True, "help": "folder for the exported tables"},
    "--table": {
        "action": "append",
        "choices": FACTS,
        "help": "a table whose drops were bad; by default all three",
    },
    "--complete": {
        "action": "store_true",
        "help": "unpaid_alerts: no payment drop up to the newest order is missing",
    },
    "--output": {"help": "folder to create for the result"},
    "--run-id": {"help": "give the id of an unfinished run to continue it"},
    "--stop-before": {
        "metavar": "LAYER.TABLE",
        "help": "end the run ahead of this table",
    },
    "--retry-delay": {
        "type": float,
        "default": 0,
        "metavar": "SECONDS",
        "help": "pause before a job's second try",
    },
    "--validate": {
        "action": "store_true",
        "help": "send dirty and orphaned fact rows to the quarantine layer",
    },
    "--lookback-days": {
        "type": int,
        "default": 0,
        "help": "also reload so many days before the high-water mark",
    },
    "--full-refresh": {
        "action": "store_true",
        "help": "rebuild incremental tables from all of silver",
    },
    "--every": {
        "type": int,
        "metavar": "SECONDS",
        "help": "keep running, with a batch at this interval",
    },
    "--first": _DATE_ARGUMENT | {"help": "first day of the range"},
    "--last": _DATE_ARGUMENT | {"help": "last day of the range"},
    "--after": _DATE_ARGUMENT
    | {"help": "the last drop with which the fact table was complete"},
    "--day": _DATE_ARGUMENT | {"help": "the date in the names of the drops"},
}
_INGESTION_OPTIONS = ("--run-id", "--stop-before", "--retry-delay", "--validate")
_LOAD_OPTIONS = ("--lookback-days", "--full-refresh")
_COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {
    "run": (
        _run_pipeline,
        ("--landing", "--warehouse", "--config", *_INGESTION_OPTIONS, *_LOAD_OPTIONS),
    ),
    "ingest": (_ingest, ("--landing", "--warehouse", "--config", *_INGESTION_OPTIONS)),
    "bronze": (_run_bronze, ("kind", "--landing", "--warehouse", "--config")),
    "silver": (_run_silver, ("kind", "--warehouse", "--config", "--validate")),
    "gold": (_run_gold, ("--warehouse", "--config", *_LOAD_OPTIONS)),
    "backfill": (_backfill, ("--warehouse", "--config", "--first", "--last")),
    "catch-up": (_catch_up, ("--warehouse", "--after")),
    "history": (_update_history, ("--warehouse", "--config")),
    "stream": (
        _stream,
        ("job", "--landing", "--warehouse", "--config", "--every", "--complete"),
    ),
    "withdraw": (
        _retract_drops,
        ("--warehouse", "--config", "--first", "--last", "--table"),
    ),
    "publish": (_publish, ("--warehouse", "--to")),
    "export": (_export, ("--data", "--landing", "--day")),
    "calendar": (_write_calendar, ("--landing", "--first", "--last", "--day")),
    "query": (_run_query, ("name", "--data", "--set", "--output")),
    "sql": (_run_sql, ("statement", "--warehouse", "--output")),
    "compact": (_compact, ("--warehouse",)),
    "retired": (_list_unused_paths, ("--warehouse",)),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in QUERIES.items():
            print(
                f"{name}({', '.join(parameters(name))}): {query.__doc__.splitlines()[0]}"
            )
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    handler, _ = _COMMANDS[args.command]
    spark = start_session(f"cartlake {args.command}")
    try:
        with scratch_scope(spark):
            results, exit_code = handler(spark, args), 0
    except RunError as error:
        print(error, file=sys.stderr)
        results, exit_code = error.outcomes, 1
    except (ConfigError, FileNotFoundError) as error:
        print(error, file=sys.stderr)
        return 2
    for result in results:
        print(json.dumps(result._asdict()))
    return exit_code


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cartlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.add_parser("queries", help="List the named queries.")
    return parser


def _show_or_write(df: DataFrame, args: Arguments) -> list[StepResult]:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=40)
    return []


def _load_config(args: Arguments) -> Config:
    return Config.load(*args.config) if args.config else DEFAULT_CONFIG


def _get_ingestion_kwargs(args: Arguments) -> dict[str, Any]:
    run = Run(args.run_id or Run().id, stop_before=args.stop_before)
    logging.getLogger(__name__).info("run id %s", run.id)
    return {
        "run": run,
        "retry_delay_seconds": args.retry_delay,
        "validate": args.validate,
    }


def _get_load_kwargs(args: Arguments) -> dict[str, Any]:
    return {"lookback_days": args.lookback_days, "full_refresh": args.full_refresh}


def _summarize_order_changes(job: str, changes_df: DataFrame) -> list[StepResult]:
    counts = dict(changes_df.groupBy("change_type").count().collect())
    return [
        StepResult(job, change, "applied", counts.get(change, 0))
        for change in ("insert", "update", "delete")
    ]
