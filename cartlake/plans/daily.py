"""The end-to-end daily pipeline. Jobs exchange data only through the layers under one warehouse directory."""

from __future__ import annotations

import logging
import time
from functools import partial
from typing import Any

from pyspark.sql import SparkSession

from cartlake.config import DEFAULT_CONFIG, Config, ConfigError, TableKind
from cartlake.plans.bronze import run_bronze
from cartlake.plans.gold import declared_work, run_gold
from cartlake.plans.runs import (
    Job,
    JobFailed,
    StepResult,
    Run,
    RunError,
    run_sequentially,
)
from cartlake.plans.silver import run_silver
from cartlake.sources.scratch import create_local_dataframe
from cartlake.sources.tables import Table

log = logging.getLogger(__name__)

LOG_SCHEMA = "run_no int, layer string, table_name string, status string, rows_read long, rows_written long, table_rows long"


def run_ingestion(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    config: Config = DEFAULT_CONFIG,
    run: Run | None = None,
    *,
    retry_delay_seconds: float = 0,
    validate: bool = False,
) -> list[StepResult]:
    """Run bronze dimensions, bronze facts, silver dimensions and silver facts, in that order.

    A job that fails is tried once more, for the tables it has not stored yet, and a second failure
    ends the run. After any stop, a ``run`` with the same id continues where that one ended. With
    ``validate``, invalid fact rows go to the layer ``quarantine`` instead of to silver.
    """
    run = run or Run()
    steps = [f"bronze.{name}" for name in config.bronze()] + [
        f"silver.{name}" for name in config.silver()
    ]
    if run.stop_before not in (None, *steps):
        raise ConfigError(
            f"cannot stop before {run.stop_before}; the steps are {', '.join(steps)}"
        )
    bronze_path = f"{warehouse}/bronze"
    silver_path = f"{warehouse}/silver"
    quarantine_path = f"{warehouse}/quarantine" if validate else None
    jobs = [
        partial(run_bronze, spark, landing, bronze_path, kind, config, run)
        for kind in TableKind
    ]
    jobs += [
        partial(
            run_silver,
            spark,
            bronze_path,
            silver_path,
            kind,
            config,
            run,
            quarantine=quarantine_path,
        )
        for kind in TableKind
    ]
    return run_sequentially(
        partial(_with_one_retry, job, retry_delay_seconds) for job in jobs
    )


def run_all(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    config: Config = DEFAULT_CONFIG,
    run: Run | None = None,
    *,
    retry_delay_seconds: float = 0,
    validate: bool = False,
    lookback_days: int = 0,
    full_refresh: bool = False,
) -> list[StepResult]:
    """Validate the gold configuration, then run :func:`run_ingestion` followed by the gold job."""
    declared_work(config)

    def ingest() -> list[StepResult]:
        return run_ingestion(
            spark,
            landing,
            warehouse,
            config,
            run,
            retry_delay_seconds=retry_delay_seconds,
            validate=validate,
        )

    def build_gold() -> list[StepResult]:
        silver_path = f"{warehouse}/silver"
        gold_path = f"{warehouse}/gold"
        return run_gold(
            spark,
            silver_path,
            gold_path,
            config,
            lookback_days=lookback_days,
            full_refresh=full_refresh,
            allow_absent=True,
        )

    return run_sequentially(
        [ingest, partial(_with_one_retry, build_gold, retry_delay_seconds)]
    )


def run_log_table(spark: SparkSession, warehouse: str) -> Table:
    """Return the run log table that :func:`run_logged` appends to. Its schema is ``LOG_SCHEMA``."""
    return Table(spark, f"{warehouse}/logs/runs")


def run_logged(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    config: Config = DEFAULT_CONFIG,
    **options: Any,
) -> list[StepResult]:
    """Call :func:`run_all` with ``options`` and log the rows read and written per table, even if the run fails."""
    try:
        results = run_all(spark, landing, warehouse, config, **options)
    except RunError as error:
        _append_to_log(spark, warehouse, error.outcomes)
        raise
    _append_to_log(spark, warehouse, results)
    return results


def _append_to_log(
    spark: SparkSession, warehouse: str, results: list[StepResult]
) -> None:
    log_table = run_log_table(spark, warehouse)
    entries = []
    run_no = log_table.notes.get("runs", 0) + 1
    for result in (result for result in results if result.job != "checks"):
        layer = result.job.split("_")[0]
        status = result.status.replace("built", "written")
        table_rows = result.row_count
        if (
            status != "written"
            and (table := Table(spark, f"{warehouse}/{layer}/{result.step}")).exists
        ):
            table_rows = table.row_count
        entries.append(
            (
                run_no,
                layer,
                result.step,
                status,
                result.rows_read,
                result.rows_written,
                table_rows,
            )
        )
    log_table.append(
        create_local_dataframe(spark, entries, LOG_SCHEMA).coalesce(1), {"runs": run_no}
    )


def _with_one_retry(job: Job, delay_seconds: float) -> list[StepResult]:
    try:
        return job()
    except JobFailed as error:
        log.warning("%s; trying once more", error)
    time.sleep(delay_seconds)
    return job()
