"""Run metadata, step results and execution helpers shared by all layer jobs."""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cartlake.session import map_concurrently
from cartlake.sources.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """A single pipeline run. Restarting with the same ``id`` skips the tables it has already written.

    ``stop_before`` stops the run before the given table, such as ``silver.order_items``.
    """

    id: str = field(default_factory=lambda: uuid.uuid4().hex)
    started_at: dt.datetime = field(default_factory=lambda: dt.datetime.now(dt.UTC))
    stop_before: str | None = None


class StepResult(NamedTuple):
    """The result of one step. ``row_count`` is a table's row count or a check's failure count.

    A table's status is ``written``, ``built``, ``skipped`` (no input), ``resumed`` (already written
    by the same run) or ``failed``. A check's status is ``passed`` or ``failed``. Layer jobs also
    report the number of input rows read and new rows written for each table.
    """

    job: str
    step: str
    status: str
    row_count: int = 0
    rows_read: int | None = None
    rows_written: int | None = None
    detail: str | None = None


class RunError(RuntimeError):
    """Base error for an unsuccessful run. ``outcomes`` holds the result of every attempted step."""

    def __init__(self, message: str, outcomes: list[StepResult]) -> None:
        super().__init__(message)
        self.outcomes = outcomes


class JobFailed(RunError):
    """At least one table failed; the job's other tables were still attempted."""


class ChecksFailed(RunError):
    """All tables were built, but at least one data quality check failed."""


class RunStopped(RunError):
    """The run stopped on reaching its ``stop_before`` table."""


Job = Callable[[], list[StepResult]]


def run_sequentially(jobs: Iterable[Job]) -> list[StepResult]:
    """Run jobs sequentially. A :class:`RunError` aborts the run and is re-raised with all step results so far."""
    results: list[StepResult] = []
    try:
        for job in jobs:
            results += job()
    except RunError as error:
        error.outcomes = results + error.outcomes
        raise
    return results


def run_steps(
    spark: SparkSession,
    job_name: str,
    steps: Iterable[str],
    step_fn: Callable[[str], tuple],
) -> list[StepResult]:
    """Run independent steps concurrently. ``step_fn`` returns the status and counts for each :class:`StepResult`.

    If any step fails, raises :class:`JobFailed` after all steps have finished.
    """

    def run_step(step: str) -> StepResult:
        try:
            result = StepResult(job_name, step, *step_fn(step))
        except Exception as error:
            log.exception("%s: %s failed", job_name, step)
            return StepResult(
                job_name,
                step,
                "failed",
                detail=f"{type(error).__name__}: {error}".splitlines()[0],
            )
        log.info("%s: %s %s, %d rows", job_name, step, result.status, result.row_count)
        return result

    results = map_concurrently(spark, run_step, steps)
    if failed_steps := [result.step for result in results if result.status == "failed"]:
        raise JobFailed(f"{job_name} failed for {', '.join(failed_steps)}", results)
    return results


def reload_tables(
    spark: SparkSession,
    job_name: str,
    layer_path: str,
    table_names: Iterable[str],
    read_input: Callable[[str], DataFrame | None],
    run: Run,
    count_input_rows: Callable[[str], int] | None = None,
) -> list[StepResult]:
    """Overwrite each named table under ``layer_path``, leaving it unchanged if its input is missing or empty.

    ``job_name`` starts with the layer name, as in ``silver_facts``. ``count_input_rows`` returns the
    input row count of a written table; if omitted, the number of rows written is used.
    """

    def reload_table(name: str) -> tuple[str, int, int, int]:
        table = Table(spark, f"{layer_path}/{name}")
        if table.notes.get("run_id") == run.id:
            return "resumed", table.row_count, 0, 0
        df = read_input(name)
        row_count = (
            0
            if df is None
            else table.replace(df, {"run_id": run.id}, unless_empty=True)
        )
        return (
            "written" if row_count else "skipped",
            row_count,
            count_input_rows(name) if row_count and count_input_rows else row_count,
            row_count,
        )

    table_names = list(table_names)
    tables_to_load = list(
        takewhile(
            lambda name: f"{job_name.split('_')[0]}.{name}" != run.stop_before,
            table_names,
        )
    )
    results = run_steps(spark, job_name, tables_to_load, reload_table)
    if tables_to_load != table_names:
        raise RunStopped(f"run {run.id} stopped before {run.stop_before}", results)
    return results
