"""Registry of named queries for the CLI and notebooks."""

from __future__ import annotations

import datetime as dt
import inspect
from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cartlake.config import ConfigError
from cartlake.models import queries as models
from cartlake.plans import queries as layers
from cartlake.plans import steps
from cartlake.quality import queries as quality
from cartlake.reports import queries as reports
from cartlake.streaming import queries as streams

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (layers, quality, reports, models, streams, steps)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def parameters(query_name: str) -> dict[str, Any]:
    """Return a named query's optional parameters and their defaults."""
    params = inspect.signature(QUERIES[query_name]).parameters.values()
    return {
        param.name: param.default
        for param in params
        if param.default is not param.empty
    }


def parse_parameters(query_name: str, settings: Iterable[str]) -> dict[str, Any]:
    """Parse settings like ``day=2024-01-31`` into query keyword arguments. Lists are comma-separated."""
    defaults, kwargs = parameters(query_name), {}
    for setting in settings:
        name, _, raw_value = setting.partition("=")
        if name not in defaults:
            raise ConfigError(
                f"{query_name} has no parameter {name!r}; it takes {', '.join(defaults) or 'none'}"
            )
        try:
            kwargs[name] = _parse_as_type_of(defaults[name], raw_value)
        except ValueError as error:
            raise ConfigError(f"bad value for {name}: {error}") from None
    return kwargs


def _parse_as_type_of(default: Any, raw_value: str) -> Any:
    if isinstance(default, tuple):
        return tuple(
            _parse_as_type_of(default[0], part) for part in raw_value.split(",")
        )
    return (
        dt.date.fromisoformat(raw_value)
        if isinstance(default, dt.date)
        else type(default)(raw_value)
    )
