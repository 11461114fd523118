"""JSON configuration for each layer's table schemas and the key column checks.

The ``dimensions`` and ``facts`` sections define the CSV drop schemas, which bronze also uses;
``silver_dimensions`` and ``silver_facts`` define the silver schemas. Each maps table names to
``{column: type}``. The list forms ``[{"table_name", "schema"}]`` and
``[{"column_name", "data_type"}]`` are equivalent. ``checks`` lists check names by table and
column, and the optional ``models`` section defines additional gold tables in SQL. A job only
requires the sections it reads. The default configuration is ``tables.json``.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from enum import Enum
from importlib import resources
from pathlib import Path
from typing import Any, NamedTuple

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

# Spark type for each config type name. "float" is 64-bit because 32-bit floats lose cent precision on large totals.
TYPES = {
    "string": StringType(),
    "integer": IntegerType(),
    "long": LongType(),
    "float": DoubleType(),
    "double": DoubleType(),
    "date": DateType(),
    "timestamp": TimestampType(),
}
CHECK_NAMES = ("unique", "not_null")
_SECTIONS = {
    "dimensions",
    "facts",
    "silver_dimensions",
    "silver_facts",
    "checks",
    "models",
}


class ConfigError(ValueError):
    """Raised when the configuration is invalid or missing a required section."""


class TableKind(Enum):
    """Whether a table is a dimension or a fact. Values match the config section names."""

    DIMENSION = "dimensions"
    FACT = "facts"


@dataclass(frozen=True)
class TableSpec:
    """A table's declared schema in one layer, excluding lineage columns."""

    name: str
    kind: TableKind
    schema: StructType


class Check(NamedTuple):
    """A column-level data quality check. ``name`` is one of :data:`CHECK_NAMES`."""

    table: str
    column: str
    name: str


@dataclass(frozen=True)
class Model:
    """A gold table defined in Spark SQL, where ``{name}`` references a silver or gold table.

    By default the table is fully rebuilt on every run. With ``unique_key``, rows are upserted on that
    column. If ``high_water`` is also set, only rows above that column's stored maximum are upserted.
    """

    name: str
    sql: str
    unique_key: str | None = None
    high_water: str | None = None


@dataclass(frozen=True)
class Config:
    """A parsed configuration. Sections are validated lazily, on access."""

    document: Mapping[str, Any]

    @classmethod
    def load(cls, *paths: str | Path) -> Config:
        """Load and merge JSON files. Sections in later files replace those in earlier ones."""
        document = {}
        for path in paths:
            try:
                sections = json.loads(Path(path).read_text(encoding="utf-8"))
            except json.JSONDecodeError as error:
                raise ConfigError(f"{path} is not valid JSON: {error}") from None
            if not isinstance(sections, Mapping):
                raise ConfigError(f"{path} must hold an object")
            document |= sections
        return cls(document)

    def bronze(self, *kinds: TableKind) -> dict[str, TableSpec]:
        """Return bronze table specs for the given kinds (both by default), in declaration order."""
        return self._tables("", kinds)

    def silver(self, *kinds: TableKind) -> dict[str, TableSpec]:
        """Return silver table specs for the given kinds (both by default), in declaration order.

        A config file for a single silver job may omit sections and list its tables at the top level.
        """
        if len(kinds) == 1 and self.document and _SECTIONS.isdisjoint(self.document):
            return Config({f"silver_{kinds[0].value}": self.document}).silver(*kinds)
        return self._tables("silver_", kinds)

    def checks(self) -> list[Check]:
        """Return the data quality checks in declaration order."""
        checks = [
            Check(table, column, check_name)
            for table, columns in self._section("checks").items()
            for column, check_names in columns.items()
            for check_name in check_names
        ]
        for check in checks:
            if check.name not in CHECK_NAMES:
                raise ConfigError(
                    f"unknown check {check.name!r} on {check.table}.{check.column}"
                )
        return checks

    def models(self) -> list[Model]:
        """Return the SQL models in declaration order, which is also their build order."""
        models = []
        for name, settings in self.document.get("models", {}).items():
            try:
                model = Model(name, **settings)
            except TypeError:
                raise ConfigError(
                    f"model {name!r} takes sql, and optionally unique_key and high_water"
                ) from None
            if model.high_water and not model.unique_key:
                raise ConfigError(
                    f"model {name!r} has a high_water column but no unique_key"
                )
            models.append(model)
        return models

    def with_table(
        self, section: str, name: str, columns: Mapping[str, str], *, after: str
    ) -> Config:
        """Return a copy with a new table inserted into ``section``, following the table named by ``after``."""
        tables = _parse_entries(self._section(section), "table_name", "schema", section)
        tables.insert(
            [table_name for table_name, _ in tables].index(after) + 1, (name, columns)
        )
        return Config({**self.document, section: dict(tables)})

    def _section(self, name: str) -> Any:
        if name not in self.document:
            raise ConfigError(f"the configuration has no section {name!r}")
        return self.document[name]

    def _tables(
        self, prefix: str, kinds: tuple[TableKind, ...]
    ) -> dict[str, TableSpec]:
        tables = {}
        for kind in kinds or TableKind:
            section = prefix + kind.value
            for name, columns in _parse_entries(
                self._section(section), "table_name", "schema", section
            ):
                tables[name] = TableSpec(name, kind, _schema(name, columns))
        return tables


def _parse_entries(
    node: Any, name_field: str, value_field: str, location: str
) -> list[tuple[str, Any]]:
    """Return (name, value) pairs from a mapping or from a list of objects with the given fields."""
    if isinstance(node, Mapping):
        return list(node.items())
    try:
        return [(entry[name_field], entry[value_field]) for entry in node]
    except (KeyError, TypeError):
        raise ConfigError(
            f"{location!r} must be an object, or a list of objects with {name_field} and {value_field}"
        ) from None


def _schema(table_name: str, columns: Any) -> StructType:
    schema = StructType()
    for column_name, type_name in _parse_entries(
        columns, "column_name", "data_type", table_name
    ):
        data_type = TYPES.get(str(type_name).lower())
        if data_type is None:
            raise ConfigError(
                f"unknown type {type_name!r} for {table_name}.{column_name}"
            )
        schema.add(column_name, data_type)
    if not schema.fields:
        raise ConfigError(f"table {table_name!r} declares no columns")
    return schema


DEFAULT_CONFIG = Config(
    json.loads((resources.files(__package__) / "tables.json").read_text("utf-8"))
)
