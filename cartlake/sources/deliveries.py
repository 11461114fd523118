"""Detect drops that a table has not yet processed, including late-arriving and partial deliveries."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnull, xxhash64

from cartlake.operators.cleaning import LINEAGE_SCHEMA
from cartlake.sources.tables import CommitMetadata, Table


@dataclass(frozen=True)
class DropBatch:
    """The ``bronze`` rows for a set of drop dates, with one checksum per date.

    A table records applied checksums in its commit metadata. A late drop, an additional file or a
    correction changes a date's checksum and causes it to be reprocessed, so the job must be idempotent.
    """

    bronze: DataFrame
    checksums: dict[dt.date | None, str]

    @classmethod
    def new_to(cls, table: Table, bronze: DataFrame) -> DropBatch:
        """Return a batch of the drop dates that are new or have changed since ``table`` processed them.

        ``bronze`` may contain the full history or only recent drops.
        """
        hash_sum = F.sum(
            xxhash64(*bronze.drop(*LINEAGE_SCHEMA.names).columns).cast("decimal(28)")
        )
        checksums = (
            bronze.groupBy("drop_date")
            .agg(F.hex(xxhash64(hash_sum, count("*"))))
            .collect()
        )
        applied_checksums = table.notes.get("drops", {})
        return cls(
            bronze,
            {
                day: checksum
                for day, checksum in checksums
                if applied_checksums.get(str(day)) != checksum
            },
        )

    def on(self, drop_dates: Collection[dt.date | None]) -> DropBatch:
        """Return a batch restricted to ``drop_dates``."""
        return DropBatch(self.bronze, {day: self.checksums[day] for day in drop_dates})

    def rows(self) -> DataFrame:
        """Return the bronze rows for this batch's drop dates."""
        date_literals = ", ".join(f"DATE '{day}'" for day in self.checksums if day)
        date_filter = expr(
            f"drop_date IN ({date_literals})" if date_literals else "false"
        )
        return self.bronze.filter(
            date_filter | isnull("drop_date") if None in self.checksums else date_filter
        )

    def notes(self, table: Table) -> CommitMetadata:
        """Return the metadata to commit when applying this batch to ``table``."""
        return {
            "drops": table.notes.get("drops", {})
            | {str(day): checksum for day, checksum in self.checksums.items()}
        }
