"""Utilities for filtering a large stored table by the keys of a much smaller batch."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    date_from_unix_date,
    lit,
    unix_date,
)
from pyspark.sql.types import DateType, IntegralType, NumericType, TimestampType

from cartlake.operators.cleaning import select_columns
from cartlake.operators.joins import skew_join, is_broadcastable
from cartlake.operators.sieve import BloomFilter
from cartlake.sources.scratch import materialize_with_count

KEY_BROADCAST_BYTES = "spark.cartlake.keyBroadcastBytes"
DEFAULT_KEY_BROADCAST_BYTES = 32 << 20

_FIXED_WIDTH = (NumericType, DateType, TimestampType)
# Each row of a broadcast hash table uses this many bytes of overhead, plus the same amount per column.
_ENTRY_BYTES = 16
_RANGE_BUCKETS = 4096
_RANGES = 24


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the size limit, in bytes, for broadcasts sized by this library."""
    return int(spark.conf.get(KEY_BROADCAST_BYTES, str(DEFAULT_KEY_BROADCAST_BYTES)))


def broadcast_capacity(df: DataFrame) -> int:
    """Return how many rows with this schema can be broadcast, or -1 if the row size is unbounded."""
    is_fixed_width = all(
        isinstance(field.dataType, _FIXED_WIDTH) for field in df.schema
    )
    return (
        _max_broadcast_rows(df.sparkSession, len(df.columns)) if is_fixed_width else -1
    )


def build_bloom_filter(keys: DataFrame) -> BloomFilter | None:
    """Build the largest broadcastable Bloom filter on the first column of ``keys``.

    Return None if the column is not an integer type or the broadcast limit is too small.
    """
    field = keys.schema[0]
    num_words = _max_broadcast_rows(keys.sparkSession, 2)
    return (
        BloomFilter.of(keys, field.name, num_words)
        if num_words > 0 and isinstance(field.dataType, IntegralType)
        else None
    )


def _max_broadcast_rows(spark: SparkSession, columns: int) -> int:
    return broadcast_bytes(spark) // (_ENTRY_BYTES * (1 + columns))


@dataclass(frozen=True)
class KeySet:
    """A DataFrame of join keys, with a flag for whether it is known to be small enough to broadcast.

    Adaptive query execution only detects that one side of a join is small after it has started
    shuffling the other. Sizing the keys up front avoids shuffling the large table when they can be
    broadcast. Otherwise both sides are shuffled and hot keys are split; for a stored table, only
    rows that pass the keys' :class:`BloomFilter` are shuffled.
    """

    rows: DataFrame
    is_broadcast: bool

    @classmethod
    def of(cls, df: DataFrame, *keys: str) -> KeySet:
        """Build a key set from ``df``, counting the keys only if their estimated size is too large to broadcast."""
        keys_df = select_columns(df, *keys)
        return (
            cls(keys_df, is_broadcast=True)
            if is_broadcastable(keys_df)
            else cls.stored(df, *keys)
        )

    @classmethod
    def stored(cls, df: DataFrame, *keys: str) -> KeySet:
        """Build a key set by materializing and counting the distinct values of ``keys`` in ``df``."""
        return cls.counted(
            *materialize_with_count(select_columns(df, *keys).distinct())
        )

    @classmethod
    def counted(cls, keys: DataFrame, at_most: int) -> KeySet:
        """Build a key set from up to ``at_most`` distinct keys. String keys have unbounded size and are shuffled."""
        can_broadcast = at_most <= broadcast_capacity(keys)
        return cls(
            broadcast(keys) if can_broadcast else keys, is_broadcast=can_broadcast
        )

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is in this set (left semi join)."""
        return self._join(df, "left_semi")

    def find(self, stored: DataFrame) -> DataFrame:
        """Like :meth:`keep`, but pre-filter a large table with :meth:`near`."""
        return self.keep(stored if is_broadcastable(stored) else self.near(stored))

    def near(self, stored: DataFrame) -> DataFrame:
        """Return a superset of the matching rows without a shuffle. The scan skips pages outside the key ranges."""
        in_range_df = stored.filter(self.ranges)
        return in_range_df if self._sieve is None else self._sieve.passed(in_range_df)

    def drop(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is null or not in this set (left anti join)."""
        return self._join(df, "left_anti")

    def omit(self, stored: DataFrame) -> DataFrame:
        """Like :meth:`drop`, but scan a large table twice to avoid a full shuffle."""
        if is_broadcastable(stored) or self._sieve is None:
            return self.drop(stored)
        return self._sieve.rejected(stored).union(self.drop(self._sieve.passed(stored)))

    @cached_property
    def ranges(self) -> Column:
        """A Parquet pushdown predicate covering the first key column with a few ranges, split at the largest gaps."""
        field = self.rows.schema[0]
        if not isinstance(field.dataType, IntegralType | DateType):
            return lit(True)
        key = col(field.name)
        is_date = field.dataType == DateType()
        numeric_key = unix_date(key) if is_date else key.cast("long")
        # Exclude the sentinel 0, the most common key, so that it does not inflate the bucket width.
        min_key, max_key = (
            self.rows.filter(numeric_key != 0)
            .agg(F.min(numeric_key), F.max(numeric_key))
            .first()
        )
        bucket_width = ((max_key or 0) - (min_key or 0)) // _RANGE_BUCKETS + 1
        buckets = self.rows.dropna(subset=field.name).groupBy(
            call_function("div", numeric_key, lit(bucket_width))
        )
        intervals = sorted(
            row[1:]
            for row in buckets.agg(F.min(numeric_key), F.max(numeric_key)).collect()
        )
        splits = sorted(
            range(1, len(intervals)),
            key=lambda i: intervals[i - 1][1] - intervals[i][0],
        )[: _RANGES - 1]
        predicate = lit(False)
        for start, end in pairwise(
            [0, *sorted(splits), len(intervals)] if intervals else []
        ):
            bounds = [lit(intervals[start][0]), lit(intervals[end - 1][1])]
            predicate |= key.between(
                *(map(date_from_unix_date, bounds) if is_date else bounds)
            )
        return predicate

    @cached_property
    def _sieve(self) -> BloomFilter | None:
        return None if self.is_broadcast else build_bloom_filter(self.rows)

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        if self.is_broadcast:
            return select_columns(
                df.join(self.rows, self.rows.columns, how), *df.columns
            )
        return skew_join(df, self.rows, self.rows.columns, how)
