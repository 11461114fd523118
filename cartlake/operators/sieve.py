"""Bloom filter for pruning rows before a shuffle when the key set is too large to broadcast."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, bitwise_not, broadcast, col, expr

from cartlake.sources.scratch import materialize


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter on the integer column ``key``, stored as a DataFrame of at most ``size`` 64-bit ``words``.

    There are no false negatives, but false positives are possible, so an exact check must follow. Rows with the
    same key always get the same result. More keys raise the false positive rate, but not the broadcast size limit.
    """

    key: str
    size: int
    words: DataFrame

    @classmethod
    def of(cls, keys_df: DataFrame, key: str, num_words: int) -> BloomFilter:
        """Build and materialize a Bloom filter from the ``key`` column of ``keys_df``."""
        word_index, mask = _hash_to_word_and_mask(key, num_words)
        return cls(
            key,
            num_words,
            materialize(
                keys_df.groupBy(word_index.alias("_word")).agg(
                    bit_or(mask).alias("_bits")
                )
            ),
        )

    def passed(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key might be in the filter."""
        return self._join(df, "left_semi")

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        word_index, mask = _hash_to_word_and_mask(self.key, self.size)
        might_contain = (word_index == col("_word")) & (
            mask.bitwiseAND(bitwise_not("_bits")) == 0
        )
        return df.join(broadcast(self.words), might_contain, how)


def _hash_to_word_and_mask(key: str, num_words: int) -> tuple[Column, Column]:
    """Hash ``key`` to a word index and a mask of three bit positions within that word."""
    hash_sql = f"xxhash64(CAST(`{key}` AS long))"
    mask_sql = " | ".join(
        f"shiftleft(1L, CAST(shiftright({hash_sql}, {shift}) & 63 AS int))"
        for shift in (0, 6, 12)
    )
    return expr(f"shiftrightunsigned({hash_sql}, 18) % {num_words}"), expr(mask_sql)
