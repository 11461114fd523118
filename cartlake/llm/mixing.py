"""Mix sources to target weights using a low-discrepancy schedule.

The mixture is a sequence of slots that each hold one block of tokens. Slot ``i`` maps to the golden-ratio
point ``frac(i / phi)`` and is assigned to the source whose cumulative weight interval contains that
point, so any contiguous range of slots approximates the target proportions. Each source's documents
are shuffled, concatenated and split into fixed-size blocks; its n-th slot gets its n-th block.

Ranks and offsets are running sums over range partitions, so no task holds an entire source.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    broadcast,
    call_function,
    col,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    try_divide,
    xxhash64,
)

from cartlake.llm.columns import text_or_empty, word_count
from cartlake.operators.ordered import add_preceding_sums
from cartlake.sources.scratch import create_local_dataframe, materialize

Source = str | None

# Weights are specified per source, so the sources are collected to the driver and broadcast.
MAX_SOURCES = 100_000

_PLAN_SCHEMA = (
    "source string, source_size long, target double, quota long, epochs int, "
    "first_token long, first_block long, end_block long"
)


@dataclass(frozen=True)
class SizedCorpus:
    """Materialized ``rows`` (``doc_id``, ``source``, ``size``, unique ``row_id``) and each source's total size."""

    rows: DataFrame
    source_sizes: dict[Source, int]

    @classmethod
    def of(cls, docs: DataFrame, size: Column | None = None) -> SizedCorpus:
        """Compute document sizes from word counts or ``size``. Sources are sorted by code point, nulls last.

        A null text or size counts as 0, and null is a valid source. Each row is a separate
        document, even if its id is null or duplicated. Other columns are ignored.
        """
        size = (
            word_count(text_or_empty())
            if size is None
            else greatest(size.cast("long"), lit(0))
        )
        doc_sizes = docs.select(
            col("doc_id").cast("long"), col("source").cast("string"), size.alias("size")
        )
        rows = materialize(
            doc_sizes.withColumn("row_id", monotonically_increasing_id())
        )
        totals = rows.groupBy("source").agg(F.sum("size"))
        source_sizes = (
            totals.orderBy(asc_nulls_last("source")).limit(MAX_SOURCES + 1).collect()
        )
        if len(source_sizes) > MAX_SOURCES:
            raise ValueError(
                f"more than {MAX_SOURCES} sources; group them before mixing"
            )
        return cls(rows, dict(source_sizes))


@dataclass(frozen=True)
class Mixture:
    """A weighted mixture of the sources in ``corpus``.

    ``pieces`` holds its document chunks, sequenced by ``slot`` and ``position`` within the slot's block. Each is
    ``n_tokens`` tokens of document ``doc_id``, starting at token ``offset``, in a given ``epoch`` of its ``source``.
    """

    corpus: SizedCorpus
    plan: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, tokens ``taken`` and ``source`` per document."""
        token_counts = self.pieces.groupBy("row_id").agg(
            F.sum("n_tokens").alias("taken")
        )
        doc_usage = (
            _with_plan(self.corpus.rows, self.plan)
            .join(token_counts, "row_id", "left")
            .fillna({"taken": 0})
        )
        return doc_usage.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs`` unchanged, once per epoch that samples at least half of its tokens.

        Rows with the same id use that id's mean epoch count, and rows with a null id are dropped.
        """
        epochs = F.round(try_divide(F.sum("taken"), F.sum("size"))).cast("int")
        counts = materialize(
            self.usage()
            .groupBy("doc_id")
            .agg(epochs.alias("passes"))
            .filter("passes > 0")
        )
        # Use a shuffle hash join built on the smaller side to avoid sorting the texts.
        build_side = counts.alias("counts").hint("shuffle_hash")
        joined = docs.alias("docs").join(
            build_side, expr("docs.doc_id = counts.doc_id")
        )
        return joined.select(
            inline(array_repeat(struct("docs.*"), col("counts.passes")))
        )


def mix_sources(
    corpus: SizedCorpus,
    weights: Mapping[Source, float],
    total: float,
    *,
    max_epochs: int = 2,
    block_tokens: int = 2048,
    seed: int = 0,
) -> Mixture:
    """Allocate ``total`` tokens across sources by weight, with at most ``max_epochs`` epochs per source.

    Each source contributes its :func:`capped_targets` value, rounded to the nearest token; only its last
    block may be partial. Long documents span multiple blocks. Empty documents and sources without a
    weight are never sampled. An empty corpus produces an empty mixture. The result is deterministic
    for a given seed, regardless of partitioning.
    """
    if max_epochs < 1 or block_tokens < 1:
        raise ValueError("max_epochs and block_tokens must be positive")
    targets = capped_targets(corpus.source_sizes, weights, total, max_epochs)
    plan_rows, n_tokens, n_blocks = [], 0, 0
    for source, size in corpus.source_sizes.items():
        quota = round(targets[source])
        epochs = -(-quota // max(size, 1))
        end_block = n_blocks - (-quota // block_tokens)
        plan_rows.append(
            (
                source,
                size,
                float(targets[source]),
                quota,
                epochs,
                n_tokens,
                n_blocks,
                end_block,
            )
        )
        n_tokens = n_tokens + epochs * size
        n_blocks = end_block
    plan = create_local_dataframe(corpus.rows.sparkSession, plan_rows, _PLAN_SCHEMA)
    chunks = _split_into_blocks(corpus.rows, plan, block_tokens, seed).join(
        _schedule_blocks(plan, len(plan_rows), n_blocks), "block"
    )
    columns = (
        "slot",
        "position",
        "source",
        "doc_id",
        "epoch",
        "offset",
        "n_tokens",
        "row_id",
    )
    return Mixture(corpus, plan, chunks.select(*columns))


def capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_epochs: int,
) -> dict[Source, Fraction]:
    """Allocate ``total`` by weight, capping each source at ``max_epochs`` times its size and redistributing excess."""
    if total < 0 or any(weight < 0 for weight in weights.values()):
        raise ValueError("weights and the total must not be negative")
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    tokens_left = Fraction(total)
    weight_left = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        targets[source] = min(
            tokens_left * active_weights[source] / weight_left,
            Fraction(max_epochs * sizes[source]),
        )
        tokens_left -= targets[source]
        weight_left -= active_weights[source]
    return targets


def golden_stride(n_slots: int) -> int:
    """Return the integer stride near ``n_slots / phi`` that visits each slot exactly once, most evenly.

    Rounding the golden ratio to this grid gives each source exactly its number of blocks. A stride's
    discrepancy is bounded by the sum of its continued fraction terms, so the smallest sum is selected.
    """

    def discrepancy_bound(stride: int) -> float:
        dividend = n_slots
        divisor = stride
        quotient_sum = 0
        while divisor:
            dividend, divisor, quotient_sum = (
                divisor,
                dividend % divisor,
                quotient_sum + dividend // divisor,
            )
        return quotient_sum if dividend == 1 else math.inf

    ideal = round(n_slots * (math.sqrt(5) - 1) / 2)
    return min(
        range(max(1, ideal - 100), ideal + 100),
        key=lambda stride: (discrepancy_bound(stride), abs(stride - ideal)),
    )


def _schedule_blocks(plan: DataFrame, n_sources: int, n_slots: int) -> DataFrame:
    """Map each ``slot`` to a ``block``, with blocks numbered consecutively across all sources."""
    # Bucket the cumulative weights into equal-width bins to turn the range join into an equi-join.
    bin_width = n_slots // max(n_sources, 1) + 1
    bins = sequence(
        _div(col("first_block"), bin_width), _div(col("end_block") - 1, bin_width)
    )
    intervals = plan.filter("quota > 0").select(
        "first_block", "end_block", explode(bins).alias("cell")
    )
    point = (
        col("id").cast("decimal(19)") * golden_stride(n_slots) % max(n_slots, 1)
    ).cast("long")
    points = plan.sparkSession.range(n_slots).select(
        col("id").alias("slot"), point.alias("point")
    )
    assigned = (
        points.withColumn("cell", _div(col("point"), bin_width))
        .join(broadcast(intervals), "cell")
        .filter("first_block <= point AND point < end_block")
    )
    ranked = add_preceding_sums(
        assigned.select("first_block", "slot"),
        [],
        ["first_block", "slot"],
        block=lit(1),
    )
    return ranked.select("slot", "block")


def _split_into_blocks(
    docs: DataFrame, plan: DataFrame, block_tokens: int, seed: int
) -> DataFrame:
    """Return the document chunks in each ``block``, reshuffling each source for every epoch."""
    doc_epochs = _with_plan(docs, plan).filter("size > 0 AND quota > 0")
    doc_epochs = doc_epochs.select(
        *docs.columns,
        "quota",
        "first_token",
        "first_block",
        explode(sequence(lit(1), "epochs")).alias("epoch"),
    ).withColumn("draw", xxhash64("doc_id", "epoch", lit(seed)))
    sort_keys = ["first_token", "epoch", "draw", "doc_id", "size", "row_id"]
    start = col("laid") - col("first_token")
    end = least(start + col("size"), col("quota"))
    with_offsets = add_preceding_sums(
        doc_epochs, [], sort_keys, laid=col("size")
    ).filter(start < col("quota"))
    chunks = with_offsets.withColumn(
        "nth", explode(sequence(_div(start, block_tokens), _div(end - 1, block_tokens)))
    )
    block_start = col("nth") * block_tokens
    chunk_start = greatest(start, block_start)
    return chunks.withColumns(
        {
            "block": col("first_block") + col("nth"),
            "position": chunk_start - block_start,
            "offset": chunk_start - start,
            "n_tokens": least(end, block_start + block_tokens) - chunk_start,
        }
    )


def _with_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    broadcast_plan = broadcast(plan.withColumnRenamed("source", "planned"))
    return docs.join(broadcast_plan, col("source").eqNullSafe(col("planned"))).drop(
        "planned"
    )


def _div(value: Column, divisor: int) -> Column:
    return call_function("div", value, lit(divisor))
