"""On-disk storage of token ids in Re-Pair compressed shards with random access.

A store is a folder of Parquet files with one row per shard. A shard holds consecutive documents:

==============================  ====================================================================
``part``, ``shard``             position in the token stream, which is sorted by ascending ``doc_id``
``n_tokens``                    number of token ids
``doc_ids``, ``doc_tokens``     document ids and the token count of each document
``terminals`` ... ``sequence``  packed arrays of the shard's :class:`~cartlake.llm.grammar.Grammar`
==============================  ====================================================================

Spark writes the files, so a lost executor leaves no partially written shard.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, fields
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, struct
from pyspark.sql.pandas.types import from_arrow_schema

from cartlake.llm import arrays
from cartlake.llm.columns import text_or_empty
from cartlake.llm.grammar import Grammar
from cartlake.llm.tokenizing import Encoder
from cartlake.operators.joins import lookup
from cartlake.operators.ordered import add_preceding_sums
from cartlake.sources.scratch import materialize

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
SHARD_BYTES = 1 << 20

# Bytes of text to look up in the encoder's word cache per batch.
_ENCODE_BATCH_BYTES = 24 << 20
_SHARD_SCHEMA = pa.schema(
    {"part": pa.int32(), "shard": pa.int32(), "n_tokens": pa.int64()}
    | dict.fromkeys(("doc_ids", "doc_tokens"), pa.list_(pa.int64()))
    | {field.name: pa.binary() for field in fields(Grammar)}
)
# Rows are large, so keep row groups small and check their size after every row.
_PARQUET_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


@dataclass(frozen=True)
class TokenStore:
    """Compressed token ``shards`` and an ``index`` of each shard's start offset in the global token stream."""

    shards: DataFrame
    index: DataFrame

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        tokenizer_file: str | None = None,
        *,
        end_id: int = 0,
        shard_bytes: int = SHARD_BYTES,
    ) -> TokenStore:
        """Tokenize ``docs`` into a new ``folder``, appending ``end_id`` to each, with ``shard_bytes`` of text per shard.

        ``tokenizer_file`` is a ``tokenizers`` library file, by default ``$TOKENIZER_DIR/byte_bpe_50k.json``,
        and is only needed on the driver. A null text is treated as empty and produces only ``end_id``. Long
        texts are encoded in full into a single shard. Null ids sort first, rows with duplicate ids are all
        written in text order, and empty input gives an empty store. Other columns are ignored.
        """
        tokenizer_path = Path(
            tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        tokenizer = docs.sparkSession.sparkContext.broadcast(
            {"definition": tokenizer_path.read_text("utf-8")}
        )
        ordered = (
            docs.select(col("doc_id").cast("long"), text_or_empty())
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id", "text")
            .withColumn("part", spark_partition_id())
        )
        shards = ordered.mapInArrow(
            partial(_compress, tokenizer, end_id, shard_bytes),
            from_arrow_schema(_SHARD_SCHEMA),
        )
        shards.write.options(**_PARQUET_OPTIONS).parquet(folder)
        tokenizer.destroy()
        return cls.open(docs.sparkSession, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> TokenStore:
        """Open the store in ``folder`` and build its index from a prefix sum of the shard sizes."""
        shards = spark.read.schema(from_arrow_schema(_SHARD_SCHEMA)).parquet(folder)
        sizes = shards.select("part", "shard", "n_tokens")
        return cls(
            shards,
            materialize(
                add_preceding_sums(sizes, [], ["part", "shard"], start=col("n_tokens"))
            ),
        )

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers)."""
        shard_key = struct("part", "shard").alias("place")
        indexed_shards = lookup(
            self.shards.select("*", shard_key),
            self.index.select(shard_key, "start"),
            "place",
        )
        return indexed_shards.mapInArrow(
            _decode_documents, "doc_id long, start long, n_tokens long, ids binary"
        )

    def read(self, start: int, end: int) -> np.ndarray:
        """Read the token ids in ``[start, end)``, such as one training batch, decoding only that range."""
        overlapping = self.index.where(
            (col("start") < end) & (col("start") + col("n_tokens") > start)
        )
        ids = [np.empty(0, np.uint32)]
        for entry in overlapping.orderBy("start").collect():
            shard = self.shards.where(
                (col("part") == entry.part) & (col("shard") == entry.shard)
            ).first()
            ids.append(
                Grammar.unpacked(shard.asDict()).expand(
                    start - entry.start, end - entry.start
                )
            )
        return np.concatenate(ids)


def _compress(
    tokenizer: Broadcast,
    end_id: int,
    shard_bytes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Workers retain broadcast values, so storing the encoder here preserves its word cache across tasks.
    if "encoder" not in tokenizer.value:
        tokenizer.value["encoder"] = Encoder(tokenizer.value["definition"])
    encoder, shard_idx = tokenizer.value["encoder"], 0
    for shards in _group_batches(arrays.split_batches(batches, shard_bytes)):
        for docs, (ids, offsets) in zip(
            shards, encoder.encode([docs["text"] for docs in shards]), strict=True
        ):
            ids_with_eos = np.insert(ids, offsets[1:], end_id)
            shard_meta = {
                "part": docs["part"][0].as_py(),
                "shard": shard_idx,
                "n_tokens": len(ids_with_eos),
            }
            doc_meta = {
                "doc_ids": docs["doc_id"].to_pylist(),
                "doc_tokens": np.diff(offsets) + 1,
            }
            yield pa.RecordBatch.from_pylist(
                [shard_meta | doc_meta | Grammar.of(ids_with_eos).packed()],
                _SHARD_SCHEMA,
            )
            shard_idx += 1


def _group_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _ENCODE_BATCH_BYTES:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def _decode_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in (
        row
        for batch in batches
        for i in range(len(batch))
        for row in batch.slice(i, 1).to_pylist()
    ):
        ids = Grammar.unpacked(shard).expand().astype("<u4", copy=False)
        offsets = arrays.lengths_to_offsets(shard["doc_tokens"])
        buffers = [
            None,
            pa.py_buffer((4 * offsets).astype(np.int32)),
            pa.py_buffer(ids),
        ]
        yield pa.record_batch(
            {
                "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                "start": shard["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers),
            }
        )
