"""Detect near-duplicate documents with an exact Jaccard similarity join on word shingle sets.

Matching pairs come from the metric-space join in :mod:`cartlake.llm.metric_join`. Random pivots do
not work for its initial partitioning, because nearly every document is at distance 1 from all of
them and would be replicated to every cell. The initial pivots are derived from shingles instead:

1. Group documents with identical sets into equivalence classes and pick one representative each.
2. Prune documents with too many unique shingles to be within the join radius of any other document.
3. Use the first document containing each shared shingle as its pivot. Assign each document to the
   pivot regions of its rarest shingles, using enough to guarantee that matching documents share a region.

No step drops a matching pair. Shingles are compared by 64-bit hash, and whole sets by 128-bit hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    min_by,
    monotonically_increasing_id,
    when,
)

from cartlake.llm import arrays
from cartlake.llm.columns import text_or_empty
from cartlake.llm.metric_join import MAX_REGION_SHINGLES, join_regions
from cartlake.operators.components import connected_components
from cartlake.operators.joins import skew_join
from cartlake.operators.keys import KeySet
from cartlake.sources.scratch import materialize

_FINGERPRINT_COLUMNS = ("print_high", "print_low")
# Step 2 samples this multiple of the number of unique shingles needed to prune a document.
_PROBE_MARGIN = 1.5


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``percent``.

    ASCII letters are lowercased. A shorter text forms one shingle; a null text or one without words has
    no shingles and never matches. ``task_shingles`` limits per-task memory and does not affect results.
    """

    shingle_words: int = 5
    percent: int = 80
    task_shingles: int = MAX_REGION_SHINGLES

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or self.task_shingles < 2
        ):
            raise ValueError(f"impossible parameters: {self}")


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    Texts are never truncated. Duplicate rows are preserved, and rows with a null id never match and
    have a null component. Empty input yields empty output. Other columns are ignored.
    """
    members, edges = _join(docs, similarity, spanning=True)
    edges = materialize(edges)
    labels = materialize(
        connected_components(
            edges.select(explode(array("a", "b")).alias("node")).distinct(), edges
        )
    )
    component_ids = labels.groupBy("component").agg(F.min("node").alias("component_id"))
    groups = skew_join(labels, component_ids, "component").select(
        col("node").alias("class_id"), "component_id"
    )
    return skew_join(members, groups, "class_id", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "class_id").alias("component_id"),
    )


def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Compute the full similarity join between equivalence classes. See :func:`near_duplicate_groups` for edge cases.

    Returns two DataFrames: each row's ``doc_id``, ``n_shingles`` and ``class_id`` (the minimum id with
    the same shingle set), and the distinct pairs of matching classes with ``a`` < ``b``.
    """
    members, edges = _join(docs, similarity, spanning=False)
    return (
        members,
        edges.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct(),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the minimum id in each of :func:`near_duplicate_groups`, preserving all columns."""
    duplicates = near_duplicate_groups(docs, similarity).filter(
        "doc_id != component_id"
    )
    return KeySet.stored(duplicates, "doc_id").drop(docs)


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, along with the offsets per text."""
    data, text_bounds = arrays.space_terminated_bytes(pc.ascii_lower(texts))
    starts, ends = arrays.word_spans(data)
    n_words = np.diff(np.searchsorted(starts, text_bounds))
    # Zero-pad each text so that a short text still forms one full shingle.
    padded_offsets = arrays.lengths_to_offsets(n_words + shingle_words)
    word_hashes = np.zeros(padded_offsets[-1] + shingle_words, np.uint64)
    word_hashes[arrays.ranges(padded_offsets[:-1], n_words)] = arrays.hash_spans(
        data, starts, ends
    )
    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for offset in range(shingle_words):
        rolling_hashes *= arrays.HASH_MULTIPLIER
        rolling_hashes += word_hashes[offset : offset + len(rolling_hashes)]
    counts = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
    hashes = arrays.mix64(rolling_hashes[arrays.ranges(padded_offsets[:-1], counts)])
    bounds = arrays.lengths_to_offsets(counts)
    for start, end in pairwise(bounds.tolist()):
        hashes[start:end].sort()
    is_first = arrays.run_start_mask(hashes)
    is_first[bounds[:-1][counts > 0]] = True
    return hashes[is_first], arrays.lengths_to_offsets(is_first)[bounds]


def _join(
    docs: DataFrame, similarity: SimilarityConfig, *, spanning: bool
) -> tuple[DataFrame, DataFrame]:
    texts = docs.select(col("doc_id").cast("long"), text_or_empty())
    sample_fraction = _PROBE_MARGIN * (100 - similarity.percent) / 100
    sampled_sets = _materialize_shingles(texts, similarity, sample_fraction)
    classes = (
        sampled_sets.filter("size > 0 AND doc_id IS NOT NULL")
        .groupBy(*_FINGERPRINT_COLUMNS)
        .agg(
            F.min("doc_id").alias("class_id"),
            min_by("node", "doc_id").alias("delegate"),
        )
    )
    members = materialize(
        skew_join(sampled_sets.drop("shingles"), classes, _FINGERPRINT_COLUMNS, "left")
    )
    candidate_ids = KeySet.stored(
        _prune_representatives(members, sampled_sets, similarity.percent), "doc_id"
    )
    full_sets = _materialize_shingles(candidate_ids.keep(texts), similarity, 1)
    regions = _assign_initial_regions(full_sets, similarity.percent)
    edges = join_regions(
        regions,
        full_sets,
        similarity.percent,
        spanning=spanning,
        capacity=similarity.task_shingles,
    )
    class_id = when(col("doc_id").isNotNull(), coalesce("class_id", "doc_id"))
    return (
        members.select(
            "doc_id", col("size").alias("n_shingles"), class_id.alias("class_id")
        ),
        edges,
    )


def _materialize_shingles(
    texts: DataFrame, similarity: SimilarityConfig, share: float
) -> DataFrame:
    """Materialize each set's ``node`` id, size, fingerprint and ``shingles`` in the lowest ``share`` of the hash range."""
    schema = (
        "doc_id long, size long, print_high long, print_low long, shingles array<long>"
    )
    sets = texts.mapInArrow(
        partial(_shingle_batches, similarity.shingle_words, share), schema
    )
    return materialize(sets.withColumn("node", monotonically_increasing_id()))


def _shingle_batches(
    shingle_words: int, share: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    max_hash = np.uint64(min(int(share * 2**64), 2**64 - 1))
    for batch in arrays.split_batches(batches):
        hashes, bounds = shingle_sets(batch["text"], shingle_words)
        digests = [
            hashlib.blake2b(hashes[start:end], digest_size=16).digest()
            for start, end in pairwise(bounds)
        ]
        fingerprints = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
        is_sampled = hashes <= max_hash
        shingles = arrays.to_list_array(
            hashes[is_sampled].view(np.int64),
            arrays.lengths_to_offsets(is_sampled)[bounds],
        )
        yield pa.record_batch(
            [
                batch["doc_id"],
                np.diff(bounds),
                fingerprints[:, 0],
                fingerprints[:, 1],
                shingles,
            ],
            ["doc_id", "size", *_FINGERPRINT_COLUMNS, "shingles"],
        )


def _prune_representatives(
    members: DataFrame, sampled_sets: DataFrame, percent: int
) -> DataFrame:
    """Return the class representatives, excluding those with too many unique shingles to match any other.

    All documents sample the same hash range, so a shingle seen once in the sample is unique in the corpus.
    """
    representatives = KeySet.stored(members.filter("node != delegate"), "node").drop(
        sampled_sets.select("node", "shingles")
    )
    doc_frequencies = (
        representatives.select("node", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(count("*").alias("holders"), F.min("node").alias("node"))
    )
    unique_counts = doc_frequencies.filter("holders = 1").groupBy("node").count()
    with_counts = (
        members.filter("node = delegate")
        .join(unique_counts, "node", "left")
        .fillna({"count": 0})
    )
    return with_counts.filter(
        100 * (col("size") - col("count")) >= percent * col("size")
    )


def _assign_initial_regions(sets: DataFrame, percent: int) -> DataFrame:
    """Assign sets to regions so that matching sets share one. Returns ``region``, ``node``, ``size`` and ``centrality``.

    With shingles ordered by rarity and pivot, two sets share the region of their first common shingle.
    Their overlap is at most its ``reach``, the number of shingles from that one on. An original lacks the
    rare shingles that edits introduce, so it has the highest reach-to-size ratio among its near-duplicates.
    """
    postings = sets.select("node", "size", explode("shingles").alias("shingle"))
    pivots = postings.groupBy("shingle").agg(
        count("*").alias("holders"), F.min("node").alias("region")
    )
    # Materializing the pivots gives the join its own shuffles, which lets Spark split skewed shingle keys.
    grouped = postings.join(
        materialize(pivots.filter("holders > 1")), "shingle"
    ).groupBy("node", "size", "holders", "region")
    suffix_window = Window.partitionBy("node").orderBy(desc("holders"), desc("region"))
    assignments = materialize(
        grouped.count()
        .withColumn("reach", F.sum("count").over(suffix_window))
        .filter(100 * col("reach") >= percent * col("size"))
        .groupBy("node", "size", "region")
        .agg(F.max("reach").alias("reach"))
    )
    min_sizes = assignments.groupBy("region").agg(F.min("size").alias("smallest"))
    can_match = (100 + percent) * col("reach") >= percent * (
        col("size") + col("smallest")
    )
    members = skew_join(assignments, min_sizes, "region").filter(can_match)
    return members.withColumn("centrality", col("reach") / col("size"))
