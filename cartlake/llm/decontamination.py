"""Benchmark decontamination: fuzzy matching of benchmark items in documents, within an edit distance threshold.

Items are indexed by bit-sampling hashes of their CGK embeddings, and the index is broadcast to avoid
shuffling the documents. Each collision gives an item-sized candidate window of the document, which
is verified by computing the exact edit distance, so there are no false positives.

The embedding's distortion is quadratic in the number of edits a walk covers, so a single walk over a
whole item would rarely collide. Instead, a new walk starts at every word of the item and of the
window. All windows containing a word share its walk, regardless of size. Hash tables are added until
short items with the maximum allowed edits reach the target recall. Exact matches are always found.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from cartlake.llm import arrays
from cartlake.llm.columns import text_or_empty
from cartlake.llm.edit_distance import CgkHash, infix_distance, passes_partition_filter
from cartlake.operators.joins import union_by_name
from cartlake.operators.keys import KeySet
from cartlake.sources.scratch import materialize

log = logging.getLogger(__name__)

_SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
)
_THREE_BYTE_LEAD = 0xE0
_FILTER_BITS = 20
_MAX_CHAR_BYTES = 4
_COLLISION_BATCH_SIZE = 1 << 16
# Recall is estimated on randomly edited copies of the shortest 10% of items; longer items are easier to find.
_TRIALS, _TRIAL_CHARS = 1000, 1000
_HASHES_PER_LENGTH, _MOST_HASHES = 8, 24
_MATCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "distance": pa.int64(),
        "item_chars": pa.int64(),
    }
)


@dataclass(frozen=True)
class SearchConfig:
    """Search settings. An item matches a substring if their edit distance is within ``max_edit_percent`` of its length.

    Texts are lowercased, and each run of ASCII whitespace and punctuation is collapsed to one space.
    Walks have ``steps`` steps (fewer for shorter items), of which ``samples`` are hashed. The benchmark
    is indexed and broadcast in blocks of about ``block_bytes``, each requiring one scan of the corpus.
    """

    max_edit_percent: int = 10
    recall: float = 0.97
    steps: int = 48
    samples: int = 24
    block_bytes: int = 8 << 20
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 <= self.max_edit_percent < 100
            and 0 < self.recall < 1
            and min(self.steps, self.samples) > 0
        ):
            raise ValueError(f"impossible parameters: {self}")


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return matching ``doc_id`` and ``item_id`` pairs, with edit ``distance`` and normalized length ``item_chars``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. On either side, text that is null or has no
    letters or digits never matches. Texts are not truncated. Identical items match under each of their
    ids, duplicate rows produce one match, null ids are preserved, and an empty table produces no
    matches. Other columns are ignored.
    """
    texts_df = docs.select(col("doc_id").cast("long"), text_or_empty())
    items_df = benchmark.select(col("item_id").cast("long"), text_or_empty())
    num_blocks = max(
        1,
        math.ceil(
            (items_df.agg(F.sum(octet_length("text") + 8)).first()[0] or 0)
            / config.block_bytes
        ),
    )
    match_dfs = []
    for block in range(num_blocks):
        block_items = (
            items_df.filter(pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block)
            .distinct()
            .toArrow()
        )
        index = docs.sparkSession.sparkContext.broadcast(
            ItemIndex.parts(block_items, config)
        )
        schema = ", ".join(f"{name} long" for name in _MATCH_SCHEMA.names)
        match_dfs.append(
            materialize(texts_df.mapInArrow(partial(_search_batches, index), schema))
        )
        index.destroy()
    return union_by_name(match_dfs).distinct()


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items``, ``item_ids`` and minimum ``distance`` for each input row."""
    doc_matches_df = (
        find_benchmark_items(docs, benchmark, config)
        .groupBy(col("doc_id").alias("found_in"))
        .agg(
            count("*").alias("n_items"),
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.min("distance").alias("distance"),
        )
    )
    joined_df = docs.select("doc_id").join(
        doc_matches_df, col("doc_id").eqNullSafe(col("found_in")), "left"
    )
    return joined_df.fillna({"n_items": 0}).select(
        "doc_id",
        (col("n_items") > 0).alias("contaminated"),
        "n_items",
        coalesce("item_ids", array()).alias("item_ids"),
        "distance",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return uncontaminated documents with all columns. Rows with a null id cannot be verified and are dropped."""
    contaminated_ids = KeySet.stored(
        find_benchmark_items(docs, benchmark, config), "doc_id"
    )
    return contaminated_ids.drop(docs.filter(col("doc_id").isNotNull()))


class NormalizedTexts:
    """Normalized texts, concatenated with a space after each word, and the anchor positions where walks start."""

    def __init__(self, texts: pa.Array) -> None:
        raw, bounds = arrays.space_terminated_bytes(pc.utf8_lower(texts))
        normalized = np.frombuffer(
            raw.tobytes().translate(_NORMALIZATION_TABLE), np.uint8
        )
        is_space = normalized == _SPACE
        is_extra_space = is_space & np.append(True, is_space[:-1])
        self.data = normalized[~is_extra_space]
        self.bounds = bounds - np.searchsorted(np.flatnonzero(is_extra_space), bounds)
        # Scripts written without spaces use three-byte characters, so each of those is also an anchor.
        self.anchors = np.flatnonzero(
            np.append(True, self.data[:-1] == _SPACE) | (self.data >= _THREE_BYTE_LEAD)
        )

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def decode(self, start: int, end: int) -> str:
        """Decode a byte range, dropping partial characters."""
        return self.data[start:end].tobytes().decode(errors="ignore")

    def strings(self) -> list[str]:
        """Return the normalized texts as strings."""
        return [
            self.decode(start, end).rstrip(" ") for start, end in pairwise(self.bounds)
        ]


@dataclass(frozen=True)
class HashTable:
    """Sorted ``keys`` of one hash function, each with an item and the key's first and last ``offsets`` in it."""

    coins: np.ndarray
    sampled: np.ndarray
    keys: np.ndarray
    items: np.ndarray
    offsets: np.ndarray
    occupied: np.ndarray

    @classmethod
    def build(
        cls, hasher: CgkHash, items: NormalizedTexts, item_mask: np.ndarray
    ) -> HashTable:
        """Index the walks that start and end within an item selected by ``item_mask``."""
        anchors = items.anchors[item_mask[items.owner(items.anchors)]]
        item_indices = items.owner(anchors)
        keys, last_positions = hasher.keys(items.data, anchors)
        in_bounds = np.flatnonzero(last_positions < items.bounds[item_indices + 1] - 1)
        order = in_bounds[np.argsort(keys[in_bounds], kind="stable")]
        keys, item_indices, offsets = (
            keys[order],
            item_indices[order],
            (anchors - items.bounds[item_indices])[order],
        )
        is_first = arrays.run_start_mask(keys) | arrays.run_start_mask(item_indices)
        spans = np.column_stack([offsets[is_first], offsets[np.roll(is_first, -1)]])
        occupied = np.zeros(1 << max(_FILTER_BITS, (4 * len(keys)).bit_length()), bool)
        occupied[_hash_slots(keys, occupied)] = True
        return cls(
            hasher.coins,
            hasher.sampled,
            keys[is_first],
            item_indices[is_first].astype("i4"),
            spans.astype("i4"),
            occupied,
        )

    def collisions(self, texts: NormalizedTexts) -> Iterator[np.ndarray]:
        """Yield batches of candidate matches as (text index, item index, earliest start, latest start) rows."""
        keys, _ = CgkHash(self.coins, self.sampled).keys(texts.data, texts.anchors)
        candidates = np.flatnonzero(self.occupied[_hash_slots(keys, self.occupied)])
        first_entries = np.searchsorted(self.keys, keys[candidates])
        counts = np.searchsorted(self.keys, keys[candidates], "right") - first_entries
        for chunk in starmap(slice, arrays.chunk_ranges(counts, _COLLISION_BATCH_SIZE)):
            entries = arrays.ranges(first_entries[chunk], counts[chunk])
            anchors = texts.anchors[candidates[chunk]].repeat(counts[chunk])
            starts = anchors[:, None] - self.offsets[entries, ::-1]
            yield np.column_stack([texts.owner(anchors), self.items[entries], starts])


class ItemIndex:
    """Search index for one block of the benchmark, broadcast as the plain data returned by :meth:`parts`."""

    def __init__(
        self,
        ids: list[int | None],
        texts: list[str],
        max_edits: list[int],
        tables: list[dict],
    ) -> None:
        self.ids = ids
        self.texts = texts
        self.allowed = max_edits
        self._bytes = [len(text.encode()) for text in texts]
        self.tables = [HashTable(**table) for table in tables]

    @staticmethod
    def parts(block_items: pa.Table, config: SearchConfig) -> tuple:
        """Build the constructor arguments for an index of ``block_items``."""
        block_items = block_items.sort_by(
            [("item_id", "ascending"), ("text", "ascending")]
        )
        items = NormalizedTexts(block_items["text"].combine_chunks())
        texts = items.strings()
        sizes = np.maximum(np.diff(items.bounds) - 1, 0).tolist()
        max_edits = [len(text) * config.max_edit_percent // 100 for text in texts]
        # A walk with no more steps than the item has bytes stays in bounds, so every item is indexed.
        steps = np.array(
            [
                config.steps if size >= config.steps else 1 << size.bit_length() >> 1
                for size in sizes
            ]
        )
        rng, tables = np.random.default_rng(config.seed), []
        for length in sorted(set(steps.tolist()) - {0}):
            by_size = sorted(np.flatnonzero(steps == length), key=sizes.__getitem__)
            trial_items = rng.choice(by_size[: len(by_size) // 10 + 1], _TRIALS)
            trials = NormalizedTexts(
                pa.array(
                    [
                        _apply_random_edits(texts[i][:_TRIAL_CHARS], config, rng)
                        for i in trial_items
                    ]
                )
            )
            tables += _build_tables_for_recall(
                items, steps == length, trials, trial_items, length, config, rng
            )
        return (
            block_items["item_id"].to_pylist(),
            texts,
            max_edits,
            [vars(table) for table in tables],
        )

    def matches(self, texts: NormalizedTexts) -> dict[tuple[int, int], int]:
        """Return the edit distance for each matching (text index, item index) pair."""
        distances: dict[tuple[int, int], int] = {}
        for hits in (hits for table in self.tables for hits in table.collisions(texts)):
            for text_idx, item_idx, start, end in self._windows(texts, hits):
                cutoff = distances.get((text_idx, item_idx), self.allowed[item_idx] + 1)
                if cutoff and passes_partition_filter(
                    self.texts[item_idx], window := texts.decode(start, end), cutoff - 1
                ):
                    if (
                        distance := infix_distance(self.texts[item_idx], window)
                    ) < cutoff:
                        distances[text_idx, item_idx] = distance
        return distances

    def _windows(self, texts: NormalizedTexts, hits: np.ndarray) -> list[list[int]]:
        """Return candidate windows padded by the allowed edits, merging overlaps for the same text and item."""
        windows: list[list[int]] = []
        for text_idx, item_idx, earliest, latest in np.unique(hits, axis=0).tolist():
            padding = _MAX_CHAR_BYTES * self.allowed[item_idx]
            start = max(earliest - padding, texts.bounds[text_idx])
            end = min(
                latest + self._bytes[item_idx] + padding, texts.bounds[text_idx + 1] - 1
            )
            if (
                windows
                and windows[-1][:2] == [text_idx, item_idx]
                and start <= windows[-1][3]
            ):
                windows[-1][3] = max(windows[-1][3], end)
            else:
                windows.append([text_idx, item_idx, start, end])
        return windows


def _build_tables_for_recall(
    items: NormalizedTexts,
    item_mask: np.ndarray,
    trials: NormalizedTexts,
    trial_items: np.ndarray,
    steps: int,
    config: SearchConfig,
    rng: np.random.Generator,
) -> list[HashTable]:
    """Add independent hash tables for the selected items until enough ``trials`` collide with their ``trial_items``.

    If several tables miss the target recall, later ones use shorter walks, which cover fewer edits. Items
    of one or two words have too few anchors and may still miss the target, which logs a warning.
    """
    tables = []
    recalled = np.zeros(len(trial_items), bool)
    two_standard_errors = 2 * math.sqrt(
        config.recall * (1 - config.recall) / len(trial_items)
    )
    while recalled.mean() < min(config.recall + two_standard_errors, 1):
        if len(tables) == _MOST_HASHES:
            log.warning(
                "edited copies of %d short items are found with a recall of %.2f",
                item_mask.sum(),
                recalled.mean(),
            )
            break
        if tables and len(tables) % _HASHES_PER_LENGTH == 0:
            steps -= steps // 3
        tables.append(
            HashTable.build(CgkHash.draw(steps, config.samples, rng), items, item_mask)
        )
        for trial_indices, item_indices, *_ in map(
            np.transpose, tables[-1].collisions(trials)
        ):
            recalled[trial_indices[item_indices == trial_items[trial_indices]]] = True
    return tables


def _apply_random_edits(
    text: str, config: SearchConfig, rng: np.random.Generator
) -> str:
    """Apply the maximum allowed number of random insertions, deletions and substitutions to ``text``."""
    chars = list(text)
    num_edits = len(text) * config.max_edit_percent // 100
    for pos in np.sort(rng.choice(len(text), num_edits, replace=False))[::-1]:
        random_char = text[rng.integers(len(text))]
        chars[pos] = (random_char + text[pos], "", random_char)[rng.integers(3)]
    return "".join(chars)


def _hash_slots(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(65 - len(table).bit_length())).view(np.int64)


def _search_batches(
    parts: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    index = ItemIndex(*parts.value)
    for batch in arrays.split_batches(batches):
        doc_ids = batch["doc_id"].to_pylist()
        matches = index.matches(NormalizedTexts(batch["text"]))
        rows = [
            (doc_ids[doc], index.ids[item], distance, len(index.texts[item]))
            for (doc, item), distance in matches.items()
        ]
        if rows:
            yield pa.record_batch(
                [list(column) for column in zip(*rows, strict=True)], _MATCH_SCHEMA
            )
