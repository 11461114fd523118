"""Extract the main text of web pages using a suffix array over each host's pages.

A host's pages are tokenized into words and layout slots, and the token streams are concatenated.
The suffix array finds long substrings shared by distinct pages. Blocks covered by these repeats are
removed as boilerplate, and unique text is kept. Large hosts are split into shards, each with its
own suffix array. Spark aggregates the shard counts, so every shard uses host-level statistics.

Repeat detection misses boilerplate that appears on only one page, such as reader comments or the
menu of a single-page host. A second step therefore removes blocks that the markup identifies as
non-content, as well as blocks outside the article.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from cartlake.llm import arrays
from cartlake.llm.columns import text_or_empty
from cartlake.llm.host_totals import (
    COUNTS_SCHEMA,
    PartialCounts,
    Metric,
    aggregate_host_totals,
    get_metric_totals,
    sum_by_group,
    bucket_partial_counts,
    lookup_totals,
    with_page_counts,
)
from cartlake.llm.html_blocks import ARTICLE, UNMARKED, Block, parse_blocks
from cartlake.llm.suffix_array import repeat_page_counts, hash_covering_ngrams
from cartlake.operators.joins import lookup
from cartlake.sources.scratch import materialize

_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*+:)?(?://)?(?:[^/?#@]*+@)?(?:www\.)?([^/?#:]*+)"
_BLOCK_TYPES = (
    pa.string(),
    pa.int8(),
    pa.int64(),
    pa.bool_(),
    pa.bool_(),
    pa.int32(),
    pa.int32(),
)
_BLOCKS = pa.list_(pa.struct(zip(Block._fields, _BLOCK_TYPES, strict=True)))
# Each block has two slot tokens before its words and one end token after them.
_FRAME_TOKENS = 3
_WHOLE_HOST = -1
_INSIDE, _OUTSIDE = 1, 2
# Sum shared text sizes in fixed point so that rounding does not depend on sharding.
_BYTE_PARTS = 1 << 16


@dataclass(frozen=True)
class BoilerplateConfig:
    """Boilerplate detection thresholds. A repeat is at least ``min_run`` consecutive tokens shared by distinct pages.

    Outside an article, repeats must cover at least the fraction ``covered`` of both the block and the
    host's text in that layout slot. Articles may quote each other, so an article block is removed only
    if it appears on at least ``template_share`` of the host's pages and at least ``template_pages`` pages.
    """

    min_run: int = 6
    covered: float = 0.6
    template_share: float = 0.75
    template_pages: int = 5


def extract_main_text(
    pages: DataFrame,
    boilerplate: BoilerplateConfig = BoilerplateConfig(),
    *,
    shard_pages: int = 128,
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Extract the main ``text`` from each row's ``html`` and return it with ``page_id``, ``url`` and ``n_chars``.

    ``n_repeated_blocks`` counts blocks removed as repeats, and ``n_furniture_blocks`` those removed based
    on markup. Remaining blocks are joined with newlines. A host with more than ``shard_pages`` pages or
    ``shard_bytes`` of HTML is hash-partitioned into shards of about that size. Sharding only distributes
    the work: all counts and ratios are host-level, so the result is independent of shard size.

    Null HTML yields empty text, pages without a URL are grouped as one host, and pages are never
    truncated. Duplicate pages are counted once and all keep their text. Rows with null ids are
    preserved, empty input yields empty output, and other columns are ignored.
    """
    host = xxhash64(regexp_extract(lower(text_or_empty("url")), _HOST_PATTERN, 1))
    with_host = pages.select(
        "page_id", "url", host.alias("host"), text_or_empty("html").alias("text")
    )
    n_shards = ceil(
        greatest(count("*") / shard_pages, F.sum(octet_length("text")) / shard_bytes)
    )
    large_hosts = materialize(
        with_host.groupBy("host").agg(n_shards.alias("shards")).where("shards > 1")
    )
    shard = coalesce(pmod(xxhash64("page_id", "url"), col("shards")), lit(_WHOLE_HOST))
    sharded = lookup(with_host, large_hosts, "host").withColumn("shard", shard)
    parsed = sharded.mapInArrow(
        _parse_batches,
        sharded.drop("text").schema.add("blocks", from_arrow_type(_BLOCKS)),
    )
    output_schema = pages.select("page_id", "url").schema.add("text", "string")
    for count_column in ("n_chars", "n_repeated_blocks", "n_furniture_blocks"):
        output_schema.add(count_column, "long")
    # All passes reuse this shuffle, so the pages are parsed and shuffled only once.
    partitioned = parsed.repartition("host", "shard")
    return _apply_per_shard(
        partitioned,
        _compute_totals(partitioned, boilerplate),
        boilerplate,
        _Shard.extract,
        output_schema,
    )


def _compute_totals(pages: DataFrame, rules: BoilerplateConfig) -> DataFrame:
    """Compute the host-level totals needed by each shard of a large host. Each pass uses earlier passes' totals."""
    # Drop small hosts with explode: a filter would be pushed below the shuffle and cause all pages to be reparsed.
    large_host_pages = pages.withColumn(
        "shards", explode(array_compact(array("shards")))
    )

    def extend_totals(
        totals: DataFrame, count_fn: Callable[[_Shard], Iterable[PartialCounts]]
    ) -> DataFrame:
        partial_counts = _apply_per_shard(
            large_host_pages,
            totals,
            rules,
            lambda shard: bucket_partial_counts(shard.pages, count_fn(shard)),
            COUNTS_SCHEMA,
        )
        return totals.unionByName(aggregate_host_totals(partial_counts))

    shards = large_host_pages.groupBy("host", "shard")
    page_stats = shards.applyInArrow(
        lambda page_table: bucket_partial_counts(
            page_table, _Shard(rules, page_table).tally_pages()
        ),
        COUNTS_SCHEMA,
    )
    totals = with_page_counts(aggregate_host_totals(page_stats))
    for count_fn in (_Shard.tally_runs, _Shard.tally_shares, _Shard.tally_merit):
        totals = extend_totals(totals, count_fn)
    return totals


def _apply_per_shard(
    pages: DataFrame,
    totals: DataFrame,
    rules: BoilerplateConfig,
    shard_fn: Callable[[_Shard], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply ``shard_fn`` to each shard, cogrouped with its totals. Shards without pages produce no rows."""

    def process_shard(page_table: pa.Table, totals_table: pa.Table) -> pa.Table:
        return (
            shard_fn(_Shard(rules, page_table, totals_table))
            if len(page_table)
            else to_arrow_schema(schema).empty_table()
        )

    return (
        pages.groupBy("host", "shard")
        .cogroup(totals.groupBy("host", "shard"))
        .applyInArrow(process_shard, schema)
    )


def _parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        blocks = pa.array(
            [parse_blocks(page) for page in batch["text"].to_pylist()], _BLOCKS
        )
        yield batch.drop_columns("text").append_column("blocks", blocks)


class _TokenStream:
    """A shard's concatenated ``tokens``, each token's ``page``, and the page fingerprints (``prints``).

    Token hashes include the word's zone, so a repeat only matches text in the same zones on every page.
    """

    def __init__(
        self,
        texts: pa.Array,
        zone: np.ndarray,
        slot: np.ndarray,
        page_bounds: np.ndarray,
    ) -> None:
        data, text_bounds = arrays.space_terminated_bytes(texts)
        starts, ends = arrays.word_spans(data)
        self.word_bounds = np.searchsorted(starts, text_bounds)
        n_words = np.diff(self.word_bounds)
        block_offsets = arrays.lengths_to_offsets(n_words + _FRAME_TOKENS)
        word_zone = np.repeat(zone, n_words)
        self.word_places = arrays.ranges(
            block_offsets[:-1] + _FRAME_TOKENS - 1, n_words
        )
        self.outer_places = self.word_places[word_zone != ARTICLE]
        self.tokens = np.repeat(slot.astype(np.uint64), n_words + _FRAME_TOKENS)
        self.tokens[self.word_places] = arrays.hash_spans(
            data, starts, ends
        ) + word_zone.astype(np.uint64)

        bounds = block_offsets[page_bounds]
        digests = [
            hashlib.blake2b(self.tokens[start:end], digest_size=8).digest()
            for start, end in pairwise(bounds)
        ]
        self.prints = np.frombuffer(b"".join(digests), "<i8")
        self.page = arrays.segment_ids(bounds)
        # End each page with its fingerprint as a sentinel, so repeats cannot cross page boundaries.
        is_nonempty = np.diff(bounds) > 0
        self.tokens[bounds[1:][is_nonempty] - 1] = self.prints[is_nonempty].view(
            np.uint64
        )


class _Shard:
    """All pages of a small host, or one partition of a large host with the ``totals`` computed so far.

    Duplicate pages count once: only the first occurrence in the first shard containing one contributes.
    """

    def __init__(
        self, rules: BoilerplateConfig, pages: pa.Table, totals: pa.Table | None = None
    ) -> None:
        self.rules = rules
        self.pages = pages
        self.totals = totals
        self.is_whole = pages["shard"][0].as_py() == _WHOLE_HOST
        self.texts, *block_columns = (
            pc.list_flatten(pages["blocks"]).combine_chunks().flatten()
        )
        self.zone, slot, self.is_links, self.is_headline, self.box, self.last_box = (
            column.to_numpy(zero_copy_only=False) for column in block_columns
        )
        self.bounds = arrays.lengths_to_offsets(
            pc.list_value_length(pages["blocks"]).to_numpy()
        )
        self.page, self.size = (
            arrays.segment_ids(self.bounds),
            pc.binary_length(self.texts).to_numpy(),
        )
        self.slots, self.place = np.unique(slot, return_inverse=True)
        self.in_article = self.zone == ARTICLE
        has_article = self._per_page(self.in_article)[self.page] > 0
        self.content = np.where(
            has_article, self.in_article, (self.zone == UNMARKED) & ~self.is_links
        )

    def tally_pages(self) -> Iterator[PartialCounts]:
        """Yield distinct page fingerprints, and per-slot flags for text inside and outside articles."""
        for metric, fingerprints in (
            (Metric.PRINTS, self._stream.prints),
            (Metric.OUTLINES, self._outlines),
        ):
            keys = arrays.distinct(fingerprints)
            yield PartialCounts(metric, keys, np.ones_like(keys))
        zone_flags = sum_by_group(
            self.place,
            np.where(self.in_article, _INSIDE, _OUTSIDE),
            len(self.slots),
            np.bitwise_or,
        )
        yield PartialCounts(
            Metric.SLOT_ZONES, self.slots, zone_flags, least=_INSIDE | _OUTSIDE
        )

    def tally_runs(self) -> Iterator[PartialCounts]:
        """Yield page counts for the n-grams needed for repeat detection and for template candidates.

        Repeats inside articles only affect the coverage of slots that also hold non-article text. A shard
        proposes the n-grams found on at least ``template_share / 2`` of its pages. Shards that miss a template
        therefore hold less than half of its required pages, and the shards that propose it hold the rest.
        """
        stream = self._stream
        has_mixed_slot = len(get_metric_totals(self.totals, Metric.SLOT_ZONES)[0]) > 0
        ngrams, page_counts = self._holders(*self._runs)
        non_article_ngrams = hash_covering_ngrams(
            stream.tokens, stream.outer_places, self.rules.min_run
        )
        yield PartialCounts(
            Metric.REPEATS,
            *(
                (ngrams, page_counts)
                if has_mixed_slot
                else self._holders(*non_article_ngrams)
            ),
            least=2,
        )
        is_candidate = page_counts >= max(
            1, self.rules.template_share / 2 * self._counted.sum()
        )
        yield PartialCounts(
            Metric.NOMINEES,
            ngrams[is_candidate],
            page_counts[is_candidate],
            least=math.floor(self._template_pages / 2),
        )

    def tally_shares(self) -> Iterator[PartialCounts]:
        """Yield page counts for all candidate n-grams, with no minimum, and each slot's repeated and total text size."""
        starts, ngrams = self._runs
        is_candidate = lookup_totals(self.totals, Metric.NOMINEES, ngrams) > 0
        yield PartialCounts(
            Metric.TEMPLATES, *self._holders(starts[is_candidate], ngrams[is_candidate])
        )
        yield from self._slot_tallies

    def tally_merit(self) -> Iterator[PartialCounts]:
        """Yield each slot's main-content score if any page has content but no marked article."""
        if (self.content & ~self.in_article).any():
            yield self._merit

    def extract(self) -> pa.Table:
        """Return each page's main text, its length and the counts of removed blocks."""
        keep_mask = self.content & ~self._repeated & self._within_story()
        text = pc.binary_join(
            arrays.to_list_array(
                self.texts.filter(keep_mask),
                arrays.lengths_to_offsets(keep_mask)[self.bounds],
            ),
            "\n",
        )
        counts = {
            "n_chars": pc.utf8_length(text).cast(pa.int64()),
            "n_repeated_blocks": self._per_page(self._repeated),
            "n_furniture_blocks": self._per_page(~self._repeated & ~keep_mask),
        }
        return pa.table(
            {
                "page_id": self.pages["page_id"],
                "url": self.pages["url"],
                "text": text,
                **counts,
            }
        )

    def _per_page(self, values: np.ndarray) -> np.ndarray:
        return np.diff(arrays.lengths_to_offsets(values)[self.bounds])

    def _of_host(self, shard_counts: PartialCounts) -> np.ndarray:
        return (
            shard_counts.values
            if self.is_whole
            else lookup_totals(self.totals, shard_counts.topic, shard_counts.keys)
        )

    def _originals(self, metric: Metric, fingerprints: np.ndarray) -> np.ndarray:
        """Return a mask selecting one representative page per fingerprint across the host."""
        is_first = np.zeros(len(fingerprints), bool)
        is_first[np.unique(fingerprints, return_index=True)[1]] = True
        return (
            is_first
            if self.is_whole
            else is_first & (lookup_totals(self.totals, metric, fingerprints) > 0)
        )

    def _holders(
        self, starts: np.ndarray, ngrams: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct ``ngrams`` and the number of deduplicated pages containing each."""
        keys, ngram_idx = np.unique(ngrams, return_inverse=True)
        page = self._stream.page[starts]
        page_count = len(self.pages)
        pairs = arrays.distinct((ngram_idx * page_count + page)[self._counted[page]])
        return keys, np.bincount(pairs // page_count, minlength=len(keys))

    @cached_property
    def _stream(self) -> _TokenStream:
        return _TokenStream(self.texts, self.zone, self.slots[self.place], self.bounds)

    @cached_property
    def _runs(self) -> tuple[np.ndarray, np.ndarray]:
        return hash_covering_ngrams(
            self._stream.tokens, self._stream.word_places, self.rules.min_run
        )

    @cached_property
    def _counted(self) -> np.ndarray:
        return self._originals(Metric.PRINTS, self._stream.prints)

    @cached_property
    def _outlines(self) -> np.ndarray:
        """Fingerprints that also distinguish pages with the same words but different links, headlines or containers."""
        block_hashes = (np.arange(len(self.page)) - self.bounds[self.page]).astype(
            np.uint64
        )
        for feature in (self.is_links, self.is_headline, self.box):
            block_hashes = arrays.mix64(
                block_hashes * arrays.HASH_MULTIPLIER + feature.astype(np.uint64)
            )
        return self._stream.prints + self._per_page(block_hashes.view(np.int64))

    @cached_property
    def _template_pages(self) -> float:
        page_count = (
            self._counted.sum()
            if self.is_whole
            else get_metric_totals(self.totals, Metric.PAGES)[1][0]
        )
        return max(self.rules.template_pages, self.rules.template_share * page_count)

    @cached_property
    def _spread(self) -> np.ndarray:
        """For each word, the highest known number of distinct host pages sharing an n-gram that covers it."""
        stream = self._stream
        distinct_page_ids = np.unique(self._stream.prints, return_inverse=True)[1]
        page_counts = repeat_page_counts(
            stream.tokens, distinct_page_ids[stream.page], self.rules.min_run
        )
        if not self.is_whole:
            starts, ngrams = self._runs
            host_counts = np.maximum(
                *(
                    lookup_totals(self.totals, metric, ngrams)
                    for metric in (Metric.REPEATS, Metric.TEMPLATES)
                )
            )
            starts = starts[host_counts > 1]
            host_counts = host_counts[host_counts > 1]
            for offset in range(self.rules.min_run):
                page_counts[starts + offset] = np.maximum(
                    page_counts[starts + offset], host_counts
                )
        return page_counts[stream.word_places]

    def _share_on(self, min_pages: float) -> np.ndarray:
        """Return the fraction of each block's words covered by repeats found on at least ``min_pages`` pages."""
        word_bounds = self._stream.word_bounds
        return np.diff(
            arrays.lengths_to_offsets(self._spread >= min_pages)[word_bounds]
        ) / np.diff(word_bounds)

    @cached_property
    def _slot_tallies(self) -> list[PartialCounts]:
        scaled_sizes = (
            self.size.astype(np.int64) * _BYTE_PARTS * self._counted[self.page]
        )
        sizes_by_metric = {
            Metric.SLOT_SHARED: np.ceil(self._share_on(2) * scaled_sizes),
            Metric.SLOT_SIZE: scaled_sizes,
        }
        return [
            PartialCounts(
                metric, self.slots, sum_by_group(self.place, sizes, len(self.slots))
            )
            for metric, sizes in sizes_by_metric.items()
        ]

    @cached_property
    def _repeated(self) -> np.ndarray:
        slot_idx = self.place
        size = self.size
        is_content = self.content
        in_article = self.in_article
        block_coverage = self._share_on(2)
        is_template = self._share_on(self._template_pages) == 1
        slot_coverage = np.divide(*map(self._of_host, self._slot_tallies))
        is_repeated = is_template | (
            ~in_article
            & (
                np.minimum(block_coverage, slot_coverage[slot_idx])
                >= self.rules.covered
            )
        )
        # Treat a page with no unique content as a duplicate of another page, not as an empty template.
        is_duplicate = self._per_page(size * (is_content & ~is_repeated)) == 0
        for page_idx in np.flatnonzero(is_duplicate & (self._per_page(is_content) > 0)):
            blocks = slice(self.bounds[page_idx], self.bounds[page_idx + 1])
            largest_slot = np.bincount(
                slot_idx[blocks], size[blocks] * is_content[blocks]
            ).argmax()
            is_repeated[blocks] &= ~(
                in_article[blocks]
                | ((slot_idx[blocks] == largest_slot) & ~is_template[blocks])
            )
        return is_repeated

    @cached_property
    def _headed(self) -> list[np.ndarray]:
        """Indices of the unique content blocks of each page with a headline among them but no marked article."""
        unmarked = np.flatnonzero(self.content & ~self._repeated & ~self.in_article)
        by_page = np.split(unmarked, np.flatnonzero(np.diff(self.page[unmarked])) + 1)
        return [blocks for blocks in by_page if self.is_headline[blocks].any()]

    @cached_property
    def _merit(self) -> PartialCounts:
        scores = np.zeros(len(self.slots), np.int64)
        is_representative = self._originals(Metric.OUTLINES, self._outlines)
        for blocks in self._headed:
            if is_representative[self.page[blocks[0]]]:
                max_container_size = np.zeros_like(scores)
                container = self.box[blocks]
                np.maximum.at(
                    max_container_size,
                    self.place[blocks],
                    sum_by_group(container, self.size[blocks], container.max() + 1)[
                        container
                    ],
                )
                scores += max_container_size
        return PartialCounts(Metric.MERIT, self.slots, scores)

    def _within_story(self) -> np.ndarray:
        """Return a mask excluding blocks before the headline or after the body on pages without a marked article.

        The body is the slot, from the headline on, whose largest container has the most text summed over the
        host's pages; comments and teasers use many small containers. Pages without a headline keep all blocks.
        """
        slot_idx = self.place
        container = self.box
        keep_mask = np.ones(len(self.page), bool)
        if not self._headed:
            return keep_mask
        scores = self._of_host(self._merit)
        for blocks in self._headed:
            headlines = blocks[self.is_headline[blocks]]
            candidate_slots = slot_idx[blocks[blocks >= headlines[-1]]]
            body_blocks = blocks[
                slot_idx[blocks] == candidate_slots[scores[candidate_slots].argmax()]
            ]
            is_nested = (container[blocks] >= container[body_blocks[0]]) & (
                container[blocks] <= self.last_box[body_blocks[-1]]
            )
            keep_mask[blocks] = is_nested | (
                (blocks >= headlines[0]) & (blocks <= body_blocks[-1])
            )
        return keep_mask
