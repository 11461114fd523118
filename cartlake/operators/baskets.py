"""Which items share baskets, exactly, when a single basket may hold most of the catalogue.

The input is distinct (``basket``, ``item``) rows. An ordinary basket has at most ``bulk_size``
items, so pairing them costs a bounded amount per row. A bulk basket is never collected. Its part
in each result follows from membership lookups and per-basket sums, and where items do have to
meet in one, they meet in tiles of about ``bulk_size`` that are spread over the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    broadcast,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from cartlake.operators.joins import skew_join, anti_join, semi_join, union_by_name
from cartlake.operators.keys import broadcast_capacity
from cartlake.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_parts,
)

BULK_SIZE = 128
_ITERATIONS_PER_CHECKPOINT = 5
# Each block of scores costs a job in every iteration.
_MAX_SCORE_BLOCKS = 8


class Baskets:
    """Stores ``members`` once, each with its basket's ``size``, for the measures below."""

    def __init__(self, members: DataFrame, bulk_size: int = BULK_SIZE) -> None:
        sizes = members.groupBy("basket").agg(F.count("*").alias("size"))
        self.members = materialize(skew_join(members, sizes, "basket"))
        self._bulk_size = bulk_size
        self._bulk = self.members.filter(col("size") > bulk_size)
        self._has_bulk = not self._bulk.isEmpty()

    def frequent_pairs(self, at_least: int) -> DataFrame:
        """Pairs ``item`` < ``partner`` with ``shared`` >= ``at_least`` baskets in common.

        Prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006) keeps the largest baskets from
        being paired at all. Each item sets its ``at_least - 1`` largest bulk baskets aside. A
        frequent pair still meets in another basket, and is then looked up in those set aside.
        """
        meetings = self._ordinary_pairs()
        if not self._has_bulk:
            return _count_pairs(meetings).filter(col("shared") >= at_least)
        aside = materialize(self._largest_bulk_baskets(at_least - 1))
        rest = anti_join(self._bulk, aside, "basket", "item")
        in_bulk = self._tiled_partners(rest, rest).filter(col("item") < col("partner"))
        candidates = materialize(_count_pairs(meetings.unionByName(in_bulk)))
        lookups = union_by_name(
            skew_join(
                candidates.drop("shared"),
                aside.select("basket", col("item").alias(end)),
                end,
            )
            for end in ("item", "partner")
        ).distinct()
        for end in ("item", "partner"):
            lookups = semi_join(
                lookups, self._bulk.withColumnRenamed("item", end), "basket", end
            )
        counts = candidates.unionByName(
            lookups.select("item", "partner", lit(1).alias("shared"))
        )
        totals = counts.groupBy("item", "partner").agg(F.sum("shared").alias("shared"))
        return totals.filter(col("shared") >= at_least)

    def page_rank(self, iterations: int, damping: float) -> DataFrame:
        """``item``, ``neighbours`` and weighted PageRank ``score`` of the items with a neighbour.

        Two items are neighbours with a weight of the number of baskets that hold both.
        """
        pairs = materialize(_count_pairs(self._ordinary_pairs()))
        edges = pairs.unionByName(pairs.toDF("partner", "item", "shared"))
        weights = (
            self.members.filter(col("size") > 1)
            .groupBy("item")
            .agg(F.sum(col("size") - 1).alias("weight"))
        )
        weights, items = materialize_with_count(weights)
        scores = weights.select(
            col("item").alias("source"), lit(1 / max(items, 1)).alias("score")
        )
        pools = self._bulk.select("basket").distinct().count() if self._has_bulk else 0
        blocks = _count_score_blocks(items + pools, broadcast_capacity(scores))
        hops = [
            _TransitionMatrix(links, blocks) for links in self._hops(edges, weights)
        ]
        for iteration in range(1, iterations + 1):
            for hop in hops:
                scores = hop.pass_on(scores)
            scores = scores.withColumn(
                "score", (1 - damping) / max(items, 1) + damping * col("score")
            )
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
                scores = materialize(scores)
        return self._neighbours(pairs).join(
            scores.withColumnRenamed("source", "item"), "item"
        )

    def _hops(self, edges: DataFrame, weights: DataFrame) -> list[DataFrame]:
        """The links that scores follow in one iteration, as shares from ``source`` to ``target``.

        A bulk basket is a pool: each member pays in once, and in a second hop draws the pool's
        total. A negative link to itself takes back what it paid in.
        """
        links = edges.toDF("source", "target", "share")
        onward = []
        if self._has_bulk:
            item = col("item")
            basket = col("basket")
            pooled = lit(True)
            names = ("source", "target", "share", "to_pool")
            pay_in = self._bulk.select(item, basket, lit(1), pooled).toDF(*names)
            take_back = (
                self._bulk.groupBy(item)
                .count()
                .select(item, item, -col("count"), ~pooled)
                .toDF(*names)
            )
            links = union_by_name(
                [links.withColumn("to_pool", ~pooled), pay_in, take_back]
            )
            draw = self._bulk.select(basket, pooled, item).union(
                weights.select(item, ~pooled, item)
            )
            onward = [
                draw.toDF("source", "from_pool", "target").withColumn("share", lit(1.0))
            ]
        weighted = skew_join(
            links, weights.withColumnRenamed("item", "source"), "source"
        )
        return [
            weighted.withColumn("share", col("share") / col("weight")).drop("weight"),
            *onward,
        ]

    def _neighbours(self, pairs: DataFrame) -> DataFrame:
        """Distinct neighbours per item, given the ``pairs`` that share an ordinary basket."""
        counts = [self._bulk_neighbours()] if self._has_bulk else []
        apart = self._outside_bulk(pairs) if self._has_bulk else pairs
        counts.append(
            apart.select(
                explode(array("item", "partner")).alias("item"), lit(1).alias("count")
            )
        )
        return (
            union_by_name(counts)
            .groupBy("item")
            .agg(F.sum("count").alias("neighbours"))
        )

    def _bulk_neighbours(self) -> DataFrame:
        """The ``count`` of items that each item meets in bulk baskets.

        Items with the same bulk baskets, told by a 128-bit hash, have the same neighbours. So only one
        delegate of each such class is paired, and those in its largest basket are not even listed.
        """
        signature = [
            bit_xor(xxhash64("basket", lit(half))).alias(f"hash{half}")
            for half in (0, 1)
        ]
        signed = materialize(self._bulk.groupBy("item").agg(*signature))
        classes = signed.groupBy("hash0", "hash1").agg(
            F.min("item").alias("item"), F.count("*").alias("count")
        )
        classes = materialize(classes)
        places = semi_join(self._bulk.drop("size"), classes, "item")
        delegates = materialize(
            skew_join(
                places,
                places.groupBy("basket").agg(F.count("*").alias("size")),
                "basket",
            )
        )
        largest = materialize(semi_join(self._largest_bulk_baskets(1), classes, "item"))
        met = self._tiled_partners(
            anti_join(delegates, largest, "basket", "item"), delegates
        ).distinct()
        partners = delegates.withColumnRenamed("item", "partner")
        further = anti_join(
            skew_join(met, largest, "item"), partners, "basket", "partner"
        )
        weighed = skew_join(
            further, classes.withColumnRenamed("item", "partner"), "partner"
        )
        counts = weighed.select("item", "count").union(
            largest.select("item", col("size") - 1)
        )
        totals = counts.groupBy("item").agg(F.sum("count").alias("count"))
        by_class = classes.drop("count").join(totals, "item").drop("item")
        return skew_join(signed, by_class, ["hash0", "hash1"]).select("item", "count")

    def _outside_bulk(self, pairs: DataFrame) -> DataFrame:
        """The ``pairs`` that share no bulk basket. Each is looked up in those of the item that has fewer."""
        counts = self._bulk.groupBy("item").count()
        counted = pairs
        for end in ("item", "partner"):
            counted = skew_join(counted, counts.toDF(end, f"{end}_baskets"), end)
        swapped = col("partner_baskets") < col("item_baskets")
        item = col("item")
        partner = col("partner")
        ends = [
            when(swapped, partner).otherwise(item),
            when(swapped, item).otherwise(partner),
        ]
        asked = skew_join(
            counted.select(*ends).toDF("item", "partner"), self._bulk, "item"
        )
        shared = semi_join(
            asked, self._bulk.withColumnRenamed("item", "partner"), "basket", "partner"
        )
        ordered = shared.select(least(item, partner), greatest(item, partner)).toDF(
            "item", "partner"
        )
        return anti_join(pairs, ordered, "item", "partner")

    def _ordinary_pairs(self) -> DataFrame:
        ordinary = self.members.filter(col("size").between(2, self._bulk_size))
        lists = ordinary.groupBy("basket").agg(
            sort_array(collect_list("item")).alias("items")
        )
        later = F.slice("items", col("position") + 2, self._bulk_size)
        placed = lists.select("items", posexplode("items").alias("position", "item"))
        return placed.select("item", explode(later).alias("partner"))

    def _largest_bulk_baskets(self, count: int) -> DataFrame:
        """Each item's memberships in its ``count`` largest bulk baskets, cut before the shuffle."""
        place = row_number().over(
            Window.partitionBy("item").orderBy(desc("size"), "basket")
        )
        return (
            self._bulk.withColumn("place", place)
            .filter(col("place") <= count)
            .drop("place")
        )

    def _tiled_partners(self, askers: DataFrame, members: DataFrame) -> DataFrame:
        """An (``item``, ``partner``) row for each asker and each other member of its basket."""

        def tiles(rows: DataFrame, own: str, other: str) -> DataFrame:
            count = ceil(col("size") / self._bulk_size)
            lists = rows.groupBy(
                "basket", count.alias("count"), pmod(xxhash64("item"), count).alias(own)
            )
            others = explode(sequence(lit(0), col("count") - 1)).alias(other)
            return lists.agg(collect_list("item").alias(f"{own}s")).select(
                "basket", own, f"{own}s", others
            )

        met = tiles(askers, "asker", "member").join(
            tiles(members, "member", "asker"), ["basket", "asker", "member"]
        )
        return (
            met.select(explode("askers").alias("item"), "members")
            .select("item", explode("members").alias("partner"))
            .filter(col("item") != col("partner"))
        )


def _count_pairs(meetings: DataFrame) -> DataFrame:
    return meetings.groupBy("item", "partner").agg(F.count("*").alias("shared"))


def _count_score_blocks(sources: int, capacity: int) -> int | None:
    """Into how many broadcasts the scores must be cut, or None if they are better shuffled."""
    return (
        -(-sources // capacity) if 0 < sources <= capacity * _MAX_SCORE_BLOCKS else None
    )


class _TransitionMatrix:
    """Stored ``links`` that scores follow again and again.

    Links far outnumber scores, so they stay in place: cut into ``blocks`` by source, and ordered by
    target. Each block's scores are broadcast in turn, and it sends on about one sum per target.
    Without ``blocks``, links and scores meet in a shuffle.
    """

    def __init__(self, links: DataFrame, blocks: int | None) -> None:
        self._sources = [
            name for name in ("source", "from_pool") if name in links.columns
        ]
        self._targets = [
            name for name in ("target", "to_pool") if name in links.columns
        ]
        source = col("source").cast(links.schema["source"].dataType)
        self._block = None if blocks is None else pmod(xxhash64(source), lit(blocks))
        if blocks is None:
            self._parts = [materialize(links)]
        else:
            placed = links.hint("rebalance", "target").withColumn("block", self._block)
            self._parts = materialize_parts(
                placed.sortWithinPartitions("block", "target"), "block", blocks
            )

    def pass_on(self, scores: DataFrame) -> DataFrame:
        """What each target receives, named as the source of the next hop."""
        if self._block is None:
            joined = [skew_join(self._parts[0], scores, self._sources)]
        elif len(self._parts) == 1:
            joined = [self._parts[0].join(broadcast(scores), self._sources)]
        else:
            scores = materialize(scores)
            joined = [
                links.join(
                    broadcast(scores.filter(self._block == block)), self._sources
                )
                for block, links in enumerate(self._parts)
            ]
        sums = [self._total(rows, col("score") * col("share")) for rows in joined]
        totals = (
            sums[0]
            if len(sums) == 1
            else self._total(union_by_name(map(materialize, sums)), col("score"))
        )
        return totals.withColumnsRenamed({"target": "source", "to_pool": "from_pool"})

    def _total(self, rows: DataFrame, score: Column) -> DataFrame:
        return rows.groupBy(*self._targets).agg(F.sum(score).alias("score"))
