from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from cartlake.llm import metric_join
from cartlake.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from cartlake.llm.metric_join import BitsetMatrix, join_regions
from tests.helpers import create_df, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    replace_words,
    split_words,
)


def shingles(text, width):
    words = split_words((text or "").encode().lower().decode())
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_similar_pairs(shingle_sets, threshold_percent):
    return {
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(
            sorted(shingle_sets, key=lambda entry: entry[0]), 2
        )
        if meets_jaccard_threshold(left, right, threshold_percent)
    }


def meets_jaccard_threshold(left, right, threshold_percent):
    return bool(left) and 100 * len(left & right) >= threshold_percent * len(
        left | right
    )


def connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if component_ids[src] != component_ids[dst]
    ]:
        for src, dst in unmerged_edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids


@pytest.fixture(scope="module")
def corpus():
    words = generate_text(1, 400).split(" ")
    shared_prefix = generate_text(2, 70)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "àé ß İ 😀 中文 \x00 end",
        "a b",
        "a b c",
        "A\tB\nC",
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 7)]
    texts += [
        replace_words(generate_text(3, 200), seed % 7, seed) for seed in range(90)
    ]
    texts += [
        f"{shared_prefix} {generate_text(100 + seed, seed % 23)}" for seed in range(50)
    ]
    # Boundary cases: Jaccard similarity is exactly at or just below 85% or 80% with 4- or 5-word shingles.
    texts += [generate_text(4, n_words) for n_words in (23, 20)] + [
        generate_text(5, n_words) for n_words in (24, 20)
    ]
    texts += [
        generate_text(6, 30_000),
        replace_words(generate_text(6, 30_000), 300, 1),
        *[generate_text(200 + seed, 40) for seed in range(20)],
    ]
    random.Random(0).shuffle(texts)
    return [(3 * i - 50, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(4, 85), SimilarityConfig(5, 80, task_shingles=3000)],
    ids=["roomy", "split"],
)
def test_near_duplicate_groups_match_brute_force(cramped, corpus, similarity):
    rows = [*corpus, corpus[5], (corpus[6][0], "another text under a used id")]
    shingle_sets = [
        (doc_id, shingles(text, similarity.shingle_words)) for doc_id, text in rows
    ]
    component_ids = connected_components(
        dict(shingle_sets), brute_force_similar_pairs(shingle_sets, similarity.percent)
    )
    docs_df = documents(
        cramped, [*rows, (None, "a b c")], "size node shingles component_id"
    )
    expected = Counter(
        [
            (None, 1, None),
            *[
                (doc_id, len(shingle_set), component_ids[doc_id])
                for doc_id, shingle_set in shingle_sets
            ],
        ]
    )
    assert Counter(values(near_duplicate_groups(docs_df, similarity))) == expected


def test_similar_pairs_finds_all_edges_between_equivalence_classes(spark, corpus):
    shingle_sets = {doc_id: shingles(text, 4) for doc_id, text in corpus}
    min_doc_ids = {
        shingle_set: doc_id
        for doc_id, shingle_set in reversed(shingle_sets.items())
        if shingle_set
    }
    members_df, edges_df = similar_pairs(
        documents(spark, corpus), SimilarityConfig(4, 85, task_shingles=5000)
    )
    assert values(members_df, "doc_id", "class_id") == [
        (doc_id, min_doc_ids.get(shingle_set, doc_id))
        for doc_id, shingle_set in shingle_sets.items()
    ]
    assert values(edges_df) == sorted(
        brute_force_similar_pairs(
            [(doc_id, shingle_set) for shingle_set, doc_id in min_doc_ids.items()], 85
        )
    )


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_recursive_bitset_join_finds_all_edges(percent):
    rng = random.Random(percent)
    shingle_sets = [
        frozenset(rng.sample(range(start, start + 34), 30))
        for start in rng.choices(range(0, 90, 3), k=200)
    ]
    adjacency = BitsetMatrix(
        pa.chunked_array([[sorted(shingle_set) for shingle_set in shingle_sets]]),
        percent,
    ).links()
    assert {
        (src, dst) for src, neighbors in adjacency for dst in neighbors
    } == brute_force_similar_pairs(enumerate(shingle_sets), percent)


def test_pivots_separate_near_duplicate_clusters_with_linear_edge_count(spark):
    shingle_sets = [
        (node, [-1 - node, *range(100 * (node % 3), 100 * (node % 3) + 40)])
        for node in range(1500)
    ]
    shingles_df = create_df(
        spark, "node long, shingles array<long>", *shingle_sets
    ).withColumn("doc_id", col("node"))
    members_df = shingles_df.select(
        lit(0).cast("long").alias("region"), "node", lit(41).cast("long").alias("size")
    )
    members_df = members_df.withColumn("centrality", lit(1))
    edges = values(
        join_regions(members_df, shingles_df, 80, spanning=True, capacity=4000)
    )
    assert connected_components(range(1500), edges) == {
        node: node % 3 for node in range(1500)
    }
    assert len(edges) <= 8 * 1500


def test_skips_pairwise_comparison_of_variants_similar_only_to_original(
    spark, monkeypatch
):
    original_text = generate_text(1, 200)
    original_tiles = metric_join._tiles
    tile_dfs = []
    texts = [replace_words(original_text, 3, seed) for seed in range(1500)]
    assert not meets_jaccard_threshold(shingles(texts[0], 4), shingles(texts[1], 4), 85)
    texts.insert(700, original_text)

    def tiles_spy(*args):
        tile_dfs.append(original_tiles(*args))
        return tile_dfs[-1]

    monkeypatch.setattr(metric_join, "_tiles", tiles_spy)
    groups_df = near_duplicate_groups(
        documents(spark, enumerate(texts)), SimilarityConfig(4, 85)
    )
    assert values(groups_df, "component_id") == [(0,)] * len(texts)
    assert tile_dfs and sum(df.count() for df in tile_dfs) < len(texts)


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    rows = [
        (7, generate_text(1, 200)),
        (3, replace_words(generate_text(1, 200), 2, 0)),
        (5, generate_text(2, 50)),
        (8, None),
        (9, None),
    ]
    assert values(drop_near_duplicates(documents(spark, rows, "component_id"))) == [
        (*row, "extra") for row in rows[1:]
    ]


def test_empty_corpus_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
