from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlake.llm.mixing import SizedCorpus, capped_targets, golden_stride, mix_sources
from cartlake.llm.queries import standard_mixture
from tests.helpers import create_df, values
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns, split_words

WEIGHTS = {"web": 5, "books": 3, "code": 2}


def create_documents_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "doc_id long, text string, source string", *rows),
        "size target passes row_id",
    )


def reference_source_targets(sizes, weights, token_budget):
    capped_sources = set()
    while True:
        remaining_budget = Fraction(token_budget) - sum(
            2 * sizes[source] for source in capped_sources
        )
        remaining_weight = sum(
            weights[source] for source in sizes.keys() - capped_sources
        )
        targets = {
            source: (
                2 * size
                if source in capped_sources
                else remaining_budget * weights[source] / remaining_weight
            )
            for source, size in sizes.items()
        }
        if not (
            sources_over_cap := {
                source for source, size in sizes.items() if targets[source] > 2 * size
            }
        ):
            return targets
        capped_sources |= sources_over_cap


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 50), st.integers(1, 3)), max_size=7),
    st.integers(0, 500),
)
def test_capped_targets_match_iterative_redistribution(sources, token_budget):
    sizes, weights = (
        {
            str(source_id): source[field_index]
            for source_id, source in enumerate(sources)
        }
        for field_index in (0, 1)
    )
    assert capped_targets(sizes, weights, token_budget, 2) == reference_source_targets(
        sizes, weights, token_budget
    )


@pytest.mark.parametrize("slots", [1, 2, 6, 30030, 10**12])
def test_golden_stride_is_coprime_with_slot_count(slots):
    assert math.gcd(golden_stride(slots), slots) == 1


def test_slots_have_equal_size_and_every_prefix_preserves_source_proportions(spark):
    rng = random.Random(0)
    rows = [
        (i, "w " * rng.randint(1, 90), rng.choices(list(WEIGHTS), [8, 3, 2])[0])
        for i in range(300)
    ]

    def mix_documents(docs_df, seed=0):
        return mix_sources(
            SizedCorpus.of(docs_df), WEIGHTS, 16_000, block_tokens=16, seed=seed
        ).pieces.drop("row_id")

    segments = values(mix_documents(create_documents_df(spark, rows)))
    tokens_by_slot = Counter()
    source_by_slot = {}
    tokens_read = defaultdict(int)
    for slot, position, source, doc_id, epoch, offset, n_tokens in segments:
        assert (position, offset, source) == (
            tokens_by_slot[slot],
            tokens_read[doc_id, epoch],
            source_by_slot.setdefault(slot, source),
        )
        tokens_by_slot[slot] += n_tokens
        tokens_read[doc_id, epoch] += n_tokens
    assert tokens_by_slot == dict.fromkeys(range(1000), 16)
    assert all(
        count <= len(rows[doc_id][1].split())
        for (doc_id, _), count in tokens_read.items()
    )
    cumulative_counts = Counter()
    for slot in range(1000):
        cumulative_counts[source_by_slot[slot]] += 1
        assert all(
            abs(cumulative_counts[source] - (slot + 1) * weight / 10) < 4
            for source, weight in WEIGHTS.items()
        )
    assert (
        values(mix_documents(create_documents_df(spark, rows[::-1]).repartition(5)))
        == segments
        != values(mix_documents(create_documents_df(spark, rows), 1))
    )


def test_standard_mixture_meets_targets_on_edge_cases(cramped):
    rows = [(doc_id, text, "a") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (20, "w " * 50_000, "Z"),
        (21, None, "empty"),
        (None, "x y z", None),
        (22, "x " * 9000, None),
    ]
    rows += [(23, "x y " * 900, "é")] * 2 + [
        (24, "x " * 40, "￿"),
        (25, "x " * 30_000, "😀"),
    ]
    sorted_sources = ["Z", "a", "empty", "é", "￿", "😀", None]
    sizes = {
        source: sum(
            len(split_words(text))
            for _, text, doc_source in rows
            if doc_source == source
        )
        for source in sorted_sources
    }
    targets = reference_source_targets(
        sizes, dict(zip(sorted_sources, [3, 1, 2] * 3)), 1.5 * sum(sizes.values())
    )
    docs_df = create_documents_df(cramped, rows)
    mixture = standard_mixture(docs_df)
    usage = mixture.usage().collect()
    assert Counter((row.doc_id, row.size) for row in usage) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in rows
    )
    for row in usage:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            float(targets[row.source]),
        )
        assert 0 <= row.taken <= 2 * row.size
        assert (
            abs(
                sum(other.taken for other in usage if other.source == row.source)
                - row.target
            )
            <= 0.5
        )
    expected_counts = Counter()
    for row in (row for row in usage if row.size and row.doc_id is not None):
        expected_counts[row.doc_id] += round(row.taken / row.size)
    mixed_df = mixture.documents(docs_df)
    assert (
        mixed_df.columns == docs_df.columns
        and Counter(row.doc_id for row in mixed_df.collect()) == expected_counts
    )


def test_empty_corpus_returns_empty_mixture(spark):
    assert standard_mixture(create_documents_df(spark, [])).usage().isEmpty()
    assert values(
        standard_mixture(create_documents_df(spark, [(1, "", "a")])).usage()
    ) == [(1, 0, 0, 0.0, 0, "a")]
