from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import split, xxhash64

from cartlake.llm.line_templates import drop_template_lines, recurring_templates
from tests.helpers import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    documents,
    generate_text,
    replace_words,
)


@pytest.fixture(scope="module")
def pages():
    """Map each document ID to its (line, should_keep) pairs."""
    return {
        doc_id: [
            ("All  rights reserved." if doc_id % 2 else "All rights\treserved.", False),
            (generate_text(doc_id, 12), True),
            ("", True),
            (
                f"Posted 2024-01-{doc_id + 1:02} at 10:{doc_id} by u{doc_id}@example.com",
                False,
            ),
            (
                f"This page was written by {generate_text(doc_id, 1)} for the {generate_text(50 + doc_id, 1)} desk",
                False,
            ),
            (f"This page was {generate_text(100 + doc_id, 7)}", True),
            (f"{doc_id} {doc_id * doc_id} {doc_id + 7}", True),
            (generate_text(200 + doc_id // 2, 9), True),
            *[(generate_text(300 + doc_id, 5), True)] * 3,
        ]
        for doc_id in range(12)
    }


def join_lines(lines, only_staying=False):
    return "\n".join(
        line for line, should_keep in lines if should_keep or not only_staying
    )


def test_drops_only_recurring_template_lines(cramped, pages):
    rows = [(doc_id, join_lines(lines)) for doc_id, lines in pages.items()]
    long_text = "\n".join(
        [generate_text(7, 40_000), *[generate_text(1000 + i, 6) for i in range(3000)]]
    )
    unchanged_rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text], 20),
        *[(40, "sent three times")] * 3,
    ]
    docs_df = documents(
        cramped,
        [*rows, *unchanged_rows, (None, "All rights reserved.\nno id")],
        "line leaf tokens dropped",
    )
    expected = [
        (doc_id, join_lines(lines, only_staying=True), 11, 3)
        for doc_id, lines in pages.items()
    ] + [(None, "no id", 2, 1)]
    expected += [
        (doc_id, text or "", (text or "").count("\n") + 1, 0)
        for doc_id, text in unchanged_rows
    ]
    result_df = drop_template_lines(docs_df)
    assert_native_plan(result_df)
    assert Counter(values(result_df)) == Counter(expected)


def test_templates_mask_variable_fields_with_wildcards(spark, pages):
    assert values(
        recurring_templates(
            documents(
                spark, [(doc_id, join_lines(lines)) for doc_id, lines in pages.items()]
            )
        )
    ) == [
        ("All rights reserved.", 12),
        ("Posted <*> at <*> by <*>", 12),
        ("This page was written by <*> for the <*> desk", 12),
    ]


def test_keep_first_retains_lines_in_first_document(spark):
    docs_df = documents(spark, [(5, "page 1 of 2"), (3, "page 2 of 2"), (9, "other")])
    assert values(
        drop_template_lines(docs_df, min_documents=2, keep_first=True), "doc_id", "text"
    ) == [
        (3, "page 2 of 2"),
        (5, ""),
        (9, "other"),
    ]


def test_masks_field_directly_after_prefix_and_counts_duplicate_rows_once(spark):
    rows = [
        (doc_id, f"Filed under topic {topic}")
        for doc_id, topic in enumerate(["news", "sport", "art"])
    ]
    docs_df = documents(spark, rows * 2)
    assert values(drop_template_lines(docs_df), "text", "n_dropped") == [("", 1)] * 6
    assert values(recurring_templates(docs_df)) == [("Filed under topic <*>", 3)]


def test_long_line_shared_by_two_documents_is_kept_only_in_first(spark):
    passage = generate_text(1, 60)
    near_duplicate = f"In other news {generate_text(2, 60)}"
    rows = [
        (1, f"{passage}\nGood morning"),
        (2, f"{generate_text(3, 60)}\n{passage}\nGood morning\n{near_duplicate}"),
        (
            3,
            f"In other news {replace_words(generate_text(2, 60), 5, 0)}\n{generate_text(4, 60)}",
        ),
    ]
    assert values(
        drop_template_lines(documents(spark, rows, "quorum")), "doc_id", "text"
    ) == [
        rows[0],
        (2, f"{generate_text(3, 60)}\nGood morning\n{near_duplicate}"),
        (3, generate_text(4, 60)),
    ]


def brute_force_retained_text(docs_df, lines):
    """Return the retained text of each single-line document by sequentially clustering the lines of their shared leaf."""
    tokens = [line.split() for line in lines]
    seen_ids = []
    cluster_ids = {}
    for _, doc_id in values(docs_df.select(xxhash64(split("text", " ")), "doc_id")):
        seen_ids.append(doc_id)
        cluster_ids[doc_id] = next(
            seen_id
            for seen_id in seen_ids
            if sum(map(str.__eq__, tokens[doc_id], tokens[seen_id]))
            / len(tokens[doc_id])
            >= 0.6
        )
    cluster_sizes = Counter(cluster_ids.values())
    return [
        (doc_id, "" if cluster_sizes[cluster_ids[doc_id]] >= 3 else line)
        for doc_id, line in enumerate(lines)
    ]


def test_large_leaf_matches_sequential_clustering(cramped):
    rng = random.Random(0)
    lines = sorted(
        {
            " ".join(["one", "shared", "path", *rng.choices("abc", k=17)])
            for _ in range(400)
        }
    )
    docs_df = documents(cramped, enumerate(lines))
    expected = brute_force_retained_text(docs_df, lines)
    assert (
        values(drop_template_lines(docs_df, passage_tokens=21), "doc_id", "text")
        == expected
    )
    assert 20 < sum(not text for _, text in expected) < len(lines) - 20


@pytest.mark.parametrize(
    ("letters", "length", "count"),
    [("abcdefghij", 6, 2000), ("abc", 17, 5000), ("ab", 150, 200)],
)
def test_clusters_similar_lines_when_tokens_first_occur_in_unrelated_lines(
    cramped, letters, length, count
):
    rng = random.Random(0)
    lines = sorted(
        {
            " ".join(["one", "shared", "path", *rng.choices(letters, k=length)])
            for _ in range(count)
        }
    )
    docs_df = documents(cramped, enumerate(lines))
    result_df = drop_template_lines(docs_df, passage_tokens=1000)
    assert values(result_df, "doc_id", "text") == brute_force_retained_text(
        docs_df, lines
    )


def test_empty_corpus_returns_no_rows(spark):
    assert drop_template_lines(documents(spark, [])).isEmpty()
