from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlake.llm.decontamination import (
    NormalizedTexts,
    ItemIndex,
    SearchConfig,
    contamination_report,
    drop_contaminated,
    find_benchmark_items,
)
from cartlake.llm.edit_distance import CgkHash, infix_distance, passes_partition_filter
from tests.helpers import create_df, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def reference_edit_distance(pattern, text):
    code_points = np.array([ord(character) for character in text], int)
    columns = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for character in pattern:
        row = np.append(
            row[0] + 1,
            np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(character))),
        )
        row = np.minimum.accumulate(row - columns) + columns
    return row.min()


def normalize_text(text):
    return re.sub(r"[^a-z0-9\x80-\U0010ffff]+", " ", text.lower()).strip(" ")


def add_typos(text, count, rng):
    for _ in range(count):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", "x", f"x{text[position]}"])
            + text[position + 1 :]
        )
    return text


def create_benchmark_df(spark, *items):
    return with_conflicting_columns(
        create_df(spark, "item_id long, text string", *items), "doc_id distance"
    )


@settings(deadline=None, database=None)
@given(st.text("abé", min_size=1, max_size=80), st.text("abé", max_size=120))
def test_bit_parallel_distance_matches_dynamic_programming(pattern, text):
    assert infix_distance(pattern, text) == reference_edit_distance(pattern, text)
    assert passes_partition_filter(pattern, text, infix_distance(pattern, text))


def test_cgk_hash_resynchronizes_after_insertion():
    text = generate_text(1, 30)
    rng = np.random.default_rng(0)
    variants = [text, f"{text[:2]}x{text[2:]}", generate_text(2, 30)]
    texts = NormalizedTexts(pa.array(variants))
    keys = np.array(
        [
            CgkHash.draw(120, 6, rng).keys(texts.data, texts.bounds[:-1])[0]
            for _ in range(200)
        ]
    )
    assert (keys[:, 0] == keys[:, 1]).mean() > 0.3 and (
        keys[:, 0] == keys[:, 2]
    ).mean() < 0.02


def test_meets_target_recall_without_false_positives():
    rng, config = random.Random(0), SearchConfig()
    items = [generate_text(seed, rng.randint(12, 50)) for seed in range(60)]
    index = ItemIndex(
        *ItemIndex.parts(pa.table({"item_id": range(60), "text": items}), config)
    )
    noisy_items = [
        add_typos(items[i % 60], len(items[i % 60]) * rng.randint(0, 14) // 100, rng)
        for i in range(400)
    ]
    texts = [
        f"{generate_text(1000 + i, 20)}{rng.choice([' ', ''])}{item} {generate_text(2000 + i, 9)}"
        for i, item in enumerate(noisy_items)
    ]
    distances = {
        (i, i % 60): reference_edit_distance(items[i % 60], normalize_text(text))
        for i, text in enumerate(texts)
    }
    expected = {
        pair: distance
        for pair, distance in distances.items()
        if distance <= len(items[pair[1]]) // 10
    }
    actual = index.matches(NormalizedTexts(pa.array(texts)))
    assert actual.items() <= expected.items() and len(expected) < len(texts)
    assert len(actual) >= config.recall * len(expected)


def test_matches_single_word_item_and_logs_reduced_recall(caplog):
    index = ItemIndex(
        *ItemIndex.parts(
            pa.table({"item_id": [1], "text": ["абвгдежзик"]}), SearchConfig()
        )
    )
    assert index.matches(NormalizedTexts(pa.array(["и АБВГДЕЖЗИК", "абвгдежзи"]))) == {
        (0, 0): 0,
        (1, 0): 1,
    }
    assert "recall of 0." in caplog.text


def test_matching_scales_to_long_and_repetitive_items():
    items = ["na " * 5000, generate_text(1, 30_000)]
    index = ItemIndex(
        *ItemIndex.parts(pa.table({"item_id": [0, 1], "text": items}), SearchConfig())
    )
    assert index.matches(
        NormalizedTexts(
            pa.array(["na " * 100_000, "na " * 4000, generate_text(1, 40_000)])
        )
    ) == {(0, 0): 0, (2, 1): 0}


def test_handles_edge_case_documents_and_items_across_benchmark_blocks(spark):
    item = generate_text(1, 30)
    cjk_text = "".join(map(chr, range(0x4E00, 0x4E40)))
    items = [
        (1, item),
        (1, item),
        (2, item.upper()),
        (3, None),
        (4, " ?! "),
        (5, "Zq 7"),
        (None, generate_text(2, 9)),
        (6, cjk_text),
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, item),
        (10, item),
        (11, f"{generate_text(3, 100_000)}\n{item.title().replace(' ', ',  ')}"),
        (12, item[: len(item) // 2]),
        (13, item[len(item) // 2 :]),
        (14, f"答{cjk_text[:30]}{cjk_text[31:]}案 (zq-7)"),
        (None, generate_text(2, 20)),
    ]
    matches_df = find_benchmark_items(
        documents(spark, rows, "item_id"),
        create_benchmark_df(spark, *items),
        SearchConfig(block_bytes=400),
    )
    assert values(matches_df, "doc_id", "item_id", "distance") == [
        (None, None, 0),
        (10, 1, 0),
        (10, 2, 0),
        (11, 1, 0),
        (11, 2, 0),
        (14, 5, 0),
        (14, 6, 1),
    ]


def test_report_and_filter_preserve_clean_documents(spark):
    docs_df = documents(
        spark,
        [(1, generate_text(1, 80)), (2, generate_text(2, 80)), (3, None)],
        "contaminated",
    )
    benchmark_df = create_benchmark_df(spark, (9, generate_text(2, 25)))
    clean_result = (False, 0, [], None)
    assert values(contamination_report(docs_df, benchmark_df)) == [
        (1, *clean_result),
        (2, True, 1, [9], 0),
        (3, *clean_result),
    ]
    assert values(
        drop_contaminated(docs_df, benchmark_df), "doc_id", "contaminated"
    ) == [(1, "extra"), (3, "extra")]
    assert drop_contaminated(docs_df, create_benchmark_df(spark)).count() == 3
    assert contamination_report(documents(spark, []), benchmark_df).isEmpty()
