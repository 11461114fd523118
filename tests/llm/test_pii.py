"""All names, addresses and numbers here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlake.llm.pii import Tagger, find_personal_data
from cartlake.llm.pii_patterns import pattern_spans
from cartlake.llm.queries import personal_data_report
from cartlake.llm.skip_chain import Tokens, propagate_beliefs
from tests.helpers import create_df, values
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

ANNOTATED_SCHEMA = "text string, spans array<struct<kind:string, start:long, end:long>>"
TEXT_FRAGMENTS = [
    "a",
    "é",
    "_",
    "@",
    ".",
    "-",
    " ",
    "+",
    "(",
    "1",
    "25",
    "256",
    "007",
    "b.c",
    "1.2.",
    "4111 1111",
    "11111111",
]


def reference_pii_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_luhn_valid(digits):
        return (
            sum(digits[-1::-2]) + sum(2 * n - 9 * (n > 4) for n in digits[-2::-2])
        ) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 13 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in detectors.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def generate_name_example(seed, has_title):
    """Generate a text and its name spans, with a candidate name and a distractor each mentioned twice.

    The candidate is labelled as a name only if a title precedes one of its mentions. The distractor never is.
    """
    name = generate_text(seed, 1).title()
    distractor = generate_text(seed + 50_000, 1).title()
    mentions = [f"Dr. {name}" if has_title else name, name, distractor, distractor]
    random.Random(seed).shuffle(mentions)
    text = " ".join(
        f"{generate_text(10 * seed + i + 10**6, 6)} {mention}"
        for i, mention in enumerate(mentions)
    )
    return text, [
        ("name", *match.span())
        for match in re.finditer(rf"\b{name}\b", text)
        if has_title
    ]


@pytest.fixture(scope="module")
def annotated(spark):
    return create_df(
        spark,
        ANNOTATED_SCHEMA,
        (None, None),
        ("x", [(None, 0, 1)]),
        *[generate_name_example(seed, seed % 3) for seed in range(900)],
    )


@pytest.fixture(scope="module")
def tagger(annotated):
    return Tagger.fit(annotated)


@settings(deadline=None, database=None, max_examples=1500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_linear_scan_matches_reference_regexes(text):
    assert pattern_spans(text) == reference_pii_spans(text)


def test_scan_finds_adjacent_matches_and_avoids_quadratic_time():
    assert pattern_spans("a@b.c_d@e.f") == [("email", 0, 5), ("email", 5, 11)]
    assert (
        pattern_spans(f"{'a' * 500_000} @ {'1' * 500_000}.1.1.1 +1{' ' * 500_000}")
        == []
    )


@pytest.mark.parametrize(
    ("skips", "error"), [([], 1e-6), ([(0, 4)], 0.02)], ids=["chain", "loop"]
)
def test_belief_propagation_agrees_with_enumeration(skips, error):
    rng = np.random.default_rng(0)
    unary = rng.normal(size=(5, 3))
    pairwise = rng.normal(size=(2, 3, 3))
    edges = [
        (np.arange(4), np.arange(1, 5)),
        tuple(np.array(skips, int).reshape(-1, 2).T),
    ]
    exact = np.zeros((5, 3))
    for labels in map(np.array, product(range(3), repeat=5)):
        score = sum(
            pairwise[edge_type, labels[left], labels[right]].sum()
            for edge_type, (left, right) in enumerate(edges)
        )
        exact[np.arange(5), labels] += np.exp(score + unary[np.arange(5), labels].sum())
    assert propagate_beliefs(unary, pairwise, edges)[0] == pytest.approx(
        exact / exact[0].sum(), abs=error
    )


def test_skip_edges_propagate_name_label_to_held_out_mentions_without_title(tagger):
    texts, expected_spans = zip(
        *[generate_name_example(seed, seed % 2) for seed in range(2000, 2200)]
    )
    predicted_spans = tagger.spans(pa.array(texts), 0.8)
    assert (
        np.mean(
            [
                spans == expected
                for spans, expected in zip(predicted_spans, expected_spans)
            ]
        )
        > 0.95
    )


def test_repeated_word_without_title_is_not_tagged_as_name(tagger):
    assert tagger.spans(
        pa.array([" Bakoli ".join(generate_text(seed, 5) for seed in range(500))]), 0.8
    ) == [[]]


def test_beam_pruning_preserves_all_entities(tagger):
    tokens = Tokens(
        pa.array(
            [
                f"{generate_name_example(seed, True)[0]} {generate_text(seed + 77_000, 60)}"
                for seed in range(3000, 3030)
            ]
        )
    )
    (beam_indices, pruned, _), (_, unpruned, _) = tagger.field.marginals(
        tokens
    ), tagger.field.marginals(tokens, beam=np.inf)
    assert (
        len(beam_indices) < len(unpruned)
        and not np.delete(unpruned, beam_indices, 0).argmax(1).any()
    )
    is_entity = unpruned[beam_indices].argmax(1) > 0
    assert (pruned.argmax(1) == is_entity).all() and pruned[is_entity] == pytest.approx(
        unpruned[beam_indices][is_entity], abs=0.01
    )


def test_edge_case_rows_are_tagged_and_redacted(spark, tagger):
    text = "😀 zé Dr. Bakoli mi a@example.com ra 10.0.0.1 vo Bakoli tu"
    filler = generate_text(1, 100_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, text),
        (20, f"{filler} {text}"),
        (21, "vo Bakoli tu"),
        (21, "vo Bakoli tu"),
    ]
    redacted_text = "😀 zé Dr. [name] mi [email] ra [ip] vo [name] tu"
    result_df = find_personal_data(
        documents(spark, rows, "redacted spans"), tagger, redact=True
    )
    expected = [
        (doc_id, (doc_text or "").replace(text, redacted_text))
        for doc_id, doc_text in rows
    ]
    assert sorted(values(result_df, "doc_id", "redacted"), key=repr) == sorted(
        expected, key=repr
    )
    assert find_personal_data(documents(spark, []), tagger).isEmpty()


def test_report_hashes_pattern_spans_and_lists_all_spans(spark, annotated):
    docs = documents(
        spark,
        [
            (1, "+1 (202) 555-0100 é Dr. Bakoli mi 4111-1111-1111-1111 x@example.org"),
            (2, None),
        ],
    )
    pattern_spans = "email:54:67,card:34:53,phone:0:17"
    hashes = [
        hashlib.sha256(spans.encode()).hexdigest() for spans in (pattern_spans, "")
    ]
    assert values(personal_data_report(docs, annotated)) == [
        (1, 1, 0, 1, 1, hashes[0], f"{pattern_spans},name:24:30"),
        (2, 0, 0, 0, 0, hashes[1], ""),
    ]
    assert values(
        personal_data_report(docs, create_df(spark, ANNOTATED_SCHEMA)), "spans"
    ) == [("",), (pattern_spans,)]
