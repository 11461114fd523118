from __future__ import annotations

import os
import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cartlake.llm.grammar import Grammar, pack, unpack
from cartlake.llm.queries import token_store_report
from cartlake.llm.token_store import DEFAULT_TOKENIZER, TokenStore
from cartlake.llm.tokenizing import Encoder
from tests.helpers import values
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

TEXT_FRAGMENTS = [
    *" \n\t.,'!a1é×Я中😀  　\x85\x1c\x00",
    " ",
    "  ",
    "'s",
    "'ll",
    "The",
    "ing",
    "<|endoftext|>",
    "é",
]


def tokenizer_file(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = tokenizer_file(request.param).read_text("utf-8")
    return Encoder(tokenizer_json, remembered_ids=300), Tokenizer.from_str(
        tokenizer_json
    )


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encoding_distinct_words_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    batches = [pa.array(texts), pa.array([""]), pa.array(texts[::-1])]
    actual = [
        [ids[start:end].tolist() for start, end in pairwise(offsets)]
        for ids, offsets in encoder.encode(batches)
    ]
    assert actual == [expected, [[]], expected[::-1]]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sampled_from([0, 0, 1, 70_000]), max_size=300),
    st.integers(0, 300),
    st.integers(0, 310),
)
def test_grammar_round_trips_any_range(ids, start, end):
    grammar = Grammar.unpacked(
        Grammar.of(np.array(ids, np.uint32), min_uses=2).packed()
    )
    assert (
        grammar.expand().tolist() == ids
        and grammar.expand(start, end).tolist() == ids[start:end]
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**32 - 1), max_size=20), st.integers(0, 32))
def test_bit_packing_is_lossless(numbers, shift):
    numbers = np.array(numbers, np.int64) >> shift
    assert unpack(pack(numbers)).tolist() == numbers.tolist()


@pytest.mark.parametrize("period", [1, 2, 37])
def test_repeated_sequences_compress_into_nested_rules(period):
    grammar = Grammar.of(np.arange(40_000, dtype=np.uint32) % period)
    assert (
        len(grammar.sequence) + 2 * len(grammar.left) < 200
        and grammar.lengths.max() > 1000
    )


def test_store_writes_all_documents_in_order_and_supports_random_access(
    cramped, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 60_000),
        *[generate_text(seed % 50, 80) for seed in range(200)],
    ]
    rows = [
        (None, "no id"),
        (-9, "a"),
        (-9, "a"),
        (-9, "b"),
        *[(n * 10**10, text) for n, text in enumerate(texts)],
    ]
    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    ids = [
        np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for _, text in rows
    ]
    offsets = list(accumulate(map(len, ids), initial=0))
    stream = np.concatenate(ids)
    docs = documents(cramped, rows[::-1], "part shard start ids")

    TokenStore.write(docs, str(tmp_path / "store"), shard_bytes=5000)
    store = TokenStore.open(cramped, str(tmp_path / "store"))
    expected = [
        (row[0], start, len(doc_tokens), doc_tokens.tobytes())
        for row, start, doc_tokens in zip(rows, offsets, ids)
    ]
    assert values(store.documents()) == expected
    assert store.index.select("part").distinct().count() > 1
    for start, end in ((3, 3), (500, 520), (len(stream) - 4000, len(stream) + 5)):
        assert store.read(start, end).tolist() == stream[start:end].tolist()
    assert values(token_store_report(docs, str(tmp_path / "again"))) == [
        (*row[:3], zlib.crc32(row[3])) for row in expected
    ]


def test_empty_input_produces_empty_store(spark, tmp_path):
    assert token_store_report(documents(spark, []), str(tmp_path / "store")).isEmpty()
