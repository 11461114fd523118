from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlake.llm import arrays
from tests.llm.corpus import split_words

TEXTS = st.lists(st.text("ab é😀\t\n\x00\x1c ", max_size=40), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_tokenizes_sliced_array_and_hashes_words_without_collisions(texts):
    data, offsets = arrays.space_terminated_bytes(
        pa.array(["left out", *texts], pa.string()).slice(1)
    )
    starts, ends = arrays.word_spans(data)
    words = [data[start:end].tobytes().decode() for start, end in zip(starts, ends)]
    assert words == [word for text in texts for word in split_words(text)]
    assert np.diff(np.searchsorted(starts, offsets)).tolist() == [
        len(split_words(text)) for text in texts
    ]
    hashes = arrays.hash_spans(data, starts, ends).tolist()
    assert len(set(hashes)) == len(set(words)) == len(set(zip(hashes, words)))


def test_hash_depends_on_every_byte_of_long_word():
    word = "x" * 100
    variants = [
        word,
        *[f"{word[:position]}y{word[position + 1 :]}" for position in range(100)],
    ]
    data, _ = arrays.space_terminated_bytes(pa.array(variants))
    assert len(set(arrays.hash_spans(data, *arrays.word_spans(data)))) == 101


def test_split_batches_keeps_all_rows_intact():
    texts = ["", "a" * 50, "b", "c" * 9, "", "d" * 9]
    batches = list(
        arrays.split_batches([pa.record_batch({"text": texts})] * 2, limit=10)
    )
    assert [
        text for batch in batches for text in batch["text"].to_pylist()
    ] == texts * 2
    assert all(len("".join(batch["text"].to_pylist()[:-1])) <= 10 for batch in batches)
