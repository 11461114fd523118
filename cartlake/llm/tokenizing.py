"""Batch text encoding with the ``tokenizers`` library, tokenizing each distinct word only once."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from cartlake.llm import arrays

# UTF-8 lead bytes that never start a whitespace character; the lead bytes of Unicode spaces are excluded.
_NON_WHITESPACE_BYTES = np.array(
    [
        0x20 < byte < 0x7F or (byte > 0xC2 and byte not in (0xE1, 0xE2, 0xE3))
        for byte in range(256)
    ]
)
# Latin and Cyrillic words, which the byte-level pre-tokenizer regex does not split.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏА-я]+$"
_PIECE_BATCH_SIZE = 1 << 16


class Encoder:
    """A caching encoder that matches the tokenizer with ``add_special_tokens=False`` and no truncation or padding.

    Byte-level BPE never merges across the start of a word, so texts are split into pieces and only the
    distinct pieces are tokenized. Other tokenizers receive each distinct text in full. Pieces are
    cached across calls, up to a total of ``remembered_ids`` token ids.
    """

    def __init__(self, definition: str, remembered_ids: int = 4 << 20) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._remembered_ids = remembered_ids
        self._known = pa.array([""], pa.large_string())
        self._ids = np.empty(0, "u4")
        self._lengths = np.zeros(1, int)
        self._added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        pre_tokenizer = tokenizer.pre_tokenizer
        self._by_word = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and isinstance(tokenizer.model, models.BPE)
            and not tokenizer.model.dropout
        )

    def encode(
        self, columns: Sequence[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the concatenated token ids and per-text offsets for each text column."""
        splits = [self._cut(texts) for texts in columns]
        dict_encoded = pc.dictionary_encode(
            pa.chunked_array([self._known, *[pieces for pieces, _ in splits]])
        )
        dictionary = dict_encoded.chunks[-1].dictionary
        new_ids, new_lengths = self._encode_distinct(dictionary.slice(len(self._known)))
        ids = np.concatenate([self._ids, *new_ids])
        lengths = np.concatenate([self._lengths, *new_lengths])
        starts = arrays.lengths_to_offsets(lengths)
        # Frequent words tend to appear early, so cache the earliest pieces.
        cutoff = int(np.searchsorted(starts, self._remembered_ids, "right")) - 1
        self._known, self._ids, self._lengths = (
            dictionary.slice(0, cutoff),
            ids[: starts[cutoff]],
            lengths[:cutoff],
        )
        for chunk, (_, first_pieces) in zip(
            dict_encoded.chunks[1:], splits, strict=True
        ):
            pieces = chunk.indices.to_numpy().astype(np.int64)
            counts = lengths[pieces]
            yield ids[arrays.ranges(starts[pieces], counts)], arrays.lengths_to_offsets(
                counts
            )[first_pieces]

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split the texts. Return all pieces plus a trailing empty one, and the index of each text's first piece."""
        data, offsets = arrays.text_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            spaces = np.flatnonzero(data[:-1] == ord(" "))
            is_boundary[spaces[_NON_WHITESPACE_BYTES[data[spaces + 1]]]] = True
            after_letter = (data[:-1] | 0x20) - ord("a") < 26
            is_boundary[1:-1] |= after_letter & (
                (data[1:] == ord(".")) | (data[1:] == ord(","))
            )
            raw = data.tobytes()
            for token in (token for token in self._added if token.encode() in raw):
                for text_idx in np.flatnonzero(pc.match_substring(texts, token)):
                    is_boundary[offsets[text_idx] : offsets[text_idx + 1]] = False
        is_boundary[offsets] = True
        boundaries = np.append(np.flatnonzero(is_boundary), len(data))
        pieces = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        return pieces, np.searchsorted(boundaries, offsets)

    def _encode_distinct(
        self, pieces: pa.Array
    ) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Return batches of token ids and per-piece token counts. Plain words go directly to the BPE model."""
        alphabet = _byte_alphabet()
        tokenize = self._tokenizer.model.tokenize
        encode = self._tokenizer.encode
        id_batches, lengths = [], []
        for batch_start in range(0, len(pieces), _PIECE_BATCH_SIZE):
            batch = pieces.slice(batch_start, _PIECE_BATCH_SIZE)
            data, offsets = arrays.text_bytes(batch)
            raw, byte_level_text = data.tobytes(), alphabet[data].tobytes().decode(
                "utf-16-le"
            )
            plain_mask = (
                pc.match_substring_regex(batch, _PLAIN_WORD).to_numpy(
                    zero_copy_only=False
                )
                & self._by_word
            )
            ids, cumulative_counts = [], []
            for (start, end), is_plain in zip(
                pairwise(offsets.tolist()), plain_mask.tolist(), strict=True
            ):
                if is_plain:
                    ids += [token.id for token in tokenize(byte_level_text[start:end])]
                else:
                    ids += encode(raw[start:end].decode(), add_special_tokens=False).ids
                cumulative_counts.append(len(ids))
            id_batches.append(np.array(ids, np.uint32))
            lengths.append(np.diff(cumulative_counts, prepend=0))
        return id_batches, lengths


def _byte_alphabet() -> np.ndarray:
    """Map each byte to its byte-level BPE character: itself if printable, else the next code point from 256."""
    alphabet = np.arange(256, dtype="<u2")
    non_printable = (
        (alphabet <= 0x20)
        | ((alphabet >= 0x7F) & (alphabet <= 0xA0))
        | (alphabet == 0xAD)
    )
    alphabet[non_printable] = 256 + np.arange(non_printable.sum())
    return alphabet
