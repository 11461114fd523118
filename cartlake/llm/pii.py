"""Personal data in documents: fixed patterns, and whatever a skip-chain CRF has learned from annotated texts.

The model has a bounded size and is broadcast, so documents are tagged where they lie.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, length, transform
from pyspark.sql.pandas.types import from_arrow_schema

from cartlake.llm import arrays
from cartlake.llm.columns import text_or_empty
from cartlake.llm.pii_patterns import Span, pattern_spans
from cartlake.llm.sampling import bounded_sample
from cartlake.llm.skip_chain import SkipChainCRF, Tokens

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_FINDINGS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "pattern_spans": _SPANS_TYPE,
        "tagged_spans": _SPANS_TYPE,
        "redacted": pa.string(),
    }
)
_TRAINING_BATCH_BYTES = 8 << 10
_TAGGING_BATCH_BYTES = 256 << 10


@dataclass(frozen=True)
class Tagger:
    """A fitted ``field``, whose labels from 1 on stand for ``kinds``."""

    kinds: tuple[str, ...]
    field: SkipChainCRF

    @classmethod
    def fit(
        cls, annotated: DataFrame, *, max_texts: int = 3000, max_chars: int = 5000
    ) -> Tagger:
        """Learn from rows of ``text`` and ``spans``, which have a ``kind``, ``start`` and ``end`` in code points.

        The model is fitted in this process, on a repeatable sample of at most ``max_texts`` of the
        texts of up to ``max_chars`` characters. Null spans are none; without any, nothing is tagged.
        """
        usable = annotated.select(text_or_empty(), "spans").where(
            length("text") <= max_chars
        )
        sample = bounded_sample(usable, max_texts, "text", "spans").toArrow()
        kinds = tuple(
            sorted(
                {
                    span["kind"]
                    for spans in sample["spans"].to_pylist()
                    for span in _drop_incomplete_spans(spans)
                }
            )
        )
        batches = []
        for batch in arrays.split_batches(
            sample.combine_chunks().to_batches(), _TRAINING_BATCH_BYTES
        ):
            tokens = Tokens(batch["text"])
            starts, _ = _code_point_offsets(tokens, np.arange(len(tokens.starts)))
            labels = np.zeros(len(starts), np.int64)
            for text, spans in enumerate(batch["spans"].to_pylist()):
                for span in _drop_incomplete_spans(spans):
                    inside = (
                        (tokens.owner == text)
                        & (starts >= span["start"])
                        & (starts < span["end"])
                    )
                    labels[inside] = 1 + kinds.index(span["kind"])
            batches.append((tokens, labels))
        return cls(kinds, SkipChainCRF.fit(batches, 1 + len(kinds)))

    def spans(self, texts: pa.Array, confidence: float) -> list[list[Span]]:
        """For each text, the runs of tokens with one likeliest kind, of which a cued one reaches ``confidence``."""
        tokens = Tokens(texts)
        nodes, beliefs, cued = self.field.marginals(tokens)
        tagged = beliefs[:, 0] < 0.5
        found: list[list[Span]] = [[] for _ in range(len(texts))]
        if not tagged.any():
            return found
        sure = (cued & (1 - beliefs[:, 0] >= confidence))[tagged]
        nodes = nodes[tagged]
        kinds = beliefs[tagged, 1:].argmax(1)
        owner, (starts, ends) = tokens.owner[nodes], _code_point_offsets(tokens, nodes)
        apart = (np.diff(nodes) > 1) | (np.diff(kinds) != 0) | (np.diff(owner) != 0)
        for run in np.split(np.arange(len(nodes)), np.flatnonzero(apart) + 1):
            if sure[run].any():
                found[owner[run[0]]].append(
                    (self.kinds[kinds[run[0]]], int(starts[run[0]]), int(ends[run[-1]]))
                )
        return found


def find_personal_data(
    docs: DataFrame, tagger: Tagger, *, confidence: float = 0.8, redact: bool = False
) -> DataFrame:
    """Per row: ``doc_id``, its ``pattern_spans``, and the ``tagged_spans`` that overlap none of them.

    Spans have a ``kind``, ``start`` and exclusive ``end`` in code points, and are ordered by kind and
    start. With ``redact``, the column ``redacted`` has the text with each span replaced by its kind.

    A null text is empty, and a long one is tagged as one graph. Null ids and repeated rows come back
    as they are, no rows give none, and other columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast((tagger.kinds, vars(tagger.field)))
    texts = docs.select(col("doc_id").cast("long"), text_or_empty())
    found = texts.mapInArrow(
        partial(_tag_batches, model, confidence, redact),
        from_arrow_schema(_FINDINGS_SCHEMA),
    )
    return found if redact else found.drop("redacted")


def format_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return concat_ws(
        ",",
        transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        ),
    )


def _drop_incomplete_spans(spans: list[dict | None] | None) -> list[dict]:
    return [span for span in spans or () if span and None not in span.values()]


def _code_point_offsets(
    tokens: Tokens, chosen: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Where the ``chosen`` tokens start and end in their texts."""
    continuations = np.flatnonzero(tokens.data & 0xC0 == 0x80)
    origins, starts, ends = (
        places - np.searchsorted(continuations, places)
        for places in (
            tokens.bounds[tokens.owner[chosen]],
            tokens.starts[chosen],
            tokens.ends[chosen],
        )
    )
    return starts - origins, ends - origins


def _tag_batches(
    model: Broadcast, confidence: float, redact: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    kinds, field = model.value
    tagger = Tagger(kinds, SkipChainCRF(**field))
    for batch in arrays.split_batches(batches, _TAGGING_BATCH_BYTES):
        texts = batch["text"].to_pylist()
        fixed = [pattern_spans(text) for text in texts]
        added = [
            _drop_overlapping_spans(*spans)
            for spans in zip(
                fixed, tagger.spans(batch["text"], confidence), strict=True
            )
        ]
        redacted = [
            _redact(text, a + b) if redact else None
            for text, a, b in zip(texts, fixed, added, strict=True)
        ]
        yield pa.record_batch(
            [batch["doc_id"], fixed, added, redacted], _FINDINGS_SCHEMA
        )


def _drop_overlapping_spans(fixed: list[Span], tagged: list[Span]) -> list[Span]:
    taken = bytearray(max((end for _, _, end in fixed), default=0))
    for _, start, end in fixed:
        taken[start:end] = b"\1" * (end - start)
    return sorted(span for span in tagged if not any(taken[span[1] : span[2]]))


def _redact(text: str, spans: list[Span]) -> str:
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if start >= done:
            parts += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])
