"""A skip-chain conditional random field over tokens (Sutton and McCallum, 2004).

In addition to the linear chain, skip edges connect each name-like token to the next similar token in
its document, at any distance. All skip edges share one potential, so evidence propagates between
mentions. The graph has cycles, so marginals are estimated with loopy belief propagation.

Label 0 means "no entity". All its potentials are fixed at 0, so tokens that are certain to have this
label send no messages and can be pruned from the graph.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cartlake.llm import arrays

Edges = tuple[np.ndarray, np.ndarray]

_BP_ITERATIONS = 10
_SLOT_BITS = 20
_MIN_FEATURE_COUNT = 3
_BEAM, _CUE_BEAM = 5.0, 1.0
_CONTEXT_RADIUS = 6
_SIMILAR_BYTES = 8

_BLANK, _LOWER, _UPPER, _DIGIT = b" aA0"
_BYTE_CLASSES = np.arange(256, dtype=np.uint8)
_BYTE_CLASSES[: _BLANK + 1] = _BLANK
_BYTE_CLASSES[_LOWER : _LOWER + 26] = _BYTE_CLASSES[128:] = _LOWER
_BYTE_CLASSES[_UPPER : _UPPER + 26] = _UPPER
_BYTE_CLASSES[_DIGIT : _DIGIT + 10] = _DIGIT
# The first two UTF-8 bytes of Latin-1, Greek and Cyrillic uppercase letters.
_MULTIBYTE_UPPERCASE_RANGES = ((0xC380, 0xC39E), (0xCE91, 0xCEA9), (0xD090, 0xD0AF))

# Each template lists the (word offsets, shape offsets) to combine, relative to the current token.
_FEATURE_TEMPLATES = (
    ((), ()),
    ((), (0,)),
    ((), (-1, 0)),
    ((), (0, 1)),
    ((), (-2, -1, 0)),
    ((), (0, 1, 2)),
    ((0,), ()),
    ((-1,), ()),
    ((-2,), ()),
    ((-3,), ()),
    ((1,), ()),
    ((2,), ()),
    ((-2, -1), ()),
    ((-1,), (0,)),
)


class Tokens:
    """A batch of texts tokenized into alphanumeric runs and single punctuation marks. Offsets are in bytes."""

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.bounds = arrays.space_terminated_bytes(texts)
        raw = self.data.tobytes()
        classes = np.frombuffer(raw.translate(_BYTE_CLASSES.tobytes()), np.uint8)
        in_word = (classes == _LOWER) | (classes == _UPPER) | (classes == _DIGIT)
        same_word = in_word[1:] & in_word[:-1]
        non_blank = classes != _BLANK
        self.starts = np.flatnonzero(non_blank & np.append(True, ~same_word))
        self.ends = np.flatnonzero(non_blank & np.append(~same_word, True)) + 1
        self.owner = arrays.segment_ids(np.searchsorted(self.starts, self.bounds))
        self._lowered = np.frombuffer(raw.lower(), np.uint8)

        first = classes[self.starts]
        last = classes[self.ends - 1]
        lead_bytes = (
            self.data[self.starts].astype(np.uint16) << 8 | self.data[self.starts + 1]
        )
        for low, high in _MULTIBYTE_UPPERCASE_RANGES:
            first[(lead_bytes >= low) & (lead_bytes <= high)] = _UPPER
        lengths = self.ends - self.starts
        self._name_like = (lengths >= 3) & ((first != _LOWER) | (last == _DIGIT))
        capped_lengths = np.minimum(lengths, np.where(last == _DIGIT, 12, 2)).astype(
            np.uint8
        )
        self._words = arrays.hash_spans(self._lowered, self.starts, self.ends)
        # Flag bit 0: no whitespace since the previous token. Bit 1: the token repeats within two positions.
        flags = non_blank[self.starts - 1].astype(np.uint8)
        word_keys = self._words + self.owner.astype(np.uint64)
        for distance in (1, 2):
            repeats = np.flatnonzero(word_keys[distance:] == word_keys[:-distance])
            flags[np.append(repeats, repeats + distance)] |= 2
        self._shapes = (
            np.column_stack([first, last, capped_lengths, flags])
            .view(np.uint32)
            .ravel()
            .astype(np.uint64)
        )

    def features(self) -> Iterator[np.ndarray]:
        """Yield the tokens' 64-bit feature hashes for each template. Context never crosses text boundaries."""
        padding = max(
            abs(offset)
            for template in _FEATURE_TEMPLATES
            for offsets in template
            for offset in offsets
        )
        positions = np.arange(len(self.starts)) + padding * self.owner
        width = len(self.starts) + padding * len(self.bounds)
        padded = np.zeros((2, width + 2 * padding), np.uint64)
        padded[0, positions + padding] = self._words
        padded[1, positions + padding] = self._shapes
        for template_idx, template in enumerate(_FEATURE_TEMPLATES):
            key = np.full(width, template_idx + 1 << 40, np.uint64)
            for values, offsets in zip(padded, template, strict=True):
                for offset in offsets:
                    key += values[padding + offset : padding + offset + width]
                    key *= arrays.HASH_MULTIPLIER
            yield key[positions]

    def mentions(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and group ids of name-like tokens, grouped by text and case-insensitive prefix."""
        tokens = np.flatnonzero(self._name_like)
        starts = self.starts[tokens]
        prefix_hashes = arrays.hash_spans(
            self._lowered,
            starts,
            np.minimum(self.ends[tokens], starts + _SIMILAR_BYTES),
        )
        prefix_hashes += self.owner[tokens].astype(np.uint64) * arrays.HASH_MULTIPLIER
        order = np.argsort(prefix_hashes, kind="stable")
        return tokens[order], np.cumsum(arrays.run_start_mask(prefix_hashes[order]))

    def edges(
        self, nodes: np.ndarray, mentions: tuple[np.ndarray, np.ndarray]
    ) -> tuple[Edges, Edges]:
        """Return the chain and skip edges as positions in ``nodes``, which must hold ascending token indices."""
        chain_starts = np.flatnonzero(
            (np.diff(nodes) == 1) & (np.diff(self.owner[nodes]) == 0)
        )
        token_to_node = np.full(len(self.starts), -1)
        token_to_node[nodes] = np.arange(len(nodes))
        positions = token_to_node[mentions[0]]
        groups = mentions[1]
        positions, groups = positions[positions >= 0], groups[positions >= 0]
        skip_starts = np.flatnonzero(np.diff(groups) == 0)
        return (chain_starts, chain_starts + 1), (
            positions[skip_starts],
            positions[skip_starts + 1],
        )


@dataclass(frozen=True)
class SkipChainCRF:
    """A CRF with ``unary`` log-potentials per feature and label, and ``pairwise`` ones for chain and skip edges.

    ``slots`` is a hash table mapping a feature to its row in ``keys`` and ``unary``; row 0 is for unknown features.
    """

    slots: np.ndarray
    keys: np.ndarray
    unary: np.ndarray
    pairwise: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[Tokens, np.ndarray]],
        n_labels: int,
        epochs: int = 4,
        learning_rate: float = 0.5,
    ) -> SkipChainCRF:
        """Maximize the likelihood of labeled tokens with AdaGrad, using loopy BP marginals in the gradient."""
        features = [np.array([*tokens.features()]) for tokens, _ in batches]
        all_keys = np.concatenate(
            [np.empty(0, np.uint64), *[keys.ravel() for keys in features]]
        )
        keys, counts = np.unique(all_keys, return_counts=True)
        keys = np.append(
            np.uint64(0),
            keys[np.argsort(counts, kind="stable")][
                np.sort(counts) >= _MIN_FEATURE_COUNT
            ],
        )
        slots = np.zeros(1 << _SLOT_BITS, np.int32)
        np.maximum.at(slots, _hash_slots(keys), np.arange(len(keys), dtype=np.int32))
        model = cls(
            slots,
            keys,
            np.zeros((len(keys), n_labels), np.float32),
            np.zeros((2, n_labels, n_labels), np.float32),
        )
        graphs = [
            (
                model._rows(keys),
                tokens.edges(np.arange(len(labels)), tokens.mentions()),
                labels,
            )
            for keys, (tokens, labels) in zip(features, batches, strict=True)
        ]
        unary_sum_sq = np.ones_like(model.unary)
        pairwise_sum_sq = np.ones_like(model.pairwise)
        for rows, edges, labels in graphs * epochs:
            active_rows, unary_gradient, pairwise_gradient = model._gradients(
                rows, edges, labels
            )
            unary_sum_sq[active_rows] += unary_gradient**2
            model.unary[active_rows] += (
                learning_rate * unary_gradient / np.sqrt(unary_sum_sq[active_rows])
            )
            pairwise_sum_sq += pairwise_gradient**2
            model.pairwise[:] += (
                learning_rate * pairwise_gradient / np.sqrt(pairwise_sum_sq)
            )
            # Decay the accumulators so that large early gradients don't stall learning for frequent features.
            unary_sum_sq[active_rows] = 1 + 0.9 * (unary_sum_sq[active_rows] - 1)
            pairwise_sum_sq = 1 + 0.9 * (pairwise_sum_sq - 1)
        return model

    def marginals(
        self, tokens: Tokens, beam: float = _BEAM
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the candidate entity tokens, their label probabilities, and a cue mask.

        The graph is pruned to tokens whose unary score plus half a chain edge is within ``beam`` of
        favoring an entity, their similar mentions, and the context around both. The cue mask marks
        tokens that also survive a narrow beam, so their label does not depend on repetition alone.
        """
        scores, (mention_idx, groups) = (
            self._scores(map(self._rows, tokens.features())),
            tokens.mentions(),
        )
        evidence = np.ascontiguousarray(
            (scores + self.pairwise[0].diagonal() / 2).T[1:]
        ).max(0, initial=-np.inf)

        def build_beam_mask(width: float) -> np.ndarray:
            mask = _dilate_mask(evidence > -width, 1)
            mask[mention_idx[np.isin(groups, groups[mask[mention_idx]])]] = True
            return _dilate_mask(mask, _CONTEXT_RADIUS)

        nodes = np.flatnonzero(build_beam_mask(beam))
        beliefs, _ = propagate_beliefs(
            scores[nodes], self.pairwise, tokens.edges(nodes, (mention_idx, groups))
        )
        return nodes, beliefs, build_beam_mask(_CUE_BEAM)[nodes]

    def _rows(self, keys: np.ndarray) -> np.ndarray:
        rows = self.slots.take(_hash_slots(keys))
        rows *= self.keys.take(rows) == keys
        return rows

    def _scores(self, rows: Iterable[np.ndarray]) -> np.ndarray:
        return sum(self.unary.take(template_rows, 0) for template_rows in rows)

    def _gradients(
        self, rows: np.ndarray, edges: Sequence[Edges], labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the active feature rows and the unary and pairwise gradients (observed minus expected counts)."""
        beliefs, expected_pairs = propagate_beliefs(
            self._scores(rows), self.pairwise, edges
        )
        observed = np.eye(beliefs.shape[1], dtype=np.float32)[labels]
        active_rows, inverse = np.unique(rows.ravel(), return_inverse=True)
        unary = np.column_stack(
            [
                np.bincount(inverse, np.tile(error, len(rows)))
                for error in (observed - beliefs).T
            ]
        )
        pairwise = (
            np.array([observed[left].T @ observed[right] for left, right in edges])
            - expected_pairs
        )
        unary[:, 0] = unary[active_rows == 0] = pairwise[:, 0] = pairwise[:, :, 0] = 0
        return active_rows, unary, pairwise


def propagate_beliefs(
    unary: np.ndarray,
    pairwise: np.ndarray,
    edges: Sequence[Edges],
    iterations: int = _BP_ITERATIONS,
) -> tuple[np.ndarray, np.ndarray]:
    """Run loopy sum-product and return the node marginals and the edge marginals summed by edge type.

    A node has at most one edge of each type on either side. Each iteration updates all messages synchronously.
    """
    unary, potentials = np.ascontiguousarray(unary.T), np.exp(pairwise)
    messages = [np.zeros((2, len(unary), len(left)), unary.dtype) for left, _ in edges]
    for _ in range(iterations + 1):
        beliefs = unary.copy()
        for (left, right), (forward, backward) in zip(edges, messages, strict=True):
            beliefs[:, right] += forward
            beliefs[:, left] += backward
        cavities = [
            (
                _softmax(beliefs.take(left, 1) - backward),
                _softmax(beliefs.take(right, 1) - forward),
            )
            for (left, right), (forward, backward) in zip(edges, messages, strict=True)
        ]
        messages = [
            np.log([potential.T @ left, potential @ right])
            for potential, (left, right) in zip(potentials, cavities, strict=True)
        ]
    edge_marginals = [
        potential * (left / (left * (potential @ right)).sum(0) @ right.T)
        for potential, (left, right) in zip(potentials, cavities, strict=True)
    ]
    return _softmax(beliefs).T, np.array(edge_marginals)


def _softmax(scores: np.ndarray) -> np.ndarray:
    weights = np.exp(scores - scores.max(0))
    return weights / weights.sum(0)


def _hash_slots(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - _SLOT_BITS)).view(np.int64)


def _dilate_mask(mask: np.ndarray, radius: int) -> np.ndarray:
    dilated = mask.copy()
    for distance in range(1, radius + 1):
        dilated[distance:] |= mask[:-distance]
        dilated[:-distance] |= mask[distance:]
    return dilated
