"""Edit distance utilities: CGK embedding into Hamming space, and exact distance within a window."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice

import numpy as np

from cartlake.llm.arrays import HASH_MULTIPLIER


@dataclass(frozen=True)
class CgkHash:
    """A locality-sensitive hash for edit distance that samples the coordinates of a CGK embedding.

    At each step, a random walk emits the current byte and either advances or stays, based on a coin flip
    for that step and byte (Chakraborty, Goldenberg and Koucký, STOC 2016). After an edit, the walks of
    two strings diverge until they resynchronize, so a few edits give a small Hamming distance and
    the ``sampled`` coordinates have a reasonable probability of matching.
    """

    coins: np.ndarray
    sampled: np.ndarray

    @classmethod
    def draw(cls, steps: int, samples: int, rng: np.random.Generator) -> CgkHash:
        """Draw a random hash function. Each coin flip is a multiply-shift hash of the byte, with an odd factor."""
        coins = rng.integers(0, 256, (steps, 2), np.uint8) | np.array([1, 0], np.uint8)
        return cls(coins, rng.permutation(steps) < samples)

    def keys(
        self, data: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of the walk from each of ``starts``, and the last position each hash depends on."""
        positions = starts.copy()
        keys = np.zeros(len(starts), np.uint64)
        advance = np.zeros(len(starts), np.uint8)
        for step in range(np.flatnonzero(self.sampled)[-1] + 1):
            positions += advance
            current_bytes = data.take(positions, mode="clip")
            if self.sampled[step]:
                keys += current_bytes
                keys *= HASH_MULTIPLIER
            factor, offset = self.coins[step]
            advance = current_bytes * factor + offset > 127
        return keys, positions


def passes_partition_filter(pattern: str, text: str, max_edits: int) -> bool:
    """Apply a fast prefilter with no false negatives: each edit affects at most one disjoint segment of the pattern."""
    size = max(len(pattern) // (3 * max_edits // 2 + 1), 1)
    missing = (
        start
        for start in range(0, len(pattern), size)
        if pattern[start : start + size] not in text
    )
    return next(islice(missing, max_edits, None), None) is None


def infix_distance(pattern: str, text: str) -> int:
    """Return the minimum Levenshtein distance between ``pattern`` and any substring of ``text``.

    Uses Myers's bit-parallel algorithm (JACM 1999), which encodes a column of the DP table in two integers.
    """
    if pattern in text:
        return 0
    char_masks: dict[str, int] = {}
    for index, char in enumerate(pattern):
        char_masks[char] = char_masks.get(char, 0) | 1 << index
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    v_pos, v_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for char in text:
        match_mask = char_masks.get(char, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | (full_mask ^ (diag_zero | v_pos))
        h_neg = v_pos & diag_zero
        if h_pos & high_bit:
            distance += 1
        elif h_neg & high_bit:
            distance -= 1
            min_distance = min(min_distance, distance)
        h_pos <<= 1
        v_pos = (h_neg << 1 | (full_mask ^ (diag_zero | h_pos))) & full_mask
        v_neg = h_pos & diag_zero & full_mask
    return min_distance
