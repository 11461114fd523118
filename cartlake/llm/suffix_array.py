"""Suffix array construction by prefix doubling (Manber and Myers, 1993), and repeated substring detection."""

from __future__ import annotations

import numpy as np

from cartlake.llm.arrays import HASH_MULTIPLIER, distinct, run_start_mask


def suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` tokens. Return the order and a mask of where that prefix changes."""
    order = np.argsort(tokens)
    is_boundary = run_start_mask(tokens[order])
    prefix_len = 1
    while prefix_len < depth and not is_boundary.all():
        step = min(prefix_len, depth - prefix_len)
        rank = np.zeros(len(tokens) + step, np.int64)
        rank[order] = np.cumsum(is_boundary)
        rank_pairs = rank[:-step] * (len(tokens) + 1) + rank[step:]
        order = np.argsort(rank_pairs)
        is_boundary = run_start_mask(rank_pairs[order])
        prefix_len = prefix_len + step
    return order, is_boundary


def repeat_page_counts(
    tokens: np.ndarray, page_ids: np.ndarray, min_length: int
) -> np.ndarray:
    """Return, per token, the maximum distinct page count of any covering substring of at least ``min_length`` tokens.

    The occurrences of a substring form one interval of the suffix array. A longer repeat is covered
    by its substrings of ``min_length`` tokens, so suffixes only need to be sorted to that depth.
    """
    order, is_boundary = suffix_array(tokens, min_length)
    interval_ids = np.cumsum(is_boundary) - 1
    n_pages = int(page_ids.max(initial=0)) + 1
    pages_per_interval = np.bincount(
        distinct(interval_ids * n_pages + page_ids[order]) // n_pages
    )
    counts_by_start = np.empty(len(tokens), np.int64)
    counts_by_start[order] = pages_per_interval[interval_ids]
    max_counts = counts_by_start.copy()
    for offset in range(1, min_length):
        np.maximum(
            max_counts[offset:], counts_by_start[:-offset], out=max_counts[offset:]
        )
    return max_counts


def hash_covering_ngrams(
    tokens: np.ndarray, positions: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and 64-bit hash of each n-gram that covers any of ``positions``.

    The hash identifies the n-gram's interval in any suffix array, so intervals can be matched across token streams.
    """
    is_covering = np.zeros(max(len(tokens) - ngram_size + 1, 0), bool)
    for offset in range(ngram_size):
        is_covering[
            positions[(positions >= offset) & (positions < len(is_covering) + offset)]
            - offset
        ] = True
    starts = np.flatnonzero(is_covering)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(ngram_size):
        hashes = hashes * HASH_MULTIPLIER + tokens[starts + offset]
    return starts, hashes.view(np.int64)
