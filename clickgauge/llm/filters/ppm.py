"""Prediction by partial matching (PPM) with a static model, escape method C and exclusions.

An n-gram is a byte plus the ``order`` preceding bytes, packed into one integer with the last byte
least significant. Each context tree level is a sorted table, which allows vectorized lookups.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from clickgauge.llm.common.arrays import run_start_mask, find_sorted
from clickgauge.llm.common.hashing import sliding_uint64
from clickgauge.llm.common.texts import PackedTexts

MAX_ORDER = 6


def extract_ngrams(texts: PackedTexts, order: int) -> np.ndarray:
    """Return the n-gram ending at each byte, left-padding texts with 0xFF (unused in UTF-8)."""
    padded = np.concatenate([np.zeros(order, np.uint8), texts.data])
    ngrams = (sliding_uint64(padded, ">")[: len(texts.data)] >> 8 * (7 - order)).view(
        np.int64
    )
    starts = texts.offsets[:-1]
    lengths = np.diff(texts.offsets)
    for pos in range(order):
        ngrams[starts[lengths > pos] + pos] |= _low_byte_mask(
            order + 1
        ) ^ _low_byte_mask(pos + 1)
    return ngrams


class _ContextLevel(NamedTuple):
    """Statistics for all contexts of one length.

    ``seen`` is the number of distinct bytes following a context, which is method C's escape count.
    ``excluded`` is the total count of those bytes in the next shorter context.
    """

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    seen: np.ndarray
    excluded: np.ndarray


class ContextTree:
    """PPM statistics for one language, built from its highest-order n-gram counts."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self._depths: list[_ContextLevel] = []
        for depth in range(order + 1):
            suffixes, inverse = np.unique(
                ngrams & _low_byte_mask(depth + 1), return_inverse=True
            )
            suffix_counts = np.bincount(inverse, counts)
            starts = np.flatnonzero(run_start_mask(suffixes >> 8))
            parent_counts = np.zeros(len(suffixes))
            if depth:
                parent = self._depths[-1]
                parent_counts = parent.counts[
                    np.searchsorted(parent.grams, suffixes & _low_byte_mask(depth))
                ]
            totals, excluded = (
                np.add.reduceat(values, starts)
                for values in (suffix_counts, parent_counts)
            )
            escape_counts = np.diff(starts, append=len(suffixes))
            self._depths.append(
                _ContextLevel(
                    suffixes,
                    suffix_counts,
                    suffixes[starts] >> 8,
                    totals,
                    escape_counts,
                    excluded,
                )
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length, in bits, of each n-gram's last byte.

        Coding starts at the longest known context and escapes to shorter ones until the byte is
        found. Bytes excluded by an escape get no probability mass in shorter contexts.
        """
        probability = np.ones(len(ngrams))
        excluded_counts = np.zeros(len(ngrams))
        n_excluded_bytes = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for depth, level in reversed(list(enumerate(self._depths))):
            suffixes = ngrams[pending] & _low_byte_mask(depth + 1)
            context_idx = find_sorted(level.contexts, suffixes >> 8)
            matched = np.flatnonzero(context_idx >= 0)
            rows = pending[matched]
            context_idx = context_idx[matched]
            ngram_idx = find_sorted(level.grams, suffixes[matched])
            counts = np.where(
                ngram_idx >= 0, level.counts[ngram_idx], level.seen[context_idx]
            )
            probability[rows] *= counts / (
                level.totals[context_idx]
                - excluded_counts[rows]
                + level.seen[context_idx]
            )
            excluded_counts[rows], n_excluded_bytes[rows] = (
                level.excluded[context_idx],
                level.seen[context_idx],
            )
            pending = np.delete(pending, matched[ngram_idx >= 0])
        probability[pending] /= 256 - n_excluded_bytes[pending]
        return -np.log2(probability)


def _low_byte_mask(byte_count: int) -> int:
    return 2 ** (8 * byte_count) - 1
