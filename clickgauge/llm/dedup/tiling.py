"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from __future__ import annotations

from bisect import bisect_left
from typing import NamedTuple

import numpy as np

from clickgauge.llm.common.arrays import find_sorted, lengths_to_offsets
from clickgauge.llm.common.hashing import GOLDEN_GAMMA


class Tile(NamedTuple):
    """A contiguous token sequence shared by a pattern and a text."""

    pattern_start: int
    text_start: int
    length: int


class KarpRabin:
    """Polynomial rolling hashes for token windows of any length, computed from one prefix sum."""

    def __init__(self, tokens: np.ndarray):
        powers, self._inverse_powers = (
            np.cumprod(np.full(len(tokens), base, np.uint64))
            for base in (GOLDEN_GAMMA, pow(GOLDEN_GAMMA, -1, 2**64))
        )
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(tokens * powers)]
        )

    def windows(self, length: int) -> np.ndarray:
        """Return the hash of each window of ``length`` tokens."""
        window_sums = self._sums[length:] - self._sums[:-length]
        return window_sums * self._inverse_powers[: len(window_sums)]


def greedy_tiles(pattern: np.ndarray, text: np.ndarray, min_match: int) -> list[Tile]:
    """Find tiles by repeatedly marking the longest unmarked match of at least ``min_match`` tokens.

    Tiles do not overlap in either sequence, and their order is unspecified. Ties are broken by the
    earliest position in the pattern, then by the earliest position in the text.
    """
    pattern_seq = _TokenSequence(pattern)
    text_seq = _TokenSequence(text)

    def has_no_match(length: int) -> bool:
        return not (
            find_sorted(np.sort(pattern_seq.free(length)[1]), text_seq.free(length)[1])
            >= 0
        ).any()

    tiles = []
    lengths = range(min_match, min(len(pattern), len(text)) + 1)
    while n_matching_lengths := bisect_left(lengths, True, key=has_no_match):
        length, lengths = (
            lengths[n_matching_lengths - 1],
            lengths[: n_matching_lengths - 1],
        )
        pattern_starts, pattern_hashes = pattern_seq.free(length)
        text_starts, text_hashes = text_seq.free(length)
        has_match = np.isin(pattern_hashes, text_hashes)
        for pattern_start, pattern_hash in zip(
            pattern_starts[has_match].tolist(), pattern_hashes[has_match]
        ):
            pattern_span = slice(pattern_start, pattern_start + length)
            if pattern_seq.marked[pattern_span].any():
                continue
            for text_start in text_starts[text_hashes == pattern_hash].tolist():
                text_span = slice(text_start, text_start + length)
                if not text_seq.marked[text_span].any() and np.array_equal(
                    pattern[pattern_span], text[text_span]
                ):
                    pattern_seq.marked[pattern_span] = text_seq.marked[text_span] = True
                    tiles.append(Tile(pattern_start, text_start, length))
                    break
    return tiles


class _TokenSequence:
    def __init__(self, tokens: np.ndarray):
        self.marked = np.zeros(len(tokens), bool)
        self._hashes = KarpRabin(tokens)

    def free(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices and hashes of windows that contain no marked tokens."""
        marked_prefix_sums = lengths_to_offsets(self.marked)
        starts = np.flatnonzero(
            marked_prefix_sums[length:] == marked_prefix_sums[:-length]
        )
        return starts, self._hashes.windows(length)[starts]
