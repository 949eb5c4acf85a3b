"""Blockwise suffix sorting with a difference cover (Karkkainen, 2007).

For any two positions there is a shift below ``PERIOD`` that moves both into the *cover sample*,
about a seventh of all positions. Once the sample's suffixes are ranked, two suffixes that share
their first ``PERIOD`` bytes can be ordered with one rank comparison, however long their common
prefix is. The suffix array can then be built one bucket at a time and is never fully in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from clickgauge.llm.common.arrays import run_start_mask
from clickgauge.llm.common.hashing import sliding_uint64

# Every residue modulo PERIOD is the difference of two members of COVER.
PERIOD = 64
COVER = np.array([0, 1, 2, 5, 14, 16, 34, 42, 59])

_RESIDUES = np.arange(PERIOD)
_SAMPLED_AFTER = np.isin((_RESIDUES[:, None] + _RESIDUES) % PERIOD, COVER)
_COMMON_SHIFT = (_SAMPLED_AFTER[:, None] & _SAMPLED_AFTER).argmax(axis=2)
_COVER_INDEX = np.searchsorted(COVER, _RESIDUES)


class SuffixSorter:
    """Sorts and compares the suffixes of one block of bytes."""

    def __init__(self, data: np.ndarray):
        self._words = sliding_uint64(data, ">", padding=3 * PERIOD).astype(np.uint64)
        sample = (np.arange(0, len(data) + PERIOD, PERIOD)[:, None] + COVER).ravel()
        order = self._sort_by_first_period(sample)
        order.items = _sample_index(order.items)
        # Lexicographic names identify the first PERIOD bytes; ranks order the full suffixes.
        self._names = order.ranks()
        self._ranks = _rank_by_doubling(order)

    def sorted_buckets(
        self, positions: np.ndarray, bucket_size: int
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of ``positions`` in consecutive buckets.

        Suffixes with the same first eight bytes are in the same bucket.
        """
        prefixes = self._words[positions]
        stride = max(1, bucket_size // 32)
        splitters = np.unique(np.sort(prefixes[::stride])[:: bucket_size // stride])
        buckets = np.searchsorted(splitters, prefixes).astype(
            np.min_scalar_type(len(splitters))
        )
        for bucket in np.flatnonzero(np.bincount(buckets)).tolist():
            order = self._sort_by_first_period(positions[buckets == bucket])
            self._break_ties(order)
            yield order.items

    def agreeing(self, left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
        """Return the indices of suffix pairs sharing a ``length``-byte prefix (``length >= 8``).

        Both ends are compared directly; full periods in between use the sample's lexicographic names.
        """
        last_offset = length - 8
        candidates = np.arange(len(left))
        for offset in (
            *range(0, min(PERIOD, last_offset), 8),
            *range(last_offset, max(last_offset - PERIOD, -1), -8),
        ):
            is_match = self._words[offset:][left] == self._words[offset:][right]
            if not is_match.all():
                candidates = candidates[is_match]
                left = left[is_match]
                right = right[is_match]
        shift = _COMMON_SHIFT[left % PERIOD, right % PERIOD]
        left_sample = _sample_index(left + shift)
        right_sample = _sample_index(right + shift)
        is_match = np.ones(len(candidates), bool)
        for period in range(length // PERIOD):
            names = self._names[period * len(COVER) :]
            past_end = shift > length - (period + 1) * PERIOD
            is_match &= past_end | (names[left_sample] == names[right_sample])
        return candidates[is_match]

    def _sort_by_first_period(self, positions: np.ndarray) -> _PartialOrder:
        order = _PartialOrder(positions, self._words[positions])
        for offset in range(8, PERIOD, 8):
            order.refine(self._words[offset:][order.items[order.tied]])
        return order

    def _break_ties(self, order: _PartialOrder) -> None:
        """Quicksort all tied groups at once, comparing by the ranks of the cover sample."""
        while len(order.tied):
            group_starts = np.flatnonzero(order.opens[order.tied])
            group_sizes = np.diff(group_starts, append=len(order.tied))
            members = order.items[order.tied]
            pivots = np.repeat(members[group_starts + group_sizes // 2], group_sizes)
            shift = _COMMON_SHIFT[members % PERIOD, pivots % PERIOD]
            member_ranks, pivot_ranks = (
                self._ranks[_sample_index(pos + shift)] for pos in (members, pivots)
            )
            order.refine(np.sign(member_ranks - pivot_ranks).astype(np.int8))


class _PartialOrder:
    """Items sorted into groups of equal keys. ``opens`` marks the start of each group, and ``tied``
    lists the indices in groups with more than one item."""

    def __init__(self, items: np.ndarray, keys: np.ndarray):
        sort_order = np.argsort(keys)
        self.items = items[sort_order]
        self.opens = run_start_mask(keys[sort_order])
        self.tied = np.arange(len(items))
        self._forget_settled()

    def refine(self, keys: np.ndarray) -> None:
        """Split groups using one more sort key per tied item. Groups with equal keys are skipped."""
        is_group_start = self.opens[self.tied]
        is_split = run_start_mask(keys) & ~is_group_start
        if not is_split.any():
            return
        group_ids = np.cumsum(is_group_start)
        needs_sort = np.zeros(group_ids[-1] + 1, bool)
        needs_sort[group_ids[is_split]] = True
        selected = np.flatnonzero(needs_sort[group_ids])
        indices = self.tied[selected]
        keys = keys[selected]
        sort_order = np.lexsort((keys, group_ids[selected]))
        self.items[indices] = self.items[indices[sort_order]]
        self.opens[indices] |= run_start_mask(keys[sort_order])
        self._forget_settled()

    def ranks(self) -> np.ndarray:
        """Return each item's dense rank. Items must be a permutation of ``0, ..., n - 1``."""
        ranks = np.empty(len(self.items), np.int32)
        ranks[self.items] = np.cumsum(self.opens)
        return ranks

    def _forget_settled(self) -> None:
        is_group_start = self.opens[self.tied]
        self.tied = self.tied[~(is_group_start & np.append(is_group_start[1:], True))]


def _sample_index(positions: np.ndarray) -> np.ndarray:
    return positions // PERIOD * len(COVER) + _COVER_INDEX[positions % PERIOD]


def _rank_by_doubling(sample: _PartialOrder) -> np.ndarray:
    """Rank the sample by prefix doubling, as shifts by whole periods stay within the sample."""
    ranks, step = sample.ranks(), len(COVER)
    while len(sample.tied):
        shifted = sample.items[sample.tied] + step
        sample.refine(
            np.where(shifted < len(ranks), ranks.take(shifted, mode="clip"), -shifted)
        )
        ranks, step = sample.ranks(), 2 * step
    return ranks
