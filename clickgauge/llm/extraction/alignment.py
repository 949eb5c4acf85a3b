"""Longest common subsequence (LCS) of two sequences in linear space (Hirschberg, 1975)."""

from __future__ import annotations

import numpy as np


def longest_common_subsequence(left: np.ndarray, right: np.ndarray) -> list[int]:
    """Return the ascending indices in ``left`` of one longest common subsequence with ``right``."""
    # Pages share few lines, usually in the same order, so filtering and trimming shrink the input.
    shared_indices = np.flatnonzero(np.isin(left, right))
    left, right = left[shared_indices], right[np.isin(right, left)]
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    middle_indices = _split_and_align(
        left[prefix_len : len(left) - suffix_len],
        right[prefix_len : len(right) - suffix_len],
    )
    lcs_indices = [
        *range(prefix_len),
        *(prefix_len + i for i in middle_indices),
        *range(len(left) - suffix_len, len(left)),
    ]
    return shared_indices[lcs_indices].tolist()


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.append(left[:length] != right[:length], True).argmax())


def _split_and_align(left: np.ndarray, right: np.ndarray) -> list[int]:
    if len(left) <= 1 or not len(right):
        return np.flatnonzero(np.isin(left, right)).tolist()
    mid = len(left) // 2
    lengths = (
        _lcs_prefix_lengths(left[:mid], right)
        + _lcs_prefix_lengths(left[mid:][::-1], right[::-1])[::-1]
    )
    split = lengths.argmax()
    second_half = longest_common_subsequence(left[mid:], right[split:])
    return longest_common_subsequence(left[:mid], right[:split]) + [
        mid + i for i in second_half
    ]


def _lcs_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    row = np.zeros(len(right) + 1, np.int32)
    for value in left:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (right == value))
        )
    return row
