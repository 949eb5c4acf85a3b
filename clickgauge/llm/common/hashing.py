"""Vectorised 64-bit hashes. They depend only on content, so they are consistent across tasks."""

from __future__ import annotations

import numpy as np

from clickgauge.llm.common.arrays import lengths_to_offsets, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function. Each salt gives a different permutation."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64((salt + 1) * GOLDEN_GAMMA % 2**64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64(
    data: np.ndarray, byte_order: str = "<", padding: int = 0
) -> np.ndarray:
    """Read a zero-padded uint64 at every byte offset, plus ``padding`` offsets past the end."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, f"{byte_order}u8", padded, strides=(1,))


def sequence_hashes(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each of the sequences concatenated in ``values``. Sequences must be non-empty."""
    position_salts = concat_ranges(1, lengths).view(np.uint64) * np.uint64(GOLDEN_GAMMA)
    return np.add.reduceat(
        mix64(values + position_salts), lengths_to_offsets(lengths)[:-1]
    )


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span of a byte array. Spans must be non-empty."""
    block_counts = (ends - starts + 7) >> 3
    values = sliding_uint64(data)[
        np.repeat(starts, block_counts) + 8 * concat_ranges(0, block_counts)
    ]
    values[np.cumsum(block_counts) - 1] &= _LOW_BYTE_MASKS[
        ends - starts - 8 * (block_counts - 1)
    ]
    return sequence_hashes(values, block_counts) + (ends - starts).astype(np.uint64)


def doubling_steps(width: int) -> list[int]:
    """Return the shifts that grow a window from one element to ``width`` by prefix doubling."""
    return [
        min(2**level, width - 2**level) for level in range((width - 1).bit_length())
    ]


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash every complete sliding window ``values[n:n + width]``."""
    hashes = values.astype(np.uint64)
    steps = doubling_steps(width)
    for step, multiplier in zip(steps, mix64(np.arange(len(steps))) | np.uint64(1)):
        combined = hashes[:-step] * multiplier
        combined ^= combined >> 32
        combined += hashes[step:]
        hashes = combined
    return hashes
