"""Shingling, MinHash signatures and sequential Bayesian pruning of candidate pairs."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from clickgauge.llm.common.frames import Columns
from clickgauge.llm.common.hashing import mix64, window_hashes
from clickgauge.llm.common.texts import PackedTexts

# MinHash values are truncated to 16 bits. Collisions only send extra pairs to verification.
SIGNATURE_DTYPE = np.dtype(np.uint16)

_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and MinHash LSH settings for near-duplicate detection.

    Texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``percent``. With the defaults, a pair at exactly 75% shares no band with
    probability 5e-6, and one at 80% with 5e-8. A candidate pair is pruned once the posterior
    probability that it meets the threshold falls below ``miss_probability``.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    rows_per_band: int = 4
    hashes_per_look: int = 32
    miss_probability: float = 1e-6

    def __post_init__(self):
        if not 0 < self.percent < 100 or not 0 < self.miss_probability < 1:
            raise ValueError(
                "percent and miss_probability must lie strictly inside their ranges"
            )

    @property
    def hashes(self) -> int:
        """The number of hashes in a signature."""
        return self.bands * self.rows_per_band

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's sorted, distinct 64-bit shingle hashes. A short text is one shingle."""
        words = PackedTexts.of(texts).lowered().words()
        shingles = window_hashes(words.hashes, self.shingle_words)
        for start, end in pairwise(words.offsets.tolist()):
            if end - start >= self.shingle_words:
                sorted_shingles = np.sort(
                    shingles[start : end - self.shingle_words + 1]
                )
                yield sorted_shingles[
                    np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
                ]
            else:
                yield window_hashes(words.hashes[start:end], max(1, end - start))

    def sketch(self, texts: pa.Array) -> Columns:
        """Compute the size, 128-bit digest and MinHash signature of each text's shingle set."""
        multipliers = mix64(np.arange(self.hashes), 1).astype(np.uint32) | 1
        sizes, digests, signatures = [], [], []
        for shingles in self.shingle_sets(texts):
            values = shingles.astype(np.uint32)[:, None]
            min_hashes = np.full(self.hashes, 2**32 - 1, np.uint32)
            for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
                permuted = values[start : start + _SHINGLE_BATCH_SIZE] * multipliers
                np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
            sizes.append(len(shingles))
            digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
            signatures.append(min_hashes.astype(SIGNATURE_DTYPE).tobytes())
        return sizes, digests, signatures

    @cached_property
    def looks(self) -> list[tuple[slice, int]]:
        """The pruning schedule: each signature slice and the minimum cumulative matches to pass it.

        After ``m`` matches in ``n`` hashes, a uniform prior on the similarity gives the posterior
        Beta(m + 1, n - m + 1), whose mass above ``t`` is P(Binomial(n + 1, t) <= m).
        """
        t, schedule = self.percent / 100, []
        for start in range(0, self.hashes, self.hashes_per_look):
            n = min(start + self.hashes_per_look, self.hashes)
            pmf = (
                math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n)
            )
            min_matches = sum(mass < self.miss_probability for mass in accumulate(pmf))
            schedule.append((slice(start, n), min_matches))
        return schedule

    def plausible(self, signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Filter ``pairs`` (2 x N indices into ``signatures``) to those passing every pruning stage."""
        matches = np.zeros(pairs.shape[1], np.int32)
        for hash_slice, min_matches in self.looks:
            matches += (
                signatures[pairs[0], hash_slice] == signatures[pairs[1], hash_slice]
            ).sum(axis=1)
            pairs = pairs[:, matches >= min_matches]
            matches = matches[matches >= min_matches]
        return pairs

    def linked(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether the exact Jaccard similarity of two non-empty sets meets the threshold."""
        overlap = np.count_nonzero(
            left.take(left.searchsorted(right), mode="clip") == right
        )
        return 100 * overlap >= self.percent * (len(left) + len(right) - overlap)
