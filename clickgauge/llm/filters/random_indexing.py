"""Word vectors by random indexing (Kanerva, Kristoferson and Holst, 2000), pooled per document.

Every word has a fixed, sparse, random *index vector*. Its *context vector* is the sum of the index
vectors of its neighbours across the corpus, so words in similar contexts get similar vectors. Words
are hashed into a fixed number of buckets (slots), which bounds the model size for any vocabulary.
Each word has two views, the full word and its two-byte suffix, so a rare word shares a vector with
other words that have the same suffix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickgauge.llm.common.arrays import concat_ranges, window_counts
from clickgauge.llm.common.frames import CHUNK_BYTES, Columns, map_batches
from clickgauge.llm.common.hashing import mix64
from clickgauge.llm.common.texts import PackedTexts, chunk_slices

_NUM_VIEWS = 2
_WORD_BATCH_SIZE = 2**12


@dataclass(frozen=True)
class VectorSpace:
    """The embedding table shape: ``slots`` vectors per view, each of size ``dimensions``."""

    slots: int = 2**14
    dimensions: int = 32

    @property
    def pooled_features(self) -> int:
        """The number of pooled features per document."""
        return _NUM_VIEWS * (2 * self.dimensions + 1) + 1

    def index_entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the +1 and -1 entries in each slot's index vector."""
        plus_hash, minus_hash = (
            mix64(np.arange(_NUM_VIEWS * self.slots), salt) >> 1 for salt in (1, 2)
        )
        plus_idx = plus_hash.view(np.int64) % self.dimensions
        return (
            plus_idx,
            (plus_idx + 1 + minus_hash.view(np.int64) % (self.dimensions - 1))
            % self.dimensions,
        )

    def word_slots(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return every word's slot in each view, and the word offsets of each text."""
        texts = PackedTexts.of(column)
        words = texts.words()
        penultimate_bytes = texts.data[np.maximum(words.ends - 2, words.starts)]
        suffix_hashes = mix64(
            penultimate_bytes.astype(np.uint16) << 8 | texts.data[words.ends - 1]
        )
        slots = (np.stack([words.hashes, suffix_hashes], axis=1) % self.slots).view(
            np.int64
        )
        return slots + self.slots * np.arange(_NUM_VIEWS), words.offsets


@dataclass(frozen=True)
class WordVectors:
    """A unit-length context vector per slot, or zero if none of its words had a neighbour."""

    space: VectorSpace
    vectors: np.ndarray

    def pool(self, column: pa.Array) -> np.ndarray:
        """Pool word vectors into one feature row per text, all zeros for a text without words.

        The features are the mean and variance of the word vectors, the mean squared distance between
        consecutive words in each view (lower for repetitive text), and the log word count.
        """
        slots, offsets = self.space.word_slots(column)
        width = _NUM_VIEWS * self.space.dimensions
        sums, sq_sums = np.zeros((2, len(column), width))
        sq_dist_sums = np.zeros((len(column), _NUM_VIEWS))
        for row, (text_start, text_end) in enumerate(pairwise(offsets.tolist())):
            for batch_start in range(text_start, text_end, _WORD_BATCH_SIZE):
                # Include one extra word to compute the distance across the batch boundary.
                vectors = self.vectors.take(
                    slots[batch_start:text_end][: _WORD_BATCH_SIZE + 1], axis=0
                )
                deltas = vectors[1:] - vectors[:-1]
                batch_vectors = vectors[:_WORD_BATCH_SIZE].reshape(-1, width)
                sums[row] += np.einsum("wd->d", batch_vectors)
                sq_sums[row] += np.einsum("wd,wd->d", batch_vectors, batch_vectors)
                sq_dist_sums[row] += np.einsum("wvd,wvd->v", deltas, deltas)
        counts = np.diff(offsets)[:, None]
        mean, mean_sq, mean_sq_dist = (
            total / np.maximum(counts, 1) for total in (sums, sq_sums, sq_dist_sums)
        )
        return np.hstack([mean, mean_sq - mean * mean, mean_sq_dist, np.log1p(counts)])


def fit_word_vectors(
    documents: DataFrame, space: VectorSpace = VectorSpace()
) -> WordVectors:
    """Accumulate context vectors over all words in the ``text`` column.

    Each task builds a table of integer partial sums that Spark then aggregates, so the result does
    not depend on processing order.
    """
    dimension_cols = [f"d{dimension}" for dimension in range(space.dimensions)]
    schema = ", ".join(f"{name} long" for name in ["slot", *dimension_cols])
    partial_sums = map_batches(
        documents.select("text"), partial(_accumulate_context_vectors, space), schema
    )
    slot, *totals = partial_sums.groupBy("slot").sum(*dimension_cols).toArrow().columns
    vectors = np.zeros((_NUM_VIEWS * space.slots, space.dimensions))
    vectors[slot.to_numpy()] = np.column_stack([total.to_numpy() for total in totals])
    norms = np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    return WordVectors(space, (vectors / norms).astype(np.float32))


def _accumulate_context_vectors(
    space: VectorSpace, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    plus_idx, minus_idx = space.index_entries()
    context_sums = np.zeros((_NUM_VIEWS * space.slots, space.dimensions), np.int64)
    for batch in batches:
        for chunk in chunk_slices(batch["text"], CHUNK_BYTES // 4):
            slots, offsets = space.word_slots(batch["text"][chunk])
            bigram_starts = concat_ranges(offsets[:-1], window_counts(offsets, 2))
            left, right = (
                slots.take(indices, axis=0).ravel()
                for indices in (bigram_starts, bigram_starts + 1)
            )
            for word, neighbour in ((left, right), (right, left)):
                np.add.at(
                    context_sums.ravel(),
                    word * space.dimensions + plus_idx[neighbour],
                    1,
                )
                np.add.at(
                    context_sums.ravel(),
                    word * space.dimensions + minus_idx[neighbour],
                    -1,
                )
    nonzero_slots = np.flatnonzero(context_sums.any(axis=1))
    yield nonzero_slots, *context_sums[nonzero_slots].T
