"""Vectorized byte-pair encoding (BPE) that applies merges to a batch of words in rank order.

All words share one linked list of tokens. An inverted index holds the positions of each mergeable
pair, so one step applies a merge across all words and reindexes only the affected neighbours.
The result is the same as merging each word separately, lowest rank and leftmost first.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickgauge.llm.common.arrays import (
    run_start_mask,
    find_sorted,
    lengths_to_offsets,
    concat_ranges,
)
from clickgauge.llm.common.texts import PackedTexts

_NONE = -1
_POSITION_BATCH_SIZE = 2**17


class Vocabulary:
    """Byte-level BPE vocabulary. A token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
        by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [by_rank.get(n) for n in range(max(by_rank) + 1)], pa.binary()
        )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._pairs = left << 32 | right
        self._merged = np.append(merged, _NONE).astype(np.int32)
        # Tokens that can merge into a lower-rank token. Such a merge must be applied immediately.
        self.can_be_overtaken = {
            *left[merged < left].tolist(),
            *right[merged < right].tolist(),
        }

    @classmethod
    def from_rank_file(cls, path: str | Path) -> Vocabulary:
        """Load a vocabulary from a local file with one Base64 token and its rank per line."""
        entries = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or -1 if the pair has no merge."""
        return self._merged[
            find_sorted(self._pairs, left.astype(np.int64) << 32 | right)
        ]

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode non-empty words as token ids. A word in the vocabulary maps directly to its id."""
        texts = PackedTexts.of(words)
        ids = self.byte_ids[texts.data]
        lengths = np.diff(texts.offsets)
        word_ids = (
            pc.index_in(words.cast(pa.binary()), self.tokens)
            .fill_null(_NONE)
            .to_numpy()
        )
        in_vocab = word_ids != _NONE
        ids[texts.offsets[:-1][in_vocab]], lengths[in_vocab] = word_ids[in_vocab], 1
        return _MergeState(
            self,
            ids[concat_ranges(texts.offsets[:-1], lengths)],
            lengths_to_offsets(lengths),
        ).run()

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if the list is null or has an unknown id."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.tokens))
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        tokens = self.tokens.take(pc.if_else(in_range, flat_ids, None))
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )


class _MergeState:
    """Token linked list and its pair index. The last position is a sentinel bounding every word."""

    def __init__(self, vocabulary: Vocabulary, ids: np.ndarray, offsets: np.ndarray):
        self._vocabulary = vocabulary
        self._offsets = offsets
        self._tokens = np.append(ids, np.int32(_NONE))
        positions = np.arange(len(self._tokens), dtype=np.int32)
        self._next = positions + 1
        self._previous = positions - 1
        self._next[offsets[1:] - 1] = self._previous[offsets[:-1]] = self._next[-1] = (
            len(ids)
        )
        self._pending = np.full(len(self._tokens), _NONE, np.int32)
        self._index: dict[int, list[np.ndarray]] = {}
        self._ranks: list[int] = []
        for start in range(0, len(positions), _POSITION_BATCH_SIZE):
            self._register(positions[start : start + _POSITION_BATCH_SIZE])

    def run(self) -> pa.ListArray:
        while self._ranks:
            rank = heapq.heappop(self._ranks)
            candidates = np.concatenate(self._index.pop(rank))
            # Index entries aren't removed when a neighbour changes, so filter out stale ones.
            positions = np.sort(candidates[self._pending[candidates] == rank])
            if len(positions):
                self._merge(self._due(positions[run_start_mask(positions)], rank), rank)
        remaining = np.flatnonzero(self._tokens != _NONE)
        return pa.ListArray.from_arrays(
            np.searchsorted(remaining, self._offsets), self._tokens[remaining]
        )

    def _register(self, positions: np.ndarray) -> None:
        """Index the pairs starting at these positions by merge rank."""
        ranks = self._vocabulary.merged(
            self._tokens[positions], self._tokens[self._next[positions]]
        )
        self._pending[positions] = ranks
        mergeable = np.flatnonzero(ranks != _NONE)
        rank_order = mergeable[np.argsort(ranks[mergeable])]
        positions = positions[rank_order]
        ranks = ranks[rank_order]
        starts = np.flatnonzero(run_start_mask(ranks)).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank not in self._index:
                self._index[rank] = []
                heapq.heappush(self._ranks, rank)
            self._index[rank].append(positions[start:end])

    def _due(self, positions: np.ndarray, rank: int) -> np.ndarray:
        """Filter a merge's sorted positions to those where it can be applied in this step."""
        overlaps = np.append(False, self._next[positions[:-1]] == positions[1:])
        if overlaps.any():
            indices = np.arange(len(positions))
            chain_starts = np.maximum.accumulate(np.where(overlaps, 0, indices))
            positions = positions[(indices - chain_starts) % 2 == 0]
        if rank not in self._vocabulary.can_be_overtaken:
            return positions
        # If the new token forms a lower-rank pair, defer the remaining merges in that word.
        right_positions = self._next[positions]
        new_ids = np.full(len(positions), rank)
        prev_ids = self._tokens[self._previous[positions]]
        prev_ids[1:][self._next[right_positions[:-1]] == positions[1:]] = rank
        next_ids = self._tokens[self._next[right_positions]]
        pair_ranks = np.stack(
            [*map(self._vocabulary.merged, (prev_ids, new_ids), (new_ids, next_ids))]
        )
        prior_preemptions = lengths_to_offsets(
            ((pair_ranks != _NONE) & (pair_ranks < rank)).any(axis=0)
        )
        word_indices = np.searchsorted(self._offsets, positions, "right")
        deferred = (
            prior_preemptions[:-1]
            > prior_preemptions[np.searchsorted(word_indices, word_indices)]
        )
        self._register(np.concatenate([positions[deferred], right_positions[deferred]]))
        return positions[~deferred]

    def _merge(self, positions: np.ndarray, rank: int) -> None:
        right_positions = self._next[positions]
        next_positions = self._next[right_positions]
        self._tokens[positions] = rank
        self._tokens[right_positions] = self._pending[right_positions] = _NONE
        self._next[positions], self._previous[next_positions] = (
            next_positions,
            positions,
        )
        self._register(np.concatenate([self._previous[positions], positions]))
