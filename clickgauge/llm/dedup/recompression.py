"""Passage-level deduplication against earlier documents using recompression (Jeż, 2015).

Each recompression round replaces every run of one symbol with a new symbol, then does the same for
every pair of a "left" and a "right" symbol. Symbol ids and sides are content hashes, so they are
globally consistent without a shared dictionary, and all rounds run in one Spark stage. Identical
passages compress identically except near their boundaries. The longest symbol in a window's
unaffected *interior* is therefore the same wherever the window occurs, and serves as its routing
key: only windows that share it can be equal, so only those are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickgauge.llm.common.arrays import (
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
    window_counts,
)
from clickgauge.llm.common.frames import Columns, map_batches
from clickgauge.llm.common.hashing import mix64, sequence_hashes, window_hashes
from clickgauge.llm.common.texts import PackedTexts, as_bytes, iter_text_chunks
from clickgauge.llm.dedup.windows import (
    BLOCK_BYTES,
    covered_spans,
    gaps_between,
    find_repeated_windows,
    with_runs,
)


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 50,
    rounds: int = 4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs under a lower ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Returns ``doc_id``,
    ``n_words``, the maximal ``removed`` spans of word indices (end exclusive) and the ``kept``
    words, joined by single spaces. Increasing ``rounds`` produces more distinct, less frequent
    symbols but does not change the result.

    Null and empty texts have no words. Duplicates within a document, or between rows with the same
    id, are retained. Rows with a null id have no words removed and cause no removals elsewhere.
    Texts are never truncated. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    if window < 1:
        raise ValueError("window must be at least one word")
    duplicates = find_repeated_windows(
        documents, _WordWindows(window, rounds), block_bytes
    )
    return map_batches(
        with_runs(documents, duplicates.filter("first_doc < doc_id")),
        partial(_remove_duplicate_passages, window),
        "doc_id long, n_words long, removed array<struct<start: long, end: long>>, kept string",
    )


def interior_symbols(
    symbols: np.ndarray, starts: np.ndarray, window: int, rounds: int
) -> np.ndarray:
    """Return the id of the longest symbol in each window's interior after ``rounds`` rounds.

    If an interior becomes empty earlier, use its first symbol from just before that step.
    """
    result = np.empty(len(starts), np.uint64)
    lengths = np.ones(len(symbols), np.uint64)
    active, first, last = np.arange(len(starts)), starts, starts + window - 1
    for level in range(2 * rounds):
        is_group_start, can_merge_left, can_merge_right = (
            _pairs(symbols, level) if level % 2 else _find_runs(symbols)
        )
        # Exclude boundary symbols that could merge with a symbol outside the interior.
        parent = np.cumsum(is_group_start) - 1
        new_first, new_last = (parent + can_merge_left)[first], (
            parent - can_merge_right
        )[last]
        if (is_empty := new_first > new_last).any():
            result[active[is_empty]] = symbols[first[is_empty]]
            active, new_first, new_last = (
                v[~is_empty] for v in (active, new_first, new_last)
            )
        first, last = new_first, new_last
        group_starts = np.flatnonzero(is_group_start)
        symbols = _assign_group_symbols(symbols, group_starts)
        lengths = np.add.reduceat(lengths, group_starts)
    sort_keys = np.minimum(lengths, 255) << 56 | symbols >> 8
    result[active] = _range_maxima(sort_keys, first, last)
    return result


def _find_runs(symbols: np.ndarray) -> tuple[np.ndarray, bool, bool]:
    """Return the run-start mask and left/right merge flags, both true as any run may extend."""
    return run_start_mask(symbols), True, True


def _pairs(
    symbols: np.ndarray, level: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return masks of pair and singleton starts, and of symbols that can merge left or right."""
    is_left = mix64(symbols, level) >> 63 == 0
    is_group_start = is_left.copy()
    is_group_start[0] = True
    is_group_start[1:] |= ~is_left[:-1]
    return is_group_start, ~is_left, is_left


def _assign_group_symbols(symbols: np.ndarray, group_starts: np.ndarray) -> np.ndarray:
    sizes = np.diff(group_starts, append=len(symbols))
    group_symbols = symbols[group_starts]
    merged = np.flatnonzero(sizes > 1)
    group_symbols[merged] = sequence_hashes(
        symbols[concat_ranges(group_starts[merged], sizes[merged])], sizes[merged]
    )
    return group_symbols


def _range_maxima(
    values: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Return the maximum of each inclusive range ``[first, last]`` using a sparse table."""
    levels = np.frexp(last - first + 1)[1] - 1
    table = np.tile(values, (levels.max(initial=0) + 1, 1))
    for level in range(1, len(table)):
        half = 2 ** (level - 1)
        table[level, :-half] = np.maximum(
            table[level - 1, :-half], table[level - 1, half:]
        )
    return np.maximum(table[levels, first], table[levels, last + 1 - (1 << levels)])


@dataclass(frozen=True)
class _WordWindows:
    """Word windows, routed by interior symbol and compared by a 64-bit fingerprint of all words."""

    window: int
    rounds: int
    step: int = 8
    width: int = 8

    def contents(self, texts: PackedTexts) -> PackedTexts:
        words = texts.words()
        counts = window_counts(words.offsets, self.window)
        fingerprints = window_hashes(words.hashes, self.window)[
            concat_ranges(words.offsets[:-1], counts)
        ]
        return PackedTexts(
            fingerprints.view(np.uint8), lengths_to_offsets(counts) * self.step
        )

    def routes(self, texts: PackedTexts) -> tuple[np.ndarray, np.ndarray]:
        words = texts.words()
        starts = concat_ranges(
            words.offsets[:-1], window_counts(words.offsets, self.window)
        )
        routes = interior_symbols(words.hashes, starts, self.window, self.rounds)
        # Duplicates within a document are retained, so there is no need to detect them.
        return routes, np.zeros(len(routes), bool)

    def classify(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return np.unique(
            data.view(np.uint64)[starts // self.step], return_inverse=True
        )[1]


def _remove_duplicate_passages(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for chunk in iter_text_chunks(batches):
        tokenized_texts = [text.split() for text in as_bytes(chunk["text"])]
        removed_spans = [
            covered_spans(runs, window) for runs in chunk["runs"].to_pylist()
        ]
        deduped_texts = [
            b" ".join(chain.from_iterable(words[gap] for gap in gaps_between(spans)))
            for words, spans in zip(tokenized_texts, removed_spans)
        ]
        deduped_column = pa.array(deduped_texts, pa.binary()).view(pa.string())
        yield chunk["doc_id"], list(
            map(len, tokenized_texts)
        ), removed_spans, deduped_column
