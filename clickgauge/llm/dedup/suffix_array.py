"""Exact substring deduplication using blockwise suffix arrays.

A single suffix array would need random access to the entire corpus. Instead, suffixes are
partitioned into blocks by the minimizer of their first ``length`` bytes, which co-locates all
suffixes that share that prefix. Each block is sorted using a difference cover, making duplicates
adjacent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickgauge.llm.common.arrays import window_counts
from clickgauge.llm.common.frames import Columns, map_batches
from clickgauge.llm.common.hashing import doubling_steps, window_hashes
from clickgauge.llm.common.texts import PackedTexts, as_bytes, iter_text_chunks
from clickgauge.llm.dedup.difference_cover import SuffixSorter
from clickgauge.llm.dedup.windows import (
    BLOCK_BYTES,
    covered_spans,
    gaps_between,
    find_repeated_windows,
    with_runs,
)

_SUFFIXES_PER_BUCKET = 2**15


def remove_repeated_bytes(
    documents: DataFrame, length: int = 400, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including those that overlap or are in the same document.
    Substrings never span documents. Returns ``doc_id``, ``n_bytes``, the maximal ``removed`` byte
    spans (end exclusive) and the ``kept`` bytes, which may begin or end mid-character.

    Null and empty texts have no bytes. Each row is a separate document, even if its id is null or
    duplicated, so two identical rows both have their text removed. Texts are never truncated.
    Other columns are ignored. Empty input returns an empty DataFrame.
    """
    if length < 8:
        raise ValueError("length must be at least 8 bytes")
    duplicates = find_repeated_windows(documents, _ByteWindows(length), block_bytes)
    return map_batches(
        with_runs(documents, duplicates),
        partial(_remove_duplicate_spans, length),
        "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
    )


@dataclass(frozen=True)
class _ByteWindows:
    width: int
    step: int = 1

    def contents(self, texts: PackedTexts) -> PackedTexts:
        return texts

    def routes(self, texts: PackedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Route each window by its minimum n-gram hash, where n is ``max(4, width // 6)``."""
        ngram_size = max(4, self.width // 6)
        min_hashes = hashes = window_hashes(texts.data, ngram_size)
        for step in doubling_steps(self.width - ngram_size + 1):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        # If the minimum is unchanged after the minimizer slides out, the minimizer occurs again.
        may_repeat = (hashes[: len(min_hashes)] == min_hashes) & np.append(
            min_hashes[1:] == min_hashes[:-1], False
        )
        counts = window_counts(texts.offsets, self.width)
        doc_slices = [
            slice(start, start + count) for start, count in zip(texts.offsets, counts)
        ]
        routes, may_repeat = (
            np.concatenate([v[s] for s in doc_slices]) for v in (min_hashes, may_repeat)
        )
        return routes, may_repeat

    def classify(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        sorter = SuffixSorter(data)
        class_ids = np.empty(len(data), np.int32)
        n_classes = 0
        for suffixes in sorter.sorted_buckets(starts, _SUFFIXES_PER_BUCKET):
            is_class_start = np.ones(len(suffixes), bool)
            is_class_start[
                1 + sorter.agreeing(suffixes[:-1], suffixes[1:], self.width)
            ] = False
            class_ids[suffixes] = n_classes + np.cumsum(is_class_start)
            n_classes += np.count_nonzero(is_class_start)
        return class_ids[starts]


def _remove_duplicate_spans(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for chunk in iter_text_chunks(batches):
        texts = as_bytes(chunk["text"])
        removed_spans = [
            covered_spans(runs, length) for runs in chunk["runs"].to_pylist()
        ]
        deduped_texts = [
            b"".join(text[gap] for gap in gaps_between(spans))
            for text, spans in zip(texts, removed_spans)
        ]
        yield chunk["doc_id"], list(map(len, texts)), removed_spans, deduped_texts
