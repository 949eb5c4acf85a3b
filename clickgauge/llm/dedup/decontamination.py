"""Detect benchmark contamination, including reordered text, with greedy string tiling.

Token n-grams from the benchmark items serve as seeds. Tasks look up each document in a broadcast
seed index to get an upper bound on its overlap with each item, then tile only the candidate pairs.
The search only scans the corpus, so frequent seeds cannot cause data skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from clickgauge.llm.common.arrays import (
    run_start_mask,
    find_sorted,
    concat_ranges,
    window_counts,
)
from clickgauge.llm.common.frames import (
    DOCUMENT_KEY,
    Columns,
    add_computed_columns,
    join_document_results,
    select_keyed_texts,
    materialize,
)
from clickgauge.llm.common.texts import PackedTexts, WordSpans
from clickgauge.llm.dedup.tiling import KarpRabin, greedy_tiles

_MATCHES_SCHEMA = (
    "matches array<struct<item_id: long, coverage: double, n_tiles: int, longest: int>>"
)
_IS_TOKEN_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_FILTER_BITS = 22


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for flagging a document as leaking a benchmark item.

    An item is leaked if tiles of at least ``min_match`` tokens cover ``min_coverage`` of it, or if
    a single tile has at least ``long_match`` tokens, which catches verbatim excerpts of long items.
    """

    min_match: int = 4
    min_coverage: float = 0.6
    long_match: int = 13


def find_benchmark_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    block_bytes: int = 2**23,
) -> DataFrame:
    """Add ``matches``, the leaked items sorted by ``item_id``, and a ``contaminated`` flag.

    ``benchmark`` has ``item_id`` and ``text`` columns. Tokens are case-insensitive alphanumeric
    runs. The benchmark's size is computed up front and it is broadcast in blocks of about
    ``block_bytes``; each block requires one scan of the corpus.

    Null texts, empty texts and items shorter than the minimum tile never match. Duplicate items
    count once, duplicate documents get the same result, and ids may be null. Texts are never
    truncated. Other columns pass through unless they share a name with an output column. An empty
    corpus returns no rows, and an empty benchmark flags no documents.
    """
    items = benchmark.select(col("item_id").cast("long"), "text").distinct()
    total_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 1
    num_blocks = math.ceil(total_bytes / block_bytes)

    def search_block(df: DataFrame, block_id: int) -> DataFrame:
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        )
        index = _SeedIndex(block_items.toArrow(), rule)
        return add_computed_columns(
            df, index.search, _MATCHES_SCHEMA, chunk_bytes=2**18
        )

    if num_blocks == 1:
        annotated = search_block(documents, 0)
    else:
        match = explode("matches").alias("match")
        block_matches = [
            materialize(
                search_block(select_keyed_texts(documents), block_id).select(
                    *DOCUMENT_KEY, match
                )
            )
            for block_id in range(num_blocks)
        ]
        by_document = reduce(DataFrame.union, block_matches).groupBy(*DOCUMENT_KEY)
        annotated = join_document_results(
            documents, by_document.agg(collect_set("match").alias("matches"))
        )
    matches = sort_array(array_distinct(coalesce("matches", array())))
    return annotated.withColumn("matches", matches).withColumn(
        "contaminated", size("matches") > 0
    )


def _tokens(column: pa.Array) -> WordSpans:
    texts = PackedTexts.of(pc.utf8_lower(column))
    data = texts.data.copy()
    # Also split on Latin-1 symbols (C2 xx) and typographic spaces, dashes and quotes (E2 80 xx).
    symbols = np.flatnonzero(data == 0xC2)
    punctuation = np.flatnonzero(data == 0xE2)
    punctuation = punctuation[data[punctuation + 1] == 0x80]
    data[
        np.concatenate(
            [symbols, symbols + 1, punctuation, punctuation + 1, punctuation + 2]
        )
    ] = ord(" ")
    return texts._replace(data=data).words(_IS_TOKEN_BYTE)


class _SeedIndex:
    """Inverted index from seed hashes to positions in the concatenated tokens of a block of items."""

    def __init__(self, items: pa.Table, rule: LeakRule):
        words = _tokens(items["text"].combine_chunks())
        self._rule = rule
        self._ids = items["item_id"].to_pylist()
        self._tokens = words.hashes
        self._offsets = words.offsets
        positions = concat_ranges(
            words.offsets[:-1], window_counts(words.offsets, rule.min_match)
        )
        seeds = KarpRabin(words.hashes).windows(rule.min_match)[positions]
        sort_order = np.argsort(seeds)
        self._seeds = seeds[sort_order]
        self._places = positions[sort_order]
        self._may_be_seed = np.zeros(2**_FILTER_BITS, bool)
        self._may_be_seed[seeds >> (64 - _FILTER_BITS)] = True

    def search(self, texts: pa.Array) -> Columns:
        words = _tokens(texts)
        ngram_hashes = KarpRabin(words.hashes).windows(self._rule.min_match)
        hits = np.flatnonzero(self._may_be_seed[ngram_hashes >> (64 - _FILTER_BITS)])
        hits = hits[find_sorted(self._seeds, ngram_hashes[hits]) >= 0]
        hit_offsets = np.searchsorted(hits, words.offsets)
        matches = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(np.diff(hit_offsets)):
            doc_tokens = words.hashes[words.offsets[row] : words.offsets[row + 1]]
            seeds = np.unique(
                ngram_hashes[hits[hit_offsets[row] : hit_offsets[row + 1]]]
            )
            matches[row] = list(self._leaks(doc_tokens, self._promising_items(seeds)))
        return [matches]

    def _promising_items(self, seeds: np.ndarray) -> np.ndarray:
        """Return candidate items that would meet the rule if all tokens in ``seeds`` were tiled."""
        seed_starts = np.searchsorted(self._seeds, seeds)
        counts = np.searchsorted(self._seeds, seeds, "right") - seed_starts
        positions = np.sort(self._places[concat_ranges(seed_starts, counts)])
        items = np.searchsorted(self._offsets, positions, "right") - 1
        span_lengths = np.minimum(
            np.diff(positions, append=len(self._tokens)), self._rule.min_match
        )
        item_starts = np.flatnonzero(run_start_mask(items))
        items = items[item_starts]
        covered_counts = np.add.reduceat(span_lengths, item_starts)
        coverage = covered_counts / (self._offsets[items + 1] - self._offsets[items])
        return items[
            (coverage >= self._rule.min_coverage)
            | (covered_counts >= self._rule.long_match)
        ]

    def _leaks(self, doc_tokens: np.ndarray, items: np.ndarray) -> Iterator[tuple]:
        for item in items:
            item_tokens = self._tokens[self._offsets[item] : self._offsets[item + 1]]
            lengths = [
                tile.length
                for tile in greedy_tiles(item_tokens, doc_tokens, self._rule.min_match)
            ]
            coverage = sum(lengths) / len(item_tokens)
            longest = max(lengths, default=0)
            if coverage >= self._rule.min_coverage or longest >= self._rule.long_match:
                yield self._ids[item], coverage, len(lengths), longest
