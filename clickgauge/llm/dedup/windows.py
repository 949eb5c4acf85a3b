"""Detection of duplicate fixed-length windows in a corpus, without creating a row per window.

A :class:`WindowMethod` assigns each window a *route*: a partition key derived only from its
content, so identical windows have the same route. Adjacent windows usually share a route, and such
a run of windows is called a *piece*.

1. List the pieces without their content, and drop those whose route occurs only once.
2. Deduplicate and count the pieces, fetching content once so that duplicates add only metadata.
3. Group the distinct pieces of each route into one block, where the method compares their windows.
4. Join the results for each distinct piece back to all of its occurrences.

A route whose distinct content exceeds the block size is exploded into individual windows, which
Spark groups by a 128-bit key. This keeps the block that any task processes bounded in size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from clickgauge.llm.common.arrays import (
    run_start_mask,
    lengths_to_offsets,
    element_row_indices,
    concat_ranges,
    window_counts,
)
from clickgauge.llm.common.frames import (
    DOCUMENT_KEY,
    Columns,
    join_document_results,
    join_aggregate,
    select_keyed_texts,
    map_batches,
    map_group_blocks,
    materialize,
)
from clickgauge.llm.common.hashing import span_hashes
from clickgauge.llm.common.texts import PackedTexts, binary_column, iter_text_chunks

BLOCK_BYTES = 2**22

_PIECE_KEY = ["route", "digest"]
_WINDOWS_PER_PIECE = 4096
_DOC_ID_SENTINEL = 2**63 - 1


class WindowMethod(Protocol):
    """Strategy for routing and comparing one type of window.

    Window ``n`` of a text is represented by ``width`` bytes at offset ``n * step`` in its content.
    """

    step: int
    width: int

    def contents(self, texts: PackedTexts) -> PackedTexts:
        """Return the bytes used to compare the windows of each text."""

    def routes(self, texts: PackedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return, in order, each window's route and whether it may repeat later in the same run."""

    def classify(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return small integer ids for the windows at ``starts``, one id per distinct window."""


def find_repeated_windows(
    documents: DataFrame, method: WindowMethod, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Find runs of windows that occur more than once in the corpus.

    Returns the document key, the window indices ``start`` to ``end`` (exclusive) and
    ``first_doc``, the lowest ``doc_id`` in which each of those windows occurs.
    """
    piece_schema = "doc_id long, edition int, start int, size int, route long, digest long, weight int"
    pieces = materialize(
        map_batches(
            select_keyed_texts(documents), partial(_list_pieces, method), piece_schema
        )
    )
    shared_routes = (
        pieces.groupBy("route").agg(F.sum("weight").alias("uses")).filter("uses > 1")
    )
    candidates = materialize(
        join_aggregate(pieces.drop("weight"), shared_routes, "route", "left_semi")
    )

    distinct_pieces = materialize(
        _fetch_distinct_pieces(documents, candidates, method, block_bytes)
    )
    duplicates = map_group_blocks(
        distinct_pieces.filter("NOT crowded"),
        "route",
        partial(_compare_block, method),
        "route long, digest long, low int, high int, first_doc long",
        block_bytes // 4,
    )
    oversized_df = distinct_pieces.filter("crowded")
    if not oversized_df.isEmpty():
        duplicates = duplicates.unionByName(
            _compare_oversized_routes(oversized_df, method)
        )
    return candidates.join(materialize(duplicates), _PIECE_KEY).selectExpr(
        *DOCUMENT_KEY, "start + low AS start", "start + high AS end", "first_doc"
    )


def with_runs(documents: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``text`` and sorted duplicate ``runs`` (null if none)."""
    runs = sort_array(collect_list(struct("start", "end"))).alias("runs")
    return join_document_results(
        documents.select("doc_id", "text"), duplicates.groupBy(*DOCUMENT_KEY).agg(runs)
    )


def covered_spans(runs: list[dict] | None, window: int) -> list[tuple[int, int]]:
    """Merge sorted runs of windows into the maximal spans they cover."""
    spans: list[tuple[int, int]] = []
    for run in runs or ():
        start, end = run["start"], run["end"] + window - 1
        if spans and start <= spans[-1][1]:
            start = spans.pop()[0]
        spans.append((start, end))
    return spans


def gaps_between(spans: list[tuple[int, int]]) -> list[slice]:
    """Return slices for the parts of a sequence not covered by the sorted, disjoint ``spans``."""
    boundaries = [0, *(boundary for span in spans for boundary in span), None]
    return [slice(start, end) for start, end in zip(boundaries[::2], boundaries[1::2])]


def _window_counts(method: WindowMethod, contents: PackedTexts) -> np.ndarray:
    return window_counts(contents.offsets // method.step, method.width // method.step)


def _byte_spans(
    method: WindowMethod,
    contents: PackedTexts,
    rows: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    byte_starts = contents.offsets[rows] + starts.astype(np.int64) * method.step
    return byte_starts, byte_starts + (sizes - 1) * method.step + method.width


def _list_pieces(
    method: WindowMethod, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for chunk in iter_text_chunks(batches):
        texts = PackedTexts.of(chunk["text"])
        contents = method.contents(texts)
        counts = _window_counts(method, contents)
        if not counts.any():
            continue
        routes, may_repeat = method.routes(texts)
        offsets = lengths_to_offsets(counts)
        is_run_start = run_start_mask(routes)
        is_run_start[offsets[:-1][counts > 0]] = True
        run_starts = np.flatnonzero(is_run_start)
        pieces_per_run = -(
            -np.diff(run_starts, append=len(routes)) // _WINDOWS_PER_PIECE
        )
        piece_starts = np.repeat(
            run_starts, pieces_per_run
        ) + _WINDOWS_PER_PIECE * concat_ranges(0, pieces_per_run)

        rows = np.searchsorted(offsets, piece_starts, "right") - 1
        starts = piece_starts - offsets[rows]
        sizes = np.diff(piece_starts, append=len(routes))
        digests = span_hashes(
            contents.data, *_byte_spans(method, contents, rows, starts, sizes)
        )
        # A piece that may contain internal duplicates counts as two occurrences of its route.
        weights = 1 + np.logical_or.reduceat(may_repeat, piece_starts)
        keys = [chunk[name].take(rows) for name in DOCUMENT_KEY]
        yield *keys, starts, sizes, routes[piece_starts].view(np.int64), digests.view(
            np.int64
        ), weights


def _fetch_distinct_pieces(
    documents: DataFrame, candidates: DataFrame, method: WindowMethod, block_bytes: int
) -> DataFrame:
    """Return distinct pieces with ``content``, ``copies``, ``first_doc`` and a ``crowded`` flag."""
    distinct_pieces = candidates.groupBy(*_PIECE_KEY).agg(
        count("*").alias("copies"),
        coalesce(F.min("doc_id"), lit(_DOC_ID_SENTINEL)).alias("first_doc"),
        F.min(struct(*DOCUMENT_KEY, "start", "size")).alias("place"),
    )
    distinct_pieces = materialize(
        distinct_pieces.select(*_PIECE_KEY, "copies", "first_doc", "place.*")
    )
    route_bytes = F.sum((col("size") - 1) * method.step + method.width)
    route_flags = distinct_pieces.groupBy("route").agg(
        (route_bytes > block_bytes).alias("crowded")
    )
    piece_struct = struct(
        "start", "size", *_PIECE_KEY, "copies", "first_doc", "crowded"
    )
    pieces_by_document = (
        join_aggregate(distinct_pieces, route_flags, "route")
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_list(piece_struct).alias("pieces"))
    )
    return map_batches(
        join_document_results(
            documents.select("doc_id", "text"), pieces_by_document, "inner"
        ),
        partial(_extract_pieces, method),
        "size int, route long, digest long, copies long, first_doc long, crowded boolean,"
        " content binary",
    )


def _extract_pieces(
    method: WindowMethod, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for chunk in iter_text_chunks(batches):
        contents = method.contents(PackedTexts.of(chunk["text"]))
        rows = element_row_indices(chunk["pieces"].value_lengths().to_numpy())
        starts, sizes, *passthrough_columns = chunk["pieces"].flatten().flatten()
        byte_starts, byte_ends = _byte_spans(
            method, contents, rows, starts.to_numpy(), sizes.to_numpy()
        )
        yield sizes, *passthrough_columns, binary_column(
            contents.data[concat_ranges(byte_starts, byte_ends - byte_starts)],
            byte_ends - byte_starts,
        )


def _compare_block(method: WindowMethod, block: pa.RecordBatch) -> Iterator[Columns]:
    contents = PackedTexts.of(block["content"])
    sizes = block["size"].to_numpy()
    piece_indices = element_row_indices(sizes)
    window_indices = concat_ranges(0, sizes)
    class_ids = method.classify(
        contents.data, contents.offsets[piece_indices] + window_indices * method.step
    )

    is_duplicate = (
        np.bincount(class_ids, block["copies"].to_numpy()[piece_indices]) > 1
    )[class_ids]
    first_doc = np.full(class_ids.max() + 1, _DOC_ID_SENTINEL)
    np.minimum.at(first_doc, class_ids, block["first_doc"].to_numpy()[piece_indices])
    first_doc = first_doc[class_ids]

    run_starts = np.flatnonzero(
        (window_indices == 0) | run_start_mask(is_duplicate) | run_start_mask(first_doc)
    )
    run_lengths = np.diff(run_starts, append=len(class_ids))[is_duplicate[run_starts]]
    run_starts = run_starts[is_duplicate[run_starts]]
    keys = [block[name].take(piece_indices[run_starts]) for name in _PIECE_KEY]
    yield *keys, window_indices[run_starts], window_indices[
        run_starts
    ] + run_lengths, first_doc[run_starts]


def _compare_oversized_routes(
    oversized_df: DataFrame, method: WindowMethod
) -> DataFrame:
    """Compute the same result as :func:`_compare_block` for routes that exceed the block size."""
    window_content = substring("content", col("number") * method.step + 1, method.width)
    exploded_df = oversized_df.withColumn(
        "number", explode(sequence(lit(0), col("size") - 1))
    )
    windows = exploded_df.withColumn("name", xxhash64(window_content))
    duplicate_hashes = (
        windows.groupBy("name", "route")
        .agg(F.sum("copies").alias("copies"), F.min("first_doc").alias("first_doc"))
        .filter("copies > 1")
    )
    duplicates = join_aggregate(
        windows.select("name", *_PIECE_KEY, "number"),
        duplicate_hashes,
        ["name", "route"],
    )
    # Merge consecutive windows into runs before they are joined to every occurrence of their piece.
    row_number = F.row_number().over(
        Window.partitionBy(*_PIECE_KEY, "first_doc").orderBy("number")
    )
    runs = duplicates.withColumn("run", col("number") - row_number).groupBy(
        *_PIECE_KEY, "first_doc", "run"
    )
    return runs.agg(
        F.min("number").alias("low"), (F.max("number") + 1).alias("high")
    ).drop("run")
