"""Reassemble CSV lines into records whose quoted fields contain line breaks.

Spark's ``multiLine`` mode reads each file in one task and normalises line breaks. This module keeps
files splittable. The first pass summarises each block of lines, and running totals over the
summaries determine whether a block starts inside quotes. The second pass joins lines within their
partition, so only headers and records that span a batch boundary are shuffled.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    get,
    last,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from clickgauge.functions.text import has_unclosed_quote
from clickgauge.workspace import materialize_partitioned, write_through

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINES_PER_BLOCK = 250_000

_BLOCK_KEYS = ("source", "block_start")
# Whether a line or block ends inside quotes, for each start state (outside or inside quotes).
_END_STATE_COLUMNS = ("from_outside", "from_inside")
# Number of records that start in a block, for each start state.
_RECORD_COUNT_COLUMNS = ("records_from_outside", "records_from_inside")
_BLOCK_SUMMARY_SCHEMA = "source string, " + ", ".join(
    f"{n} bigint" for n in ("block_start", *_END_STATE_COLUMNS, *_RECORD_COUNT_COLUMNS)
)
_FRAGMENT_SCHEMA = (
    "source string, block_start bigint, batch_no bigint, line_no bigint, line_text string, "
    "whole boolean"
)


def join_quoted_lines(lines: DataFrame) -> DataFrame:
    """Join the lines of a text scan into records with ``source``, ``line_no`` and ``line_text``.

    Lines with the same ``source`` and ``block_start`` must still be contiguous and ordered. An
    unclosed quote makes the rest of its file a single record. Records are numbered from 1.
    """
    return _join_blocks(lines, lambda blocks: blocks)


def join_numbered_lines(
    lines: DataFrame, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Like :func:`join_quoted_lines`, but for unordered lines with a ``line_no`` column."""
    return _join_blocks(
        lines.withColumn(
            "block_start", expr(f"line_no div {lines_per_block}") * lines_per_block
        ),
        lambda blocks: blocks.repartition(*_BLOCK_KEYS).sortWithinPartitions(
            *_BLOCK_KEYS, "line_no"
        ),
    )


def _join_blocks(
    lines: DataFrame, sort_blocks: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    text = col("line_text")
    text_or_empty = coalesce(text, lit(""))
    end_states = [
        has_unclosed_quote(line).alias(name)
        for name, line in zip(
            _END_STATE_COLUMNS, (text_or_empty, concat(lit('"'), text_or_empty))
        )
    ]
    summaries = (
        sort_blocks(lines)
        .select(*_BLOCK_KEYS, *end_states)
        .mapInArrow(_summarise_blocks, _BLOCK_SUMMARY_SCHEMA)
    )
    # Safe to broadcast: one row per block after a file's first is less than Spark's scan metadata.
    start_states = broadcast(write_through(_resolve_block_start_states(summaries)))
    join_condition = [
        col(name).eqNullSafe(col(f"opened_{name}")) for name in _BLOCK_KEYS
    ]
    lines_with_state = sort_blocks(
        lines.join(start_states, join_condition, "left")
    ).select(
        *_BLOCK_KEYS,
        *end_states,
        text,
        *(zeroifnull(n).alias(n) for n in ("inside", "records_before")),
    )
    joined = lines_with_state.mapInArrow(_join_within_batches, _FRAGMENT_SCHEMA)
    # Split records and headers are rare, so partition them separately to avoid a full scan.
    fragments = materialize_partitioned(
        joined.withColumn("ordinary", expr("whole AND line_no > 1")), "ordinary"
    )
    sorted_texts = sort_array(collect_list(struct("block_start", "batch_no", text)))[
        "line_text"
    ]
    fragments_by_record = fragments.filter("NOT ordinary").groupBy("source", "line_no")
    reassembled = fragments_by_record.agg(
        array_join(sorted_texts, "\n").alias("line_text")
    )
    return fragments.filter("ordinary").select(*reassembled.columns).union(reassembled)


def _resolve_block_start_states(summaries: DataFrame) -> DataFrame:
    """Compute ``inside`` and ``records_before`` at the start of each block after a file's first."""
    preceding_blocks = Window.partitionBy("source").orderBy("block_start")
    preceding_blocks = preceding_blocks.rowsBetween(Window.unboundedPreceding, -1)
    from_outside, from_inside = map(col, _END_STATE_COLUMNS)
    # A block either preserves the quote state, flips it, or resets it to a fixed value.
    flip_count = F.sum((from_outside > from_inside).cast("int")).over(preceding_blocks)
    reset_offset = when(from_outside == from_inside, from_outside + col("flipped"))
    last_reset_offset = last(reset_offset, ignorenulls=True).over(preceding_blocks)
    record_count = get(array(*_RECORD_COUNT_COLUMNS), col("inside").cast("int"))
    return (
        summaries.withColumn("flipped", zeroifnull(flip_count))
        .withColumn("inside", (zeroifnull(last_reset_offset) + col("flipped")) % 2)
        .withColumn("records_before", F.sum(record_count).over(preceding_blocks))
        .filter("records_before IS NOT NULL")
        .select(
            *(col(n).alias(f"opened_{n}") for n in _BLOCK_KEYS),
            "inside",
            "records_before",
        )
    )


def _summarise_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _iter_blocks(batches):
        end_states, record_counts = [0, 1], [0, 0]
        for batch in block:
            for start_state in (0, 1):
                in_quotes = _compute_quote_states(batch, end_states[start_state])
                end_states[start_state] = int(in_quotes[-1])
                record_counts[start_state] += int(np.count_nonzero(~in_quotes[:-1]))
        summary_arrays = [
            pa.array([value], pa.int64()) for value in (*end_states, *record_counts)
        ]
        yield pa.record_batch(
            [*_get_block_key(batch, 1), *summary_arrays],
            [*_BLOCK_KEYS, *_END_STATE_COLUMNS, *_RECORD_COUNT_COLUMNS],
        )


def _join_within_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one fragment per record and batch, marked ``whole`` if it is the complete record."""
    for block in _iter_blocks(batches):
        for batch_no, batch in enumerate(block):
            if batch_no == 0:
                state, record_count = (
                    batch[name][0].as_py() for name in ("inside", "records_before")
                )
            in_quotes = _compute_quote_states(batch, state)
            texts = batch["line_text"]
            # Drop null lines inside a quoted field so they do not add a line break.
            keep_mask = ~in_quotes[:-1] | texts.is_valid().to_numpy(
                zero_copy_only=False
            )
            if not keep_mask.any():
                continue
            record_numbers = (
                record_count + np.cumsum(~in_quotes[:-1], dtype=np.int64)[keep_mask]
            )
            start_indices = np.flatnonzero(np.diff(record_numbers, prepend=-1))
            offsets = pa.array(
                np.append(start_indices, len(record_numbers)), pa.int32()
            )
            grouped = pa.ListArray.from_arrays(
                offsets, texts.filter(keep_mask).fill_null("")
            )
            is_complete = np.ones(len(start_indices), bool)
            is_complete[0] &= not in_quotes[0]
            is_complete[-1] &= not in_quotes[-1]
            yield pa.record_batch(
                {
                    **dict(zip(_BLOCK_KEYS, _get_block_key(batch, len(start_indices)))),
                    "batch_no": np.full(len(start_indices), batch_no, np.int64),
                    "line_no": record_numbers[start_indices],
                    "line_text": pc.binary_join(grouped, pa.scalar("\n", texts.type)),
                    "whole": is_complete,
                }
            )
            state = int(in_quotes[-1])
            record_count = int(record_numbers[-1])


def _compute_quote_states(batch: pa.RecordBatch, start_state: int) -> np.ndarray:
    """Return whether a quote is open before each line and after the last line."""
    from_outside, from_inside = (
        batch[name].to_numpy(zero_copy_only=False) for name in _END_STATE_COLUMNS
    )
    flip_counts = np.cumsum(np.append(0, from_outside > from_inside))
    is_reset = np.append(True, from_outside == from_inside)
    reset_offsets = (np.append(start_state, from_outside) + flip_counts)[is_reset]
    return (reset_offsets[np.cumsum(is_reset) - 1] + flip_counts) % 2 == 1


def _iter_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Return one iterator of record batches per block."""

    def split_at_block_boundaries() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run_ends = np.union1d(
                *(pc.run_end_encode(batch[name]).run_ends for name in _BLOCK_KEYS)
            )
            yield from (
                batch[start:end] for start, end in zip([0, *run_ends], run_ends)
            )

    grouped = groupby(
        split_at_block_boundaries(),
        lambda batch: [batch[name][0].as_py() for name in _BLOCK_KEYS],
    )
    return (block for _, block in grouped)


def _get_block_key(batch: pa.RecordBatch, num_rows: int) -> list[pa.Array]:
    return [batch[name][:num_rows] for name in _BLOCK_KEYS]
