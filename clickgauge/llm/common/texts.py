"""Text batches stored as flat NumPy arrays, for vectorised processing within a task."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from clickgauge.llm.common.arrays import lengths_to_offsets, slices_by_size
from clickgauge.llm.common.hashing import span_hashes

# Lookup tables indexed by byte value.
NOT_SPACE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))
ASCII_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


class WordSpans(NamedTuple):
    """Byte spans of all words in a batch; text ``n`` has words ``offsets[n]:offsets[n + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


class PackedTexts(NamedTuple):
    """Concatenated UTF-8 texts; text ``n`` is ``data[offsets[n]:offsets[n + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> PackedTexts:
        """Pack a string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def lowered(self) -> PackedTexts:
        """Return the texts with ASCII letters lowercased."""
        return self._replace(data=ASCII_LOWER[self.data])

    def words(self, is_word_byte: np.ndarray = NOT_SPACE) -> WordSpans:
        """Tokenize each text into maximal runs of the bytes marked in ``is_word_byte``."""
        in_word = np.concatenate([[False], is_word_byte[self.data], [False]])
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(is_boundary & in_word[1:])
        ends = np.flatnonzero(is_boundary & in_word[:-1])
        hashes = span_hashes(self.data, starts, ends)
        return WordSpans(starts, ends, hashes, np.searchsorted(starts, self.offsets))


def chunk_slices(column: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Yield row slices with about ``chunk_bytes`` of text. An oversized text gets its own slice.

    For list columns, each element counts as four bytes.
    """
    if pa.types.is_list(column.type):
        return slices_by_size(
            column.value_lengths().fill_null(0).to_numpy(), chunk_bytes // 4
        )
    return slices_by_size(np.diff(PackedTexts.of(column).offsets), chunk_bytes)


def iter_text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so that arrays with one element per byte of ``text`` fit in the CPU cache."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in chunk_slices(batch["text"], 2**17)
    )


def as_bytes(column: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    return column.cast(pa.large_binary()).fill_null(b"").to_pylist()


def binary_column(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split a flat array into binary values of ``lengths`` elements each."""
    offsets = lengths_to_offsets(lengths) * data.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )
