"""Byte-level BPE encoding and decoding of a corpus.

Each task splits its partition into shards. A shard's words are deduplicated and encoded as one
batch, and each text's token ids are then assembled from the ids of its words. There is no shuffle,
because deduplicating words across the whole corpus would cost more than encoding them.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickgauge.llm.common.frames import (
    BATCH_BYTES,
    CHUNK_BYTES,
    Columns,
    add_computed_columns,
)
from clickgauge.llm.common.texts import PackedTexts, binary_column, chunk_slices
from clickgauge.llm.extraction.merge_replay import Vocabulary
from clickgauge.llm.extraction.splitting import character_classes, word_boundary_mask


def encode_texts(
    documents: DataFrame,
    vocabulary: Vocabulary,
    audit: bool = False,
    shard_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add ``ids``, the token ids of each text, without truncation or special tokens.

    With ``audit``, the ids are also decoded in the same pass, and two SHA-256 digests are added:
    ``ids_sha256`` of the ids as little-endian 32-bit integers, and ``decoded_sha256``.

    Null and empty texts have no tokens, and duplicate rows get the same tokens. Existing columns
    with an output name are replaced and others are preserved. Empty input produces empty output.
    """
    schema = "ids array<int>" + (
        ", ids_sha256 string, decoded_sha256 string" if audit else ""
    )
    encode = partial(_encode_chunk, vocabulary, character_classes(), audit)
    return add_computed_columns(documents, encode, schema, chunk_bytes=shard_bytes)


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the ``ids`` column into a binary ``decoded`` column.

    An empty list decodes to empty bytes. The result is null if the list is null or contains a null
    or unknown id. An existing ``decoded`` column is replaced and other columns are preserved.
    Empty input produces empty output.
    """
    return add_computed_columns(
        encoded, lambda ids: [vocabulary.decode(ids)], "decoded binary", source="ids"
    )


def _encode_chunk(
    vocabulary: Vocabulary, classes: np.ndarray, audit: bool, column: pa.Array
) -> Columns:
    words, word_offsets = _pretokenize(PackedTexts.of(column), classes)
    ids = vocabulary.encode_words(words.dictionary).take(words.indices)
    ids = pa.ListArray.from_arrays(ids.offsets.take(word_offsets), ids.values)
    return [ids, *_compute_audit_digests(vocabulary, ids)] if audit else [ids]


def _pretokenize(
    texts: PackedTexts, classes: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words and the offset of each text's first word."""
    starts = np.flatnonzero(word_boundary_mask(texts, classes))
    words = binary_column(texts.data, np.diff(starts)).dictionary_encode()
    return words, np.searchsorted(starts, texts.offsets)


def _compute_audit_digests(
    vocabulary: Vocabulary, ids: pa.ListArray
) -> list[list[str]]:
    packed_ids = (row.values.to_numpy().astype("<u4") for row in ids)
    decoded_chunks = (
        vocabulary.decode(ids[chunk]) for chunk in chunk_slices(ids, CHUNK_BYTES)
    )
    decoded = (text for chunk in decoded_chunks for text in chunk.to_pylist())
    return [
        [hashlib.sha256(data).hexdigest() for data in rows]
        for rows in (packed_ids, decoded)
    ]
