"""Language identification that predicts the language whose model compresses a text best."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, xxhash64

from clickgauge.llm.common.frames import (
    CHUNK_BYTES,
    Columns,
    add_computed_columns,
    bounded_sample,
    map_batches,
)
from clickgauge.llm.common.texts import PackedTexts, chunk_slices
from clickgauge.llm.filters.ppm import MAX_ORDER, ContextTree, extract_ngrams
from clickgauge.operators.skew import fits_broadcast
from clickgauge.workspace import write_through

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """One frozen context tree per language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: PackedTexts) -> np.ndarray:
        """Return the code length in bits of each text (rows) under each language (columns)."""
        bits = np.zeros((len(texts.offsets) - 1, len(self.trees)))
        non_empty = np.flatnonzero(np.diff(texts.offsets))
        ngrams = pa.array(extract_ngrams(texts, self.order)).dictionary_encode()
        unique_ngrams = ngrams.dictionary.to_numpy()
        indices = ngrams.indices.to_numpy().astype(np.intp)
        for column, tree in enumerate(self.trees.values()):
            bits_per_byte = tree.code_lengths(unique_ngrams)[indices]
            bits[non_empty, column] = np.add.reduceat(
                bits_per_byte, texts.offsets[non_empty]
            )
        return bits


def fit_language_model(
    labelled: DataFrame,
    order: int = 3,
    rows_per_language: int = 2000,
    max_ngrams: int = 1_000_000,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, skipping rows where either is null or the text is empty.

    Spark counts n-grams in a deterministic sample of at most ``rows_per_language`` distinct texts
    per language. The trees are built from the ``max_ngrams`` most frequent n-grams, which bounds
    the model size. ``order`` is the maximum context length in bytes.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}")
    examples = labelled.filter("lang IS NOT NULL AND text != ''")
    examples = examples.select(
        "lang", "text", xxhash64("lang", "text").alias("example")
    )
    sampled_keys = bounded_sample(
        examples.select("lang", "example").distinct(), rows_per_language, ["lang"]
    )
    sampled_keys = write_through(sampled_keys.select("example"))
    if fits_broadcast(sampled_keys, 16 * sampled_keys.count()):
        sampled_keys = broadcast(sampled_keys)
    sample = (
        examples.join(sampled_keys, "example", "left_semi")
        .select("lang", "text")
        .distinct()
    )
    counts = (
        map_batches(
            sample, partial(_count_grams, order), "lang string, gram long, uses long"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("uses").alias("uses"))
        .orderBy(desc("uses"), "lang", "gram")
        .limit(max_ngrams)
        .toArrow()
    )
    trees = {
        language: ContextTree(group["gram"].to_numpy(), group["uses"].to_numpy(), order)
        for language, group in _group_by_language(counts)
    }
    return LanguageModel(order, trees)


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its posterior probability ``score`` and the text's ``bits_per_byte``.

    Predictions depend only on the full, untruncated text, so duplicate rows get the same result.
    Ties go to the first language by name. A text that is null or has no letters gets ``und``, with
    score 0 and null bits, as does every text if the model has no languages. Existing columns with
    an output name are replaced and others are preserved. Empty input produces empty output.
    """
    schema = "lang_pred string, score double, bits_per_byte double"
    return add_computed_columns(
        documents,
        partial(_predict_language, model),
        schema,
        chunk_bytes=2 * CHUNK_BYTES,
    )


def is_identified(min_score: float = 0.65, max_bits_per_byte: float = 7.0) -> Column:
    """Check that the prediction is confident and the text compresses well, to reject unseen languages."""
    meets_thresholds = (col("score") >= min_score) & (
        col("bits_per_byte") <= max_bits_per_byte
    )
    return (col("lang_pred") != UNDETERMINED) & meets_thresholds


def _group_by_language(rows: pa.Table | pa.RecordBatch) -> Iterator[tuple]:
    for language in sorted(rows["lang"].unique().to_pylist()):
        yield language, rows.filter(pc.equal(rows["lang"], language))


def _count_grams(order: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for language, group in _group_by_language(batch):
            for chunk in chunk_slices(group["text"], 4 * CHUNK_BYTES):
                ngrams = extract_ngrams(PackedTexts.of(group["text"][chunk]), order)
                ngrams, counts = np.unique(ngrams, return_counts=True)
                yield pa.repeat(language, len(ngrams)), ngrams, counts


def _predict_language(model: LanguageModel, column: pa.Array) -> Columns:
    if not model.trees:
        return (
            [UNDETERMINED] * len(column),
            np.zeros(len(column)),
            pa.nulls(len(column)),
        )
    texts = PackedTexts.of(column)
    bits = model.code_lengths(texts)
    min_bits = bits.min(axis=1)
    score = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
    has_letter = pc.match_substring_regex(column, r"\p{L}").fill_null(False)
    return (
        pc.if_else(
            has_letter,
            pa.array(list(model.trees)).take(bits.argmin(axis=1)),
            UNDETERMINED,
        ),
        pc.if_else(has_letter, score, 0.0),
        pc.if_else(has_letter, min_bits / np.maximum(np.diff(texts.offsets), 1), None),
    )
