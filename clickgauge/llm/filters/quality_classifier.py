"""Document quality classifier: a calibrated neural network over pooled random-indexing vectors."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from clickgauge.llm.common.frames import Columns, add_computed_columns, bounded_sample
from clickgauge.llm.common.texts import PackedTexts, binary_column
from clickgauge.llm.filters.network import Network, fit_network
from clickgauge.llm.filters.random_indexing import (
    VectorSpace,
    WordVectors,
    fit_word_vectors,
)

_CHUNK_BYTES = 2**18


@dataclass(frozen=True)
class QualityModel:
    """The fitted word vectors and network used to score a text."""

    words: WordVectors
    network: Network


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    space: VectorSpace = VectorSpace(),
) -> QualityModel:
    """Fit word vectors on all texts and train the network on a sample of labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` columns. Rows with a null id or a quality other than 0
    or 1 are dropped, and the rest are deduplicated. At most ``max_examples`` labels are sampled,
    which bounds the size of both the broadcast and the training feature matrix.
    """
    word_vectors = fit_word_vectors(documents, space)
    valid_labels = labels.select("doc_id", "quality").filter(
        "doc_id IS NOT NULL AND quality IN (0, 1)"
    )
    sampled_labels = broadcast(bounded_sample(valid_labels.distinct(), max_examples))
    labelled_docs = documents.select("doc_id", "text").join(sampled_labels, "doc_id")
    examples = (
        add_computed_columns(
            labelled_docs,
            partial(_extract_features, word_vectors),
            "features binary",
            chunk_bytes=_CHUNK_BYTES,
        )
        .groupBy("doc_id", "quality")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("quality", "ascending")])
    )
    features = PackedTexts.of(examples["features"].combine_chunks()).data.view(
        np.float32
    )
    features = features.reshape(-1, space.pooled_features).astype(np.float64)
    return QualityModel(
        word_vectors, fit_network(features, examples["quality"].to_numpy())
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (the probability of quality 1) and ``predicted`` (1 if score >= 0.5, else 0).

    Scores depend only on the full, untruncated text, so duplicate rows get the same result. Null
    and empty texts are scored as having no words. A model fitted without labels always scores 0.5.
    Existing ``score`` and ``predicted`` columns are replaced, and other columns pass through.
    Empty input produces empty output.
    """
    schema = "score double, predicted int"
    return add_computed_columns(
        documents, partial(_score_chunk, model), schema, chunk_bytes=_CHUNK_BYTES
    )


def _extract_features(words: WordVectors, texts: pa.Array) -> Columns:
    features = words.pool(texts).astype(np.float32)
    return [binary_column(features.ravel(), np.full(len(texts), features.shape[1]))]


def _score_chunk(model: QualityModel, texts: pa.Array) -> Columns:
    # Round off floating-point noise from the matrix products, which varies with chunk size.
    score = model.network.probabilities(model.words.pool(texts)).round(9)
    return score, (score >= 0.5).astype(np.int32)
