"""Tests for the supervised quality classifier and the weakly supervised quality rules."""

from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from clickgauge.llm.filters.label_model import BAD, GOOD, fit_label_model
from clickgauge.llm.filters.network import fit_network, fit_temperature
from clickgauge.llm.filters.quality_classifier import fit_quality_model, score_quality
from clickgauge.llm.filters.quality_rules import apply_quality_rules
from clickgauge.llm.filters.random_indexing import VectorSpace, fit_word_vectors
from tests.llm import plain
from tests.llm.corpus import to_multiset, make_df, make_edge_case_rows, generate_text

LABELS_SCHEMA = "doc_id long, quality int"
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def generate_mixed_quality_text(seed: int) -> str:
    """Generate synthetic prose, deliberately corrupted when the seed is a multiple of 4."""
    words = generate_text(seed, 60 + seed % 90).split()
    if seed % 4:
        return generate_text(seed, len(words))
    corrupted_texts = (" | ".join(words), "!! ".join(words).upper(), "$$$ ".join(words))
    return corrupted_texts[seed // 4 % 3]


def test_classifier_on_held_out_documents(spark):
    documents = make_df(
        spark,
        [
            *((n, generate_mixed_quality_text(n)) for n in range(400)),
            *make_edge_case_rows(),
        ],
    )
    labels = [
        *((n, int(n % 4 > 0)) for n in range(250)),
        (1, 1),
        (None, 1),
        (300, None),
        (9001, 0),
    ]
    model = fit_quality_model(
        documents, make_df(spark, labels, LABELS_SCHEMA), max_examples=200
    )
    result = (
        score_quality(documents, model).select("doc_id", "score", "predicted").collect()
    )

    assert to_multiset([r.doc_id] for r in result) == to_multiset(
        documents.select("doc_id")
    )
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in result)
    assert all(
        r.predicted == (r.doc_id % 4 > 0) for r in result if r.doc_id in range(250, 400)
    )
    assert len({r.score for r in result if r.doc_id in (9001, 9002, 9003)}) == 1


def test_classifier_handles_empty_input(spark):
    model = fit_quality_model(make_df(spark, []), make_df(spark, [], LABELS_SCHEMA))
    assert score_quality(make_df(spark, []), model).collect() == []
    assert score_quality(make_df(spark, [(1, "some text")]), model).first().score == 0.5


def test_context_vectors_sum_neighbour_index_vectors_across_texts(spark):
    space = VectorSpace(slots=64, dimensions=8)
    texts = [generate_text(n, 30) for n in range(9)]
    (positive_dims, negative_dims), expected = space.index_entries(), np.zeros((128, 8))
    for text in texts:
        for pair in pairwise(space.word_slots(pa.array([text]))[0]):
            for word, neighbour in (pair, pair[::-1]):
                expected[word, positive_dims[neighbour]] += 1
                expected[word, negative_dims[neighbour]] -= 1
    model = fit_word_vectors(make_df(spark, list(enumerate(texts))), space)
    norms = np.linalg.norm(expected, axis=1, keepdims=True)
    assert model.vectors * norms == pytest.approx(expected, abs=1e-4)

    long_text = pa.array([generate_text("long", 10_000)])
    vectors = model.vectors[space.word_slots(long_text)[0]].reshape(10_000, -1)
    assert model.pool(long_text)[0, :16] == pytest.approx(
        vectors.mean(axis=0), abs=1e-4
    )


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(1).normal(size=(3000, 2))
    labels = (points.prod(axis=1) > 0).astype(int)
    network = fit_network(points[:2000], labels[:2000])
    assert ((network.probabilities(points[2000:]) > 0.5) == labels[2000:]).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    logits = rng.normal(0, 2, 50_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.05)


def test_text_metrics_match_reference(spark):
    rng = random.Random(3)
    fragments = ["a", "b", "é😀", " ", " ", " ", "\n", "\r\n", "#", "<|>", " "]
    rows = [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(250)
    ] + make_edge_case_rows()
    result = apply_quality_rules(make_df(spark, rows))
    metrics = [(doc_id, *plain.compute_text_metrics(text)) for doc_id, text in rows]
    expected = [(*row, row[1] < 50 or 100 * row[5] > 50 * row[1]) for row in metrics]
    assert to_multiset(
        result.select("doc_id", *METRIC_COLUMNS, "base_failed")
    ) == to_multiset(expected)
    assert result.filter("kept IS NULL OR (kept AND base_failed)").isEmpty()


def test_rules_drop_low_quality_text_but_tolerate_one_bad_vote(spark):
    repeated_lines_text = generate_text("verse", 150) + "\nOh." * 4
    rows = [
        *((n, generate_mixed_quality_text(n)) for n in range(400)),
        (401, repeated_lines_text),
    ]
    result = {
        row.doc_id: row for row in apply_quality_rules(make_df(spark, rows)).collect()
    }
    assert all(row.kept == (doc_id % 4 > 0) for doc_id, row in result.items())
    assert result[401].votes.count(BAD) == 1


def test_rules_handle_empty_input(spark):
    assert apply_quality_rules(make_df(spark, [])).collect() == []


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = random.Random(4)
    accuracies = (0.95, 0.85, 0.75, 0.6, 0.9)

    def sample_votes(true_label: int) -> tuple[int, ...]:
        votes = (
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        )
        return tuple(vote * (rng.random() < 0.8) for vote in votes)

    pattern_counts = Counter(
        sample_votes(GOOD if rng.random() < 0.7 else BAD) for _ in range(40_000)
    )
    model = fit_label_model(pattern_counts, len(accuracies))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
