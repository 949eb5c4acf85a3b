"""Tests for PPM code lengths against a reference coder and for language identification."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickgauge.llm.common.texts import PackedTexts
from clickgauge.llm.filters.language import (
    fit_language_model,
    identify_language,
    is_identified,
)
from clickgauge.llm.filters.ppm import ContextTree, extract_ngrams
from tests.llm.corpus import (
    SYLLABLES,
    to_multiset,
    make_df,
    make_edge_case_rows,
    generate_text,
)
from tests.llm.plain import sliding_windows

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def compute_reference_bits(training_texts: list[str], text: str, order: int) -> float:
    def get_ngrams(value):
        return sliding_windows(b"\xff" * order + value.encode(), order + 1)

    training_ngrams = [
        ngram for example in training_texts for ngram in get_ngrams(example)
    ]
    bits = 0.0
    for ngram in get_ngrams(text):
        excluded = set()
        for backoff in range(order + 1):
            counts = Counter(
                other[-1]
                for other in training_ngrams
                if other[backoff:-1] == ngram[backoff:-1]
            )
            total = len(counts) + sum(
                n for byte, n in counts.items() if byte not in excluded
            )
            bits -= (
                math.log2((counts[ngram[-1]] or len(counts)) / total) if counts else 0
            )
            if ngram[-1] in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.text("abé ", min_size=1), min_size=1),
    st.text("abcé "),
    st.integers(0, 6),
)
def test_code_lengths_match_reference(training_texts, text, order):
    ngrams, counts = np.unique(
        extract_ngrams(PackedTexts.of(pa.array(training_texts)), order),
        return_counts=True,
    )
    tree = ContextTree(ngrams, counts, order)
    bits = tree.code_lengths(extract_ngrams(PackedTexts.of(pa.array([text])), order))
    assert bits.sum() == pytest.approx(
        compute_reference_bits(training_texts, text, order)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 80, lang), lang) for lang in SYLLABLES for n in range(30)
    ]
    invalid_rows = [(None, None, "dd"), (1, "", "dd"), (2, "no language given", None)]
    return fit_language_model(
        make_df(spark, rows + rows[:3] + invalid_rows, LABELLED_SCHEMA)
    )


def test_identifies_language_of_unseen_texts(spark, model):
    rows = [
        (n, generate_text(-n, 3 + n, lang), lang)
        for lang in SYLLABLES
        for n in range(1, 40)
    ]
    # Mixed-language text: the longer suffix should determine the prediction, not the prefix.
    rows.append(
        (0, f"{generate_text(1, 3000, 'aa')} {generate_text(1, 30_000, 'cc')}", "cc")
    )
    result = identify_language(make_df(spark, rows, LABELLED_SCHEMA), model)
    assert list(model.trees) == ["aa", "bb", "cc"]
    assert result.filter(is_identified()).filter("lang = lang_pred").count() == len(
        rows
    )


def test_handles_edge_case_rows(spark, model):
    rows = [*make_edge_case_rows(), (1, "123 !? 😀"), (2, "Ελληνικά δεν μάθαμε ποτέ")]
    result = identify_language(make_df(spark, rows), model).withColumn(
        "accepted", is_identified()
    )
    assert to_multiset(
        result.filter("score BETWEEN 0 AND 1").select("doc_id", "text")
    ) == to_multiset(rows)
    undetermined_df = result.filter("lang_pred = 'und'").select(
        "doc_id", "score", "accepted"
    )
    assert to_multiset(undetermined_df) == to_multiset(
        (n, 0.0, False) for n in (9001, 9002, 9003, None, 1)
    )
    assert result.filter("doc_id = 2").first().accepted is False


def test_ties_are_broken_alphabetically(spark):
    tied_df = make_df(
        spark, [(1, "same text", "zz"), (2, "same text", "yy")], LABELLED_SCHEMA
    )
    result = identify_language(tied_df, fit_language_model(tied_df))
    assert to_multiset(result.select("lang_pred", "score")) == to_multiset(
        [("yy", 0.5)] * 2
    )


def test_training_sample_is_capped_per_language(spark):
    rows = [*((n, chr(33 + n), "common") for n in range(60)), (60, "~", "rare")]
    fitted_model = fit_language_model(
        make_df(spark, rows, LABELLED_SCHEMA), order=0, rows_per_language=5
    )
    bits = fitted_model.code_lengths(
        PackedTexts.of(pa.array([text for _, text, _ in rows]))
    )
    assert (bits < 8).sum(axis=0).tolist() == [5, 1]


def test_handles_empty_input(spark, model):
    empty_df = make_df(spark, [], LABELLED_SCHEMA)
    assert identify_language(empty_df, model).collect() == []
    result = identify_language(
        make_df(spark, [(1, "text")]), fit_language_model(empty_df)
    )
    assert result.first().lang_pred == "und"
