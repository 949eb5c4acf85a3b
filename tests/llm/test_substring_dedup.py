"""Tests for byte- and word-level substring deduplication against brute-force window counts."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import size

from clickgauge.llm.common.hashing import mix64
from clickgauge.llm.dedup.difference_cover import COVER, PERIOD, SuffixSorter
from clickgauge.llm.dedup.recompression import (
    interior_symbols,
    remove_repeated_passages,
)
from clickgauge.llm.dedup.suffix_array import remove_repeated_bytes
from clickgauge.llm.dedup.windows import BLOCK_BYTES
from tests.llm import plain
from tests.llm.corpus import (
    to_multiset,
    replace_random_words,
    make_df,
    make_edge_case_rows,
    generate_text,
)

small_alphabet_lists = st.lists(st.integers(0, 3), max_size=60)
repetitive_bytes = st.lists(
    st.tuples(
        st.sampled_from([b"a", b"ab", b"\0", b"abaab", b"\xff"]), st.integers(1, 150)
    ),
    min_size=1,
    max_size=6,
).map(lambda parts: b"".join(unit * repeats for unit, repeats in parts))


def corpus() -> plain.Rows:
    passage = generate_text("passage", 130)
    original = generate_text("original", 400)
    words = generate_text("edge", 50).split()
    letters = generate_text("letters", 200)[:400]
    texts = [
        *(
            f"{generate_text(n, 5 + 7 * n)} {passage} {generate_text(-n, 60)}"
            for n in range(1, 25)
        ),
        *[original] * 3,
        *(replace_random_words(original, n, n) for n in range(1, 9)),
        *(f"start{n} {' '.join(words)} end{n}" for n in range(2)),
        f"short {' '.join(words[:49])} by one",
        "\n\t".join(words),
        *(f"{n}{letters}{n}" for n in range(2)),
        f"7{letters[:399]}7",
        f"{generate_text('self', 90)} between {generate_text('self', 90)}",
        "x" * 400,
        "y" * 401,
        "é" * 9000,
        "one two " * 40 + "three " * 60,
        "three " * 20 + "one two " * 26,
        letters[:200],
        letters[200:],
    ]
    return [*enumerate(texts), *make_edge_case_rows()]


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@settings(deadline=None, max_examples=60)
@given(repetitive_bytes, st.sampled_from([8, 13, 64, 65, 129, 200]))
def test_sorted_buckets_form_suffix_array(text, length):
    sorter = SuffixSorter(np.frombuffer(text, np.uint8))
    suffixes = np.concatenate(list(sorter.sorted_buckets(np.arange(len(text)), 50)))
    assert suffixes.tolist() == sorted(range(len(text)), key=lambda start: text[start:])

    valid_starts = suffixes[suffixes <= len(text) - length]
    prefixes = [text[start : start + length] for start in valid_starts]
    expected = [
        n for n in range(len(valid_starts) - 1) if prefixes[n] == prefixes[n + 1]
    ]
    assert (
        sorter.agreeing(valid_starts[:-1], valid_starts[1:], length).tolist()
        == expected
    )


@settings(deadline=None, max_examples=200)
@given(
    small_alphabet_lists,
    small_alphabet_lists.filter(len),
    small_alphabet_lists,
    st.integers(1, 6),
)
def test_window_symbol_is_context_independent(prefix, window, suffix, rounds):
    def get_symbol(tokens, start):
        return interior_symbols(
            mix64(np.array(tokens)), np.array([start]), len(window), rounds
        )[0]

    assert get_symbol(prefix + window + suffix, len(prefix)) == get_symbol(window, 0)


# With the small block sizes, the shared passage's partition keys are too skewed to fit in one block.
@pytest.mark.parametrize(
    "length, block_bytes", [(400, BLOCK_BYTES), (400, 2000), (9, 50_000)]
)
def test_remove_repeated_bytes_matches_reference(spark, length, block_bytes):
    result = remove_repeated_bytes(make_df(spark, corpus()), length, block_bytes)
    actual = result.select("doc_id", "n_bytes", size("removed"), "kept")
    assert to_multiset(actual) == to_multiset(
        plain.without_repeated_bytes(corpus(), length)
    )


@pytest.mark.parametrize(
    "window, block_bytes", [(50, BLOCK_BYTES), (50, 400), (3, 50_000)]
)
def test_remove_repeated_passages_matches_reference(spark, window, block_bytes):
    result = remove_repeated_passages(
        make_df(spark, corpus()), window, block_bytes=block_bytes
    )
    actual = result.select("doc_id", "n_words", "kept")
    assert to_multiset(actual) == to_multiset(
        plain.without_repeated_passages(corpus(), window)
    )


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_handles_empty_input(spark, remove):
    assert remove(make_df(spark, [])).collect() == []
