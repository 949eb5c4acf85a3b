"""Tests for greedy tiling and for detecting benchmark contamination, including obfuscated leaks."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickgauge.llm.common.hashing import mix64
from clickgauge.llm.dedup.decontamination import find_benchmark_leaks
from clickgauge.llm.dedup.tiling import greedy_tiles
from tests.llm import plain
from tests.llm.corpus import to_multiset, make_df, make_edge_case_rows, generate_text

BENCHMARK_ITEMS = [
    *((n, generate_text(f"item{n}", 40)) for n in range(1, 5)),
    (1, generate_text("item1", 40)),
    (None, generate_text("unnamed", 20)),
    (5, None),
    (6, ""),
    (7, "one"),
]

tokens = st.lists(st.integers(0, 2), max_size=25)


def benchmark(spark, items=BENCHMARK_ITEMS):
    return make_df(spark, items, "item_id long, text string")


@settings(deadline=None, max_examples=300)
@given(tokens, tokens, st.integers(1, 4))
def test_greedy_tiles_match_reference(pattern, text, min_match):
    actual = greedy_tiles(mix64(np.array(pattern)), mix64(np.array(text)), min_match)
    assert actual == plain.find_greedy_tiles(pattern, text, min_match)


# The small block size splits the benchmark across multiple scans.
@pytest.mark.parametrize("block_bytes", [2**20, 400])
def test_detects_benchmark_leaks(spark, block_bytes):
    item1, item2, item3, item4 = (
        generate_text(f"item{n}", 40).split() for n in range(1, 5)
    )
    reordered = [
        word for i in range(35, -1, -5) for word in (*item2[i : i + 5], "filler")
    ]
    cases = {
        10: (item1, [(1, 1.0, 1)]),
        11: (reordered, [(2, 1.0, 8)]),
        12: ([f"“{word.upper()}”," for word in item3], [(3, 1.0, 1)]),
        13: (item4[10:24], [(4, 0.35, 1)]),
        14: (item4[10:18], []),
        15: (item4[10:18] * 5, []),
        16: (sorted(item1), []),
        17: (item1 + item3, [(1, 1.0, 1), (3, 1.0, 1)]),
        None: (generate_text("unnamed", 20).split(), [(None, 1.0, 1)]),
    }
    rows = [
        (n, f"{generate_text(n, 80)} {' '.join(words)} end")
        for n, (words, _) in cases.items()
    ]
    fragments = [(20, " ".join(item1[:10])), (21, " ".join(item1[10:20]))]
    docs_df = make_df(spark, [*rows, rows[0], *fragments, *make_edge_case_rows()])
    result = find_benchmark_leaks(
        docs_df, benchmark(spark), block_bytes=block_bytes
    ).collect()

    actual = [
        (r.doc_id, r.contaminated, *(match[:3] for match in r.matches)) for r in result
    ]
    expected = [(n, bool(cases[n][1]), *cases[n][1]) for n in (*cases, 10)]
    assert to_multiset(actual) == to_multiset(
        [*expected, *((n, False) for n, _ in fragments + make_edge_case_rows())]
    )


def test_handles_empty_tables(spark):
    assert find_benchmark_leaks(make_df(spark, []), benchmark(spark)).collect() == []
    result = find_benchmark_leaks(
        make_df(spark, [(1, generate_text(1, 20))]), benchmark(spark, [])
    )
    assert to_multiset(result.select("doc_id", "contaminated")) == to_multiset(
        [(1, False)]
    )
