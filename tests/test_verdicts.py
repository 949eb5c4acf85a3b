"""Tests for the rule that selects the winning variant."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickgauge.operators.experiments.verdicts import evaluate_messages
from tests.builders import at, messages, variants
from tests.comparing import rows

CASES = {
    "first leads clearly": (variants((240, 1000), (100, 1000)), 0),
    "second leads clearly": (variants((100, 1000), (130, 1000)), 1),
    "exactly on the threshold": (variants((120, 1000), (100, 1000)), 0),
    "on the threshold, but not in doubles": (variants((102, 1000), (85, 1000)), None),
    "just under the threshold": (variants((1199, 10000), (1000, 10000)), None),
    "tie": (variants((100, 1000), (100, 1000)), None),
    "nobody has views": (variants((0, 0), (0, 0)), None),
    "the rival has no views": (variants((100, 1000), (0, 0)), 0),
    "no minimum sample": (variants((1, 1), (500, 1000)), 0),
    "ahead of two": (variants((300, 1000), (100, 1000), (120, 1000)), 0),
    "ahead of one of two": (variants((300, 1000), (290, 1000), (10, 1000)), None),
    "three close": (variants((200, 1000), (180, 1000), (195, 1000)), None),
    "last entry of an id counts": (
        variants((30, 100), (10, 100), (5, 100), ids=[0, 1, 0]),
        1,
    ),
    "one id twice is unopposed": (variants((10, 100), (10, 100), ids=[7, 7]), 7),
}


def compute_winners(spark, variant_lists, threshold=1.2) -> list:
    messages_df = messages(
        spark,
        ((n, at(), None, "t", None, v, None) for n, v in enumerate(variant_lists)),
    )
    return [
        winner
        for _, winner in rows(
            evaluate_messages(messages_df, threshold), "seq", "winner_variant"
        )
    ]


def test_selects_expected_winners(spark):
    actual = compute_winners(
        spark, (variant_list for variant_list, _ in CASES.values())
    )
    assert dict(zip(CASES, actual)) == {
        name: winner for name, (_, winner) in CASES.items()
    }


@st.composite
def entries(draw):
    views = draw(st.integers(0, 30))
    return {
        "id": draw(st.integers(-1, 3)),
        "views": views,
        "clicks": draw(st.integers(0, views)),
    }


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(st.lists(entries(), min_size=2, max_size=5), min_size=40, max_size=60),
    st.sampled_from([1.05, 1.2, 2.0]),
)
def test_matches_brute_force_pairwise_comparison(spark, variant_lists, threshold):
    def get_expected_winner(variant_list):
        ctr = {v["id"]: v["clicks"] / (v["views"] or 1) for v in variant_list}
        eliminated_ids = {
            a for a in ctr for b in ctr if a != b and ctr[a] < ctr[b] * threshold
        }
        return next((a for a in ctr.keys() - eliminated_ids if ctr[a]), None)

    assert compute_winners(spark, variant_lists, threshold) == [
        get_expected_winner(v) for v in variant_lists
    ]


@pytest.mark.parametrize("threshold", [1.0, 0.5, float("nan")])
def test_threshold_must_exceed_one(spark, threshold):
    with pytest.raises(ValueError, match="must exceed 1"):
        evaluate_messages(messages(spark, []), threshold)
