"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, sort_array

from clickgauge.llm.dedup import near_duplicates
from clickgauge.llm.dedup.linking import find_connected_components
from clickgauge.llm.dedup.minhash import SIGNATURE_DTYPE, MinHash
from clickgauge.llm.dedup.near_duplicates import (
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm import plain
from tests.llm.corpus import (
    to_multiset,
    replace_random_words,
    make_df,
    make_edge_case_rows,
    generate_text,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def corpus() -> plain.Rows:
    original = generate_text("original", 200)
    passage = generate_text("passage", 60)
    chain_words = generate_text("chain", 500).split()
    unique_words = [f"w{n}" for n in range(105)]
    texts = [
        *(replace_random_words(original, n, n % 9) for n in range(90)),
        # Variants of a text that is not in the corpus; only some pairs meet the threshold.
        *(
            replace_random_words(generate_text("lost", 200), f"l{n}", 3)
            for n in range(40)
        ),
        # A transitive chain whose first and last documents do not overlap.
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 400, 10)),
        *(f"{passage} {generate_text(n, n)}" for n in range(4, 40)),
        # A Jaccard similarity of 75/100 meets the threshold; 75/101 does not.
        *(" ".join(unique_words[:n]) for n in (79, 104)),
        *("x" + " x".join(unique_words[:n]) for n in (79, 105)),
        *(
            "Few Words",
            "few\n\twords",
            "few words more",
            "ÉCOLE",
            "école",
            original.upper(),
        ),
    ]
    return [
        *((n * 37 % 1009, text) for n, text in enumerate(texts)),
        *make_edge_case_rows(),
    ]


# The small block size splits larger buckets into tiles and makes the largest count as oversized.
@pytest.mark.parametrize("block_shingles", [2**18, 600])
def test_groups_match_reference(spark, block_shingles):
    result = group_near_duplicates(
        make_df(spark, corpus()), block_shingles=block_shingles
    )
    assert to_multiset(result.select(*RESULT_COLUMNS)) == to_multiset(
        plain.find_near_duplicate_groups(corpus())
    )


def test_oversized_buckets_avoid_all_pairs_comparison(spark, monkeypatch):
    passage = generate_text("passage", 100)
    base_text = generate_text("lost", 200)
    max_bucket_sizes = []
    texts = [
        *(f"{passage} {generate_text(n, 25)}" for n in range(400)),
        *(replace_random_words(base_text, n, 2 + n % 2) for n in range(400)),
    ]
    original_links_in_buckets = near_duplicates.links_in_buckets

    def spy_links_in_buckets(buckets_df, *args):
        max_bucket_sizes.append(
            buckets_df.groupBy("bucket").count().agg(F.max("count")).first()[0] or 0
        )
        return original_links_in_buckets(buckets_df, *args)

    monkeypatch.setattr(near_duplicates, "links_in_buckets", spy_links_in_buckets)
    result = group_near_duplicates(
        make_df(spark, list(enumerate(texts))), block_shingles=2000
    )
    assert to_multiset(result.select(*RESULT_COLUMNS)) == to_multiset(
        plain.find_near_duplicate_groups(list(enumerate(texts)))
    )
    assert max_bucket_sizes[-1] < 50


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (2, generate_text(1, 30)),
        (1, generate_text(1, 30)),
        (1, generate_text(1, 30)),
        (3, None),
        (None, "no id"),
    ]
    deduplicated_df = drop_near_duplicates(make_df(spark, rows))
    assert deduplicated_df.columns == make_df(spark, rows).columns
    assert to_multiset(deduplicated_df.select("doc_id", "kept")) == to_multiset(
        [(1, "extra"), (3, "extra"), (None, "extra")]
    )


def test_handles_empty_input(spark):
    assert group_near_duplicates(make_df(spark, [])).collect() == []


def test_minhash_signatures_estimate_jaccard_similarity():
    texts = [
        text
        for n in range(300)
        for text in (
            generate_text(n, 200),
            replace_random_words(generate_text(n, 200), n, 6),
        )
    ]
    signatures = np.frombuffer(
        b"".join(MinHash().sketch(pa.array(texts))[2]), SIGNATURE_DTYPE
    )
    signatures = signatures.reshape(-1, 2, MinHash().hashes)
    shingle_sets = list(map(plain.shingles_of, texts))
    jaccard = np.array(
        [len(a & b) / len(a | b) for a, b in zip(shingle_sets[::2], shingle_sets[1::2])]
    )
    errors = (signatures[:, 0] == signatures[:, 1]).mean(axis=1) - jaccard
    assert abs(errors.mean()) < 0.01
    assert errors.std() < 1.15 * np.sqrt(
        np.mean(jaccard * (1 - jaccard)) / MinHash().hashes
    )


def test_pruning_keeps_similar_pairs_and_rejects_dissimilar_pairs_early():
    min_matches = np.array([matches for _, matches in MinHash().looks])
    binomial = np.random.default_rng(0).binomial
    assert (binomial(32, 0.75, (100_000, 4)).cumsum(axis=1) >= min_matches).all()
    assert (binomial(32, 0.1, 100_000) < min_matches[0]).mean() > 0.99


def test_connected_components_span_multiple_tasks(spark):
    edges = [
        *((n, n + 1) for n in range(40)),
        *((500, n) for n in range(100, 160)),
        (900, 901),
    ]
    components_df = find_connected_components(
        spark.createDataFrame(edges, "a long, b long"), links_per_task=20
    )
    groups = (
        components_df.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .collect()
    )
    assert all(component_id in nodes for component_id, nodes in groups)
    expected = [list(range(41)), [*range(100, 160), 500], [900, 901]]
    assert sorted(nodes for _, nodes in groups) == expected
