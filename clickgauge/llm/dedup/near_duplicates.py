"""Near-duplicate document clustering using MinHash with sequential Bayesian verification.

Implements BayesLSH-Lite (Satuluri and Parthasarathy, 2012): LSH banding generates candidate pairs,
signatures are compared in batches to prune pairs by posterior similarity, and the remaining pairs
are verified against their full shingle sets.

Duplicate clusters can be very large, so the cheapest steps run first. Identical shingle sets are
deduplicated into one node. Each node is then compared with one central neighbour (its leader),
which resolves most clusters in linear time, and buckets that are still oversized are pruned.
Finally, every pair that shares a band and could still merge two components is checked.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from clickgauge.llm.common.frames import (
    DOCUMENT_KEY,
    add_computed_columns,
    join_document_results,
    join_aggregate,
    select_keyed_texts,
    materialize,
)
from clickgauge.llm.dedup.crowds import assign_random_subgroups, drop_unlinkable_members
from clickgauge.llm.dedup.linking import find_connected_components
from clickgauge.llm.dedup.minhash import SIGNATURE_DTYPE, MinHash
from clickgauge.llm.dedup.verification import (
    links_in_buckets,
    find_leader_links,
    member_weight,
    pairs_per_tile,
)
from clickgauge.operators.frames import build_sum_aggregates

_BLOCK_SHINGLES = 2**18
# A bucket is oversized if its unresolved pairs would fill more than this many tiles.
_CROWD_TILES = 32


def group_near_duplicates(
    documents: DataFrame,
    method: MinHash = MinHash(),
    block_shingles: int = _BLOCK_SHINGLES,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``kept`` to each document.

    Text is split into words on ASCII whitespace, and A-Z is lowercased. ``component_id`` is the
    lowest id in the document's connected component, and ``kept`` marks the document with that id.

    Null texts and texts without words have no shingles or links. Rows with a null id are never
    linked: they are kept, with a null component. Rows with the same id and text get the same
    result. Texts are never truncated. Existing columns with one of the three output names are
    replaced, and all others pass through. Empty input returns an empty DataFrame.
    """
    return join_document_results(
        documents,
        _compute_duplicate_groups(documents, method, block_shingles).drop("rows"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    method: MinHash = MinHash(),
    block_shingles: int = _BLOCK_SHINGLES,
) -> DataFrame:
    """Return the rows that :func:`group_near_duplicates` keeps, deduplicated by id and text."""
    kept_df = materialize(
        _compute_duplicate_groups(documents, method, block_shingles).filter("kept")
    )
    unique_keys, duplicate_keys = (
        kept_df.filter(f"rows {op} 1").select(*DOCUMENT_KEY) for op in "=>"
    )
    unique_docs = join_document_results(documents, unique_keys, "inner")
    if duplicate_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        join_document_results(documents, duplicate_keys, "inner").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _compute_duplicate_groups(
    documents: DataFrame, method: MinHash, block_shingles: int
) -> DataFrame:
    """Return the cluster assignment and input row count (``rows``) for each document key."""
    sketch_schema = "n_shingles long, digest binary, signature binary"
    sketches = materialize(
        add_computed_columns(
            select_keyed_texts(documents), method.sketch, sketch_schema
        ).drop("text")
    )
    is_linkable = expr("n_shingles > 0 AND doc_id IS NOT NULL")
    nodes = materialize(
        sketches.filter(is_linkable)
        .groupBy("digest")
        .agg(F.min(struct(*DOCUMENT_KEY, "n_shingles", "signature")).alias("first"))
        .select("digest", "first.*", monotonically_increasing_id().alias("node"))
    )
    node_leaders = _with_leaders(materialize(_find_shared_buckets(nodes, method)))
    candidates = materialize(
        _with_shingle_sets(documents, nodes.join(node_leaders, "node"), method)
    )
    components = _cluster_candidates(candidates, method, block_shingles)

    labelled_nodes = materialize(
        _with_component_labels(nodes.select("node", "digest", "doc_id"), components)
    )
    min_doc_ids = labelled_nodes.groupBy("component").agg(
        F.min("doc_id").alias("lowest")
    )
    min_id_by_digest = join_aggregate(labelled_nodes, min_doc_ids, "component").select(
        "digest", "lowest"
    )
    key_counts = sketches.groupBy(*DOCUMENT_KEY, "n_shingles", "digest").agg(
        count("*").alias("rows")
    )
    return (
        key_counts.join(min_id_by_digest, "digest", "left")
        .withColumn(
            "component_id", when(is_linkable, col("lowest")).otherwise(col("doc_id"))
        )
        .withColumn("kept", expr("doc_id <=> component_id"))
        .drop("digest", "lowest")
    )


def _cluster_candidates(
    candidates: DataFrame, method: MinHash, block_shingles: int
) -> DataFrame:
    """Return the connected ``component`` of each linked ``node``."""

    def merge_components(components: DataFrame, members: DataFrame) -> DataFrame:
        new_links = materialize(
            links_in_buckets(members, candidates, method, block_shingles)
        )
        existing_links = components.filter("node != component")
        return (
            components
            if new_links.isEmpty()
            else find_connected_components(existing_links.union(new_links))
        )

    components = find_connected_components(
        materialize(find_leader_links(candidates, method))
    )
    is_oversized = expr("double(size) * outsiders") > _CROWD_TILES * pairs_per_tile(
        block_shingles
    )
    node_columns = ("node", "n_shingles", "signature")
    pending_nodes, probe_count = candidates, math.inf
    while True:
        labelled_nodes = materialize(
            _with_component_labels(
                pending_nodes.select(*node_columns, "buckets"), components
            )
        )
        members = labelled_nodes.select(*node_columns, "component", inline("buckets"))
        unresolved_buckets = materialize(
            _find_multi_component_buckets(members, block_shingles)
        )
        members = members.join(unresolved_buckets, "bucket").withColumn(
            "probes", expr("component != largest")
        )
        probe_count_df = unresolved_buckets.filter(is_oversized).agg(
            zeroifnull(F.sum("outsiders"))
        )
        prev_probe_count = probe_count
        probe_count = probe_count_df.first()[0]
        if not 0 < probe_count < prev_probe_count / 2:
            return merge_components(components, members)
        linkable_members = materialize(
            drop_unlinkable_members(
                materialize(members.filter(is_oversized)), candidates, method.percent
            )
        )
        components = merge_components(
            components, assign_random_subgroups(linkable_members, seed=probe_count)
        )
        pending_nodes = (
            members.filter(~is_oversized)
            .union(linkable_members)
            .groupBy(*node_columns)
            .agg(_collect_buckets())
        )


def _find_shared_buckets(nodes: DataFrame, method: MinHash) -> DataFrame:
    """Return the ``buckets`` each ``node`` shares with others and their total size, ``company``."""
    band_bytes = method.rows_per_band * SIGNATURE_DTYPE.itemsize
    bucket_hash = xxhash64(
        "band", substring("signature", col("band") * band_bytes + 1, band_bytes)
    )
    node_bands = nodes.withColumn(
        "band", explode(sequence(lit(0), lit(method.bands - 1)))
    )
    node_bands = node_bands.select("node", "band", bucket_hash.alias("bucket"))
    bucket_sizes = node_bands.groupBy("bucket").agg(count("*").alias("size"))
    collisions = join_aggregate(node_bands, bucket_sizes.filter("size > 1"), "bucket")
    return collisions.groupBy("node").agg(
        _collect_buckets(), F.sum("size").alias("company")
    )


def _with_leaders(nodes: DataFrame) -> DataFrame:
    """Add each node's ``leader``: the member of its buckets with the largest total bucket size."""
    members = nodes.select("node", "company", inline("buckets"))
    bucket_leaders = members.groupBy("bucket").agg(
        F.max(struct("company", "node")).alias("best")
    )
    by_node = join_aggregate(members, bucket_leaders, "bucket").groupBy("node")
    return by_node.agg(_collect_buckets(), F.max("best").node.alias("leader"))


def _with_shingle_sets(
    documents: DataFrame, candidates: DataFrame, method: MinHash
) -> DataFrame:
    """Recompute shingle sets for candidates only, since full sets are as large as the texts."""
    join_keys = list(DOCUMENT_KEY)
    texts = (
        select_keyed_texts(documents)
        .dropDuplicates(join_keys)
        .join(candidates, join_keys)
    )
    shingle_sets = add_computed_columns(
        texts,
        lambda chunk: [[s.tobytes() for s in method.shingle_sets(chunk)]],
        "shingles binary",
    )
    return shingle_sets.select(
        "node", "leader", "buckets", "n_shingles", "signature", "shingles"
    )


def _find_multi_component_buckets(members: DataFrame, block_shingles: int) -> DataFrame:
    """Return sizes and weights for buckets with members outside their ``largest`` component."""
    weight = F.sum(member_weight(block_shingles)).alias("weight")
    component_stats = members.groupBy("bucket", "component").agg(
        count("*").alias("size"), weight
    )
    largest_component = F.max(struct("size", "component", "weight")).alias("main")
    bucket_stats = component_stats.groupBy("bucket").agg(
        largest_component, *build_sum_aggregates("size", "weight")
    )
    return bucket_stats.filter("size > main.size").selectExpr(
        *(
            "bucket",
            "size",
            "size - main.size AS outsiders",
            "main.component AS largest",
        ),
        *("weight - main.weight AS probing_weight", "main.weight AS passive_weight"),
    )


def _collect_buckets() -> Column:
    """Aggregate a node's buckets into an array, which has at most one entry per band."""
    return collect_list(struct("band", "bucket")).alias("buckets")


def _with_component_labels(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))
