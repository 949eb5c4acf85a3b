"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from clickgauge.operators.skew import NO_HOT_KEYS, HotKeys, find_hot_keys, salted_join
from clickgauge.workspace import write_through

# Below this edge count, no node has a high enough degree to overload a task.
_SKEW_CHECK_EDGE_THRESHOLD = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component`` (lowest node id) and the component's ``size``.

    ``edges`` has two columns of node ids and no self-loops. Each iteration maps every node to the
    node with the lowest hash among itself and its neighbours. This shrinks any graph, including
    long chains, by a constant fraction, so it takes O(log n) iterations of decreasing cost.
    """
    edges = write_through(edges.toDF("node", "other"))
    edge_count = edges.count()
    known_hot = NO_HOT_KEYS if edge_count < _SKEW_CHECK_EDGE_THRESHOLD else None
    mappings = []
    while edge_count or not mappings:
        symmetric_edges = edges.union(edges.select("other", "node"))
        may_be_skewed = edge_count >= _SKEW_CHECK_EDGE_THRESHOLD
        hot_nodes = (
            find_hot_keys(symmetric_edges, ["node"]) if may_be_skewed else NO_HOT_KEYS
        )
        mappings.append(
            write_through(_choose_representatives(symmetric_edges, seed=len(mappings)))
        )
        edges = write_through(_contract_edges(edges, mappings[-1], hot_nodes))
        edge_count = edges.count()

    labels = mappings.pop()
    for representatives in reversed(mappings):
        root_lookup = labels.toDF("head", "root")
        joined = salted_join(
            representatives, root_lookup, ["head"], ["node"], "left", known_hot
        )
        labels = joined.select("node", coalesce("root", "head").alias("head"))
    labels = write_through(labels)
    components = labels.groupBy("head").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return salted_join(labels, components, ["head"], ["node"], hot=known_hot).drop(
        "head"
    )


def _choose_representatives(symmetric_edges: DataFrame, seed: int) -> DataFrame:
    candidates = symmetric_edges.select(
        "node", explode(array("node", "other")).alias("choice")
    )
    representative = min_by("choice", xxhash64(lit(seed), "choice"))
    return candidates.groupBy("node").agg(representative.alias("head"))


def _contract_edges(
    edges: DataFrame, representatives: DataFrame, hot_nodes: HotKeys
) -> DataFrame:
    """Replace endpoints with their representatives, dropping self-loops and duplicate edges."""
    for join_key, salt_col in (("node", "other"), ("other", "node")):
        lookup = representatives.toDF(join_key, f"{join_key}_head")
        edges = salted_join(
            edges, lookup, [join_key], [salt_col], hot=hot_nodes.under(join_key)
        )
    endpoint_cols = ("node_head", "other_head")
    return (
        edges.filter("node_head != other_head")
        .select(
            least(*endpoint_cols).alias("node"), greatest(*endpoint_cols).alias("other")
        )
        .distinct()
    )
