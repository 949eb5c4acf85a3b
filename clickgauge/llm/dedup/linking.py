"""Compute connected components in a few rounds of graph contraction."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, min_by

from clickgauge.llm.common.frames import Columns, map_batches, materialize
from clickgauge.llm.common.hashing import mix64
from clickgauge.operators.skew import salted_join


def find_connected_components(
    edges: DataFrame, links_per_task: int = 2**20, seed: int = 0
) -> DataFrame:
    """Return each ``node`` in ``edges`` with its ``component``, the id of a representative node.

    Edges are partitioned evenly, even for high-degree nodes. Each task contracts the components of
    its bounded partition into their nodes with the lowest random priority. The algorithm then
    recurses on the much smaller graph between those nodes.
    """
    edges = edges.toDF("node", "other")
    num_partitions = max(1, math.ceil(edges.count() / links_per_task))
    schema = "node long, component long, priority long"
    local_roots = map_batches(
        edges.repartition(num_partitions), partial(_find_local_roots, seed), schema
    )
    if num_partitions == 1:
        return materialize(local_roots.drop("priority"))
    parents = materialize(
        local_roots.groupBy("node").agg(min_by("component", "priority").alias("head"))
    )
    for endpoint, other_endpoint in (("node", "other"), ("other", "node")):
        edges = salted_join(
            edges,
            parents.toDF(endpoint, f"{endpoint}_head"),
            [endpoint],
            [other_endpoint],
        )
    contracted_edges = edges.filter("node_head != other_head").selectExpr(
        "least(node_head, other_head) AS node",
        "greatest(node_head, other_head) AS other",
    )
    roots = find_connected_components(
        materialize(contracted_edges.distinct()), links_per_task, seed + 1
    )
    resolved = salted_join(
        parents, roots.toDF("head", "root"), ["head"], ["node"], "left"
    )
    return materialize(
        resolved.select("node", coalesce("root", "head").alias("component"))
    )


def _find_local_roots(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edge_arrays:
        return
    endpoints = np.hstack(edge_arrays).ravel()
    priorities, first_indices, inverse = np.unique(
        mix64(endpoints, seed).view(np.int64), True, True
    )
    parents = np.arange(len(first_indices))
    edges = inverse.reshape(2, -1)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        edges = parents[edges]
    yield endpoints[first_indices], endpoints[first_indices][parents], priorities[
        parents
    ]
