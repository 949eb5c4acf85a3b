"""Prune MinHash buckets that are too large for pairwise comparison, without losing matches.

An oversized bucket holds either documents that only share a passage, or near duplicates with no
single representative similar to all of them. Each step here handles one case in linear time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, greatest, lit, pmod, xxhash64

from clickgauge.llm.common.frames import (
    CHUNK_BYTES,
    Columns,
    join_aggregate,
    map_batches,
)
from clickgauge.llm.common.texts import PackedTexts, chunk_slices
from clickgauge.llm.dedup.verification import ANY_BAND

_SUBGROUP_SIZE = 32


def drop_unlinkable_members(
    members: DataFrame, shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Drop members that share too few shingles with other components to reach the threshold.

    Members of different components can only share shingles that occur in multiple components.
    """
    nodes = members.select("node", "component").distinct()
    node_shingles = map_batches(
        nodes.join(shingle_sets.select("node", "shingles"), "node"),
        _explode_shingles,
        "node long, component long, shingle long",
    )
    shingle_flags = node_shingles.groupBy("shingle").agg(
        expr("min(component) < max(component) AS wide")
    )
    shared_shingles = join_aggregate(
        node_shingles, shingle_flags.filter("wide"), "shingle", "left_semi"
    )
    with_counts = members.join(shared_shingles.groupBy("node").count(), "node")
    candidates = with_counts.filter(f"100 * count >= {threshold_pct} * n_shingles")
    min_set_sizes = candidates.groupBy("bucket").agg(
        F.min("n_shingles").alias("smallest")
    )
    min_union_size = col("n_shingles") + greatest(
        col("smallest") - col("count"), lit(0)
    )
    can_match = 100 * col("count") >= threshold_pct * min_union_size
    return (
        join_aggregate(candidates, min_set_sizes, "bucket")
        .filter(can_match)
        .select(members.columns)
    )


def assign_random_subgroups(members: DataFrame, seed: int) -> DataFrame:
    """Split each bucket of ``size`` members into small random subgroups where every member probes."""
    num_subgroups = ceil(col("size") / _SUBGROUP_SIZE)
    subgroup_id = pmod(xxhash64(lit(seed), "bucket", "node"), num_subgroups)
    return members.withColumns(
        {
            "bucket": xxhash64("bucket", subgroup_id),
            "band": lit(ANY_BAND),
            "probes": lit(True),
            "probing_weight": (col("probing_weight") + col("passive_weight"))
            / num_subgroups,
            "passive_weight": lit(0),
        }
    )


def _explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for chunk in chunk_slices(batch["shingles"], CHUNK_BYTES):
            data, offsets = PackedTexts.of(batch["shingles"][chunk])
            id_columns = (
                batch[name][chunk].to_numpy() for name in ("node", "component")
            )
            yield *(
                np.repeat(ids, np.diff(offsets) // 8) for ids in id_columns
            ), data.view(np.int64)
