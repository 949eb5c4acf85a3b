"""Candidate pair verification: prune on signatures in batches, then compare full shingle sets.

A bucket's pairs are never materialized as Spark rows. Each bucket is split into blocks, each pair
of blocks forms a tile of bounded size, and a task iterates over the tile's pairs. Shingle sets are
joined only to the few members that still have a candidate pair after pruning, and only links that
merge separate components are returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, greatest, least, lit

from clickgauge.llm.common.arrays import (
    lengths_to_offsets,
    concat_ranges,
    slices_by_size,
)
from clickgauge.llm.common.frames import Columns, map_batches, map_group_blocks
from clickgauge.llm.common.texts import PackedTexts
from clickgauge.llm.dedup.minhash import SIGNATURE_DTYPE, MinHash

ANY_BAND = -1

_LINKS_SCHEMA = "node long, other long"
# A minimum weight for small sets bounds a block's member count as well as its size in bytes.
_MIN_MEMBER_WEIGHT = 256
_MIN_BLOCK_FRACTION = 1 / 16
_PAIR_BATCH_SIZE = 2**15


def find_leader_links(candidates: DataFrame, method: MinHash) -> DataFrame:
    """Return ``node``-to-``leader`` links that pass the ``signature`` and ``shingles`` checks."""
    nodes = candidates.select("node", "leader", "signature", "shingles")
    leaders = nodes.drop("leader").toDF("leader", "leader_signature", "leader_shingles")
    pairs = nodes.filter("node != leader").join(leaders, "leader")
    return map_batches(pairs, partial(_verify_leader_pairs, method), _LINKS_SCHEMA)


def links_in_buckets(
    members: DataFrame, sets: DataFrame, method: MinHash, block_shingles: int
) -> DataFrame:
    """Return links that connect the similar members of each bucket.

    ``members`` has ``bucket``, ``band``, ``node``, ``component``, ``n_shingles``, ``signature`` and
    ``probes``, plus the bucket's ``probing_weight`` and ``passive_weight``. A pair is checked if
    its components differ and ``probes`` is true for at least one side, and then only in its first
    matching band. ``sets`` provides the ``shingles`` of each ``node``.
    """
    candidates = map_group_blocks(
        _assign_tiles(members, block_shingles),
        "tile",
        partial(_prune_candidate_pairs, method),
        "tile long, node long, component long, partners array<long>",
    )
    with_shingles = candidates.join(sets.select("node", "shingles"), "node")
    return map_group_blocks(
        with_shingles, "tile", partial(_verify_tiles, method), _LINKS_SCHEMA
    )


def member_weight(block_shingles: int) -> Column:
    """Return the block capacity that a member uses, based on its ``n_shingles``."""
    return least(greatest("n_shingles", lit(_MIN_MEMBER_WEIGHT)), lit(block_shingles))


def pairs_per_tile(block_shingles: int) -> int:
    """Estimate the maximum number of pairs in one tile."""
    return (block_shingles // _MIN_MEMBER_WEIGHT) ** 2


def _assign_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Replicate each member to every tile of its block, numbering the probing blocks first.

    Tiles are roughly square, so comparing a few probing members with a very large component is
    spread across many small tiles.
    """
    n_probing_blocks = ceil(col("probing_weight") / block_shingles)
    min_block_weight = lit(block_shingles * _MIN_BLOCK_FRACTION)
    block_weight = greatest(col("probing_weight") / n_probing_blocks, min_block_weight)
    block_expr = "if(probes, pmod(xxhash64(node), probing), probing + pmod(xxhash64(node), passive))"
    paired_block_expr = "explode(sequence(0, probing + if(probes, passive, 0) - 1))"
    return (
        members.withColumns(
            {
                "probing": n_probing_blocks,
                "passive": ceil(col("passive_weight") / block_weight),
            }
        )
        .selectExpr("*", f"{block_expr} AS block", f"{paired_block_expr} AS facing")
        .selectExpr(
            "xxhash64(bucket, least(block, facing), greatest(block, facing)) AS tile",
            "block <= facing AS is_left",
            "block >= facing AS is_right",
            *("band", "node", "component", "n_shingles", "signature"),
        )
    )


def _prune_candidate_pairs(method: MinHash, block: pa.RecordBatch) -> Iterator[Columns]:
    """Yield the members of unpruned pairs, listing each right node in the left's ``partners``."""
    tile, is_left, is_right, band, node, component, n_shingles = (
        column.to_numpy(zero_copy_only=False) for column in block.columns[:-1]
    )
    signatures = _decode_signatures(block["signature"])
    candidate_pairs = [np.empty((2, 0), np.int64)]
    for pairs in _pairs(tile, np.flatnonzero(is_left), np.flatnonzero(is_right)):
        left, right = pairs
        is_canonical = ~is_right[left] | ~is_left[right] | (left < right)
        passes_size_filter = 100 * n_shingles[pairs].min(
            axis=0
        ) >= method.percent * n_shingles[pairs].max(axis=0)
        pairs = pairs[
            :, is_canonical & passes_size_filter & (component[left] != component[right])
        ]
        pairs = method.plausible(signatures, pairs)

        hash_matches = signatures[pairs[0]] == signatures[pairs[1]]
        band_matches = hash_matches.reshape(-1, method.bands, method.rows_per_band).all(
            axis=2
        )
        candidate_pairs.append(pairs[:, band_matches.argmax(axis=1) >= band[pairs[0]]])

    pairs = np.hstack(candidate_pairs)
    paired_rows = np.flatnonzero(np.bincount(pairs.ravel(), minlength=len(block)))
    offsets = lengths_to_offsets(
        np.bincount(pairs[0], minlength=len(block))[paired_rows]
    )
    partners = pa.ListArray.from_arrays(offsets, node[pairs[1]])
    yield tile[paired_rows], node[paired_rows], component[paired_rows], partners


def _pairs(
    tile: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the Cartesian product of each tile's left and right row indices, in batches."""
    right_starts = np.searchsorted(tile[right_rows], tile[left_rows])
    counts = np.searchsorted(tile[right_rows], tile[left_rows], "right") - right_starts
    for batch_slice in slices_by_size(counts, _PAIR_BATCH_SIZE):
        paired_right_rows = right_rows[
            concat_ranges(right_starts[batch_slice], counts[batch_slice])
        ]
        yield np.stack(
            [np.repeat(left_rows[batch_slice], counts[batch_slice]), paired_right_rows]
        )


def _verify_tiles(method: MinHash, block: pa.RecordBatch) -> Iterator[Columns]:
    nodes = block["node"].to_pylist()
    shingle_sets = dict(zip(nodes, _decode_shingle_sets(block["shingles"])))
    component_by_node = dict(zip(nodes, block["component"].to_pylist()))
    parent = {label: label for label in component_by_node.values()}

    def find_root(node: int) -> int:
        label = component_by_node[node]
        while parent[label] != label:
            parent[label] = label = parent[parent[label]]
        return label

    links = []
    for node, partners in zip(nodes, block["partners"]):
        for partner in partners.values.to_numpy().tolist():
            if find_root(node) != find_root(partner) and method.linked(
                shingle_sets[node], shingle_sets[partner]
            ):
                parent[find_root(partner)] = find_root(node)
                links.append((node, partner))
    yield np.array(links, np.int64).reshape(-1, 2).T


def _verify_leader_pairs(
    method: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        signatures = [
            _decode_signatures(batch[name])
            for name in ("signature", "leader_signature")
        ]
        rows, _ = method.plausible(
            np.vstack(signatures), np.arange(2 * len(batch)).reshape(2, -1)
        )
        node_sets, leader_sets = _decode_shingle_sets(
            batch["shingles"]
        ), _decode_shingle_sets(batch["leader_shingles"])
        rows = rows[
            np.array(
                [method.linked(node_sets[row], leader_sets[row]) for row in rows], bool
            )
        ]
        yield batch["node"].take(rows), batch["leader"].take(rows)


def _decode_signatures(column: pa.Array) -> np.ndarray:
    return PackedTexts.of(column).data.view(SIGNATURE_DTYPE).reshape(len(column), -1)


def _decode_shingle_sets(column: pa.Array) -> list[np.ndarray]:
    data, offsets = PackedTexts.of(column)
    return [data[start:end].view(np.uint64) for start, end in pairwise(offsets)]
