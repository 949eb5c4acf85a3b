"""A/B test winner selection over arrays of ``struct<id, clicks, views>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_position,
    coalesce,
    lit,
    reverse,
    sort_array,
    struct,
    transform,
    try_add,
    when,
)

from clickgauge.functions.rates import variant_ctr

DEFAULT_THRESHOLD = 1.2


def validate_threshold(threshold: float) -> float:
    """Require a threshold greater than 1 so that at most one variant can win."""
    if not threshold > 1:
        raise ValueError(f"the threshold must exceed 1, not {threshold}")
    return float(threshold)


def has_valid_counts(clicks: Column, views: Column) -> Column:
    """Check whether ``0 <= clicks <= views``; false if either is null."""
    return coalesce(clicks.between(0, views), lit(False))


def entry_ctr(variant: Column) -> Column:
    """Return the CTR of one element of a variants array."""
    return variant_ctr(variant["clicks"], variant["views"])


def total_views(variants: Column) -> Column:
    """Sum views across all variants, returning null on 64-bit overflow."""
    return aggregate(variants["views"], lit(0).cast("bigint"), try_add)


def deduplicate_variants(variants: Column) -> Column:
    """Deduplicate variants by ID, keeping the last occurrence."""
    ids, size = variants["id"], F.size(variants)
    deduplicated = F.filter(
        variants,
        lambda variant, index: array_position(reverse(ids), variant["id"])
        == size - index,
    )
    return when(F.size(array_distinct(ids)) == size, variants).otherwise(deduplicated)


def sort_by_ctr_desc(variants: Column) -> Column:
    """Sort variants by descending CTR, breaking ties by ascending ID."""
    with_sort_key = transform(
        variants, lambda variant: struct(-entry_ctr(variant), variant.alias("entry"))
    )
    return sort_array(with_sort_key)["entry"]


def is_clear_winner(
    best_ctr: Column, runner_up_ctr: Column, threshold: float
) -> Column:
    """Check whether the best CTR is positive and at least ``threshold`` times the next, if any.

    Only the runner-up needs checking because no remaining variant has a higher CTR. The product
    deliberately uses doubles: its rounding decides cases that lie exactly on the threshold.
    """
    return (best_ctr > 0) & (
        best_ctr >= coalesce(runner_up_ctr, lit(0.0)) * validate_threshold(threshold)
    )
