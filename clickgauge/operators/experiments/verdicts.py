"""Evaluate decoded A/B test messages. All operators are stateless and support batch and streaming."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, forall, get, inline, size, when

from clickgauge.functions.rates import stored_ctr, variant_ctr
from clickgauge.functions.verdicts import (
    DEFAULT_THRESHOLD,
    sort_by_ctr_desc,
    entry_ctr,
    deduplicate_variants,
    is_clear_winner,
    has_valid_counts,
)
from clickgauge.operators.frames import with_pushdown_barrier


def is_valid_message() -> Column:
    """Check that a message has a test_id and two or more variants with ids and valid counts."""
    all_variants_valid = forall(
        "variants",
        lambda variant: variant["id"].isNotNull()
        & has_valid_counts(variant["clicks"], variant["views"]),
    )
    has_enough_variants = col("variants").isNotNull() & (size("variants") >= 2)
    return col("test_id").isNotNull() & has_enough_variants & all_variants_valid


def filter_valid_messages(messages: DataFrame) -> DataFrame:
    """Keep valid messages and deduplicate their variants by id."""
    return messages.filter(is_valid_message()).withColumn(
        "variants", deduplicate_variants(col("variants"))
    )


def with_verdict(
    messages: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add ``leader_variant``, ``leader_ctr``, ``runner_up_ctr`` and ``winner_variant``.

    The leader wins if its CTR is at least ``threshold`` times that of every other variant.
    Variant ids must be distinct. The verdict is null when ``variants`` is null.
    """
    leader = get("_ranked", 0)
    runner_up = get("_ranked", 1)
    ranked = with_pushdown_barrier(
        messages, _ranked=sort_by_ctr_desc(col("variants"))
    ).withColumns(
        {
            "leader_variant": leader["id"],
            "leader_ctr": when(leader.isNotNull(), entry_ctr(leader)),
            "runner_up_ctr": when(runner_up.isNotNull(), entry_ctr(runner_up)),
        }
    )
    has_winner = is_clear_winner(col("leader_ctr"), col("runner_up_ctr"), threshold)
    winner = when(has_winner, col("leader_variant"))
    return ranked.withColumn("winner_variant", winner).drop("_ranked")


def evaluate_messages(
    messages: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the valid messages with their verdicts."""
    return with_verdict(filter_valid_messages(messages), threshold)


def explode_variants(
    messages: DataFrame, *passthrough_columns: Column | str
) -> DataFrame:
    """Explode valid messages into one row per variant, with counts and CTR in storage format."""
    variants = messages.select(*passthrough_columns, inline("variants"))
    with_ctr = variants.withColumn("ctr", variant_ctr(col("clicks"), col("views")))
    with_stored_ctr = with_ctr.withColumn("ctr", stored_ctr(col("ctr")))
    return with_stored_ctr.withColumnsRenamed(
        {"id": "variant_id", "views": "impressions"}
    )
