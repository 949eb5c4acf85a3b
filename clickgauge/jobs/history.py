"""History tables that retain the records overwritten in the state tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from clickgauge.functions.verdicts import DEFAULT_THRESHOLD
from clickgauge.jobs.state import BY_TEST
from clickgauge.operators.experiments.history import build_winner_periods
from clickgauge.operators.experiments.state import (
    snapshot_changes,
    updates_from_messages,
)
from clickgauge.operators.experiments.verdicts import (
    evaluate_messages,
    filter_valid_messages,
    explode_variants,
)
from clickgauge.operators.frames import null_safe_semi_join, null_safe_anti_join
from clickgauge.sources.store import Store, Table
from clickgauge.workspace import materialize

VARIANT_HISTORY = Table(
    "variant_history",
    "seq bigint, variant_id bigint, test_id string, msg_timestamp timestamp, impressions bigint, "
    "clicks bigint, ctr decimal(10,6)",
)
WINNER_HISTORY = Table(
    "winner_history",
    "test_id string, period_no int, winner_variant bigint, messages bigint, valid_from timestamp, "
    "valid_to timestamp",
    ("test_id", "period_no"),
    BY_TEST,
)
EVALUATED_MESSAGES = Table(
    "judged_messages",
    "test_id string, seq bigint, winner_variant bigint, received_at timestamp",
    partition=BY_TEST,
)
SNAPSHOT_CHANGES = Table(
    "snapshot_changes",
    "test_id string, variant_id bigint, change_type string, old_impressions bigint, "
    "old_clicks bigint, new_impressions bigint, new_clicks bigint, source_seq bigint",
)

_SEQ_WATERMARK_KEY = "winner_history_seq"


def publish_variant_history(store: Store, messages: DataFrame) -> DataFrame:
    """Publish one row per variant of each valid message."""
    variants = explode_variants(
        filter_valid_messages(messages), "seq", "test_id", "msg_timestamp"
    )
    return store.publish(VARIANT_HISTORY, variants)


def publish_snapshot_changes(
    store: Store, snapshots: DataFrame, messages: DataFrame
) -> DataFrame:
    """Publish the changes ``messages`` would make to ``snapshots``, without applying them."""
    changes = snapshot_changes(snapshots, updates_from_messages(messages))
    return store.publish(SNAPSHOT_CHANGES, changes)


def update_winner_history(
    store: Store, messages: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> None:
    """Merge unprocessed messages into the winner history. Batches may arrive out of order.

    New messages usually just extend or close their test's open period. If a test receives a late
    message (at or below the watermark), its periods are rebuilt from all its evaluated messages.
    """
    columns = ("test_id", "seq", "winner_variant", "received_at")
    with store.commit() as commit:
        evaluated = evaluate_messages(messages, threshold).select(*columns)
        watermark = commit.notes.get(_SEQ_WATERMARK_KEY)
        if watermark is not None:
            in_batch_range = col("seq").between(
                *messages.agg(F.min("seq"), F.max("seq")).first()
            )
            evaluated = null_safe_anti_join(
                evaluated,
                commit.read(EVALUATED_MESSAGES).filter(in_batch_range),
                ["seq"],
            )
        evaluated = materialize(evaluated)
        min_seq, max_seq = evaluated.agg(F.min("seq"), F.max("seq")).first()
        if max_seq is None:
            return
        commit.append(EVALUATED_MESSAGES, evaluated)
        affected_partitions = commit.partitions_of(WINNER_HISTORY, evaluated)
        existing = commit.read(WINNER_HISTORY, affected_partitions)
        if watermark is not None and min_seq <= watermark:
            late = evaluated.filter(col("seq") <= watermark)
            existing, on_time = (
                null_safe_anti_join(df, late, ["test_id"])
                for df in (existing, evaluated)
            )
            evaluated = materialize(
                on_time.union(commit.lookup(EVALUATED_MESSAGES, late, ["test_id"]))
            )
            max_seq = max(max_seq, watermark)
        periods = build_winner_periods(evaluated, existing.filter("valid_to IS NULL"))
        closed_periods = existing.filter("valid_to IS NOT NULL")
        commit.replace(
            WINNER_HISTORY, closed_periods.unionByName(periods), affected_partitions
        )
        commit.notes[_SEQ_WATERMARK_KEY] = max_seq
