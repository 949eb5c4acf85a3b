"""Queries that track A/B tests over time, based on their decoded messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickgauge.jobs import history as history_jobs
from clickgauge.operators.experiments import history, overlaps, reliability
from clickgauge.operators.experiments.verdicts import (
    evaluate_messages,
    filter_valid_messages,
)
from clickgauge.plans.scratch import create_scratch_store
from clickgauge.sources import replay, tables


def message_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid message's leading variant, top two CTRs and winner, if any."""
    return evaluate_messages(tables.messages(spark, data_dir)).select(
        "seq",
        "test_id",
        "leader_variant",
        "leader_ctr",
        "runner_up_ctr",
        "winner_variant",
    )


def variant_ctr_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history of variant totals and CTRs, which the snapshots table overwrites."""
    messages = tables.messages(spark, data_dir)
    return history_jobs.publish_variant_history(create_scratch_store(spark), messages)


def snapshot_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net inserts and updates that the messages make to the snapshots table."""
    snapshots = tables.snapshots(spark, data_dir)
    messages = tables.messages(spark, data_dir)
    return history_jobs.publish_snapshot_changes(
        create_scratch_store(spark), snapshots, messages
    )


def winner_history(spark: SparkSession, data_dir: str, loads: int = 2) -> DataFrame:
    """Build an SCD Type 2 history of each test's verdicts through incremental loads."""
    store = create_scratch_store(spark)
    messages = replay.assign_deliveries_by_position(
        tables.messages(spark, data_dir), col("seq"), loads
    )
    for load_index in range(loads):
        history_jobs.update_winner_history(
            store, messages.filter(col(replay.DELIVERY_COLUMN) == load_index)
        )
    return store.read(history_jobs.WINNER_HISTORY)


def daily_test_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count known tests and tests with a winner at the end of each day."""
    return history.compute_daily_status(
        evaluate_messages(tables.messages(spark, data_dir))
    )


def variant_daily_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert cumulative totals into daily views and clicks per variant."""
    return history.compute_daily_increments(
        filter_valid_messages(tables.messages(spark, data_dir))
    )


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redelivered and out-of-order messages per test, and flag stale final state."""
    return history.audit_deliveries(
        filter_valid_messages(tables.messages(spark, data_dir))
    )


def daily_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily message delivery lag, which limits the freshness of verdicts."""
    return history.compute_delivery_lag(
        filter_valid_messages(tables.messages(spark, data_dir))
    )


def overlapping_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tests that ran concurrently on one article and may have interfered with each other."""
    return overlaps.find_overlapping_runs(
        filter_valid_messages(tables.messages(spark, data_dir))
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages and tests that would have a winner at each candidate threshold."""
    return reliability.threshold_sweep(
        evaluate_messages(tables.messages(spark, data_dir))
    )


def first_winner_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how soon each test first declares a winner and whether that verdict later changes."""
    return reliability.evaluate_first_winners(
        evaluate_messages(tables.messages(spark, data_dir))
    )


def views_after_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute views served to losing variants after a verdict, and the estimated clicks lost."""
    return reliability.compute_views_after_verdict(
        evaluate_messages(tables.messages(spark, data_dir))
    )


def aa_test_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily verdicts for A/A tests built from the click log, to measure false positives."""
    return reliability.evaluate_aa_tests(tables.user_events(spark, data_dir))


def false_winner_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the winner rule's false positive rate in the A/A tests, by sample size."""
    return reliability.false_winner_rates(aa_test_verdicts(spark, data_dir))
