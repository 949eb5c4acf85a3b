"""Statistical inference queries for A/B tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickgauge.operators.experiments import (
    comparisons,
    history,
    posterior,
    significance,
)
from clickgauge.operators.experiments.verdicts import filter_valid_messages
from clickgauge.sources import tables


def winner_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test's current verdict with a significance test of its top two variants."""
    return significance.compute_leader_significance(
        filter_valid_messages(tables.messages(spark, data_dir))
    )


def sequential_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute always-valid sequential p-values and each test's earliest stopping point."""
    return significance.compute_sequential_p_values(
        filter_valid_messages(tables.messages(spark, data_dir))
    )


def sample_ratio_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag tests with a sample ratio mismatch, which suggests faulty variant assignment."""
    return significance.detect_sample_ratio_mismatch(
        filter_valid_messages(tables.messages(spark, data_dir))
    )


def variant_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each challenger's relative lift over its control, with a 95% confidence interval."""
    return comparisons.compute_lift(tables.snapshots(spark, data_dir))


def variant_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag novelty effects, where a challenger's lift declines after its first day."""
    messages = filter_valid_messages(tables.messages(spark, data_dir))
    return comparisons.compute_novelty_effect(
        history.compute_daily_increments(messages)
    )


def false_discovery_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust the p-values of all challengers to control the false discovery rate."""
    return comparisons.compute_q_values(tables.snapshots(spark, data_dir))


def views_needed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each undecided test has the sample size needed to detect a 20% lift."""
    return comparisons.estimate_required_views(
        *tables.read_stored_state(spark, data_dir)
    )


def probability_best_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each variant's probability of being best, usable as a traffic allocation weight."""
    return posterior.compute_probability_of_being_best(
        tables.snapshots(spark, data_dir)
    )
