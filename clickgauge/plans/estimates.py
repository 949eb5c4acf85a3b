"""Approximate queries over the click log, using sketches, sampling and bootstrapping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from clickgauge.jobs import clicklog
from clickgauge.operators.clicklog import attribution, audience, sampling
from clickgauge.plans.scratch import create_scratch_store
from clickgauge.sources.tables import user_events


def approx_teaser_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct viewers per teaser, by month and overall, from stored daily sketches."""
    events = user_events(spark, data_dir)
    return audience.estimate_reach(
        clicklog.publish_viewer_sketches(create_scratch_store(spark), events)
    )


def approx_returning_clickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many readers clicked in both months of each pair, from monthly sketches."""
    sketches = clicklog.publish_clicker_sketches(
        create_scratch_store(spark), user_events(spark, data_dir)
    )
    return audience.estimate_returning_clickers(sketches)


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the teasers and users, such as crawlers, that dominate each month's traffic."""
    return audience.find_heavy_hitters(user_events(spark, data_dir))


def approx_click_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of click delay per device and country."""
    return attribution.estimate_click_delay_quantiles(user_events(spark, data_dir))


def sampled_country_ctr(
    spark: SparkSession,
    data_dir: str,
    fraction: float = 0.1,
    seed: int = sampling.DEFAULT_SEED,
) -> DataFrame:
    """Estimate clicks and CTR per country from a deterministic sample of the click log."""
    row_id = struct("_metadata.file_name", "_metadata.file_size", "_metadata.row_index")
    return sampling.estimate_country_ctr(
        user_events(spark, data_dir), row_id, fraction, seed
    )


def bootstrap_ctr_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bootstrap confidence intervals for each teaser's CTR, resampling by reader."""
    return sampling.compute_bootstrap_intervals(user_events(spark, data_dir))
