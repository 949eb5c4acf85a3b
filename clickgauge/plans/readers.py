"""User-level behaviour queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickgauge.operators.clicklog import affinity, attribution, audience, sessions
from clickgauge.sources.tables import user_events


def unique_user_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each teaser's reach, frequency and unique-user CTR, which ignores repeat events."""
    return audience.compute_unique_user_ctr(user_events(spark, data_dir))


def click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every click with its attributed impression, if any."""
    return attribution.attribute_clicks(user_events(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each user's events into sessions with impression and click counts."""
    return sessions.sessions(user_events(spark, data_dir))


def ctr_by_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure fatigue as CTR by the number of times a user has seen the same teaser."""
    return attribution.ctr_by_exposure(user_events(spark, data_dir))


def co_clicked_teasers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find teaser pairs clicked by the same users on the same day, for related-content slots."""
    return affinity.find_co_clicked_pairs(
        affinity.get_daily_clicks(user_events(spark, data_dir))
    )


def teaser_audience_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group teasers into connected components of the co-click graph."""
    return affinity.find_audience_groups(
        affinity.get_daily_clicks(user_events(spark, data_dir))
    )
