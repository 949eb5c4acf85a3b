"""Queries that fit a model and return its predictions."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clickgauge.models import (
    appeal,
    clicks,
    outcomes,
    recommendations,
    segments,
    shrinkage,
    traffic,
)
from clickgauge.sources.tables import messages, user_events
from clickgauge.workspace import create_scratch_dir, write_through


def smoothed_teaser_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink CTRs toward a fitted prior so that low- and high-traffic teasers are comparable."""
    return shrinkage.smoothed_teaser_ctr(user_events(spark, data_dir))


def audience_adjusted_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each teaser's CTR to the average country and device distribution."""
    return appeal.adjusted_ctr(user_events(spark, data_dir))


def click_probability_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2023, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Train on impressions before ``cutoff`` and predict click probability for the rest."""
    examples = write_through(clicks.click_examples(user_events(spark, data_dir)))
    model_path = f"{create_scratch_dir(spark, 'model')}/clicks"
    clicks.train(examples, cutoff, model_path)
    return clicks.score(examples.filter(col("event_time") >= lit(cutoff)), model_path)


def final_winner_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2025, 3, 22, tzinfo=UTC),
) -> DataFrame:
    """Predict the probability that each test started at or after ``cutoff`` ends with a winner."""
    return outcomes.predict_decided(messages(spark, data_dir), cutoff)


def teaser_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten teasers per user, holding out each user's latest teaser for evaluation."""
    first_clicks = recommendations.get_first_clicks(user_events(spark, data_dir))
    return recommendations.recommend(
        first_clicks.filter("NOT held_out"), first_clicks.filter("held_out")
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into six segments by activity, click behaviour, device and time of day."""
    return segments.segment_readers(user_events(spark, data_dir))


def country_traffic_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2023, 3, 1)
) -> DataFrame:
    """Forecast four weeks of impressions per country for A/B test capacity planning."""
    return traffic.forecast_impressions(user_events(spark, data_dir), start)
