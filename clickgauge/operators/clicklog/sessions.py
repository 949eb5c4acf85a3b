"""Sessionization of user events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lag, lit, when

from clickgauge.functions.times import to_micros, micros_between, time_bucket
from clickgauge.operators.clicklog.counts import is_click, is_impression
from clickgauge.operators.frames import build_sum_aggregates, filter_not_null
from clickgauge.operators.skew import HotKeys, salted_join, transform_per_key
from clickgauge.workspace import materialize

SESSION_GAP = timedelta(minutes=30)

_COUNT_COLUMNS = ("event_count", "clicks", "impressions")


def sessions(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Aggregate each user's events into sessions, splitting on inactivity longer than ``gap``.

    Most users need a single shuffle. Hot users with too many events for one task are first
    aggregated into time buckets no longer than the gap, so no bucket spans a session boundary.
    """
    # Keep rows narrow until repartitioned: a scan may buffer its whole split during the shuffle.
    click_flag = when(is_click(), True).when(is_impression(), False)
    projected_events = filter_not_null(events, "user_id", "event_time").select(
        "user_id", "teaser_id", "event_time", click_flag.alias("is_click")
    )

    def sessionize(df: DataFrame, hot: HotKeys) -> DataFrame:
        assign_sessions = _with_bucketed_session_start if hot else _with_session_start
        return _aggregate_sessions(assign_sessions(_events_to_spans(df), gap))

    return transform_per_key(projected_events, ["user_id"], sessionize)


def _events_to_spans(events: DataFrame) -> DataFrame:
    """Convert each event to a span. ``is_click`` is null unless it is a click or an impression."""
    click_flag = col("is_click")
    return events.select(
        "user_id",
        "teaser_id",
        col("event_time").alias("first"),
        col("event_time").alias("last"),
        lit(1).alias("event_count"),
        when(click_flag, 1).otherwise(0).alias("clicks"),
        when(~click_flag, 1).otherwise(0).alias("impressions"),
    )


def _with_session_start(spans: DataFrame, gap: timedelta) -> DataFrame:
    user_window = Window.partitionBy("user_id").orderBy("first")
    is_same_session = micros_between(
        lag("last").over(user_window), "first"
    ) <= to_micros(gap)
    marked_spans = spans.withColumn(
        "session_start", when(is_same_session, None).otherwise(col("first"))
    )
    return marked_spans.withColumn(
        "session_start", F.max("session_start").over(user_window)
    )


def _with_bucketed_session_start(spans: DataFrame, gap: timedelta) -> DataFrame:
    time_bounds = (F.min("first").alias("first"), F.max("last").alias("last"))
    bucketed_spans = materialize(
        spans.groupBy(
            "user_id", time_bucket("first", gap).alias("cell"), "teaser_id"
        ).agg(*time_bounds, *build_sum_aggregates(*_COUNT_COLUMNS))
    )
    buckets = _with_session_start(
        bucketed_spans.groupBy("user_id", "cell").agg(*time_bounds), gap
    )
    return salted_join(
        bucketed_spans,
        buckets.drop("first", "last"),
        ["user_id", "cell"],
        ["teaser_id"],
    )


def _aggregate_sessions(spans: DataFrame) -> DataFrame:
    return spans.groupBy("user_id", "session_start").agg(
        F.max("last").alias("session_end"),
        *build_sum_aggregates(*_COUNT_COLUMNS),
        count_distinct("teaser_id").alias("teasers"),
    )
