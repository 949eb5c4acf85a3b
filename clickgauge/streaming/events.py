"""Streaming jobs for click-log events."""

from __future__ import annotations

import math
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count,
    desc,
    equal_null,
    explode,
    greatest,
    least,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from clickgauge import schemas
from clickgauge.functions.times import DAY, HOUR, to_micros, time_bucket, utc_hour
from clickgauge.jobs.clicklog import COUNTS
from clickgauge.operators.clicklog.attribution import (
    ATTRIBUTION_WINDOW,
    EVENT_KEYS,
    USER_TEASER_KEYS,
    label_impressions,
)
from clickgauge.operators.clicklog.counts import (
    sum_counts,
    filter_clicks_and_impressions,
    count_events,
    count_hourly_events,
    is_click,
    with_report_ctr,
)
from clickgauge.operators.frames import (
    cached,
    null_safe_semi_join,
    get_top_k_per_group,
    filter_not_null,
)
from clickgauge.sources.store import Commit, Table, Version, partition_by_day
from clickgauge.sources.tables import read_parquet
from clickgauge.streaming.sink import Sink, advance_max_event_time
from clickgauge.workspace import materialize, run_concurrently, staging_dir

ALLOWED_LATENESS = timedelta(hours=2)

_HOURLY_KEYS = ("teaser_id", "hour_start")
_HOURLY_COUNTS_SCHEMA = f"teaser_id bigint, hour_start timestamp, {COUNTS}"

HOURLY_CTR = Table(
    "hourly_ctr",
    f"{_HOURLY_COUNTS_SCHEMA}, ctr double",
    _HOURLY_KEYS,
    partition_by_day("hour_start"),
)
OPEN_HOURS = Table("open_hours", _HOURLY_COUNTS_SCHEMA)
CLOSED_HOURS = Table("closed_hours", HOURLY_CTR.schema)
REJECTED_EVENTS = Table("stray_events", f"{schemas.LOGGED_EVENTS}, status string")
LEADERBOARD = Table(
    "leaderboard",
    "window_start timestamp, click_rank int, teaser_id bigint, clicks bigint",
    ("window_start", "click_rank"),
)
SEEN_CLICKS = Table(
    "seen_clicks",
    "user_id bigint, teaser_id bigint, event_time timestamp",
    partition=partition_by_day("event_time"),
)
# Append-only: a late click adds another label for its impression to avoid a partition rewrite.
IMPRESSION_LABELS = Table(
    "impression_labels",
    "user_id bigint, teaser_id bigint, event_time timestamp, first_click_time timestamp",
    partition=partition_by_day("event_time"),
)


def maintain_hourly_ctr(events: DataFrame, sink: Sink) -> StreamingQuery:
    """Upsert hourly counts and CTR per teaser. Events update their hour however late they arrive.

    This keeps every hour in Spark's state store; use :func:`close_hours` for bounded state.
    """

    def upsert_batch(commit: Commit, updated_counts: DataFrame) -> None:
        commit.upsert(HOURLY_CTR, updated_counts)

    return sink.start(
        with_report_ctr(count_hourly_events(events)), upsert_batch, stateful=True
    )


def close_hours(
    events: DataFrame, sink: Sink, lateness: timedelta = ALLOWED_LATENESS
) -> StreamingQuery:
    """Publish each hour once, when the latest ``logged_at`` is ``lateness`` past its end.

    Only the collector's ``logged_at`` advances time; device and wall-clock time do not. Only open
    hours are kept as state. A click or impression goes to ``REJECTED_EVENTS`` as 'late' if its hour
    has closed or its event time is null, and as 'early' if its event time is more than ``lateness``
    after ``logged_at``. Spark's built-in watermark would drop late events and trust early ones.
    """

    def is_closed(hour_start: Column, as_of_micros: Column) -> Column:
        return unix_micros(hour_start) + to_micros(HOUR + lateness) <= as_of_micros

    def process_batch(commit: Commit, batch: DataFrame) -> None:
        event_time = col("event_time")
        logged_micros = unix_micros("logged_at")
        arrival_micros = greatest(logged_micros, lit(commit.notes.get("clock")))
        status = when(
            event_time.isNull() | is_closed(utc_hour(event_time), arrival_micros),
            "late",
        ).when(unix_micros(event_time) - logged_micros > to_micros(lateness), "early")
        max_logged_micros = advance_max_event_time(commit, batch, "logged_at")
        classified = filter_clicks_and_impressions(batch).withColumn("status", status)
        commit.append(REJECTED_EVENTS, filter_not_null(classified, "status"))
        counts = count_hourly_events(classified.filter("status IS NULL"))
        hourly_totals = materialize(
            sum_counts(counts.unionByName(commit.read(OPEN_HOURS)), *_HOURLY_KEYS)
        )
        should_close = is_closed(col("hour_start"), lit(max_logged_micros))
        commit.append(CLOSED_HOURS, with_report_ctr(hourly_totals.filter(should_close)))
        commit.replace(OPEN_HOURS, hourly_totals.filter(~should_close))

    return sink.start(events, process_batch)


def get_hourly_counts_by_status(version: Version) -> DataFrame:
    """Return click and impression counts from :func:`close_hours` by teaser, hour and status.

    ``status`` is 'closed' for published hours, 'open' for pending hours, and 'late' or 'early' for
    rejected events.
    """
    hour_start = utc_hour("event_time").alias("hour_start")
    unpublished_counts = (
        count_events(version.read(REJECTED_EVENTS), "status", "teaser_id", hour_start),
        version.read(OPEN_HOURS).withColumn("status", lit("open")),
    )
    closed_counts = version.read(CLOSED_HOURS).withColumn("status", lit("closed"))
    return reduce(
        DataFrame.unionByName,
        [*map(with_report_ctr, unpublished_counts), closed_counts],
    )


def maintain_leaderboard(
    events: DataFrame,
    sink: Sink,
    k: int = 5,
    length: str = "24 hours",
    slide: str = "6 hours",
) -> StreamingQuery:
    """Maintain the ``k`` most-clicked teasers in each sliding window.

    Counts never decrease, so only the previous top ``k`` and the updated teasers need ranking.
    """
    counts = (
        filter_not_null(events, "teaser_id", "event_time")
        .filter(is_click())
        .groupBy(
            F.window("event_time", length, slide)["start"].alias("window_start"),
            "teaser_id",
        )
        .agg(count("*").alias("clicks"))
    )

    def update_leaderboard(commit: Commit, updated_counts: DataFrame) -> None:
        with cached(updated_counts):
            previous_top_k = commit.lookup(
                LEADERBOARD, updated_counts, ["window_start"]
            )
            candidates = (
                updated_counts.unionByName(previous_top_k.drop("click_rank"))
                .groupBy("window_start", "teaser_id")
                .agg(F.max("clicks").alias("clicks"))
            )
            order_by = [desc("clicks"), "teaser_id"]
            top_k = get_top_k_per_group(
                candidates, ["window_start"], order_by, k, "click_rank"
            )
            commit.upsert(LEADERBOARD, top_k)

    return sink.start(counts, update_leaderboard, stateful=True)


def label_impression_outcomes(
    events: DataFrame, sink: Sink, window: timedelta = ATTRIBUTION_WINDOW
) -> StreamingQuery:
    """Label each impression with its first click within ``window``, regardless of arrival order.

    A stream-stream join would need a watermark, which would drop late clicks and delay the most
    recent impressions. Instead, each batch is matched against stored clicks and impressions that
    are close in event time, and only new or corrected labels are written.
    """
    return sink.start(events, partial(label_batch, window=window))


def label_batch(
    commit: Commit, events: DataFrame, window: timedelta = ATTRIBUTION_WINDOW
) -> None:
    """Label a batch's impressions and correct stored labels that its clicks affect."""
    batch = filter_clicks_and_impressions(events, *EVENT_KEYS).select(
        *EVENT_KEYS, "event_type"
    )
    is_near_stored = _is_near_stored_days(commit, window)
    with staging_dir(commit.spark) as folder:
        # Only labelling needs the full batch. Stage the subset for the other steps in one pass.
        batch.filter(is_click() | is_near_stored).write.parquet(f"{folder}/events")
        staged = read_parquet(commit.spark, f"{folder}/events", batch.schema.toDDL())
        stored_events = materialize(
            _read_nearby_events(commit, staged.filter(is_near_stored), window)
        )
        label_updates = _compute_label_updates(batch, stored_events, window)
        run_concurrently(
            commit.spark,
            lambda: commit.append(IMPRESSION_LABELS, label_updates),
            lambda: commit.append(SEEN_CLICKS, staged.filter(is_click()).distinct()),
        )


def impression_outcomes(version: Version) -> DataFrame:
    """Return the latest label from :func:`label_impression_outcomes` for each impression."""
    return (
        version.read(IMPRESSION_LABELS)
        .groupBy(*USER_TEASER_KEYS, col("event_time").alias("impression_time"))
        .agg(F.min("first_click_time").alias("first_click_time"))
        .withColumn("clicked", col("first_click_time").isNotNull())
    )


def _compute_label_updates(
    batch: DataFrame, stored_events: DataFrame, window: timedelta
) -> DataFrame:
    """Return labels for new impressions and for stored impressions whose label has changed."""
    labels = label_impressions(
        batch.unionByName(stored_events.drop("known_click")), window=window
    )
    stored_impressions = stored_events.filter(~is_click()).withColumn(
        "is_known", lit(True)
    )
    first_click = least("first_click_time", "known_click")
    return (
        labels.join(stored_impressions, list(EVENT_KEYS), "left")
        .filter(col("is_known").isNull() | ~equal_null(first_click, "known_click"))
        .withColumn("first_click_time", first_click)
    )


def _is_near_stored_days(commit: Commit, window: timedelta) -> Column:
    """Check whether an event's day is within ``window`` of a day with stored labels or clicks."""
    stored_days = commit.stored_partitions(
        IMPRESSION_LABELS
    ) | commit.stored_partitions(SEEN_CLICKS)
    window_days = math.ceil(window / DAY)
    days = {
        day + offset
        for day in stored_days
        for offset in range(-window_days, window_days + 1)
    }
    return time_bucket("event_time", DAY).isin(sorted(days))


def _read_nearby_events(
    commit: Commit, batch: DataFrame, window: timedelta
) -> DataFrame:
    """Read stored impressions shortly before the batch's events, and clicks after its impressions.

    Only the day partitions within ``window`` of the batch's events are read.
    """
    event_micros = unix_micros("event_time")
    window_micros = to_micros(window)
    daily_steps = sequence(
        event_micros - window_micros, event_micros + window_micros, lit(to_micros(DAY))
    )
    instants = batch.select(
        explode(array_append(daily_steps, event_micros + window_micros)).alias("time")
    )
    nearby_times = instants.select(timestamp_micros("time").alias("event_time"))
    days = commit.partitions_of(SEEN_CLICKS, nearby_times)
    impressions = commit.read(IMPRESSION_LABELS, days).withColumn(
        "event_type", lit("impression")
    )
    clicks = commit.read(SEEN_CLICKS, days).withColumn("event_type", lit("click"))
    bucket = time_bucket("event_time", window)
    stored_events = impressions.unionByName(
        clicks, allowMissingColumns=True
    ).withColumn("cell", bucket)
    lookup_buckets = array(bucket, bucket + when(is_click(), -1).otherwise(1))
    lookup_df = batch.select(*USER_TEASER_KEYS, explode(lookup_buckets).alias("cell"))
    # Corrections only move first_click_time earlier, so the minimum is the current value.
    return (
        null_safe_semi_join(stored_events, lookup_df, lookup_df.columns)
        .groupBy(*EVENT_KEYS, "event_type")
        .agg(F.min("first_click_time").alias("known_click"))
    )
