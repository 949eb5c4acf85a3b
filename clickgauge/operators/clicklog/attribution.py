"""Click-to-impression attribution using as-of joins per user and teaser.

A regular join would produce the Cartesian product of a crawler's clicks and impressions, so both
event types are sorted into one timeline and scanned once instead. Lookups with a bounded window
also partition each timeline into buckets of a few hours, which reduces skew from heavy users.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from clickgauge.functions.times import (
    to_micros,
    micros_between,
    seconds_between,
    time_bucket,
)
from clickgauge.operators.clicklog.counts import (
    filter_clicks_and_impressions,
    is_click,
    is_impression,
)
from clickgauge.operators.frames import filter_not_null
from clickgauge.operators.skew import (
    NO_HOT_KEYS,
    HotKeys,
    Running,
    explode_range,
    with_running_aggregates,
    transform_per_key,
)
from clickgauge.workspace import write_through

ATTRIBUTION_WINDOW = timedelta(minutes=30)
USER_TEASER_KEYS = ("user_id", "teaser_id")
EVENT_KEYS = (*USER_TEASER_KEYS, "event_time")

# Time bucket length in windows. With N windows, 1/N of events are replicated to the next bucket.
_WINDOWS_PER_BUCKET = 8
_QUANTILES = (50, 90, 99)
# The quantile rank error is at most a group's click count divided by this value.
_QUANTILE_ACCURACY = 2_000


def attribute_clicks(
    events: DataFrame, window: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Return every click with the latest impression at most ``window`` before it, if any."""
    has_event_keys = expr(" AND ".join(f"{name} IS NOT NULL" for name in EVENT_KEYS))
    timeline_events = filter_clicks_and_impressions(events).filter(
        is_click() | has_event_keys
    )
    matched = _match_nearest_event(
        timeline_events.select(*EVENT_KEYS, is_click().alias("is_click")),
        window,
        ahead=False,
    )
    return explode_range(matched, lit(1), col("copies"), "copy").select(
        *USER_TEASER_KEYS,
        col("event_time").alias("click_time"),
        col("nearest").alias("impression_time"),
        seconds_between("nearest", "event_time").alias("delay_seconds"),
    )


def label_impressions(
    events: DataFrame,
    extra_columns: Sequence[str] = (),
    window: timedelta = ATTRIBUTION_WINDOW,
) -> DataFrame:
    """Label distinct impressions with ``first_click_time``, or null if no click is in ``window``.

    ``extra_columns`` lists additional impression columns to keep.
    """
    matched = _match_nearest_event(
        _select_timeline_events(events, extra_columns, is_impression()),
        window,
        ahead=True,
    )
    return matched.select(
        *EVENT_KEYS, *extra_columns, col("nearest").alias("first_click_time")
    )


def ctr_by_exposure(
    events: DataFrame, window: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Compute CTR by exposure number, where exposure n is a user's nth impression of a teaser."""
    click_flag = col("is_click")
    timeline = _with_running_measures(
        _select_timeline_events(events),
        {
            "sights_before": Running(F.sum, (~click_flag).cast("int")),
            "shown_at": _latest_event_time(~click_flag),
            "clicked_at": _latest_event_time(click_flag),
        },
    )
    is_first_since_impression = col("clicked_at").isNull() | (
        col("clicked_at") < col("shown_at")
    )
    is_attributed = is_first_since_impression & _is_within_window(
        "shown_at", "event_time", window
    )
    return (
        timeline.filter(~click_flag | is_attributed)
        .groupBy(
            (zeroifnull("sights_before") + (~click_flag).cast("int")).alias(
                "exposure_no"
            )
        )
        .agg(
            count_if(~click_flag).alias("exposures"),
            count_if(click_flag).alias("clicked"),
        )
        .withColumn("ctr", col("clicked") / col("exposures"))
    )


def estimate_click_delay_quantiles(events: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 impression-to-click delay per device and country."""
    segment_keys = ("device_type", "country")
    attributed_clicks = filter_not_null(
        _match_clicks_to_last_impression(events, segment_keys), "shown_at"
    )
    quantiles = percentile_approx(
        seconds_between("shown_at", "event_time"),
        [q / 100 for q in _QUANTILES],
        _QUANTILE_ACCURACY,
    )
    return attributed_clicks.groupBy(*segment_keys).agg(
        count("*").alias("clicks"),
        *(quantiles[i].alias(f"p{q}_seconds") for i, q in enumerate(_QUANTILES)),
    )


def _match_nearest_event(
    timeline_events: DataFrame, window: timedelta, ahead: bool
) -> DataFrame:
    """Match distinct events to the ``nearest`` event of the opposite type within ``window``.

    If ``ahead`` is true, match impressions to the next click; otherwise match clicks to the
    previous impression. Candidates that could match in an adjacent time bucket are replicated there.
    """
    direction, is_candidate = (-1, col("is_click")) if ahead else (1, ~col("is_click"))
    bucket_length = window * _WINDOWS_PER_BUCKET
    window_bound = timestamp_micros(
        unix_micros("event_time") + direction * to_micros(window)
    )
    event_bucket = time_bucket("event_time", bucket_length)
    bound_bucket = time_bucket(window_bound, bucket_length)
    buckets = when(
        is_candidate & (event_bucket != bound_bucket), array(event_bucket, bound_bucket)
    ).otherwise(array(event_bucket))
    timeline = with_running_aggregates(
        _deduplicate_with_counts(timeline_events).withColumn("cell", explode(buckets)),
        [*USER_TEASER_KEYS, "cell"],
        _build_event_order(direction),
        {
            "nearest": Running(
                F.min if ahead else F.max, when(is_candidate, col("event_time"))
            )
        },
        NO_HOT_KEYS,
    )
    is_in_window = F.abs(micros_between("nearest", "event_time")) <= to_micros(window)
    return timeline.filter(~is_candidate).withColumn(
        "nearest", when(is_in_window, col("nearest"))
    )


def _match_clicks_to_last_impression(
    events: DataFrame, extra_columns: Sequence[str]
) -> DataFrame:
    """Return each click that has non-null keys, with its ``extra_columns`` and ``shown_at``."""
    timeline_events = _select_timeline_events(events, extra_columns, is_click())
    last_impression = {"shown_at": _latest_event_time(~col("is_click"))}

    def match_clicks(subset: DataFrame, hot_keys: HotKeys) -> DataFrame:
        if not hot_keys:
            return with_running_aggregates(
                subset,
                USER_TEASER_KEYS,
                _build_event_order(),
                last_impression,
                hot_keys,
            ).filter("is_click")
        # Duplicate events cannot be split across slices, so collapse them and re-expand afterwards.
        timeline = with_running_aggregates(
            _deduplicate_with_counts(subset),
            USER_TEASER_KEYS,
            _build_event_order(),
            last_impression,
            hot_keys,
        )
        clicks = explode_range(
            timeline.filter("is_click"), lit(1), col("copies"), "copy"
        )
        return clicks.drop("copies", "copy")

    return transform_per_key(timeline_events, USER_TEASER_KEYS, match_clicks)


def _select_timeline_events(
    events: DataFrame,
    extra_columns: Sequence[str] = (),
    condition: Column | None = None,
) -> DataFrame:
    """Select clicks and impressions with non-null keys.

    ``extra_columns`` are populated only for rows that satisfy ``condition``.
    """
    return filter_clicks_and_impressions(events, *EVENT_KEYS).select(
        *EVENT_KEYS,
        is_click().alias("is_click"),
        *(when(condition, col(name)).alias(name) for name in extra_columns),
    )


def _with_running_measures(
    timeline_events: DataFrame, measures: dict[str, Running]
) -> DataFrame:
    """Deduplicate events and add running aggregates over the preceding events."""

    def add_measures(subset: DataFrame, hot_keys: HotKeys) -> DataFrame:
        # Slicing a hot key's timeline reads it three times, so persist it first.
        deduplicated = (
            write_through(_deduplicate_with_counts(subset))
            if hot_keys
            else _deduplicate_with_counts(subset)
        )
        return with_running_aggregates(
            deduplicated, USER_TEASER_KEYS, _build_event_order(), measures, hot_keys
        )

    return transform_per_key(timeline_events, USER_TEASER_KEYS, add_measures)


def _build_event_order(direction: int = 1) -> list[Column]:
    """Build event-time sort keys, treating impressions as earlier than clicks on ties."""
    return [
        direction * unix_micros("event_time"),
        direction * col("is_click").cast("int"),
    ]


def _deduplicate_with_counts(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def _latest_event_time(condition: Column) -> Running:
    return Running(F.max, when(condition, col("event_time")))


def _is_within_window(start_column: str, end_column: str, window: timedelta) -> Column:
    return micros_between(start_column, end_column) <= to_micros(window)
