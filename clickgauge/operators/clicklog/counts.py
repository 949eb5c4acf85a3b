"""Click and impression counts. Event types must match exactly, and rows are not deduplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, try_divide

from clickgauge.functions.rates import report_ctr
from clickgauge.functions.times import utc_day, utc_hour, within_year
from clickgauge.operators.frames import build_sum_aggregates, filter_not_null


def is_click() -> Column:
    """Return a predicate that matches click events."""
    return col("event_type") == "click"


def is_impression() -> Column:
    """Return a predicate that matches impression events."""
    return col("event_type") == "impression"


def filter_clicks_and_impressions(
    events: DataFrame, *required_columns: str
) -> DataFrame:
    """Return clicks and impressions with no nulls in ``required_columns``."""
    return filter_not_null(events, "event_type", *required_columns).filter(
        is_click() | is_impression()
    )


def filter_by_year(events: DataFrame, year: int) -> DataFrame:
    """Return the events in the given UTC calendar year."""
    return events.filter(within_year(col("event_time"), year))


def build_count_aggregates() -> list[Column]:
    """Build the ``clicks`` and ``impressions`` aggregate expressions."""
    return [
        count_if(is_click()).alias("clicks"),
        count_if(is_impression()).alias("impressions"),
    ]


def count_events(events: DataFrame, *keys: Column | str) -> DataFrame:
    """Count clicks and impressions per group. Groups with only other event types get zeros."""
    return events.groupBy(*keys).agg(*build_count_aggregates())


def sum_counts(counts: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum pre-aggregated click and impression counts per group."""
    return counts.groupBy(*keys).agg(*build_sum_aggregates("clicks", "impressions"))


def daily_counts(events: DataFrame, *keys: Column | str) -> DataFrame:
    """Count events per group and UTC ``event_day``, excluding those with a null timestamp."""
    timestamped_events = filter_not_null(events, "event_time")
    return count_events(
        timestamped_events, *keys, utc_day("event_time").alias("event_day")
    )


def count_hourly_events(events: DataFrame) -> DataFrame:
    """Count events per teaser and ``hour_start``, for hours with a click or an impression."""
    valid_events = filter_clicks_and_impressions(events, "event_time")
    return count_events(
        valid_events, "teaser_id", utc_hour("event_time").alias("hour_start")
    )


def with_report_ctr(counts: DataFrame) -> DataFrame:
    """Add ``ctr`` rounded to two decimal places, or null if there are no impressions."""
    return counts.withColumn("ctr", report_ctr(col("clicks"), col("impressions")))


def with_exact_ctr(counts: DataFrame) -> DataFrame:
    """Add unrounded ``ctr``, or null if there are no impressions."""
    return counts.withColumn("ctr", try_divide("clicks", "impressions"))
