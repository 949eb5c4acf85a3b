"""Teaser CTR report excluding duplicate rows, bot traffic and double clicks."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, lit, when

from clickgauge.functions.times import DAY, to_micros, micros_between, time_bucket
from clickgauge.operators.clicklog.counts import (
    filter_clicks_and_impressions,
    filter_by_year,
    is_click,
    with_report_ctr,
)
from clickgauge.operators.clicklog.reports import DEFAULT_YEAR
from clickgauge.operators.frames import build_sum_aggregates, filter_not_null
from clickgauge.operators.skew import HotKeys, transform_per_key, with_totals

BOT_EVENTS_PER_MINUTE = 20
DOUBLE_CLICK_WINDOW = timedelta(seconds=5)

_MINUTE = timedelta(minutes=1)
_COUNT_COLUMNS = ("raw_clicks", "raw_impressions", "clicks", "impressions")


def filtered_teaser_ctr(events: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Compute raw counts, cleaned counts and cleaned CTR per teaser for one year.

    Cleaning applies these steps in order; anonymous events are only deduplicated:

    1. Deduplicate identical rows.
    2. Exclude a user's entire day if they reach ``BOT_EVENTS_PER_MINUTE`` on that day.
    3. Exclude clicks at most ``DOUBLE_CLICK_WINDOW`` after the user's previous click on the teaser.
    """
    year_events = filter_clicks_and_impressions(filter_by_year(events, year)).select(
        "user_id",
        "teaser_id",
        is_click().alias("is_click"),
        "event_time",
        "device_type",
        "country",
    )

    def clean_events(subset: DataFrame, hot_keys: HotKeys) -> DataFrame:
        return _exclude_double_clicks(
            _exclude_bot_days(_deduplicate_events(subset), hot_keys)
        )

    anonymous_counts = _deduplicate_events(
        year_events.filter(col("user_id").isNull())
    ).select("teaser_id", *_COUNT_COLUMNS)
    identified_counts = transform_per_key(
        filter_not_null(year_events, "user_id"), ["user_id"], clean_events
    )
    return with_report_ctr(
        identified_counts.unionByName(anonymous_counts)
        .groupBy("teaser_id")
        .agg(*build_sum_aggregates(*_COUNT_COLUMNS))
    )


def _deduplicate_events(df: DataFrame) -> DataFrame:
    """Deduplicate events and add each row's contribution to the raw and cleaned counts."""
    click_flag = col("is_click")
    return df.groupBy(*df.columns).agg(
        count_if(click_flag).alias("raw_clicks"),
        count_if(~click_flag).alias("raw_impressions"),
        click_flag.cast("bigint").alias("clicks"),
        (~click_flag).cast("bigint").alias("impressions"),
    )


def _exclude_bot_days(df: DataFrame, hot_keys: HotKeys) -> DataFrame:
    df = df.drop("device_type", "country").withColumns(
        {
            "day": time_bucket("event_time", DAY),
            "minute": time_bucket("event_time", _MINUTE),
        }
    )
    df = with_totals(df, ["user_id", "day", "minute"], {"pace": count("*")}, hot_keys)
    df = with_totals(df, ["user_id", "day"], {"top_pace": F.max("pace")}, hot_keys)
    is_human = (col("top_pace") < BOT_EVENTS_PER_MINUTE).cast("int")
    return df.withColumns(
        {name: col(name) * is_human for name in ("clicks", "impressions")}
    )


def _exclude_double_clicks(df: DataFrame) -> DataFrame:
    """Exclude double clicks using time buckets of length ``DOUBLE_CLICK_WINDOW``.

    Only the first click in a bucket can count. Whether it does depends on the previous bucket's
    last click, so each click is also replicated to the next bucket.
    """
    has_click = col("clicks") > 0
    is_original = col("ahead") == 0
    bucket_offsets = when(has_click, array(lit(0), lit(1))).otherwise(array(lit(0)))
    first_click_time = F.min(when(is_original & has_click, col("event_time")))
    previous_click_time = F.max(when(~is_original, col("event_time")))
    unaffected_columns = (name for name in _COUNT_COLUMNS if name != "clicks")
    is_double_click = micros_between(
        previous_click_time, first_click_time
    ) <= to_micros(DOUBLE_CLICK_WINDOW)
    return (
        df.withColumn("ahead", explode(bucket_offsets))
        .groupBy(
            "user_id",
            "teaser_id",
            time_bucket("event_time", DOUBLE_CLICK_WINDOW) + col("ahead"),
        )
        .agg(
            *(
                F.sum(col(name) * is_original.cast("int")).alias(name)
                for name in unaffected_columns
            ),
            when(first_click_time.isNull() | is_double_click, 0)
            .otherwise(1)
            .alias("clicks"),
        )
        .select("teaser_id", *_COUNT_COLUMNS)
    )
