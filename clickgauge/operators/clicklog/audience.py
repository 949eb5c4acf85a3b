"""Distinct user counts, computed exactly or estimated from mergeable sketches."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    months_between,
    sequence,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    try_divide,
)

from clickgauge.functions.times import utc_day, utc_month
from clickgauge.operators.clicklog.counts import (
    filter_clicks_and_impressions,
    count_events,
    is_click,
    is_impression,
)
from clickgauge.operators.frames import filter_not_null

# HyperLogLog with 2**13 registers: at most 8 KB, standard error 1.2%.
_REACH_SKETCH_BITS = 13
# Theta sketches of 2**16 entries: at most 1 MB, standard error 0.4%.
_CLICKER_SKETCH_BITS = 16
# A frequent-items sketch tracking k items has a count error below this factor times rows / k.
_FREQUENT_ITEMS_ERROR = 3.5
_MERGE_GROUPS = 512


def count_events_per_user(events: DataFrame) -> DataFrame:
    """Count clicks and impressions per teaser and user, excluding anonymous events."""
    valid_events = filter_clicks_and_impressions(events, "teaser_id", "user_id")
    return count_events(valid_events, "teaser_id", "user_id")


def compute_unique_user_ctr(events: DataFrame) -> DataFrame:
    """Compute each teaser's exact reach, frequency and share of viewers who clicked."""
    has_viewed = col("impressions") > 0
    has_clicked = col("clicks") > 0
    viewer_count = count_if(has_viewed)
    return (
        count_events_per_user(events)
        .groupBy("teaser_id")
        .agg(
            viewer_count.alias("viewers"),
            count_if(has_clicked).alias("clickers"),
            count_if(has_viewed & has_clicked).alias("viewers_who_clicked"),
            try_divide(count_if(has_viewed & has_clicked), viewer_count).alias(
                "unique_ctr"
            ),
            try_divide(F.sum("impressions"), viewer_count).alias("frequency"),
        )
    )


def build_daily_viewer_sketches(events: DataFrame) -> DataFrame:
    """Return the impression count and a HyperLogLog sketch of viewers per teaser and day."""
    return (
        filter_not_null(events, "user_id", "teaser_id", "event_time")
        .filter(is_impression())
        .groupBy("teaser_id", utc_day("event_time").alias("event_day"))
        .agg(
            count("*").alias("impressions"),
            hll_sketch_agg("user_id", _REACH_SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_reach(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct viewers per teaser and month, plus an all-time total with a null month."""
    sketches_with_month = daily_sketches.withColumn(
        "event_month", trunc("event_day", "month")
    )
    grouping_sets = [("teaser_id", "event_month"), ("teaser_id",)]
    return sketches_with_month.groupingSets(
        grouping_sets, "teaser_id", "event_month"
    ).agg(
        F.sum("impressions").alias("impressions"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("viewers"),
    )


def build_monthly_clicker_sketches(events: DataFrame) -> DataFrame:
    """Build monthly sketches of clickers, using Theta sketches to support intersection."""
    return (
        filter_not_null(events, "user_id", "event_time")
        .filter(is_click())
        .groupBy(utc_month("event_time").alias("event_month"), _merge_group_id())
        .agg(theta_sketch_agg("user_id", _CLICKER_SKETCH_BITS).alias("sketch"))
        .groupBy("event_month")
        .agg(theta_union_agg("sketch", _CLICKER_SKETCH_BITS).alias("sketch"))
    )


def estimate_returning_clickers(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate the clicker overlap between each month and every later month.

    Month pairs are generated from a calendar sequence ending at the last month, so the cost is
    independent of the number of events.
    """
    earlier_sketches, later_sketches = (
        monthly_sketches.select(
            col("event_month").alias(f"month_{side}"),
            col("sketch").alias(f"sketch_{side}"),
        )
        for side in "ab"
    )
    last_month = monthly_sketches.agg(F.max("event_month")).scalar()
    remaining_months = months_between("last_month", "month_a").cast("int")
    return (
        earlier_sketches.withColumn("last_month", last_month)
        .withColumn("step", explode(sequence(lit(0), remaining_months)))
        .filter("step > 0")
        .withColumn("month_b", add_months("month_a", "step"))
        .join(later_sketches, "month_b")
        .select(
            "month_a",
            "month_b",
            theta_sketch_estimate("sketch_a").alias("clickers_a"),
            theta_sketch_estimate("sketch_b").alias("clickers_b"),
            theta_sketch_estimate(theta_intersection("sketch_a", "sketch_b")).alias(
                "shared_clickers"
            ),
        )
    )


def find_heavy_hitters(
    events: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find teasers and users with at least ``min_share`` of a month's events.

    Uses frequent-items sketches. Every ID at or above ``min_share`` is returned, and none below
    ``min_share - max_error``. Count error is less than ``max_error`` times the month's event count.
    """
    cutoff = min_share - max_error / 2
    top_k = math.ceil(1 / (min_share - max_error)) + 1
    max_items_tracked = max(top_k, math.ceil(_FREQUENT_ITEMS_ERROR / (max_error / 2)))
    id_kinds = ("teaser", "user")
    sketches = (
        expr(f"approx_top_k_accumulate({kind}_id, {max_items_tracked}) {kind}")
        for kind in id_kinds
    )
    map_entries_sql = ", ".join(
        f"'{kind}', approx_top_k_estimate(approx_top_k_combine(`{kind}`, {max_items_tracked}), {top_k})"
        for kind in id_kinds
    )
    return (
        filter_not_null(events, "event_time")
        .groupBy(utc_month("event_time").alias("event_month"), _merge_group_id())
        .agg(count("*").alias("events"), *sketches)
        .groupBy("event_month")
        .agg(
            F.sum("events").alias("all_events"),
            expr(f"map({map_entries_sql})").alias("by_kind"),
        )
        .select(
            "event_month", "all_events", explode("by_kind").alias("id_kind", "items")
        )
        .select("*", inline("items").alias("hitter_id", "event_count"))
        .filter(col("hitter_id").isNotNull())
        .filter(col("event_count") >= cutoff * col("all_events"))
        .select("event_month", "id_kind", "hitter_id", "event_count")
    )


def _merge_group_id() -> Column:
    """Return a salt for two-stage sketch merging, avoiding a single task for each of few months."""
    return (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
