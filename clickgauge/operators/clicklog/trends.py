"""Click-through rate over time.

Windows run over daily aggregates, so their size depends on the number of days, not event volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    sqrt,
    trunc,
    try_divide,
    unix_date,
    when,
)

from clickgauge.operators.clicklog.counts import (
    filter_clicks_and_impressions,
    daily_counts,
    with_exact_ctr,
)
from clickgauge.operators.frames import build_sum_aggregates


def compute_rolling_ctr(events: DataFrame, days: int = 7) -> DataFrame:
    """Return each teaser's daily counts, rolling CTR over ``days`` days and cumulative CTR."""
    daily_window = _build_daily_window("teaser_id")
    return _count_daily_teaser_events(events).withColumns(
        {
            f"ctr_{days}d": _pooled_ctr(daily_window.rangeBetween(1 - days, 0)),
            "ctr_to_date": _pooled_ctr(daily_window),
        }
    )


def detect_daily_anomalies(
    events: DataFrame, baseline_days: int = 28, tolerance: float = 2.0
) -> DataFrame:
    """Flag days when a country's clicks deviate from what its trailing baseline CTR predicts.

    Counts are compared after a square-root transform, which stabilizes the Poisson standard
    deviation at about 0.5 regardless of the country's traffic.
    """
    baseline_ctr = _pooled_ctr(
        _build_daily_window("country").rangeBetween(-baseline_days, -1)
    )
    residual = sqrt("clicks") - sqrt("expected_clicks")
    alert = when(residual > tolerance, "high").when(residual < -tolerance, "low")
    return (
        daily_counts(filter_clicks_and_impressions(events), "country")
        .withColumn("baseline_ctr", baseline_ctr)
        .filter("impressions > 0")
        .withColumn("expected_clicks", col("impressions") * col("baseline_ctr"))
        .withColumn("alert", alert)
    )


def compute_ctr_by_age(events: DataFrame) -> DataFrame:
    """Compute CTR by launch month cohort and days since a teaser's first impression."""
    impression_day = when(col("impressions") > 0, col("event_day"))
    cohorts = (
        _count_daily_teaser_events(events)
        .withColumn(
            "launch_day", F.min(impression_day).over(Window.partitionBy("teaser_id"))
        )
        .filter("event_day >= launch_day")
        .groupBy(
            trunc("launch_day", "month").alias("launch_month"),
            datediff("event_day", "launch_day").alias("age_days"),
        )
        .agg(
            count("*").alias("teasers"), *build_sum_aggregates("clicks", "impressions")
        )
    )
    return with_exact_ctr(cohorts)


def _count_daily_teaser_events(events: DataFrame) -> DataFrame:
    return daily_counts(filter_clicks_and_impressions(events, "teaser_id"), "teaser_id")


def _build_daily_window(partition_col: str) -> WindowSpec:
    return Window.partitionBy(partition_col).orderBy(unix_date("event_day"))


def _pooled_ctr(window: WindowSpec) -> Column:
    return try_divide(F.sum("clicks").over(window), F.sum("impressions").over(window))
