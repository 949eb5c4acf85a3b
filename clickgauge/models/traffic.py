"""Daily impression forecasts per country."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    date_add,
    datediff,
    explode,
    floor,
    get,
    lit,
    pmod,
    sequence,
    when,
    zeroifnull,
)

from clickgauge.operators.clicklog.counts import daily_counts, is_impression
from clickgauge.workspace import materialize

_DAYS_PER_WEEK = 7
_WEIGHT_SCALE = 2**16
# Impression volume at which country-level and global weekly seasonality are weighted equally.
_SEASONALITY_PRIOR = 2_000


def forecast_impressions(
    events: DataFrame,
    start_date: date,
    horizon_days: int = 28,
    half_life_weeks: float = 8,
) -> DataFrame:
    """Return forecast and actual impressions for ``horizon_days`` days from ``start_date``.

    The forecast uses only earlier events and distributes each country's exponentially weighted
    weekly volume by day of week. Low-volume countries are shrunk toward the global seasonality.
    """
    day_offset = datediff("event_day", lit(start_date)).alias("ahead")
    daily_impressions = materialize(
        daily_counts(events.filter(is_impression()), "country").select(
            "country", "impressions", day_offset
        )
    )
    forecasts = _compute_forecasts(
        daily_impressions.filter("ahead < 0"),
        horizon_days,
        0.5 ** (1 / half_life_weeks),
    )
    actuals = daily_impressions.filter(col("ahead").between(0, horizon_days - 1))
    return (
        forecasts.unionByName(actuals, allowMissingColumns=True)
        .groupBy("country", date_add(lit(start_date), "ahead").alias("forecast_day"))
        .agg(
            zeroifnull(F.sum("impressions")).alias("impressions"),
            F.max("forecast").alias("forecast"),
        )
        .filter(col("forecast").isNotNull())
    )


def _compute_forecasts(
    history: DataFrame, horizon_days: int, weekly_decay: float
) -> DataFrame:
    weekday = pmod("ahead", lit(_DAYS_PER_WEEK))
    age_weeks = floor((-1 - col("ahead")) / _DAYS_PER_WEEK)
    # Integer weights make the sums order-independent, so forecasts are exactly reproducible.
    weighted_impressions = col("impressions") * ceil(
        F.pow(lit(weekly_decay), age_weeks) * _WEIGHT_SCALE
    )
    volume = F.sum(weighted_impressions) / _WEIGHT_SCALE
    weekday_volumes = [
        F.sum(when(weekday == n, weighted_impressions).otherwise(0)) / _WEIGHT_SCALE
        for n in range(_DAYS_PER_WEEK)
    ]
    global_seasonality = history.agg(
        array(*(day_volume / volume for day_volume in weekday_volumes))
    ).scalar()

    history_weeks = -F.min("ahead") / _DAYS_PER_WEEK
    country_stats = history.groupBy("country").agg(
        volume.alias("volume"),
        array(*weekday_volumes).alias("own"),
        ((1 - F.pow(lit(weekly_decay), history_weeks)) / (1 - weekly_decay)).alias(
            "weeks"
        ),
    )
    weekday_share = (
        get("own", weekday) + _SEASONALITY_PRIOR * get("common", weekday)
    ) / (col("volume") + _SEASONALITY_PRIOR)
    return (
        country_stats.withColumn("common", global_seasonality)
        .withColumn("ahead", explode(sequence(lit(0), lit(horizon_days - 1))))
        .select(
            "country",
            "ahead",
            (col("volume") / col("weeks") * weekday_share).alias("forecast"),
        )
    )
