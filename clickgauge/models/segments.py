"""Behavioural segmentation of readers using k-means clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, log

from clickgauge.functions.times import utc_hour_of_day
from clickgauge.operators.clicklog.counts import filter_clicks_and_impressions, is_click
from clickgauge.workspace import materialize

FEATURE_COLUMNS = ("log_events", "click_share", "mobile_share", "evening_share")
EVENING_START_HOUR = 17


def build_reader_features(events: DataFrame) -> DataFrame:
    """Compute each reader's log event count and shares of click, mobile and evening events."""

    def event_share(condition: Column) -> Column:
        return count_if(condition) / count("*")

    return (
        filter_clicks_and_impressions(events, "user_id", "event_time")
        .groupBy("user_id")
        .agg(
            log(count("*")).alias("log_events"),
            event_share(is_click()).alias("click_share"),
            event_share(col("device_type") == "mobile").alias("mobile_share"),
            event_share(utc_hour_of_day("event_time") >= EVENING_START_HOUR).alias(
                "evening_share"
            ),
        )
    )


def segment_readers(
    events: DataFrame, num_segments: int = 6, num_runs: int = 1, seed: int = 1
) -> DataFrame:
    """Return reader features with a ``segment`` assigned by k-means on their standardised values.

    K-means runs ``num_runs`` times with different seeds, and the lowest-cost model is used.
    """
    features_df = materialize(build_reader_features(events))
    if features_df.isEmpty():
        return features_df.withColumn("segment", lit(0))
    assembled_df = VectorAssembler(
        inputCols=list(FEATURE_COLUMNS), outputCol="traits"
    ).transform(features_df)
    scaler = StandardScaler(inputCol="traits", outputCol="features", withMean=True)
    scaled_df = scaler.fit(assembled_df).transform(assembled_df)
    models = (
        KMeans(k=num_segments, seed=seed + run, tol=0.01, predictionCol="segment").fit(
            scaled_df
        )
        for run in range(num_runs)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled_df).select(*features_df.columns, "segment")
