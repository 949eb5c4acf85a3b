"""Click probability prediction for impressions."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    inline,
    lit,
    log,
    log1p,
    rint,
    struct,
)

from clickgauge.functions.times import DAY, HOUR, time_bucket, utc_hour_of_day
from clickgauge.models.classifier import Classifier
from clickgauge.operators.clicklog.attribution import EVENT_KEYS, label_impressions
from clickgauge.operators.clicklog.counts import (
    filter_clicks_and_impressions,
    count_events,
)
from clickgauge.operators.skew import HotKeys, find_hot_keys, salted_join

_CONTEXT_COLUMNS = ("device_type", "country")
# Update interval of the teaser and user history features.
_HISTORY_PERIODS = {"teaser": HOUR, "user": DAY}

# Pseudocounts used to smooth historical CTR.
_PRIOR_CLICKS = 2
_PRIOR_IMPRESSIONS = 20

# Features are coarsely bucketed so that the number of distinct examples plateaus as the log grows.
_RATE_STEP = 0.125
_HOURS_PER_DAY_PART = 6

_CLASSIFIER = Classifier(
    label="clicked",
    numeric=("teaser_rate", "teaser_age", "user_rate"),
    categorical=(*_CONTEXT_COLUMNS, "day_part"),
)


def click_examples(events: DataFrame) -> DataFrame:
    """Return deduplicated impressions with click labels and teaser and user history features."""
    examples = label_impressions(events, _CONTEXT_COLUMNS)
    join_keys = (
        struct(
            col(f"{entity}_id").alias("id"),
            time_bucket("event_time", period).alias("period"),
        )
        for entity, period in _HISTORY_PERIODS.items()
    )
    keys_df = filter_clicks_and_impressions(events, *EVENT_KEYS).select(
        inline(array(*join_keys))
    )
    hot_keys = find_hot_keys(keys_df, keys_df.columns)
    for entity, period in _HISTORY_PERIODS.items():
        examples = _with_history_features(examples, events, entity, period, hot_keys)
    day_part = floor(utc_hour_of_day("event_time") / _HOURS_PER_DAY_PART)
    return examples.select(
        *EVENT_KEYS,
        *_CONTEXT_COLUMNS,
        *_CLASSIFIER.numeric,
        day_part.cast("string").alias("day_part"),
        "first_click_time",
        col("first_click_time").isNotNull().alias("clicked"),
    )


def train(examples: DataFrame, cutoff: datetime, model_path: str) -> None:
    """Train and save the model using only impressions and clicks from before ``cutoff``."""
    clicked_before_cutoff = coalesce(col("first_click_time") < lit(cutoff), lit(False))
    training_df = examples.filter(col("event_time") < lit(cutoff)).withColumn(
        "clicked", clicked_before_cutoff
    )
    _CLASSIFIER.fit(training_df).save(model_path)


def score(examples: DataFrame, model_path: str) -> DataFrame:
    """Load a saved model and predict ``click_probability`` for each example."""
    model = LogisticRegressionModel.load(model_path)
    scored_df = _CLASSIFIER.score(model, examples, "click_probability")
    return scored_df.select(
        *EVENT_KEYS, *_CONTEXT_COLUMNS, "clicked", "click_probability"
    )


def _with_history_features(
    examples: DataFrame,
    events: DataFrame,
    entity: str,
    period: timedelta,
    hot_keys: HotKeys,
) -> DataFrame:
    """Add the entity's CTR and age features, computed from periods before the example's own.

    Window partitions have one row per period, so the time range of the log bounds their size.
    """
    key = f"{entity}_id"
    period_bucket = time_bucket("event_time", period)
    valid_events = filter_clicks_and_impressions(events, key, "event_time").withColumn(
        "period", period_bucket
    )
    window = Window.partitionBy(key).orderBy("period")
    clicks, impressions = (
        F.sum(name).over(window) - col(name) for name in ("clicks", "impressions")
    )
    log_rate = log((clicks + _PRIOR_CLICKS) / (impressions + _PRIOR_IMPRESSIONS))
    history_df = count_events(valid_events, key, "period").select(
        key,
        "period",
        (rint(log_rate / _RATE_STEP) * _RATE_STEP).alias(f"{entity}_rate"),
        rint(log1p(col("period") - F.min("period").over(window))).alias(
            f"{entity}_age"
        ),
    )
    join_keys = [key, "period"]
    bucketed_df = examples.withColumn("period", period_bucket)
    return salted_join(
        bucketed_df, history_df, join_keys, EVENT_KEYS, hot=hot_keys.under(*join_keys)
    ).drop("period")
