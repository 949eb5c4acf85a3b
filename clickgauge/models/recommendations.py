"""Next-click teaser recommendations.

Most teasers lose popularity within days, so the strongest signal is when a reader was last active.
For each day, the model ranks teasers by their clicks on and shortly after that day. A reader gets
the top teasers for the day of their last click. Any remaining slots fall back to the teasers with
the most distinct clickers overall.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    explode,
    floor,
    lit,
    sequence,
    struct,
    zeroifnull,
)

from clickgauge.functions.times import utc_day
from clickgauge.operators.clicklog.attribution import EVENT_KEYS, USER_TEASER_KEYS
from clickgauge.operators.clicklog.counts import is_click
from clickgauge.operators.frames import get_top_k_per_group, filter_not_null
from clickgauge.operators.skew import (
    HotKeys,
    Running,
    explode_range,
    salted_join,
    with_running_aggregates,
    make_global_hot_key,
    with_key_totals,
)
from clickgauge.workspace import materialize

HORIZON_DAYS = 28


def get_first_clicks(events: DataFrame) -> DataFrame:
    """Return the first click for each (reader, teaser) pair.

    ``held_out`` flags the latest teaser of each reader with at least two (leave-last-out split).
    """
    first_clicks = materialize(
        filter_not_null(events, *EVENT_KEYS)
        .filter(is_click())
        .groupBy(*USER_TEASER_KEYS)
        .agg(F.min("event_time").alias("event_time"))
    )
    recency_key = struct("event_time", "teaser_id")
    aggregates = {"teasers": count("*"), "latest": F.max(recency_key)}
    clicks_with_totals = with_key_totals(first_clicks, ["user_id"], aggregates)
    is_held_out = (col("teasers") >= 2) & (recency_key == col("latest"))
    return materialize(
        clicks_with_totals.select(*EVENT_KEYS, is_held_out.alias("held_out"))
    )


def recommend(training_df: DataFrame, readers: DataFrame, top_k: int = 10) -> DataFrame:
    """Recommend up to ``top_k`` teasers from ``training_df`` that each reader has not clicked."""
    profiles = materialize(
        training_df.groupBy("user_id")
        .agg(
            utc_day(F.max("event_time")).alias("day"),
            (count("*") + top_k).alias("depth"),
        )
        .join(readers, "user_id", "left_semi")
    )
    popularity = materialize(
        training_df.groupBy("teaser_id").agg(count("*").alias("score"))
    )
    rankings = (
        (["day", "place"], _ranked(materialize(_daily_scores(training_df)), ["day"])),
        (["place"], _ranked(popularity, [], make_global_hot_key(popularity.count()))),
    )
    # The top `depth` teasers of a ranking include at least `top_k` the reader has not clicked.
    candidate_ranks = materialize(
        explode_range(profiles, lit(0), col("depth") - 1, "place")
    )
    daily_candidates, global_candidates = (
        salted_join(candidate_ranks, ranking, join_keys, ["user_id"]).select(
            *USER_TEASER_KEYS,
            struct(lit(tier).alias("turn"), "place").alias("priority"),
        )
        for tier, (join_keys, ranking) in enumerate(rankings)
    )
    candidates = (
        daily_candidates.union(global_candidates)
        .groupBy(*USER_TEASER_KEYS)
        .agg(F.min("priority").alias("priority"))
    )
    unclicked_df = candidates.join(training_df, list(USER_TEASER_KEYS), "left_anti")
    return get_top_k_per_group(
        unclicked_df, ["user_id"], ["priority"], top_k, "slot"
    ).select("user_id", "slot", "teaser_id")


def _daily_scores(training_df: DataFrame) -> DataFrame:
    """Score teasers per day by time-decayed clicks; a click n days later has weight 1 / (1 + n)."""
    return (
        training_df.groupBy(utc_day("event_time").alias("clicked_on"), "teaser_id")
        .count()
        .withColumn("wait", explode(sequence(lit(0), lit(HORIZON_DAYS - 1))))
        .groupBy(date_sub("clicked_on", "wait").alias("day"), "teaser_id")
        # Integer weights make the sum order-independent, which keeps ties deterministic.
        .agg(F.sum(col("count") * floor(1_000 / (1 + col("wait")))).alias("score"))
    )


def _ranked(
    scores: DataFrame, keys: Sequence[str], hot_keys: HotKeys | None = None
) -> DataFrame:
    """Rank all teasers by descending score within ``keys``; ``place`` is the zero-based rank."""
    order_by = [-col("score"), col("teaser_id")]
    ranked_df = with_running_aggregates(
        scores, keys, order_by, {"place": Running(F.sum, lit(1))}, hot_keys
    )
    return ranked_df.select(*keys, "teaser_id", zeroifnull("place").alias("place"))
