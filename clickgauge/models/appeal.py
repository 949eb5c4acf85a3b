"""Teaser click-through rate (CTR) adjusted for audience mix.

The model is clicks = impressions * teaser rate * segment factor, where a segment is a (country,
device) pair. Rates and factors are fitted by alternating updates. Each factor is smoothed with a
pseudocount of one click, and the factors are normalised to an impression-weighted mean of 1.
"""

from __future__ import annotations

from collections.abc import Generator
from itertools import islice, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    get,
    lit,
    md5,
    posexplode,
    struct,
    to_json,
)

from clickgauge.operators.clicklog.counts import (
    filter_clicks_and_impressions,
    count_events,
)
from clickgauge.operators.frames import array_literal, cached, build_sum_aggregates
from clickgauge.operators.skew import (
    NO_HOT_KEYS,
    HotKeys,
    find_hot_keys,
    salted_join,
    with_totals,
)
from clickgauge.workspace import materialize, write_through

# Up to this many factors are inlined as an array literal per iteration; more are joined as a table.
MAX_INLINE_FACTORS = 20_000
MAX_PASSES = 5_000

_EXPOSURE_EXPR = "sum(impressions * factor)"

# Each iteration yields (teaser-segment counts with current factors, max relative factor change).
Passes = Generator[tuple[DataFrame, float], None, None]


def adjusted_ctr(
    events: DataFrame, tolerance: float = 1e-9, max_inline: int = MAX_INLINE_FACTORS
) -> DataFrame:
    """Fit each teaser's adjusted CTR, iterating until the factors converge within ``tolerance``."""
    # Malformed device strings can be very long, so hash them to keep the segment key short.
    segment = md5(to_json(struct("country", "device_type"))).alias("segment")
    valid_events = filter_clicks_and_impressions(events, "teaser_id")
    event_counts = count_events(
        valid_events, "teaser_id", "country", "device_type"
    ).filter("impressions > 0")
    counts = materialize(
        event_counts.select("teaser_id", segment, "clicks", "impressions")
    )
    segments = counts.select("segment").distinct().limit(max_inline + 1).collect()
    if len(segments) <= max_inline:
        iterations = _iterate_with_inline_factors(
            counts, [row.segment for row in segments]
        )
    else:
        iterations = _iterate_with_joined_factors(counts)
    rate = (F.sum("clicks") / expr(_EXPOSURE_EXPR)).alias("adjusted_ctr")
    return (
        _run_until_converged(iterations, tolerance)
        .groupBy("teaser_id")
        .agg(*build_sum_aggregates("clicks", "impressions"), rate)
    )


def _iterate_with_inline_factors(counts: DataFrame, segments: list[str]) -> Passes:
    """Yield fitting iterations with the segment factors inlined as an array literal.

    Counts are partitioned by teaser and cached, so an iteration shuffles only one row per task and
    segment.
    """
    segment_indices = counts.sparkSession.range(1).select(
        posexplode(array_literal(segments, "string")).alias("number", "segment")
    )
    indexed_df = counts.join(broadcast(segment_indices), "segment").withColumn(
        "segment", col("number")
    )
    factors = np.ones(len(segments))

    def with_factors(df: DataFrame) -> DataFrame:
        factor_array = array_literal(factors.tolist(), "double")
        return df.withColumn("factor", get(factor_array, "segment"))

    with cached(
        indexed_df.repartition("teaser_id").sortWithinPartitions("teaser_id")
    ) as partitioned_df:
        while True:
            factor_updates = _refit_factors(
                with_factors(partitioned_df), NO_HOT_KEYS
            ).collect()
            _, impressions, old_factors, new_factors = (
                np.array(sorted(factor_updates)).reshape(-1, 4).T
            )
            factors = new_factors * impressions.sum() / (new_factors @ impressions)
            yield with_factors(indexed_df), np.abs(factors / old_factors - 1).max(
                initial=0
            )


def _iterate_with_joined_factors(counts: DataFrame) -> Passes:
    hot_teasers, hot_segments = (
        find_hot_keys(counts, [key]) for key in ("teaser_id", "segment")
    )
    weighted_df = counts.withColumn("factor", lit(1.0))
    while True:
        factor_updates = write_through(_refit_factors(weighted_df, hot_teasers))
        mean, *ratios = factor_updates.selectExpr(
            "sum(new * impressions) / sum(impressions)",
            "min(new / old)",
            "max(new / old)",
        ).first()
        factors = factor_updates.select("segment", (col("new") / mean).alias("factor"))
        weighted_df = salted_join(
            counts, factors, ["segment"], ["teaser_id"], hot=hot_segments
        )
        yield weighted_df, max(abs(ratio / mean - 1) for ratio in ratios)


def _refit_factors(weighted_df: DataFrame, hot_teasers: HotKeys) -> DataFrame:
    """Return each segment's impressions, ``old`` factor and unnormalised ``new`` factor."""
    totals = {"teaser_clicks": F.sum("clicks"), "exposure": expr(_EXPOSURE_EXPR)}
    expected_clicks = expr("sum(teaser_clicks / exposure * impressions)")
    return (
        with_totals(weighted_df, ["teaser_id"], totals, hot_teasers)
        .groupBy("segment")
        .agg(
            F.sum("impressions").alias("impressions"),
            F.max("factor").alias("old"),
            ((F.sum("clicks") + 1) / (expected_clicks + 1)).alias("new"),
        )
    )


def _run_until_converged(iterations: Passes, tolerance: float) -> DataFrame:
    """Iterate until the estimated remaining error is below ``tolerance``.

    Deltas shrink geometrically, so the ratio of consecutive deltas gives that estimate.
    """
    try:
        for (_, prev_delta), (weighted_df, delta) in islice(
            pairwise(iterations), MAX_PASSES
        ):
            if delta < 1e-13 or delta * delta < tolerance * (prev_delta - delta):
                return weighted_df
    finally:
        iterations.close()
    raise RuntimeError(f"the segment factors did not settle in {MAX_PASSES} passes")
