"""Sampling and bootstrap estimates of click-through rate.

Random values are derived from a hash of the seed and a row key, so results are deterministic
regardless of partitioning or task retries.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    least,
    lit,
    rint,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    when,
    xxhash64,
)

from clickgauge.operators.clicklog.audience import count_events_per_user
from clickgauge.operators.clicklog.counts import (
    filter_clicks_and_impressions,
    count_events,
    with_exact_ctr,
)
from clickgauge.operators.frames import array_literal
from clickgauge.operators.skew import get_shuffle_partitions

DEFAULT_SEED = 42

_RESAMPLES_PER_TASK = 128
# Maximum number of users with identical counts that share one Poisson draw.
_USERS_PER_DRAW = 16
# Upper bound on a Poisson draw generated from a 53-bit uniform value.
_MAX_POISSON_DRAW = 63


def estimate_country_ctr(
    events: DataFrame, row_id: Column, fraction: float = 0.1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate counts and CTR per country by sampling rows with probability ``fraction``.

    ``row_id`` must be unique even across duplicate rows, e.g. the row's position in its file.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"the fraction must be above 0 and at most 1, not {fraction}")
    sample = filter_clicks_and_impressions(events).filter(
        _hash_to_uniform(seed, row_id) < fraction
    )
    scaled_counts = {
        c: rint(col(c) / fraction).cast("bigint") for c in ("clicks", "impressions")
    }
    return with_exact_ctr(count_events(sample, "country").withColumns(scaled_counts))


def compute_bootstrap_intervals(
    events: DataFrame, resamples: int = 2000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute a 95% confidence interval for each teaser's CTR by resampling users.

    Uses the Poisson bootstrap: each user gets a Poisson(1) weight in each resample. Users with
    identical counts are interchangeable, so m of them need only one Poisson(m) draw. When one user
    dominates a teaser, a few hundred resamples are too few for stable interval bounds.
    """
    group_cols = ("teaser_id", "clicks", "impressions")
    user_groups = (
        count_events_per_user(events)
        .groupBy(*group_cols)
        .agg(count("*").alias("users"))
    )
    batch_offsets = sequence(lit(0), col("users") - 1, lit(_USERS_PER_DRAW))
    user_batches = user_groups.withColumn("first", explode(batch_offsets)).withColumn(
        "users", least(col("users") - col("first"), lit(_USERS_PER_DRAW))
    )
    # Resample 0 is the original data.
    is_observed = col("resample") == 0
    # Partition by teaser and block of resamples so each resample aggregates without another shuffle.
    block_starts = sequence(lit(0), lit(resamples), lit(_RESAMPLES_PER_TASK))
    block_end = least(col("block") + (_RESAMPLES_PER_TASK - 1), lit(resamples))
    replicated_batches = (
        user_batches.withColumn("block", explode(block_starts))
        .repartition(get_shuffle_partitions(events), "teaser_id", "block")
        .withColumn("resample", explode(sequence("block", block_end)))
    )
    resample_ctrs = (
        with_poisson_draw(
            replicated_batches,
            "users",
            _hash_to_uniform(seed, xxhash64(*group_cols, "first", "resample")),
        )
        .withColumn("weight", when(is_observed, col("users")).otherwise(col("drawn")))
        .groupBy("teaser_id", "block", "resample")
        .agg(
            F.sum("weight").alias("users"),
            expr("try_divide(sum(weight * clicks), sum(weight * impressions))").alias(
                "ctr"
            ),
        )
    )
    return (
        resample_ctrs.groupBy("teaser_id")
        .agg(
            F.max(when(is_observed, col("users"))).alias("users"),
            F.max(when(is_observed, col("ctr"))).alias("ctr"),
            sort_array(collect_list(when(~is_observed, col("ctr")))).alias("resampled"),
        )
        .filter(col("ctr").isNotNull())
        .withColumn("ctr_low", _quantile(col("resampled"), 0.025))
        .withColumn("ctr_high", _quantile(col("resampled"), 0.975))
        .drop("resampled")
    )


def with_poisson_draw(df: DataFrame, mean_col: str, uniform: Column) -> DataFrame:
    """Add ``drawn``, the exact Poisson quantile of ``uniform`` for an integer mean from 1 to 16.

    The quantile is found by a bitwise binary search over a precomputed CDF table.
    """
    means = np.arange(1, _USERS_PER_DRAW + 1)[:, None]
    pmf = np.hstack([np.exp(-means), means / np.arange(1, _MAX_POISSON_DRAW)]).cumprod(
        axis=1
    )
    cdf_table = array_literal(pmf.cumsum(axis=1).ravel().tolist(), "double")
    offset = (col(mean_col).cast("int") - 1) * _MAX_POISSON_DRAW
    df = df.withColumns({"level": uniform, "drawn": offset})
    for bit in reversed(range(_MAX_POISSON_DRAW.bit_length())):
        should_advance = get(cdf_table, col("drawn") + (2**bit - 1)) <= col("level")
        df = df.withColumn("drawn", col("drawn") + should_advance.cast("int") * 2**bit)
    return df.withColumn("drawn", col("drawn") - offset).drop("level")


def _quantile(sorted_values: Column, probability: float) -> Column:
    return get(sorted_values, rint(probability * (size(sorted_values) - 1)).cast("int"))


def _hash_to_uniform(seed: int, key: Column) -> Column:
    """Hash ``seed`` and ``key`` to a deterministic uniform value in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), key), 11) / 2**53
