"""Significance tests on valid interim messages, for comparison with the winner rule."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    col,
    count,
    exp,
    explode,
    expr,
    get,
    greatest,
    lit,
    log,
    max_by,
    size,
    try_divide,
    when,
    zeroifnull,
)

from clickgauge.functions.statistics import (
    MIN_P_VALUE,
    chi_square_p_value,
    two_proportion_z,
    two_sided_p_value,
)
from clickgauge.functions.verdicts import (
    DEFAULT_THRESHOLD,
    sort_by_ctr_desc,
    entry_ctr,
    is_clear_winner,
    total_views,
)
from clickgauge.operators.frames import with_pushdown_barrier


def compute_leader_significance(
    messages: DataFrame, alpha: float = 0.05, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Run a z-test on the two highest-CTR variants with views in each test's latest message."""
    viewed_variants = F.filter("variants", lambda entry: entry["views"] > 0)
    leader = get("ranked", 0)
    runner_up = get("ranked", 1)
    z_score = two_proportion_z(
        leader["clicks"], leader["views"], runner_up["clicks"], runner_up["views"]
    )
    return (
        with_pushdown_barrier(
            _get_latest_variants(messages), ranked=sort_by_ctr_desc(viewed_variants)
        )
        .filter(size("ranked") >= 2)
        .withColumn("z_score", zeroifnull(z_score))
        .withColumn("p_value", two_sided_p_value(col("z_score")))
        .select(
            "test_id",
            leader["id"].alias("leader_variant"),
            runner_up["id"].alias("runner_up_variant"),
            "z_score",
            "p_value",
            (col("p_value") < alpha).alias("significant"),
            is_clear_winner(entry_ctr(leader), entry_ctr(runner_up), threshold).alias(
                "rule_winner"
            ),
        )
    )


def detect_sample_ratio_mismatch(
    messages: DataFrame, alpha: float = 0.001
) -> DataFrame:
    """Run a chi-square test for an even split of views in each test's latest message."""
    expected_views = col("total_views") / col("variant_count")
    sum_of_squares = aggregate(
        "variants.views",
        lit(0.0),
        lambda acc, views: acc + F.pow(views - expected_views, 2),
    )
    return (
        _get_latest_variants(messages)
        .withColumn("variant_count", size("variants"))
        .withColumn("total_views", total_views(col("variants")))
        .filter("variant_count >= 2 AND total_views > 0")
        .withColumn("chi_square", sum_of_squares / expected_views)
        .drop("variants")
        .withColumn(
            "p_value", chi_square_p_value(col("chi_square"), col("variant_count") - 1)
        )
        .withColumn("mismatch", col("p_value") < alpha)
    )


def compute_sequential_p_values(
    messages: DataFrame, alpha: float = 0.05, effect_variance: float = 0.0001
) -> DataFrame:
    """Compute always-valid p-values for each challenger against the control (lowest variant id).

    Uses the mixture sequential probability ratio test (mSPRT) of Johari et al. (2017), with a
    normal prior of variance ``effect_variance`` on the CTR difference. The likelihood ratio is
    kept in log space because it would quickly overflow a double.
    """
    control = col("control")
    ctr = entry_ctr(col("variant"))
    control_ctr = entry_ctr(control)
    comparisons = (
        messages.select(
            "test_id", "seq", "variants", array_min("variants").alias("control")
        )
        .select("test_id", "seq", "control", explode("variants").alias("variant"))
        .filter("variant.id != control.id")
        .withColumns(
            {
                "difference": ctr - control_ctr,
                "variance": try_divide(ctr * (1 - ctr), "variant.views")
                + try_divide(control_ctr * (1 - control_ctr), "control.views"),
            }
        )
        .filter("variance > 0")
    )
    difference = col("difference")
    variance = col("variance")
    mixture_variance = variance + effect_variance
    log_likelihood_ratio = (
        log(variance / mixture_variance)
        + effect_variance * difference * difference / (variance * mixture_variance)
    ) / 2
    can_stop = col("log_evidence") >= -math.log(alpha)
    p_value = exp(-greatest(F.max("log_evidence"), lit(0.0)))
    return (
        comparisons.withColumn("log_evidence", log_likelihood_ratio)
        .groupBy(
            "test_id",
            control["id"].alias("control_id"),
            expr("variant.id AS variant_id"),
        )
        .agg(
            count("*").alias("looks"),
            greatest(p_value, lit(MIN_P_VALUE)).alias("p_value"),
            F.min(when(can_stop, col("seq"))).alias("stop_seq"),
        )
    )


def _get_latest_variants(messages: DataFrame) -> DataFrame:
    return messages.groupBy("test_id").agg(max_by("variants", "seq").alias("variants"))
