"""Comparisons of challengers with the control, the variant with the lowest id in each test."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    min_by,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from clickgauge.functions.rates import variant_ctr
from clickgauge.functions.statistics import Z_95, two_proportion_z, two_sided_p_value
from clickgauge.functions.verdicts import (
    DEFAULT_THRESHOLD,
    validate_threshold,
    has_valid_counts,
)
from clickgauge.operators.frames import build_sum_aggregates
from clickgauge.operators.skew import (
    Running,
    salted_join,
    with_running_aggregates,
    make_global_hot_key,
    with_key_totals,
)
from clickgauge.workspace import materialize

# (1.96 + 0.84) squared: a two-sided 5% significance level and 80% power.
_POWER_FACTOR = 7.85
_MAX_PLANNED_CTR = 0.8


def sound_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the key and count columns of snapshots with valid counts."""
    counts = snapshots.select("test_id", "variant_id", "impressions", "clicks")
    return counts.filter(has_valid_counts(col("clicks"), col("impressions")))


def join_control_variant(snapshots: DataFrame) -> DataFrame:
    """Return each challenger with the id and counts of its control."""
    control_aggs = {
        "control_id": F.min("variant_id"),
        "control_impressions": min_by("impressions", "variant_id"),
        "control_clicks": min_by("clicks", "variant_id"),
    }
    paired = with_key_totals(sound_snapshots(snapshots), ["test_id"], control_aggs)
    return paired.filter("variant_id != control_id")


def compute_lift(
    snapshots: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute each challenger-to-control CTR ratio with a 95% log-scale confidence interval."""
    both_have_clicks = expr("clicks > 0 AND control_clicks > 0")
    margin = Z_95 * expr(
        "sqrt((1 / clicks - 1 / impressions) + (1 / control_clicks - 1 / control_impressions))"
    )
    return (
        join_control_variant(snapshots)
        .select(
            "test_id",
            "variant_id",
            "control_id",
            variant_ctr(col("clicks"), col("impressions")).alias("ctr"),
            variant_ctr(col("control_clicks"), col("control_impressions")).alias(
                "control_ctr"
            ),
            when(both_have_clicks, margin).alias("margin"),
        )
        .withColumn("ctr_ratio", try_divide("ctr", "control_ctr"))
        .withColumn("ratio_low", col("ctr_ratio") * exp(-col("margin")))
        .withColumn("ratio_high", col("ctr_ratio") * exp("margin"))
        .withColumn(
            "clears_threshold", coalesce(col("ratio_low") >= threshold, lit(False))
        )
        .drop("margin")
    )


def compute_novelty_effect(increments: DataFrame) -> DataFrame:
    """Compare each challenger-to-control CTR ratio on the first day with the ratio afterwards.

    ``increments`` holds daily deltas. Returns one row per challenger. A ratio is null if the two
    variants started on different days, either has no views or invalid counts, or the control has
    no clicks. ``z_score`` tests the change in the log ratio; if any of its four click counts is
    zero, a continuity correction of 0.5 is added to all. ``wears_off`` is true if the challenger
    leads on the first day and its ratio is significantly lower afterwards.
    """
    key_cols = ("test_id", "variant_id")
    first_day = F.min(struct("report_day", "clicks", "views")).alias("first")
    variants = materialize(
        increments.groupBy(*key_cols)
        .agg(first_day, *build_sum_aggregates("clicks", "views"))
        .selectExpr(
            *key_cols,
            """struct(variant_id, first.report_day, first.clicks AS c1, first.views AS n1,
                clicks - first.clicks AS c2, views - first.views AS n2) AS own""",
        )
    )
    arms = (col("own"), col("control"))
    period_counts = [(arm[f"c{n}"], arm[f"n{n}"]) for n in (1, 2) for arm in arms]
    same_start_day = expr("own.report_day = control.report_day")

    def compute_ratios(pseudocount: Column | int) -> tuple[Column, Column]:
        rates = [
            when(
                same_start_day & (n > 0) & has_valid_counts(c, n),
                (c + pseudocount) / (n + pseudocount),
            )
            for c, n in period_counts
        ]
        return try_divide(*rates[:2]), try_divide(*rates[2:])

    correction = when(
        least(*(clicks for clicks, _ in period_counts)) == 0, 0.5
    ).otherwise(0.0)
    (first_ratio, later_ratio), (first_corrected, later_corrected) = compute_ratios(
        0
    ), compute_ratios(correction)
    variance = sum(
        1 / (c + correction) - 1 / (n + correction) for c, n in period_counts
    )
    log_change = log(first_corrected / later_corrected)
    z_score = when(
        log_change.isNotNull(), zeroifnull(try_divide(log_change, sqrt(variance)))
    )
    return (
        with_key_totals(variants, ["test_id"], {"control": F.min("own")})
        .filter("variant_id != control.variant_id")
        .select(
            *key_cols,
            col("control.variant_id").alias("control_id"),
            first_ratio.alias("first_day_ratio"),
            later_ratio.alias("later_ratio"),
            z_score.alias("z_score"),
            coalesce((first_corrected > 1) & (z_score >= Z_95), lit(False)).alias(
                "wears_off"
            ),
        )
    )


def compute_q_values(snapshots: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Compute Benjamini-Hochberg q-values across all challenger-control comparisons.

    The procedure needs a global ranking of p-values. Ties are grouped into one row and the
    descending scan is split into ranges, so no single task holds the whole ranking.
    """
    count_cols = ("clicks", "impressions", "control_clicks", "control_impressions")
    p_value = two_sided_p_value(zeroifnull(two_proportion_z(*map(col, count_cols))))
    comparisons = materialize(
        join_control_variant(snapshots.filter("impressions > 0")).select(
            "test_id", "variant_id", "control_id", p_value.alias("p_value")
        )
    )
    p_value_counts = materialize(comparisons.groupBy("p_value").count())
    total_count, distinct_count = p_value_counts.agg(
        zeroifnull(F.sum("count")), count("*")
    ).first()

    def accumulate_desc(df: DataFrame, **aggs: Running) -> DataFrame:
        return with_running_aggregates(
            df, [], [-col("p_value")], aggs, make_global_hot_key(distinct_count)
        )

    ranked = accumulate_desc(p_value_counts, higher=Running(F.sum, col("count")))
    scaled = materialize(
        ranked.withColumn(
            "scaled",
            col("p_value") * total_count / (total_count - zeroifnull("higher")),
        )
    )
    q_values = accumulate_desc(
        scaled, least_above=Running(F.min, col("scaled"))
    ).select("p_value", least("scaled", "least_above").alias("q_value"))
    return salted_join(
        comparisons, q_values, ["p_value"], ["test_id", "variant_id"]
    ).select(
        *comparisons.columns, "q_value", (col("q_value") <= alpha).alias("discovered")
    )


def estimate_required_views(
    results: DataFrame, snapshots: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Estimate the views per variant undecided tests need to detect a lift of ``threshold``."""
    base_ctr = col("pooled_ctr")
    target_ctr = validate_threshold(threshold) * base_ctr
    required_views = (
        _POWER_FACTOR
        * (base_ctr * (1 - base_ctr) + target_ctr * (1 - target_ctr))
        / F.pow(target_ctr - base_ctr, 2)
    )
    totals = {
        f"all_{c}": F.sum(col(c).cast("double")) for c in ("clicks", "impressions")
    }
    totals["variants"] = count("*")
    shortfall = greatest(col("required_views") - col("impressions"), lit(0.0))
    return (
        with_key_totals(sound_snapshots(snapshots), ["test_id"], totals)
        .withColumn("pooled_ctr", try_divide("all_clicks", "all_impressions"))
        .filter("variants >= 2")
        .filter((base_ctr > 0) & (base_ctr <= _MAX_PLANNED_CTR) & (target_ctr < 1))
        .withColumn("required_views", required_views)
        .groupBy("test_id", "pooled_ctr", "required_views")
        .agg(
            F.min("impressions").alias("least_views"),
            F.sum(shortfall).alias("missing_views"),
        )
        .join(results.filter(col("winner_variant").isNull()), "test_id", "left_semi")
        .withColumn("enough", col("least_views") >= col("required_views"))
    )
