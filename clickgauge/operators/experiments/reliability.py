"""Reliability metrics for the winner rule and the opportunity cost of ignoring its verdicts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    col,
    count_distinct,
    count_if,
    equal_null,
    expr,
    greatest,
    inline,
    least,
    length,
    lit,
    map_from_arrays,
    max_by,
    min_by,
    pmod,
    rpad,
    struct,
    transform,
    try_add,
    try_element_at,
    when,
    zeroifnull,
)

from clickgauge.functions.times import utc_day
from clickgauge.functions.verdicts import (
    DEFAULT_THRESHOLD,
    entry_ctr,
    is_clear_winner,
    total_views,
)
from clickgauge.operators.clicklog.counts import (
    filter_clicks_and_impressions,
    is_click,
    is_impression,
)
from clickgauge.operators.experiments.verdicts import is_valid_message, with_verdict
from clickgauge.operators.frames import with_pushdown_barrier, filter_not_null
from clickgauge.operators.skew import salted_join

SWEEP_THRESHOLDS = (1.05, 1.1, 1.2, 1.3, 1.5, 2.0)


def threshold_sweep(
    evaluated_messages: DataFrame, thresholds: Sequence[float] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Count the messages and tests that would have a winner at each threshold, in one pass."""
    leader_ctr = col("leader_ctr")
    runner_up_ctr = col("runner_up_ctr")
    per_test = evaluated_messages.groupBy("test_id").agg(
        F.count("*").alias("messages"),
        max_by(leader_ctr, "seq").alias("leader_ctr"),
        max_by(runner_up_ctr, "seq").alias("runner_up_ctr"),
        array(
            *(
                count_if(is_clear_winner(leader_ctr, runner_up_ctr, t))
                for t in thresholds
            )
        ).alias("won"),
    )
    threshold_summaries = (
        struct(
            lit(threshold).cast("decimal(3,2)").alias("threshold"),
            zeroifnull(F.sum("messages")).alias("messages"),
            zeroifnull(F.sum(col("won")[i])).alias("messages_won"),
            F.count("*").alias("tests"),
            count_if(col("won")[i] > 0).alias("tests_ever_won"),
            count_if(is_clear_winner(leader_ctr, runner_up_ctr, threshold)).alias(
                "tests_won_now"
            ),
        )
        for i, threshold in enumerate(thresholds)
    )
    return per_test.agg(array(*threshold_summaries).alias("rows")).select(
        inline("rows")
    )


def evaluate_first_winners(evaluated_messages: DataFrame) -> DataFrame:
    """Report when each test first declared a winner and whether that verdict later changed."""
    decision = struct(
        "seq",
        "winner_variant",
        total_views(col("variants")).alias("views"),
        "received_at",
    )
    first_decisions = (
        filter_not_null(evaluated_messages, "winner_variant")
        .groupBy("test_id")
        .agg(F.min(decision).alias("call"))
    )
    verdicts = evaluated_messages.select("test_id", "seq", "winner_variant")
    is_after_decision = col("seq") > col("call.seq")
    matches_first_winner = equal_null("winner_variant", "call.winner_variant")
    outcome = (
        when(col("final_winner").isNull(), "withdrawn")
        .when(col("final_winner") != col("call.winner_variant"), "reversed")
        .when(col("wavered"), "regained")
        .otherwise("held")
    )
    return (
        salted_join(verdicts, first_decisions, ["test_id"], ["seq"])
        .groupBy("test_id", "call")
        .agg(
            count_if(~is_after_decision).alias("messages_to_call"),
            bool_or(is_after_decision & ~matches_first_winner).alias("wavered"),
            max_by("winner_variant", "seq").alias("final_winner"),
        )
        .select(
            "test_id",
            col("call.winner_variant").alias("first_winner"),
            "messages_to_call",
            col("call.views").alias("views_at_call"),
            col("call.received_at").alias("called_at"),
            "final_winner",
            outcome.alias("outcome"),
        )
    )


def compute_views_after_verdict(evaluated_messages: DataFrame) -> DataFrame:
    """Compute views and clicks lost to other variants since the final winner was first declared."""
    message = struct("seq", "leader_ctr", "variants")
    final_verdicts = (
        evaluated_messages.groupBy("test_id", "winner_variant")
        .agg(
            min_by(message, "seq").alias("first"), max_by(message, "seq").alias("last")
        )
        .groupBy("test_id")
        .agg(
            max_by(struct("winner_variant", "first", "last"), "last.seq").alias("final")
        )
        .select("test_id", "final.*")
    )
    decided_tests = with_pushdown_barrier(
        filter_not_null(final_verdicts, "winner_variant"),
        views_at_call=map_from_arrays("first.variants.id", "first.variants.views"),
    )

    def compute_regret(entry: Column) -> Column:
        views_at_decision = zeroifnull(try_element_at("views_at_call", entry["id"]))
        wasted_views = greatest(entry["views"] - views_at_decision, lit(0))
        lost_clicks = wasted_views * (col("last.leader_ctr") - entry_ctr(entry))
        return struct(wasted_views.alias("views"), lost_clicks.alias("clicks"))

    losing_variants = F.filter(
        "last.variants", lambda entry: entry["id"] != col("winner_variant")
    )
    return decided_tests.withColumn(
        "waste", transform(losing_variants, compute_regret)
    ).select(
        "test_id",
        "winner_variant",
        col("first.seq").alias("called_seq"),
        total_views(col("waste")).alias("wasted_views"),
        aggregate("waste.clicks", lit(0.0), try_add).alias("lost_clicks"),
    )


def evaluate_aa_tests(
    events: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Run a daily A/A test per teaser, split by user id parity. Any winner is a false positive."""
    arms = (0, 1)
    user_arm = pmod("user_id", lit(2))
    count_aggs = {
        f"{name}_{arm}": count_if(condition & (user_arm == arm))
        for arm in arms
        for name, condition in (("views", is_impression()), ("clicks", is_click()))
    }
    cumulative_window = Window.partitionBy("teaser_id").orderBy("report_day")
    totals = (
        filter_clicks_and_impressions(events, "user_id", "teaser_id", "event_time")
        .groupBy("teaser_id", utc_day("event_time").alias("report_day"))
        .agg(*(count.alias(name) for name, count in count_aggs.items()))
        .withColumns({name: F.sum(name).over(cumulative_window) for name in count_aggs})
    )
    entries = (
        expr(f"struct({arm}L AS id, clicks_{arm} AS clicks, views_{arm} AS views)")
        for arm in arms
    )
    messages = totals.withColumns(
        {"test_id": col("teaser_id"), "variants": array(*entries)}
    )
    return with_verdict(
        messages.withColumn("accepted", is_valid_message()), threshold
    ).select(
        *totals.columns,
        "accepted",
        when(col("accepted"), col("winner_variant")).alias("winner_variant"),
    )


def false_winner_rates(verdicts: DataFrame) -> DataFrame:
    """Compute the false positive rate of :func:`evaluate_aa_tests` by the smaller arm's views.

    ``views_from`` is the bucket's lower bound: 0, 1, 10, 100 and so on. The winner rule has no
    minimum sample size; these rates show what minimum it would need.
    """
    min_views = least("views_0", "views_1")
    power_of_ten = rpad(lit("1"), length(min_views.cast("string")), lit("0")).cast(
        "bigint"
    )
    return (
        verdicts.filter("accepted")
        .groupBy(least(power_of_ten, min_views).alias("views_from"))
        .agg(
            count_distinct("teaser_id").alias("tests"),
            F.count("*").alias("verdicts"),
            F.count("winner_variant").alias("false_winners"),
        )
        .withColumn("false_winner_share", col("false_winners") / col("verdicts"))
    )
