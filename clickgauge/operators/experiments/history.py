"""Winner history, daily increments and delivery metrics for A/B tests.

``messages`` holds valid messages; ``evaluated_messages`` also includes their verdict columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    expr,
    greatest,
    inline,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from clickgauge.functions.rates import variant_ctr
from clickgauge.functions.times import seconds_between, utc_day
from clickgauge.operators.frames import filter_not_null
from clickgauge.operators.skew import (
    HotKeys,
    Running,
    find_hot_keys,
    with_running_aggregates,
)

_MIN_SEQ = -(2**63)
_MAX_SEQ = 2**63 - 1


def detect_winner_changes(
    evaluated_messages: DataFrame, previous_winners: DataFrame
) -> DataFrame:
    """Return the messages that declare, withdraw or switch their test's winner.

    ``previous_winners`` holds each test's ``winner_variant`` before these messages.
    """
    columns = ("test_id", "seq", "winner_variant")
    initial_state = previous_winners.withColumn("seq", lit(None).cast("bigint")).select(
        *columns
    )
    sort_key = coalesce("seq", lit(_MIN_SEQ))
    transitions = with_running_aggregates(
        evaluated_messages.select(*columns).union(initial_state),
        ["test_id"],
        [sort_key],
        {"previous": Running(F.max, struct(sort_key, "winner_variant"))},
        hot=find_hot_keys(evaluated_messages, ["test_id"]),
    )
    old_winner = col("previous.winner_variant")
    new_winner = col("winner_variant")
    change_type = (
        when(old_winner.isNull(), "declared")
        .when(new_winner.isNull(), "withdrawn")
        .otherwise("switched")
    )
    return transitions.filter(
        col("seq").isNotNull() & ~old_winner.eqNullSafe(new_winner)
    ).select(
        "seq",
        "test_id",
        old_winner.alias("old_winner"),
        new_winner.alias("new_winner"),
        change_type.alias("change_type"),
    )


def build_winner_periods(
    evaluated_messages: DataFrame, open_periods: DataFrame
) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of messages with the same verdict.

    ``open_periods`` holds each test's latest period from earlier messages, if any. Each is
    prepended as one row weighted by its message count, and is returned extended or closed.
    """
    hot = find_hot_keys(evaluated_messages, ["test_id"])
    new_rows = evaluated_messages.selectExpr(
        "test_id",
        "seq",
        "winner_variant",
        "received_at",
        "1L AS messages",
        "1 AS periods",
    )
    initial_state = open_periods.select(
        "test_id",
        lit(_MIN_SEQ),
        "winner_variant",
        "valid_from",
        "messages",
        "period_no",
    )
    # Each boundary row (a run start or the end sentinel) produces the period for the preceding run.
    boundaries = with_running_aggregates(
        _find_run_boundaries(new_rows.union(initial_state), hot),
        ["test_id"],
        [col("seq")],
        {
            "run": Running(
                F.max, struct("seq", "winner_variant", "received_at", "before")
            ),
            "period_no": Running(F.sum, col("periods")),
        },
        hot=hot,
    )
    return filter_not_null(boundaries, "run").select(
        "test_id",
        col("period_no").cast("int"),
        "run.winner_variant",
        (col("before") - zeroifnull("run.before")).alias("messages"),
        col("run.received_at").alias("valid_from"),
        col("received_at").alias("valid_to"),
    )


def compute_daily_status(evaluated_messages: DataFrame) -> DataFrame:
    """Count active, new, known and decided tests at the end of each day with messages.

    Both windows run over daily aggregates, so their size is bounded by the number of days.
    """
    verdict = struct(
        "seq", col("winner_variant").isNotNull().cast("int").alias("decided")
    )
    test_window = Window.partitionBy("test_id").orderBy("status_day")
    cumulative_window = Window.orderBy("status_day")
    return (
        evaluated_messages.groupBy(
            "test_id", utc_day("received_at").alias("status_day")
        )
        .agg(F.max(verdict).alias("last"))
        .withColumn("decided", F.max("last").over(test_window)["decided"])
        .withColumn("decided_before", F.lag("decided").over(test_window))
        .groupBy("status_day")
        .agg(
            count("*").alias("active_tests"),
            count_if(col("decided_before").isNull()).alias("new_tests"),
            F.sum(col("decided") - zeroifnull("decided_before")).alias("newly_decided"),
        )
        .select(
            "status_day",
            "active_tests",
            "new_tests",
            F.sum("new_tests").over(cumulative_window).alias("known_tests"),
            F.sum("newly_decided").over(cumulative_window).alias("decided_tests"),
        )
    )


def compute_daily_increments(messages: DataFrame) -> DataFrame:
    """Compute daily view and click deltas per variant, ordering messages by publisher timestamp.

    A decrease in either total is treated as a counter reset, and the new totals count in full.
    """
    reports = (
        filter_not_null(messages, "msg_timestamp")
        .select("test_id", "seq", "msg_timestamp", inline("variants"))
        .withColumnRenamed("id", "variant_id")
    )
    reports_with_previous = with_running_aggregates(
        reports,
        ["test_id", "variant_id"],
        [unix_micros("msg_timestamp"), col("seq")],
        {"previous": Running(F.max, struct("msg_timestamp", "seq", "views", "clicks"))},
    )
    is_reset = expr("views < previous.views OR clicks < previous.clicks")
    delta_aggs = (
        F.sum(col(name) - when(~is_reset, col(f"previous.{name}")).otherwise(0)).alias(
            name
        )
        for name in ("views", "clicks")
    )
    return (
        reports_with_previous.groupBy(
            "test_id", "variant_id", utc_day("msg_timestamp").alias("report_day")
        )
        .agg(*delta_aggs, count_if(is_reset).alias("restarts"))
        .withColumn("ctr", variant_ctr(col("clicks"), col("views")))
    )


def audit_deliveries(messages: DataFrame) -> DataFrame:
    """Count redelivered and out-of-order messages per test, and flag a stale last delivery."""
    deliveries = with_running_aggregates(
        messages.select("test_id", "seq", "message_id", "msg_timestamp"),
        ["test_id"],
        [col("seq")],
        {"newest_before": Running(F.max, col("msg_timestamp"))},
    )
    lateness = greatest(seconds_between("msg_timestamp", "newest_before"), lit(0.0))
    return deliveries.groupBy("test_id").agg(
        count("*").alias("deliveries"),
        (count("message_id") - count_distinct("message_id")).alias("redeliveries"),
        count_if(lateness > 0).alias("out_of_order"),
        F.max(lateness).alias("max_setback_seconds"),
        max_by(lateness > 0, "seq").alias("ends_stale"),
    )


def compute_delivery_lag(messages: DataFrame) -> DataFrame:
    """Count messages per UTC arrival day, bucketed by lag from ``msg_timestamp`` to arrival."""
    lag = seconds_between("msg_timestamp", "received_at")
    lag_buckets = {
        "untimed": lag.isNull(),
        "ahead_of_clock": lag < 0,
        "within_minute": lag.between(0, 60),
        "within_hour": (lag > 60) & (lag <= 3600),
        "later": lag > 3600,
    }
    return messages.groupBy(utc_day("received_at").alias("feed_day")).agg(
        count("*").alias("messages"),
        *(count_if(condition).alias(name) for name, condition in lag_buckets.items()),
        F.max(lag).alias("max_lag_seconds"),
    )


def _find_run_boundaries(verdicts: DataFrame, hot: HotKeys) -> DataFrame:
    """Return run start rows and an end sentinel per test; ``before`` counts preceding messages."""
    running_counts = with_running_aggregates(
        verdicts,
        ["test_id"],
        [col("seq")],
        {
            "previous": Running(F.max, struct("seq", "winner_variant")),
            "before": Running(F.sum, col("messages")),
        },
        hot=hot,
    )
    run_starts = running_counts.filter(
        col("previous").isNull()
        | ~equal_null("previous.winner_variant", "winner_variant")
    )
    end_sentinels = verdicts.groupBy("test_id").agg(
        lit(_MAX_SEQ).alias("seq"), F.sum("messages").alias("before")
    )
    return run_starts.drop("previous", "messages").unionByName(
        end_sentinels, allowMissingColumns=True
    )
