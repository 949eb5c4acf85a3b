"""Streaming jobs for decoded test messages. Batches must be processed in arrival order."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit, max_by, timestamp_micros
from pyspark.sql.streaming import StreamingQuery

from clickgauge import schemas
from clickgauge.functions.times import to_micros, micros_between, time_bucket
from clickgauge.functions.verdicts import DEFAULT_THRESHOLD
from clickgauge.jobs.state import BY_TEST
from clickgauge.operators.experiments.history import detect_winner_changes
from clickgauge.operators.experiments.verdicts import evaluate_messages
from clickgauge.operators.frames import cached, filter_not_null
from clickgauge.sources.store import Commit, Store, Table
from clickgauge.streaming.sink import Sink, advance_max_event_time
from clickgauge.workspace import materialize

INACTIVITY_TIMEOUT = timedelta(hours=2)

CURRENT_VERDICTS = Table(
    "verdicts", "test_id string, winner_variant bigint", ("test_id",), BY_TEST
)
ALERTS = Table(
    "alerts",
    "seq bigint, test_id string, old_winner bigint, new_winner bigint, change_type string",
)
DISTINCT_MESSAGES = Table("messages", schemas.MESSAGES)
LIVE_TESTS = Table("live_tests", "test_id string, silent_since timestamp")
INACTIVITY_PERIODS = Table(
    "silences",
    f"{LIVE_TESTS.schema}, resumed_at timestamp",
    ("test_id", "silent_since"),
    BY_TEST,
)


def alert_on_winner_changes(
    messages: DataFrame,
    sink: Sink,
    stored_results: DataFrame | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> StreamingQuery:
    """Append an alert whenever a test's winner changes, starting from ``stored_results``."""
    with Store(messages.sparkSession, sink.target).commit() as seed_commit:
        if stored_results is not None and not seed_commit.folders(CURRENT_VERDICTS):
            seed_commit.replace(CURRENT_VERDICTS, stored_results)

    def emit_alerts(commit: Commit, batch_verdicts: DataFrame) -> None:
        with cached(batch_verdicts):
            current_verdicts = commit.lookup(CURRENT_VERDICTS, batch_verdicts)
            alerts = materialize(
                detect_winner_changes(batch_verdicts, current_verdicts)
            )
        commit.append(ALERTS, alerts)
        latest_winner = max_by("new_winner", "seq").alias("winner_variant")
        commit.upsert(CURRENT_VERDICTS, alerts.groupBy("test_id").agg(latest_winner))

    verdicts = evaluate_messages(messages, threshold).select(
        "test_id", "seq", "winner_variant"
    )
    return sink.start(verdicts, emit_alerts)


def log_distinct_messages(messages: DataFrame, sink: Sink) -> StreamingQuery:
    """Deduplicate by message id, appending each first delivery and every message without an id.

    ``dropDuplicates`` would shuffle all duplicates in a batch to one task and keep an arbitrary one.
    Instead, Spark's state holds the minimum ``seq`` per id, and only that delivery is kept.
    """
    with_id = filter_not_null(messages, "message_id")
    min_seq_per_id = with_id.groupBy("message_id").agg(F.min("seq").alias("first"))

    def append_deduplicated(commit: Commit, batch: DataFrame) -> None:
        with cached(batch):
            deliveries = filter_not_null(batch, "seq")
            first_seqs = filter_not_null(batch, "first").select(
                col("first").alias("seq")
            )
            without_id = deliveries.filter(col("message_id").isNull())
            deduplicated = deliveries.join(first_seqs, "seq", "left_semi").unionByName(
                without_id
            )
            commit.append(DISTINCT_MESSAGES, deduplicated)

    combined = messages.unionByName(min_seq_per_id, allowMissingColumns=True)
    return sink.start(combined, append_deduplicated, stateful=True)


def track_silences(
    messages: DataFrame, sink: Sink, limit: timedelta = INACTIVITY_TIMEOUT
) -> StreamingQuery:
    """Record when a test is inactive for longer than ``limit``, and when it resumes.

    The current time is the latest ``received_at`` of any message. Tests with a message within
    ``limit`` of it are kept in ``LIVE_TESTS``; the others have an open inactivity period.
    """

    def update_inactivity(commit: Commit, batch: DataFrame) -> None:
        max_received_micros = advance_max_event_time(commit, batch, "received_at")
        if max_received_micros is None:
            return
        batch_activity = filter_not_null(batch, "test_id")
        open_periods = commit.lookup(
            INACTIVITY_PERIODS, batch_activity, ["test_id"]
        ).filter("resumed_at IS NULL")
        activity = batch_activity.union(commit.read(LIVE_TESTS)).union(
            open_periods.drop("resumed_at")
        )
        gap_end = coalesce("resumed_at", timestamp_micros(lit(max_received_micros)))
        exceeds_limit = micros_between("silent_since", gap_end) > to_micros(limit)
        gaps = materialize(_find_activity_gaps(activity, limit))
        commit.upsert(INACTIVITY_PERIODS, gaps.filter(exceeds_limit))
        commit.replace(
            LIVE_TESTS, gaps.filter(col("resumed_at").isNull() & ~exceeds_limit)
        )

    return sink.start(messages.select("test_id", "received_at"), update_inactivity)


def _find_activity_gaps(activity: DataFrame, limit: timedelta) -> DataFrame:
    """Find each test's gaps between time buckets. Gaps within a bucket cannot exceed ``limit``."""
    next_start = lead("first").over(Window.partitionBy("test_id").orderBy("first"))
    return (
        activity.groupBy("test_id", time_bucket("received_at", limit))
        .agg(
            F.min("received_at").alias("first"),
            F.max("received_at").alias("silent_since"),
        )
        .select("test_id", "silent_since", next_start.alias("resumed_at"))
    )
