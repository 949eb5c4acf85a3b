"""Tests for restarts, failures and out-of-order data in the streaming jobs."""

from __future__ import annotations

import os
from dataclasses import replace
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import xxhash64

from clickgauge import schemas
from clickgauge.plans import streams_sql
from clickgauge.plans.scratch import replay_table
from clickgauge.sources import tables
from clickgauge.sources.files import Folder
from clickgauge.sources.store import Version
from clickgauge.streaming import events, messages
from clickgauge.streaming.sink import Sink
from tests.builders import at, make_event, make_df, message
from tests.comparing import assert_matches_sql, records_read, records_shuffled, rows


@pytest.fixture
def sink(tmp_path) -> Sink:
    return Sink(str(tmp_path / "store"), str(tmp_path / "checkpoint"))


@pytest.fixture
def deliver(spark, tmp_path, sink):
    """Append rows to the source directory and run a job until all available input is processed."""

    def run(job, schema, records, target_sink=sink):
        source_dir = str(tmp_path / "inbox")
        if records:
            make_df(spark, schema, records).coalesce(1).write.mode("append").parquet(
                source_dir
            )
        job(
            tables.stream_parquet(spark, source_dir, schema), target_sink
        ).awaitTermination()

    return run


def inject_failure(*_):
    raise OSError("failure made up for the test")


def test_batch_retry_after_commit_is_idempotent(deliver, store, monkeypatch):
    job = messages.log_distinct_messages
    first_batch = [message(1, message_id="m"), message(2)]
    original_publish = Folder.publish_text
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(
            Folder,
            "publish_text",
            lambda *args: inject_failure(original_publish(*args)),
        )
        deliver(job, schemas.MESSAGES, first_batch)
    deliver(
        job, schemas.MESSAGES, [message(3, message_id="m"), message(4, message_id="n")]
    )
    assert rows(store.read(messages.DISTINCT_MESSAGES), "seq") == [(1,), (2,), (4,)]


def test_sink_rejects_different_checkpoint_for_same_target(deliver, sink, tmp_path):
    deliver(events.close_hours, schemas.LOGGED_EVENTS, [(*make_event(), at())])
    other_sink = replace(sink, checkpoint=str(tmp_path / "other"))
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        deliver(events.close_hours, schemas.LOGGED_EVENTS, [], other_sink)


def test_inactivity_period_is_recorded_while_open_and_closed_later(deliver, store):
    def ingest_message(test_id, **offset):
        record = message(0, test_id=test_id, received_at=at(**offset))
        deliver(messages.track_silences, schemas.MESSAGES, [record])
        return rows(store.read(messages.INACTIVITY_PERIODS))

    assert ingest_message("t") == []
    assert ingest_message(None, hours=2) == []
    assert ingest_message(None, hours=2, microseconds=1) == [("t", at(), None)]
    assert ingest_message("t", hours=3) == [("t", at(), at(hours=3))]


def test_closed_hours_are_final_and_no_events_are_dropped(deliver, store):
    def ingest_events(logged_at, *event_times):
        records = [(*make_event(time=time), logged_at) for time in event_times]
        deliver(events.close_hours, schemas.LOGGED_EVENTS, records)
        return rows(
            events.get_hourly_counts_by_status(store.latest()),
            "hour_start",
            "status",
            "impressions",
        )

    # One device's clock is skewed 900 days ahead, but its event time is still before wall-clock time.
    early_row = (at(days=900), "early", 1)
    assert ingest_events(at(minutes=1), at(), at(days=900)) == [
        (at(), "open", 1),
        early_row,
    ]
    assert ingest_events(at(hours=2, minutes=59), at(minutes=30)) == [
        (at(), "open", 2),
        early_row,
    ]
    closed_row = (at(), "closed", 2)
    open_row = (at(hours=3), "open", 1)
    assert ingest_events(at(hours=3), at(hours=3)) == [closed_row, open_row, early_row]
    # A late-arriving file cannot reopen a closed hour, even if its events were logged on time.
    final_counts = ingest_events(at(minutes=5), at(), at(), None)
    assert final_counts == [
        (None, "late", 1),
        closed_row,
        (at(), "late", 2),
        open_row,
        early_row,
    ]


@pytest.mark.parametrize(
    ("job", "read", "statement"),
    [
        (
            events.maintain_hourly_ctr,
            partial(Version.read, table=events.HOURLY_CTR),
            "STREAM_HOURLY_CTR",
        ),
        (
            events.maintain_leaderboard,
            partial(Version.read, table=events.LEADERBOARD),
            "STREAM_TRENDING_TEASERS",
        ),
        (
            events.label_impression_outcomes,
            events.impression_outcomes,
            "STREAM_IMPRESSION_OUTCOMES",
        ),
    ],
)
def test_handles_out_of_order_events(spark, awkward_data, job, read, statement):
    events_df = tables.user_events(spark, awkward_data)
    version = replay_table(events_df, xxhash64(*events_df.columns), job)
    assert version.number > 1
    assert_matches_sql(read(version), getattr(streams_sql, statement), awkward_data)


def test_late_click_reads_only_its_day_partition(spark, deliver, store):
    impressions = [
        make_event(time=at(days=n % 20, hours=12), user=n) for n in range(4_000)
    ]
    deliver(events.label_impression_outcomes, schemas.USER_EVENTS, impressions)
    late_click_df = make_df(
        spark,
        schemas.USER_EVENTS,
        [make_event("click", at(hours=12, minutes=5), user=0)],
    )
    with store.commit() as commit:
        assert (
            records_read(spark, partial(events.label_batch, commit, late_click_df))
            < len(impressions) / 10
        )
    assert rows(
        events.impression_outcomes(store.latest()).filter("clicked"), "user_id"
    ) == [(0,)]


@pytest.mark.parametrize(
    ("measure", "per_event"), [(records_read, 2), (records_shuffled, 3)]
)
def test_batch_is_scanned_twice_and_lookups_skip_days_far_from_stored_partitions(
    spark, store, tmp_path, measure, per_event
):
    impressions = [
        make_event(time=at(days=n % 40, hours=12), user=n) for n in range(4_000)
    ]
    make_df(spark, schemas.USER_EVENTS, impressions).write.parquet(
        str(tmp_path / "batch")
    )
    batch_df = tables.read_parquet(spark, str(tmp_path / "batch"), schemas.USER_EVENTS)
    early_click_df = make_df(
        spark,
        schemas.USER_EVENTS,
        [make_event("click", at(hours=12, minutes=5), user=0)],
    )
    with store.commit() as commit:
        events.label_batch(commit, early_click_df)
        record_count = measure(spark, partial(events.label_batch, commit, batch_df))
    assert record_count / len(impressions) == pytest.approx(per_event, 0.1)
    assert rows(
        events.impression_outcomes(store.latest()).filter("clicked"), "user_id"
    ) == [(0,)]


@pytest.mark.parametrize(
    "window", [timedelta(minutes=30), timedelta(hours=49)], ids=str
)
def test_labeling_matches_across_days_and_ignores_nulls_and_duplicates(
    spark, store, window
):
    shown_at = at(minutes=-10)
    clicked_at = at(minutes=-10) + window
    invalid_events = [
        make_event(user=None),
        make_event("click", teaser=None),
        make_event(time=None),
        make_event(None),
    ]
    batches = [
        [make_event(time=shown_at)] * 2 + invalid_events,
        [],
        [make_event("click", clicked_at)] * 2
        + [make_event("click", clicked_at + timedelta(days=9), user=2)],
        [
            make_event(time=shown_at + timedelta(days=9), user=2),
            make_event(time=shown_at),
        ],
    ]
    for batch in batches:
        with store.commit() as commit:
            events.label_batch(
                commit, make_df(spark, schemas.USER_EVENTS, batch), window
            )
    assert rows(store.read(events.IMPRESSION_LABELS)) == [
        (1, 1, shown_at, None),
        (1, 1, shown_at, clicked_at),
        (2, 1, shown_at + timedelta(days=9), clicked_at + timedelta(days=9)),
    ]
