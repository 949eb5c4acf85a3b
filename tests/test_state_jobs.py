"""Test ingestion, replay, retirement and re-evaluation on a Parquet store."""

from __future__ import annotations

import json
import os

import pytest

from clickgauge.jobs import history
from clickgauge.plans import experiments_sql
from clickgauge.sources import tables
from tests.builders import at, message, messages, notifications, make_payload
from tests.comparing import assert_matches_sql, rows

CLOSE_RESULT_PAYLOAD = make_payload(
    (120, 5464), (160, 5470), (170, 5468), test_id="x", content_id="article"
)
DECIDED_PAYLOAD = make_payload(
    (320, 10464), (260, 10472), (209, 10468), test_id="x", msg_timestamp="2025-01-08"
)
OTHER_TEST_PAYLOAD = make_payload(
    (400, 20000), (403, 20001), test_id="y", note={"unknown": "field"}
)
OLDER_PAYLOAD = make_payload(
    (10, 100), (10, 100), test_id="x", msg_timestamp="2020-01-01"
)


def test_incremental_winner_history_matches_full_load(
    spark, store, awkward_data, exact_hot_keys
):
    messages_df = tables.messages(spark, awkward_data)
    for end_offset in (200, 450, 450, 900):
        history.update_winner_history(
            store, messages_df.filter(messages_df.seq < 2**60 + end_offset)
        )
    history_df = store.read(history.WINNER_HISTORY)
    assert_matches_sql(history_df, experiments_sql.WINNER_HISTORY, awkward_data)


def test_winner_history_handles_late_arriving_messages(spark, store):
    decided = ((9, 10), (1, 10))
    tied = ((1, 10), (1, 10))
    on_time = [
        message(1, *decided),
        message(4, *decided),
        message(5, *tied, test_id="untouched"),
    ]
    late = [message(2, *tied), message(3, *decided, test_id="new")]
    for batch in (on_time, on_time + late, [*late, message(6, *decided)], []):
        history.update_winner_history(store, messages(spark, batch))
    assert rows(store.read(history.WINNER_HISTORY)) == [
        ("new", 1, 0, 1, at(minutes=3), None),
        ("t", 1, 0, 1, at(minutes=1), at(minutes=2)),
        ("t", 2, None, 1, at(minutes=2), at(minutes=4)),
        ("t", 3, 0, 2, at(minutes=4), None),
        ("untouched", 1, None, 1, at(minutes=5), None),
    ]
