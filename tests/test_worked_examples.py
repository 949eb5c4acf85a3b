"""Query tests on small tables with hand-calculated expected results."""

from __future__ import annotations

from datetime import date

import pytest

from clickgauge import schemas
from clickgauge.operators.clicklog import affinity
from clickgauge.plans import readers_sql
from clickgauge.plans.catalog import QUERIES
from clickgauge.sources.tables import user_events
from tests.builders import (
    at,
    make_event,
    make_df,
    message,
    make_payload,
    make_notification,
    make_events,
)
from tests.comparing import assert_matches_sql, rows

SCHEMAS = {
    "user_events": schemas.USER_EVENTS,
    "notifications": schemas.NOTIFICATIONS,
    "test_messages": schemas.MESSAGES,
    "ab_test_variant_snapshots": schemas.SNAPSHOTS,
}
FIRST_DAY = date(2022, 6, 1)
SECOND_DAY = date(2022, 6, 2)
TIED_COUNTS = ((1, 10), (1, 10))


@pytest.fixture
def answer(spark, tmp_path):
    """Run a query against a single input table and return the sorted rows."""

    def run(query_name: str, table: str, records: list[tuple]) -> list[tuple]:
        make_df(spark, SCHEMAS[table], records).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
        return rows(QUERIES[query_name](spark, str(tmp_path)))

    return run


def test_novelty(answer):
    def make_daily_messages(seq, test_id, first_day_counts, second_day_counts):
        return [
            message(seq + day, *counts, test_id=test_id, received_at=at(days=day))
            for day, counts in enumerate((first_day_counts, second_day_counts))
        ]

    messages = [
        *make_daily_messages(
            1, "dies", [(10, 1000), (30, 1000)], [(110, 11_000), (30, 11_000)]
        ),
        *make_daily_messages(
            3, "holds", [(10, 1000), (20, 1000)], [(20, 2000), (40, 2000), (5, 50)]
        ),
        *make_daily_messages(
            5, "unclicked", [(0, 100), (0, 100)], [(0, 200), (0, 200)]
        ),
    ]
    # z is ln((30.5 / 10.5) / (0.5 / 100.5)) = 6.370 divided by the standard error, sqrt(2.136).
    assert answer("variant_novelty", "test_messages", messages) == [
        ("dies", 1, 0, pytest.approx(3), 0, pytest.approx(4.359, abs=1e-3), True),
        ("holds", 1, 0, 2, 2, 0, False),
        ("holds", 2, 0, None, None, None, False),
        ("unclicked", 1, 0, None, None, 0, False),
    ]


def test_false_winner_rates(answer):
    events = [
        *make_events(2, 10, user=0) + make_events(1, 99, user=1),
        *make_events(0, 189, user=0, time=at(days=1))
        + make_events(0, 1, user=1, time=at(days=1)),
        *make_events(1, 20, user=0, teaser=2) + make_events(1, 20, user=1, teaser=2),
        *make_events(5, 1, user=0, teaser=3),
    ]
    rates = answer("false_winner_rates", "user_events", events)
    assert rates == [(10, 2, 2, 1, 0.5), (100, 1, 1, 0, 0)]


def test_daily_rejections(answer):
    notifications = [
        make_notification(1, make_payload(*TIED_COUNTS)),
        make_notification(2, "{", make_payload((1, 1))),
        make_notification(1439, "}"),
        (1440, at(days=1), "r", "[]"),
    ]
    assert answer("daily_rejections", "notifications", notifications) == [
        (FIRST_DAY, "invalid_json", 2, 2),
        (FIRST_DAY, "too_few_variants", 1, 2),
        (SECOND_DAY, "unreadable_envelope", 1, 1440),
    ]


def test_daily_delivery_lag(answer):
    sent_times = [
        None,
        *(at(hours=5, seconds=-lag) for lag in (-1, 0, 60, 61, 3600, 3601)),
    ]
    messages = [
        (*message(n, *TIED_COUNTS, received_at=at(hours=5))[:-1], t)
        for n, t in enumerate(sent_times)
    ]
    lags = answer(
        "daily_delivery_lag", "test_messages", [*messages, message(9, (2, 1), (1, 1))]
    )
    assert lags == [(FIRST_DAY, 7, 1, 1, 2, 2, 1, 3601)]


def test_sessions(answer):
    after_timeout = at(hours=1, microseconds=1)
    events = [
        *make_events(1, 2),
        make_event("scroll", at(minutes=30), teaser=2),
        make_event(time=after_timeout, teaser=None),
        make_event(user=None),
        make_event(time=None),
    ]
    assert answer("user_sessions", "user_events", events) == [
        (1, at(), at(minutes=30), 4, 1, 2, 2),
        (1, after_timeout, after_timeout, 1, 0, 1, 0),
    ]


def test_attribution(answer):
    shown_at = at(minutes=-10)
    after_window = at(minutes=20, microseconds=1)
    events = [
        *(
            make_event(time=time)
            for time in (at(minutes=-20), shown_at, at(minutes=25))
        ),
        *(
            make_event("click", time)
            for time in (shown_at, at(minutes=20), at(minutes=20), after_window, None)
        ),
        *make_events(1, 1, user=None),
    ]
    assert answer("click_attribution", "user_events", events) == [
        (None, 1, at(), None, None),
        (1, 1, None, None, None),
        (1, 1, shown_at, shown_at, 0),
        *[(1, 1, at(minutes=20), shown_at, 1800)] * 2,
        (1, 1, after_window, None, None),
    ]


def test_overlapping_tests(answer):
    intervals = {"a": (0, 10), "b": (10, 20), "c": (5, 6), "d": (21, 21)}
    endpoints = [
        (test_id, at(hours=hour))
        for test_id, hours in intervals.items()
        for hour in hours
    ]
    messages = [
        message(n, *TIED_COUNTS, test_id=test_id, received_at=t)
        for n, (test_id, t) in enumerate(endpoints)
    ]
    assert answer("overlapping_tests", "test_messages", messages) == [
        ("article", "a", "b", at(hours=10), at(hours=10)),
        ("article", "a", "c", at(hours=5), at(hours=6)),
    ]


def test_false_discovery_control(answer):
    clicks = [50, 70, 30, 64, 50]
    snapshots = [(n, "t", n, 100, count, None, at()) for n, count in enumerate(clicks)]
    actual = answer("false_discovery_control", "ab_test_variant_snapshots", snapshots)
    # The z-scores are 2.887, -2.887, 2.000 and 0. The third is significant on its own,
    # but not after FDR correction, where it ranks third of four.
    expected = [(0.00389, 0.00778, True)] * 2 + [
        (0.04554, 0.06073, False),
        (1, 1, False),
    ]
    assert [row[3:] for row in actual] == [
        pytest.approx(row, abs=2e-5) for row in expected
    ]


def test_audience_groups_with_two_crawlers_clicking_same_100k_teasers(spark):
    num_teasers = 100_000

    def make_clicks(ids: range, user_expr: str, teaser_expr: str):
        ids = spark.range(ids.start, ids.stop)
        return ids.selectExpr(
            f"{user_expr} user_id", f"{teaser_expr} teaser_id", "date '2022-06-01' day"
        )

    clicks_df = (
        make_clicks(range(2 * num_teasers), "-1 - id % 2", "id div 2")
        # Add a unique user to each teaser so that no two have the same audience.
        .union(make_clicks(range(num_teasers + 1), "id", "id"))
        # The two crawlers reach 5% of an audience of 40 users, but not of 41.
        .union(make_clicks(range(10**6, 10**6 + 38), "id", "0L")).union(
            make_clicks(range(10**7, 10**7 + 37), "id", "1L")
        )
    )
    groups_df = (
        affinity.find_audience_groups(clicks_df)
        .groupBy("group_id", "group_size")
        .count()
    )
    assert rows(groups_df) == [
        (0, 1, 1),
        (1, num_teasers - 1, num_teasers - 1),
        (num_teasers, 1, 1),
    ]


@pytest.mark.parametrize("basket_size", [1, 3])
def test_audience_groups_are_independent_of_basket_size_threshold(
    spark, awkward_data, basket_size
):
    clicks_df = affinity.get_daily_clicks(user_events(spark, awkward_data))
    groups_df = affinity.find_audience_groups(clicks_df, basket_size=basket_size)
    assert_matches_sql(groups_df, readers_sql.TEASER_AUDIENCE_GROUPS, awkward_data)
