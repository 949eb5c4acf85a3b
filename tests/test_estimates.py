"""Validate sketches, sampling and numerical integration against exact results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from itertools import combinations, groupby

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from clickgauge.operators.clicklog.sampling import (
    compute_bootstrap_intervals,
    with_poisson_draw,
)
from clickgauge.operators.experiments.posterior import compute_probability_of_being_best
from clickgauge.plans import estimates, inference
from clickgauge.plans.inputs_sql import COUNTS, EVENTS, STATE
from clickgauge.session import overridden
from tests.builders import events, make_df, make_events
from tests.comparing import connect, rows

MONTH_SQL = "date_trunc('month', event_time)::DATE"


@pytest.fixture(params=["large_data", "awkward_data"])
def data(request) -> str:
    if request.param == "awkward_data":
        request.getfixturevalue("exact_hot_keys")
    return request.getfixturevalue(request.param)


def query_exact_values(data_dir: str, sql: str, num_key_columns: int) -> dict:
    with connect(data_dir) as connection:
        result_rows = connection.sql(f"WITH {EVENTS}, {STATE} {sql}").fetchall()
    return {row[:num_key_columns]: row[num_key_columns:] for row in result_rows}


def test_teaser_reach(spark, data):
    exact = query_exact_values(
        data,
        f"""SELECT teaser_id, {MONTH_SQL} AS month, count(*), count(DISTINCT user_id) FROM moments
        WHERE event_type = 'impression' GROUP BY teaser_id, ROLLUP (month)""",
        2,
    )
    estimated = rows(estimates.approx_teaser_reach(spark, data))
    assert len(estimated) == len(exact)
    for teaser, month, impressions, viewers in estimated:
        exact_impressions, exact_viewers = exact[teaser, month]
        assert impressions == exact_impressions
        assert viewers == pytest.approx(exact_viewers, rel=0.05, abs=2)


def test_returning_clickers(spark, data):
    sql = f"SELECT {MONTH_SQL}, list(user_id) FROM log WHERE event_type = 'click' GROUP BY ALL"
    clickers_by_month = {
        m: set(users) - {None}
        for (m,), (users,) in query_exact_values(data, sql, 1).items()
        if m
    }
    estimated = rows(estimates.approx_returning_clickers(spark, data))
    assert [row[:2] for row in estimated] == list(
        combinations(sorted(clickers_by_month), 2)
    )
    for month_a, month_b, size_a, size_b, overlap in estimated:
        a = clickers_by_month[month_a]
        b = clickers_by_month[month_b]
        assert (size_a, size_b) == pytest.approx((len(a), len(b)), rel=0.05, abs=2)
        assert overlap == pytest.approx(len(a & b), abs=max(2, 0.02 * len(a | b)))


def test_heavy_hitters(spark, data):
    exact = query_exact_values(
        data,
        f"""SELECT month, kind, id, count(*), sum(count(*)) OVER (PARTITION BY month, kind)
        FROM (SELECT {MONTH_SQL} AS month, unnest(['teaser', 'user']) AS kind,
              unnest([teaser_id, user_id]) AS id FROM log WHERE event_time IS NOT NULL)
        GROUP BY month, kind, id QUALIFY id IS NOT NULL""",
        3,
    )
    heavy_hitters = {
        row[:3]: row[3] for row in rows(estimates.approx_heavy_hitters(spark, data))
    }
    assert {
        key for key, (count, n) in exact.items() if count >= 0.005 * n
    } <= heavy_hitters.keys()
    for key, estimate in heavy_hitters.items():
        count, n = exact[key]
        assert count >= 0.004 * n and abs(estimate - count) <= 0.001 * n


def test_click_delay(spark, data):
    exact = query_exact_values(
        data,
        """SELECT c.device_type, c.country,
            list_sort(list((epoch_us(c.event_time) - epoch_us(i.event_time)) / 1e6))
        FROM (FROM moments WHERE event_type = 'click') c
        ASOF JOIN (FROM moments WHERE event_type = 'impression') i
            ON c.user_id = i.user_id AND c.teaser_id = i.teaser_id AND c.event_time >= i.event_time
        GROUP BY ALL""",
        2,
    )
    estimated = rows(estimates.approx_click_delay(spark, data))
    assert len(estimated) == len(exact)
    for device, country, n, *quantiles in estimated:
        (delays,) = exact[device, country]
        assert n == len(delays)
        for level, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(delays, value) + 1
            max_rank = bisect_right(delays, value)
            tolerance = 0.005 * n + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= level * n <= max_rank + tolerance
            )


def test_sampled_country_ctr(spark, data):
    exact = query_exact_values(
        data, f"SELECT country, {COUNTS} FROM counted GROUP BY ALL", 1
    )
    sampled = rows(estimates.sampled_country_ctr(spark, data))
    counts = {row[:1]: row[1:3] for row in sampled}
    for country, exact_counts in exact.items():
        for estimate, exact_count in zip(counts.get(country, (0, 0)), exact_counts):
            assert (
                estimate % 10 == 0
                and abs(estimate - exact_count) <= 15 * math.sqrt(exact_count) + 40
            )

    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "300000"}):
        assert rows(estimates.sampled_country_ctr(spark, data)) == sampled
    assert rows(estimates.sampled_country_ctr(spark, data, seed=1)) != sampled


def test_bootstrap_intervals_match_normal_approximation(spark, large_data):
    exact = query_exact_values(
        large_data,
        f"""SELECT teaser_id, count(*), count(*) FILTER (WHERE clicks > 0), ctr,
            sqrt(sum((clicks - ctr * impressions) ^ 2)) / sum(impressions)
        FROM (SELECT *, sum(clicks) OVER teaser / sum(impressions) OVER teaser AS ctr
              FROM (SELECT teaser_id, user_id, {COUNTS} FROM counted
                    WHERE teaser_id IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL)
              WINDOW teaser AS (PARTITION BY teaser_id))
        GROUP BY teaser_id, ctr HAVING sum(impressions) > 0""",
        1,
    )
    estimated = rows(estimates.bootstrap_ctr_intervals(spark, large_data))
    assert len(estimated) == len(exact)
    mismatches = []
    for teaser, users, ctr, low, high in estimated:
        exact_users, clickers, exact_ctr, std_error = exact[teaser,]
        assert (users, ctr) == (exact_users, exact_ctr) and 0 <= low <= high
        if clickers >= 30:
            margin = 1.96 * std_error
            mismatches.append(
                max(abs(ctr - margin - low), abs(ctr + margin - high)) > std_error
            )
    assert sum(mismatches) <= math.ceil(0.05 * len(mismatches))


def test_bootstrap_intervals_match_normal_approximation_with_user_skew(spark):
    rng, event_rows, std_errors = np.random.default_rng(1), [], {}
    for teaser in range(100):
        impressions = np.append(1 + rng.poisson(1, 200), 200)
        clicks = rng.binomial(
            impressions, np.append(np.full(200, 0.2), rng.uniform(0, 0.4))
        )
        ctr = clicks.sum() / impressions.sum()
        std_errors[teaser] = (
            np.linalg.norm(clicks - ctr * impressions) / impressions.sum()
        )
        for user, counts in enumerate(zip(clicks, impressions)):
            event_rows += make_events(*counts, user=user, teaser=teaser)
    mismatches = [
        max(
            abs((ctr - low) / std_errors[teaser] - 1.96),
            abs((high - ctr) / std_errors[teaser] - 1.96),
        )
        > 1
        for teaser, _, ctr, low, high in rows(
            compute_bootstrap_intervals(events(spark, event_rows))
        )
    ]
    assert len(mismatches) == 100 and sum(mismatches) <= 5


@pytest.mark.parametrize("mean", [1, 7, 16])
def test_poisson_draws_match_pmf_including_tails(spark, mean):
    num_rows = 1_000_000
    input_df = spark.range(num_rows).withColumn("mean", lit(mean))
    draws_df = with_poisson_draw(input_df, "mean", (col("id") + 0.5) / num_rows)
    counts = dict(draws_df.groupBy("drawn").count().collect())
    for value in range(64):
        expected = num_rows * math.exp(-mean) * mean**value / math.factorial(value)
        assert abs(counts.get(value, 0) - expected) <= 1


def test_bootstrap_matches_naive_resampling_with_user_skew(spark, awkward_data):
    counts_by_teaser = query_exact_values(
        awkward_data,
        f"""SELECT teaser_id, list([clicks, impressions] ORDER BY user_id)
        FROM (SELECT teaser_id, user_id, {COUNTS} FROM counted WHERE user_id IS NOT NULL
              GROUP BY ALL) GROUP BY ALL""",
        1,
    )
    intervals = rows(estimates.bootstrap_ctr_intervals(spark, awkward_data))
    assert intervals == rows(estimates.bootstrap_ctr_intervals(spark, awkward_data))
    rng = np.random.default_rng(0)
    for teaser, users, _, low, high in intervals:
        (counts,) = counts_by_teaser[teaser,]
        assert users == len(counts) and 0 <= low <= high
        if users >= 30:
            clicks, impressions = rng.choice(counts, (20_000, users)).sum(axis=1).T
            bounds = np.quantile(clicks / impressions, [0.002, 0.08, 0.92, 0.998])
            assert bounds[0] <= low <= bounds[1] and bounds[2] <= high <= bounds[3]


def assert_probabilities_match_simulation(
    estimated: list[tuple], counts: dict, draws: int
) -> None:
    """Assert that the probabilities match a Monte Carlo simulation within five standard errors."""
    assert len(estimated) == len(counts)
    rng = np.random.default_rng(0)
    for _, group in groupby(estimated, key=lambda row: row[0]):
        variants = list(group)
        clicks, impressions = np.array([counts[row[:2]] for row in variants]).T
        means, probabilities = np.array([row[2:] for row in variants]).T
        winners = rng.beta(
            1 + clicks, 1 + impressions - clicks, (draws, len(variants))
        ).argmax(axis=1)
        simulated = np.bincount(winners, minlength=len(variants)) / draws
        assert means == pytest.approx((1 + clicks) / (2 + impressions))
        assert (
            probabilities.sum() == pytest.approx(1)
            and 0 <= probabilities.min() <= probabilities.max() <= 1
        )
        assert probabilities == pytest.approx(simulated, abs=2.5 / math.sqrt(draws))


def test_probability_of_being_best(spark, data):
    counts = query_exact_values(
        data, "SELECT test_id, variant_id, clicks, impressions FROM sound_snapshots", 2
    )
    estimated = rows(inference.probability_best_variant(spark, data))
    assert_probabilities_match_simulation(estimated, counts, draws=10_000)


def test_probability_of_being_best_with_extreme_counts(spark):
    large_count = 4 * 10**12
    cases = {
        "alone": [(0, 0)],
        "unseen against certain": [
            (0, 0),
            (large_count // 2, large_count),
            (large_count // 2 + 10**6, large_count),
        ],
        "never clicked": [
            (0, large_count),
            (0, large_count // 2),
            (1, 3 * large_count),
        ],
        "always clicked": [(10**9, 10**9), (2 * 10**9 - 1, 2 * 10**9), (3, 3)],
        "every scale": [(10**n, 10 ** (n + 1)) for n in range(12)],
        "a crowd of long tails": [(0, 100)] * 150 + [(55_000, 10**6)],
    }
    counts = {
        (name, n): pair for name, pairs in cases.items() for n, pair in enumerate(pairs)
    }
    schema = "test_id string, variant_id bigint, clicks bigint, impressions bigint"
    snapshots_df = make_df(spark, schema, (key + pair for key, pair in counts.items()))
    assert_probabilities_match_simulation(
        rows(compute_probability_of_being_best(snapshots_df)), counts, draws=100_000
    )
