"""Validate fitted models against reference calculations and held-out data."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import UTC, date
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from clickgauge.models import (
    appeal,
    clicks,
    recommendations,
    segments,
    shrinkage,
    traffic,
)
from clickgauge.models.classifier import Classifier
from clickgauge.plans import predictions
from clickgauge.plans.inputs_sql import COUNTS, EVENTS, MESSAGES
from clickgauge.sources.tables import user_events
from tests.builders import at, make_event, events
from tests.comparing import assert_matches_sql, connect, rows


def table(data_dir: str, sql: str) -> pd.DataFrame:
    with connect(data_dir) as connection:
        return connection.sql(sql).df()


def log_loss(labels, probabilities) -> float:
    return -np.mean(
        np.log(np.where(labels, probabilities, 1 - np.asarray(probabilities)))
    )


def harmonic_sum(base: float, lengths) -> float:
    return math.fsum((1 / (base + np.arange(length))).sum() for length in lengths)


def test_prior_maximises_likelihood_from_any_initial_guess(spark, large_data):
    smoothed_df = predictions.smoothed_teaser_ctr(spark, large_data)
    sql = f"""WITH {EVENTS} SELECT teaser_id, {COUNTS} FROM log WHERE teaser_id IS NOT NULL
        GROUP BY ALL HAVING impressions > 0 AND clicks <= impressions"""
    assert_matches_sql(
        smoothed_df.select("teaser_id", "clicks", "impressions"), sql, large_data
    )
    teasers = rows(smoothed_df)
    _, c, n, alpha, beta, smoothed_ctr = teasers[0]
    assert smoothed_ctr == pytest.approx((c + alpha) / (n + alpha + beta))

    # Both partial derivatives of the log-likelihood are zero when these sums are equal.
    shared_term = harmonic_sum(alpha + beta, (row[2] for row in teasers))
    assert harmonic_sum(alpha, (row[1] for row in teasers)) == pytest.approx(
        shared_term, rel=1e-9
    )
    assert harmonic_sum(beta, (row[2] - row[1] for row in teasers)) == pytest.approx(
        shared_term, rel=1e-9
    )
    for initial_guess in ((1e-3, 1e3), (5e3, 2.0)):
        assert shrinkage.fit_prior(smoothed_df, initial_guess) == pytest.approx(
            (alpha, beta), rel=1e-8
        )


def test_prior_fit_preserves_precision_for_large_counts(spark):
    rng = np.random.default_rng(0)
    impressions = rng.integers(1_000_000, 1_000_050, 40)
    counts = np.stack(
        [rng.binomial(impressions, rng.beta(3, 30, len(impressions))), impressions],
        axis=1,
    )
    alpha, beta = shrinkage.fit_prior(
        spark.createDataFrame(counts, ["clicks", "impressions"])
    )
    shared_term = harmonic_sum(alpha + beta, impressions)
    assert harmonic_sum(alpha, counts[:, 0]) == pytest.approx(shared_term, rel=1e-11)
    assert harmonic_sum(beta, impressions - counts[:, 0]) == pytest.approx(
        shared_term, rel=1e-11
    )


def assert_adjusted_rates_match(spark, data_dir: str, **options) -> None:
    counts_df = table(
        data_dir,
        f"""WITH {EVENTS} SELECT teaser_id, hash(country, device_type) AS segment, {COUNTS}
        FROM log WHERE teaser_id IS NOT NULL GROUP BY ALL HAVING impressions > 0""",
    )
    teaser, segment = (
        pd.factorize(counts_df[name], sort=True)[0] for name in ("teaser_id", "segment")
    )
    c = counts_df.clicks
    n = counts_df.impressions
    factors = np.ones(segment.max() + 1)
    for _ in range(500):
        rates = np.bincount(teaser, c) / np.bincount(teaser, n * factors[segment])
        factors = (np.bincount(segment, c) + 1) / (
            np.bincount(segment, n * rates[teaser]) + 1
        )
        factors /= np.average(factors, weights=np.bincount(segment, n))
    fitted = rows(appeal.adjusted_ctr(user_events(spark, data_dir), **options))
    assert [row[2] for row in fitted] == np.bincount(teaser, n).tolist()
    assert [row[3] for row in fitted] == pytest.approx(rates, rel=1e-7)


def test_adjusted_ctr_matches_converged_alternating_fit(spark, large_data):
    assert_adjusted_rates_match(spark, large_data)


def test_adjusted_ctr_with_too_many_segments_to_inline(
    spark, awkward_data, exact_hot_keys
):
    assert_adjusted_rates_match(spark, awkward_data, max_inline=3)


def test_click_model_outperforms_base_rate(spark, large_data):
    examples_sql = f"""WITH {EVENTS}
        SELECT DISTINCT user_id, teaser_id, event_time, device_type, country, EXISTS (
            FROM moments c WHERE c.event_type = 'click' AND c.user_id = i.user_id
            AND c.teaser_id = i.teaser_id
            AND c.event_time BETWEEN i.event_time AND i.event_time + INTERVAL 30 MINUTE) AS clicked
        FROM moments i WHERE event_type = 'impression' AND event_time"""
    scored_df = predictions.click_probability_model(spark, large_data)
    assert_matches_sql(
        scored_df.drop("click_probability"),
        f"{examples_sql} >= '2023-01-01'",
        large_data,
    )
    clicked, probability = np.array(rows(scored_df, "clicked", "click_probability")).T
    base_rate = table(large_data, f"{examples_sql} < '2023-01-01'").clicked.mean()
    assert 0 < probability.min() and probability.max() < 1
    assert log_loss(clicked, probability) <= 0.99 * log_loss(clicked, base_rate)


def test_click_features_do_not_leak_concurrent_or_future_events(spark):
    past = [
        make_event(time=at(days=-2)),
        make_event("click", at(days=-2)),
        make_event(time=at(minutes=10)),
    ]
    later = [
        make_event("click", at(minutes=10)),
        make_event(time=at(minutes=11)),
        make_event(time=at(days=1)),
    ]

    def compute_features(event_rows):
        examples_df = clicks.click_examples(events(spark, event_rows)).drop(
            "clicked", "first_click_time"
        )
        return rows(
            examples_df.where(
                examples_df.event_time <= at(minutes=10).replace(tzinfo=UTC)
            )
        )

    assert compute_features(past) == compute_features(past + later)


def test_outcome_model_outperforms_base_rate(spark, large_data):
    examples_sql = f"""WITH {MESSAGES}
        SELECT test_id, arg_max(winner_variant IS NOT NULL, seq) AS ends_decided FROM judged
        GROUP BY ALL HAVING count(*) >= 2 AND arg_min(received_at, seq)"""
    scored_df = predictions.final_winner_model(spark, large_data)
    held_out_sql = f"{examples_sql} >= '2025-03-22'"
    assert_matches_sql(scored_df.drop("decided_probability"), held_out_sql, large_data)
    decided, probability = np.array(
        rows(scored_df, "ends_decided", "decided_probability")
    ).T
    base_rate = table(large_data, f"{examples_sql} < '2025-03-22'").ends_decided.mean()
    assert log_loss(decided, probability) <= 0.9 * log_loss(decided, base_rate)


def load_reading_histories(data_dir: str) -> tuple[dict, dict]:
    """Return each user's training teasers, and the held-out teaser for users who have one."""
    sql = f"""WITH {EVENTS} SELECT user_id, teaser_id FROM moments WHERE event_type = 'click'
        GROUP BY ALL ORDER BY min(event_time), teaser_id"""
    histories = defaultdict(list)
    for user, teaser in table(data_dir, sql).itertuples(index=False):
        histories[user].append(teaser)
    return histories, {
        user: teasers.pop() for user, teasers in histories.items() if len(teasers) > 1
    }


def assert_suggestions_complete_and_unseen(
    recommendations_df, histories: dict, held_out: dict
) -> dict:
    recommended = defaultdict(list)
    for user, slot, teaser in rows(recommendations_df):
        recommended[user].append(teaser)
        assert slot == len(recommended[user])
    candidates = {teaser for teasers in histories.values() for teaser in teasers}
    assert recommended.keys() == held_out.keys()
    for user, teasers in recommended.items():
        unseen = candidates.difference(histories[user])
        assert set(teasers) <= unseen
        assert len(set(teasers)) == len(teasers) == min(10, len(unseen))
    return recommended


def test_recommendations_outperform_popularity_baseline(spark, large_data):
    histories, held_out = load_reading_histories(large_data)
    recommendations_df = predictions.teaser_recommendations(spark, large_data)
    recommended = assert_suggestions_complete_and_unseen(
        recommendations_df, histories, held_out
    )
    clickers = Counter(teaser for teasers in histories.values() for teaser in teasers)
    popular = sorted(clickers, key=lambda teaser: (-clickers[teaser], teaser))
    hits = sum(teaser in recommended[user] for user, teaser in held_out.items())
    baseline_hits = sum(
        teaser in islice((t for t in popular if t not in histories[user]), 10)
        for user, teaser in held_out.items()
    )
    assert hits >= 2 * baseline_hits


def test_heavy_users_get_full_recommendation_lists(spark, awkward_data, exact_hot_keys):
    first_clicks_df = recommendations.get_first_clicks(user_events(spark, awkward_data))
    train_df = first_clicks_df.where("NOT held_out")
    held_out_df = first_clicks_df.where("held_out")
    recommendations_df = recommendations.recommend(train_df, held_out_df)
    assert_suggestions_complete_and_unseen(
        recommendations_df, *load_reading_histories(awkward_data)
    )


def test_recommends_next_best_when_top_daily_teasers_are_already_clicked(spark):
    def make_clicks(teasers, users, day=0):
        return [
            make_event("click", at(days=day), user, teaser)
            for teaser in teasers
            for user in users
        ]

    already_clicked = make_clicks(range(250), [1, 2, 3])
    next_best = make_clicks(range(500, 520), [2])
    previously_popular = make_clicks(range(300, 320), range(10, 20), day=-100)
    train_df = events(spark, already_clicked + next_best + previously_popular)
    recommendations_df = recommendations.recommend(
        train_df, train_df.where("user_id = 1")
    )
    assert rows(recommendations_df, "slot", "teaser_id") == list(
        enumerate(range(500, 510), 1)
    )


def test_user_segments_form_compact_clusters(spark, large_data):
    segments_df = predictions.user_segments(spark, large_data)
    sql = f"""WITH {EVENTS} SELECT user_id, ln(count(*)) AS log_events,
        avg((event_type = 'click')::INT) AS click_share,
        avg((device_type IS NOT DISTINCT FROM 'mobile')::INT) AS mobile_share,
        avg((hour(event_time) >= 17)::INT) AS evening_share
        FROM counted WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL"""
    assert_matches_sql(segments_df.drop("segment"), sql, large_data)
    values = np.array(rows(segments_df, *segments.FEATURE_COLUMNS, "segment"))
    features = values[:, :-1]
    labels = values[:, -1].astype(int)
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(6))
    centroids = np.array([points[labels == n].mean(axis=0) for n in range(6)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.5 * (points**2).sum()


def test_forecast_outperforms_seasonal_naive_baseline(spark, large_data):
    start = date(2023, 3, 1)
    with connect(large_data) as connection:
        sql = "SELECT country, event_time::DATE FROM user_events WHERE event_type = 'impression'"
        counts = Counter(connection.sql(f"{sql} AND event_time IS NOT NULL").fetchall())
    forecasts = rows(predictions.country_traffic_forecast(spark, large_data))
    assert len(forecasts) == 28 * len(
        {country for country, day in counts if day < start}
    )
    error = naive_error = 0
    for country, day, impressions, forecast in forecasts:
        assert impressions == counts[country, day] and forecast >= 0
        same_weekday = date.fromordinal(start.toordinal() - 7 + (day - start).days % 7)
        error += abs(forecast - impressions)
        naive_error += abs(counts[country, same_weekday] - impressions)
    assert error <= 0.9 * naive_error

    train_df = user_events(spark, large_data).where(
        "event_time < TIMESTAMP '2023-03-01 00:00:00Z'"
    )
    train_only_forecasts = rows(traffic.forecast_impressions(train_df, start))
    assert [row[3] for row in train_only_forecasts] == [row[3] for row in forecasts]


@pytest.mark.parametrize(
    "query",
    [
        predictions.smoothed_teaser_ctr,
        predictions.click_probability_model,
        predictions.final_winner_model,
        predictions.user_segments,
        predictions.country_traffic_forecast,
    ],
)
def test_predictions_are_finite_on_edge_case_data(
    spark, awkward_data, exact_hot_keys, query
):
    predicted = [row[-1] for row in rows(query(spark, awkward_data))]
    assert predicted and np.isfinite(predicted).all()


def test_classifier_scores_in_session_with_observed_metric(spark):
    examples_df = spark.range(40).selectExpr("id >= 20 AS high", "id - 19.5D AS offset")
    examples_df.observe(Observation(), count("*")).collect()
    classifier = Classifier("high", ["offset"])
    scored_df = classifier.score(classifier.fit(examples_df), examples_df, "chance")
    assert scored_df.where("high = (chance > 0.5)").count() == 40
