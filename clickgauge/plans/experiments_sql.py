"""DuckDB reference queries for :mod:`clickgauge.plans.experiments`."""

from clickgauge.plans.inputs_sql import EVENTS, MESSAGES, STATE, build_winners_sql

MESSAGE_WINNERS = f"""
WITH {MESSAGES}
SELECT seq, test_id, first(id ORDER BY rate DESC, id) AS leader_variant, max(rate) AS leader_ctr,
    list(rate ORDER BY rate DESC)[2] AS runner_up_ctr, winner_variant
FROM judged JOIN entries USING (seq, test_id) GROUP BY seq, test_id, winner_variant"""

VARIANT_CTR_HISTORY = f"""
WITH {MESSAGES}
SELECT seq, id AS variant_id, test_id, msg_timestamp, views AS impressions, clicks,
    printf('%.6f', rate)::DECIMAL(10, 6) AS ctr
FROM entries"""

SNAPSHOT_CHANGE_FEED = f"""
WITH {MESSAGES}, {STATE}
SELECT test_id, variant_id, CASE WHEN id IS NULL THEN 'insert' ELSE 'update' END AS change_type,
    impressions AS old_impressions, clicks AS old_clicks, new_impressions, new_clicks, source_seq
FROM (SELECT test_id, id AS variant_id, arg_max(views, seq) AS new_impressions,
          arg_max(clicks, seq) AS new_clicks, max(seq) AS source_seq
      FROM entries GROUP BY ALL)
LEFT JOIN stored_snapshots USING (test_id, variant_id)
WHERE impressions IS DISTINCT FROM new_impressions OR clicks IS DISTINCT FROM new_clicks"""

WINNER_HISTORY = f"""
WITH {MESSAGES},
runs AS (
    SELECT test_id, winner_variant, min(seq) AS first_seq, count(*) AS messages,
        arg_min(received_at, seq) AS valid_from
    FROM (SELECT *, row_number() OVER (PARTITION BY test_id ORDER BY seq)
              - row_number() OVER (PARTITION BY test_id, winner_variant ORDER BY seq) AS island
          FROM judged)
    GROUP BY test_id, winner_variant, island)
SELECT test_id, row_number() OVER periods::INT AS period_no, winner_variant, messages, valid_from,
    lead(valid_from) OVER periods AS valid_to
FROM runs WINDOW periods AS (PARTITION BY test_id ORDER BY first_seq)"""

DAILY_TEST_STATUS = f"""
WITH {MESSAGES},
standings AS (
    SELECT status_day, test_id, bool_or(received_at::DATE = status_day) AS active,
        min(received_at::DATE) = status_day AS is_new,
        arg_max(winner_variant IS NOT NULL, seq) AS decided
    FROM (SELECT DISTINCT received_at::DATE AS status_day FROM judged)
    JOIN judged ON received_at::DATE <= status_day GROUP BY status_day, test_id)
SELECT status_day, count(*) FILTER (WHERE active) AS active_tests,
    count(*) FILTER (WHERE is_new) AS new_tests, count(*) AS known_tests,
    count(*) FILTER (WHERE decided) AS decided_tests
FROM standings GROUP BY ALL"""

VARIANT_DAILY_INCREMENTS = f"""
WITH {MESSAGES},
steps AS (
    SELECT *, views - lag(views, 1, 0) OVER reports AS more_views,
        clicks - lag(clicks, 1, 0) OVER reports AS more_clicks,
        more_views < 0 OR more_clicks < 0 AS restarted
    FROM entries WHERE msg_timestamp IS NOT NULL
    WINDOW reports AS (PARTITION BY test_id, id ORDER BY msg_timestamp, seq))
SELECT *, coalesce(clicks / nullif(views, 0), 0) AS ctr
FROM (SELECT test_id, id AS variant_id, msg_timestamp::DATE AS report_day,
          sum(if(restarted, views, more_views))::BIGINT AS views,
          sum(if(restarted, clicks, more_clicks))::BIGINT AS clicks,
          count(*) FILTER (WHERE restarted) AS restarts
      FROM steps GROUP BY ALL)"""

DELIVERY_AUDIT = f"""
WITH {MESSAGES}
SELECT test_id, count(*) AS deliveries,
    count(*) FILTER (WHERE message_id IS NOT NULL AND delivery_no > 1) AS redeliveries,
    count(*) FILTER (WHERE setback > 0) AS out_of_order, max(setback) AS max_setback_seconds,
    arg_max(setback > 0, seq) AS ends_stale
FROM (SELECT *, row_number() OVER (PARTITION BY test_id, message_id ORDER BY seq) AS delivery_no,
          coalesce(max(epoch_us(msg_timestamp)) OVER (PARTITION BY test_id ORDER BY seq)
                   - epoch_us(msg_timestamp), 0) / 1e6 AS setback
      FROM valid)
GROUP BY ALL"""

DAILY_DELIVERY_LAG = f"""
WITH {MESSAGES}
SELECT received_at::DATE AS feed_day, count(*) AS messages, count(*) - count(lag) AS untimed,
    count(*) FILTER (WHERE lag < 0) AS ahead_of_clock,
    count(*) FILTER (WHERE lag BETWEEN 0 AND 60) AS within_minute,
    count(*) FILTER (WHERE lag > 60 AND lag <= 3600) AS within_hour,
    count(*) FILTER (WHERE lag > 3600) AS later, max(lag) AS max_lag_seconds
FROM (SELECT *, (epoch_us(received_at) - epoch_us(msg_timestamp)) / 1e6 AS lag FROM valid)
GROUP BY ALL"""

OVERLAPPING_TESTS = f"""
WITH {MESSAGES},
runs AS (
    SELECT content_id, test_id, min(msg_timestamp) AS starts, max(msg_timestamp) AS ends
    FROM valid WHERE content_id <> '' GROUP BY ALL)
SELECT content_id, a.test_id AS test_a, b.test_id AS test_b,
    greatest(a.starts, b.starts) AS overlap_start, least(a.ends, b.ends) AS overlap_end
FROM runs a JOIN runs b USING (content_id)
WHERE a.test_id < b.test_id AND a.starts <= b.ends AND b.starts <= a.ends"""

THRESHOLD_SWEEP = f"WITH {MESSAGES}" + " UNION ALL ".join(
    f"""
SELECT {threshold}::DECIMAL(3, 2) AS threshold, count(*) AS messages,
    count(winner_variant) AS messages_won, count(DISTINCT test_id) AS tests,
    count(DISTINCT test_id) FILTER (WHERE winner_variant IS NOT NULL) AS tests_ever_won,
    count(winner_variant) FILTER (WHERE seq IN (SELECT seq FROM last_judged)) AS tests_won_now
FROM valid LEFT JOIN ({build_winners_sql("entries", "seq", threshold)}) USING (seq)"""
    for threshold in ("1.05", "1.10", "1.20", "1.30", "1.50", "2.00")
)

FIRST_WINNER_RELIABILITY = f"""
WITH {MESSAGES},
calls AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY test_id ORDER BY seq) AS place
                   FROM judged)
    WHERE winner_variant IS NOT NULL QUALIFY seq = min(seq) OVER (PARTITION BY test_id))
SELECT test_id, c.winner_variant AS first_winner, c.place AS messages_to_call,
    (SELECT sum(views) FROM entries WHERE entries.seq = c.seq)::BIGINT AS views_at_call,
    c.received_at AS called_at, l.winner_variant AS final_winner,
    CASE WHEN final_winner IS NULL THEN 'withdrawn'
        WHEN final_winner <> first_winner THEN 'reversed'
        WHEN EXISTS (FROM judged j WHERE j.test_id = c.test_id AND j.seq > c.seq
                     AND j.winner_variant IS DISTINCT FROM c.winner_variant) THEN 'regained'
        ELSE 'held' END AS outcome
FROM calls c JOIN last_judged l USING (test_id)"""

VIEWS_AFTER_VERDICT = f"""
WITH {MESSAGES},
verdicts AS (
    SELECT test_id, winner_variant, l.winner_ctr, l.seq AS last_seq, min(j.seq) AS called_seq
    FROM last_judged l JOIN judged j USING (test_id, winner_variant) GROUP BY ALL)
SELECT test_id, winner_variant, called_seq, sum(extra)::BIGINT AS wasted_views,
    sum(extra * (winner_ctr - rate)) AS lost_clicks
FROM (SELECT v.*, latest.rate,
          if(latest.id = winner_variant, 0, greatest(latest.views - coalesce(earlier.views, 0), 0))
              AS extra
      FROM verdicts v JOIN entries latest ON latest.seq = last_seq
      LEFT JOIN entries earlier ON earlier.seq = called_seq AND earlier.id = latest.id)
GROUP BY ALL"""

AA_TEST_VERDICTS = f"""
WITH {EVENTS},
totals AS (
    SELECT DISTINCT teaser_id, event_time::DATE AS report_day,
        count(*) FILTER (WHERE event_type <> 'click' AND user_id % 2 = 0) OVER days AS views_0,
        count(*) FILTER (WHERE event_type = 'click' AND user_id % 2 = 0) OVER days AS clicks_0,
        count(*) FILTER (WHERE event_type <> 'click' AND user_id % 2 <> 0) OVER days AS views_1,
        count(*) FILTER (WHERE event_type = 'click' AND user_id % 2 <> 0) OVER days AS clicks_1
    FROM moments WINDOW days AS (PARTITION BY teaser_id ORDER BY event_time::DATE))
SELECT * EXCLUDE (rate_0, rate_1),
    CASE WHEN accepted AND rate_0 > 0 AND rate_0 >= rate_1 * 1.2::DOUBLE THEN 0
        WHEN accepted AND rate_1 > 0 AND rate_1 >= rate_0 * 1.2::DOUBLE THEN 1 END::BIGINT
        AS winner_variant
FROM (SELECT *, clicks_0 <= views_0 AND clicks_1 <= views_1 AS accepted,
          coalesce(clicks_0 / nullif(views_0, 0), 0) AS rate_0,
          coalesce(clicks_1 / nullif(views_1, 0), 0) AS rate_1
      FROM totals)"""

FALSE_WINNER_RATES = f"""
SELECT if(views = 0, 0, 10 ^ (len(views::VARCHAR) - 1))::BIGINT AS views_from,
    count(DISTINCT teaser_id) AS tests, count(*) AS verdicts,
    count(winner_variant) AS false_winners, false_winners / verdicts AS false_winner_share
FROM (SELECT *, least(views_0, views_1) AS views FROM ({AA_TEST_VERDICTS}) WHERE accepted)
GROUP BY views_from"""
