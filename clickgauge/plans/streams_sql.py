"""DuckDB SQL equivalents of the final outputs of :mod:`clickgauge.plans.streams`."""

from clickgauge.plans.inputs_sql import (
    COUNTS,
    EVENTS,
    EXPORTS,
    MESSAGES,
    RECORDS,
    REPORT_CTR,
    STATE,
    records,
    build_top_countries_ctes,
)
from clickgauge.plans.state_sql import FINAL_STATE, INGESTED

STREAM_TEST_STATE = f"""
WITH {INGESTED}
SELECT test_id, variant_id, impressions, clicks, evaluated_at, winner_variant
FROM final_snapshots JOIN final_results USING (test_id)"""

_WITHOUT_NUL = r"NOT contains(replace(message, '\\', ''), '\u0000')"

STREAM_DATABASE_STATE = f"""
WITH {records(_WITHOUT_NUL)}, {FINAL_STATE}
SELECT test_id, variant_id, impressions, clicks, ctr, test_name, evaluated_at, winner_variant,
    created_at, updated_at
FROM final_snapshots s JOIN final_results USING (test_id)
WHERE test_id IN (SELECT test_id FROM stored_results)
    OR EXISTS (FROM fed_snapshots f WHERE f.test_id = s.test_id AND f.variant_id = s.variant_id)"""

STREAM_VERDICTS = f"""
WITH {RECORDS}
SELECT seq, record_pos, request_id, test_id, winner_variant, winner_ctr FROM accepted"""

STREAM_WINNER_CHANGES = f"""
WITH {MESSAGES}, {STATE}
SELECT *, CASE WHEN old_winner IS NULL THEN 'declared' WHEN new_winner IS NULL THEN 'withdrawn'
    ELSE 'switched' END AS change_type
FROM (SELECT seq, test_id,
          lag(j.winner_variant, 1, s.winner_variant) OVER (PARTITION BY test_id ORDER BY seq)
              AS old_winner,
          j.winner_variant AS new_winner
      FROM judged j LEFT JOIN stored_results s USING (test_id))
WHERE old_winner IS DISTINCT FROM new_winner"""

STREAM_DISTINCT_MESSAGES = f"""
WITH {MESSAGES}
SELECT seq, message_id, received_at, test_id, msg_timestamp FROM deliveries
QUALIFY message_id IS NULL OR seq = min(seq) OVER (PARTITION BY message_id)"""

STREAM_SILENT_TESTS = f"""
WITH {MESSAGES}
FROM (SELECT test_id, received_at AS silent_since,
          lead(received_at) OVER (PARTITION BY test_id ORDER BY received_at) AS resumed_at
      FROM (SELECT DISTINCT test_id, received_at FROM deliveries WHERE test_id IS NOT NULL))
WHERE coalesce(resumed_at, (SELECT max(received_at) FROM deliveries))
    > silent_since + INTERVAL 2 HOUR"""

STREAM_HOURLY_CTR = f"""
WITH {EVENTS}
SELECT *, {REPORT_CTR} AS ctr
FROM (SELECT teaser_id, date_trunc('hour', event_time) AS hour_start, {COUNTS}
      FROM counted WHERE event_time IS NOT NULL GROUP BY ALL)"""

STREAM_CLOSED_HOURS = f"""
WITH logged AS (
    SELECT *, date_trunc('hour', timezone('UTC', event_time)) AS hour_start,
        hour_start + INTERVAL 3 HOUR AS closing_time,
        timezone('UTC', max(logged_at) OVER ()) AS clock
    FROM logged_events)
SELECT *, {REPORT_CTR} AS ctr
FROM (SELECT CASE WHEN coalesce(closing_time <= timezone('UTC', logged_at), true) THEN 'late'
              WHEN event_time > logged_at + INTERVAL 2 HOUR THEN 'early'
              WHEN closing_time <= clock THEN 'closed' ELSE 'open' END AS status,
          teaser_id, hour_start, {COUNTS}
      FROM logged WHERE event_type IN ('click', 'impression') GROUP BY ALL)"""

STREAM_TRENDING_TEASERS = f"""
WITH {EVENTS}
SELECT window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, teaser_id)::INT
        AS click_rank,
    teaser_id, count(*) AS clicks
FROM (SELECT teaser_id,
          time_bucket(INTERVAL 6 HOUR, event_time) - to_hours(unnest([0, 6, 12, 18]))
              AS window_start
      FROM log WHERE event_type = 'click' AND teaser_id IS NOT NULL AND event_time IS NOT NULL)
GROUP BY window_start, teaser_id QUALIFY click_rank <= 5"""

STREAM_IMPRESSION_OUTCOMES = f"""
WITH {EVENTS}
SELECT i.user_id, i.teaser_id, i.event_time AS impression_time,
    min(c.event_time) AS first_click_time, count(c.event_time) > 0 AS clicked
FROM moments i LEFT JOIN (FROM moments WHERE event_type = 'click') c
    ON c.user_id = i.user_id AND c.teaser_id = i.teaser_id
    AND c.event_time BETWEEN i.event_time AND i.event_time + INTERVAL 30 MINUTE
WHERE i.event_type = 'impression' GROUP BY ALL"""

STREAM_CSV_REPORTS = f"""
WITH {EXPORTS}, {build_top_countries_ctes("exported")}
FROM (SELECT teaser_id, {COUNTS}, {REPORT_CTR} AS ctr
      FROM exported WHERE year(event_time) = 2022 GROUP BY teaser_id)
LEFT JOIN country_report USING (teaser_id)"""
