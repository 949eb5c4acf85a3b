"""DuckDB reference queries for :mod:`clickgauge.plans.readers`."""

from clickgauge.plans.inputs_sql import COUNTS, EVENTS, IMPRESSIONS

UNIQUE_USER_CTR = f"""
WITH {EVENTS}
SELECT teaser_id, count(DISTINCT user_id) FILTER (WHERE event_type = 'impression') AS viewers,
    count(DISTINCT user_id) FILTER (WHERE event_type = 'click') AS clickers,
    viewers + clickers - count(DISTINCT user_id) AS viewers_who_clicked,
    viewers_who_clicked / nullif(viewers, 0) AS unique_ctr,
    {IMPRESSIONS} / nullif(viewers, 0) AS frequency
FROM counted WHERE user_id IS NOT NULL AND teaser_id IS NOT NULL GROUP BY teaser_id"""

CLICK_ATTRIBUTION = f"""
WITH {EVENTS}
SELECT *, (epoch_us(click_time) - epoch_us(impression_time)) / 1e6 AS delay_seconds
FROM (SELECT user_id, teaser_id, event_time AS click_time,
          (SELECT max(i.event_time) FROM log i
           WHERE i.event_type = 'impression' AND i.user_id = c.user_id AND i.teaser_id = c.teaser_id
               AND i.event_time BETWEEN c.event_time - INTERVAL 30 MINUTE AND c.event_time)
              AS impression_time
      FROM log c WHERE event_type = 'click')"""

USER_SESSIONS = f"""
WITH {EVENTS},
opened AS (
    SELECT *, coalesce(event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)
        + INTERVAL 30 MINUTE, true) AS opens
    FROM log WHERE user_id IS NOT NULL AND event_time IS NOT NULL)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
    count(*) AS event_count, {COUNTS}, count(DISTINCT teaser_id) AS teasers
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY event_time) AS visit
      FROM opened)
GROUP BY user_id, visit"""

CTR_BY_EXPOSURE = f"""
WITH {EVENTS},
sights AS (
    SELECT *, row_number() OVER pair AS exposure_no, lead(event_time) OVER pair AS next_time
    FROM (SELECT DISTINCT user_id, teaser_id, event_time FROM moments
          WHERE event_type = 'impression')
    WINDOW pair AS (PARTITION BY user_id, teaser_id ORDER BY event_time))
SELECT exposure_no, count(*) AS exposures, count(*) FILTER (WHERE answered) AS clicked,
    clicked / exposures AS ctr
FROM (SELECT *, EXISTS (
          FROM moments c
          WHERE c.event_type = 'click' AND c.user_id = s.user_id AND c.teaser_id = s.teaser_id
              AND c.event_time BETWEEN s.event_time AND s.event_time + INTERVAL 30 MINUTE
              AND (s.next_time IS NULL OR c.event_time < s.next_time)) AS answered
      FROM sights s)
GROUP BY exposure_no"""

_PAIRS = f"""{EVENTS},
baskets AS (
    SELECT DISTINCT user_id, teaser_id, event_time::DATE AS day FROM moments
    WHERE event_type = 'click'),
audiences AS (SELECT teaser_id, count(DISTINCT user_id) AS clickers FROM baskets GROUP BY ALL),
pairs AS (
    SELECT p.*, a.clickers AS clickers_a, b.clickers AS clickers_b
    FROM (SELECT a.teaser_id AS teaser_a, b.teaser_id AS teaser_b,
              count(DISTINCT user_id) AS shared_users
          FROM baskets a JOIN baskets b USING (user_id, day)
          WHERE a.teaser_id < b.teaser_id GROUP BY ALL HAVING shared_users >= 2) p
    JOIN audiences a ON a.teaser_id = teaser_a JOIN audiences b ON b.teaser_id = teaser_b)"""

CO_CLICKED_TEASERS = f"""
WITH {_PAIRS}
SELECT *, shared_users / sqrt(clickers_a * clickers_b) AS similarity FROM pairs"""

TEASER_AUDIENCE_GROUPS = f"""
WITH RECURSIVE {_PAIRS},
links AS (
    SELECT unnest([teaser_a, teaser_b]) AS one, unnest([teaser_b, teaser_a]) AS other
    FROM pairs WHERE 20 * shared_users >= greatest(clickers_a, clickers_b)),
reachable(teaser_id, origin) AS (
    SELECT teaser_id, teaser_id FROM audiences
    UNION
    SELECT other, origin FROM reachable JOIN links ON one = teaser_id WHERE origin < other)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT teaser_id, min(origin) AS group_id FROM reachable GROUP BY ALL)"""
