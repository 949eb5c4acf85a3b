"""DuckDB reference queries for :mod:`clickgauge.plans.reports`."""

from clickgauge.plans.inputs_sql import (
    CLICKS,
    COUNTS,
    EVENTS,
    EXACT_CTR,
    IMPRESSIONS,
    REPORT_CTR,
    build_top_countries_ctes,
    z_score,
)

TEASER_CTR_REPORT = f"""
WITH {EVENTS}
SELECT *, {REPORT_CTR} AS ctr
FROM (SELECT teaser_id, {COUNTS} FROM log WHERE year(event_time) = 2022 GROUP BY ALL)"""

TOP_COUNTRY_REPORT = (
    f"WITH {EVENTS}, {build_top_countries_ctes('log')} FROM country_report"
)

COUNTRY_CTR_RANKING = f"""
WITH {EVENTS}, {build_top_countries_ctes("log")}
SELECT *, count(*) OVER (PARTITION BY teaser_id) AS country_count,
    teaser_id IS NOT NULL AND country_count >= 2 AS eligible
FROM ranked"""

COUNTRY_GAP_SIGNIFICANCE = f"""
WITH {EVENTS}, {build_top_countries_ctes("log")}
SELECT teaser_id, a.country AS top_country_1, b.country AS top_country_2,
    CASE WHEN a.clicks <= a.impressions AND b.clicks <= b.impressions
        THEN {z_score("a.clicks", "a.impressions", "b.clicks", "b.impressions")} END AS z_score,
    coalesce(abs(z_score) >= 1.96, false) AS significant
FROM ranked a JOIN ranked b USING (teaser_id) WHERE a.click_rank = 1 AND b.click_rank = 2"""

YEARLY_TEASER_CTR = f"""
WITH {EVENTS}
SELECT *, {REPORT_CTR} AS ctr
FROM (SELECT year(event_time)::INT AS report_year, teaser_id, {COUNTS}
      FROM log WHERE event_time IS NOT NULL GROUP BY ALL)"""

CTR_CUBE = f"""
WITH {EVENTS}
SELECT grouping(event_month, country, device_type)::INT AS rolled_up, event_month, country,
    device_type, count(*) AS event_count, {COUNTS}, {EXACT_CTR} AS ctr
FROM (SELECT *, date_trunc('month', event_time)::DATE AS event_month FROM log)
GROUP BY CUBE (event_month, country, device_type) HAVING event_count > 0"""

TOP_TEASERS_PER_COUNTRY = f"""
WITH {EVENTS}
SELECT event_month, country,
    row_number() OVER (market ORDER BY clicks DESC, teaser_id)::INT AS click_rank, teaser_id,
    clicks, impressions, {REPORT_CTR} AS ctr, clicks / sum(clicks) OVER market AS click_share
FROM (SELECT date_trunc('month', event_time)::DATE AS event_month, country, teaser_id, {COUNTS}
      FROM log WHERE teaser_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL)
WHERE clicks > 0 WINDOW market AS (PARTITION BY event_month, country) QUALIFY click_rank <= 10"""

TEASER_DEVICE_WINNER = f"""
WITH {EVENTS}
SELECT teaser_id, count(*) AS device_count, max(rate) AS best_ctr,
    list(rate ORDER BY rate DESC)[2] AS second_ctr,
    CASE WHEN best_ctr > 0 AND best_ctr >= second_ctr * 1.2::DOUBLE
        THEN arg_max(device_type, rate) END AS winner_device
FROM (SELECT teaser_id, device_type, {COUNTS}, {EXACT_CTR} AS rate
      FROM log WHERE teaser_id IS NOT NULL AND device_type <> '' GROUP BY teaser_id, device_type)
WHERE rate <= 1 GROUP BY teaser_id HAVING device_count >= 2"""

FILTERED_TEASER_CTR = f"""
WITH {EVENTS},
raw AS (FROM counted WHERE year(event_time) = 2022),
once AS (SELECT DISTINCT *, event_time::DATE AS day FROM raw),
human AS (
    FROM once ANTI JOIN (
        SELECT user_id, day FROM once GROUP BY user_id, day, date_trunc('minute', event_time)
        HAVING count(*) >= 20) USING (user_id, day)),
clean AS (
    FROM human QUALIFY user_id IS NULL OR event_type <> 'click' OR coalesce(
        epoch_us(event_time) - lag(epoch_us(event_time)) OVER (
            PARTITION BY user_id, teaser_id, event_type ORDER BY event_time) > 5000000, true))
SELECT *, {REPORT_CTR} AS ctr
FROM (SELECT r.*, coalesce(c.clicks, 0) AS clicks, coalesce(c.impressions, 0) AS impressions
      FROM (SELECT teaser_id, {CLICKS} AS raw_clicks, {IMPRESSIONS} AS raw_impressions
            FROM raw GROUP BY ALL) r
      LEFT JOIN (SELECT teaser_id, {COUNTS} FROM clean GROUP BY ALL) c
          ON r.teaser_id IS NOT DISTINCT FROM c.teaser_id)"""

ROLLING_TEASER_CTR = f"""
WITH {EVENTS},
days AS (
    SELECT teaser_id, event_time::DATE AS event_day, {COUNTS} FROM counted GROUP BY ALL)
SELECT d.*,
    sum(e.clicks) FILTER (WHERE d.event_day - e.event_day < 7)
        / nullif(sum(e.impressions) FILTER (WHERE d.event_day - e.event_day < 7), 0) AS ctr_7d,
    sum(e.clicks) / nullif(sum(e.impressions), 0) AS ctr_to_date
FROM days d JOIN days e ON e.teaser_id = d.teaser_id AND e.event_day <= d.event_day GROUP BY ALL"""

CTR_ANOMALY_DAYS = f"""
WITH {EVENTS},
days AS (
    SELECT country, event_time::DATE AS event_day, {COUNTS}
    FROM counted WHERE event_time IS NOT NULL GROUP BY ALL)
SELECT *, impressions * baseline_ctr AS expected_clicks,
    CASE WHEN sqrt(clicks) - sqrt(expected_clicks) > 2 THEN 'high'
        WHEN sqrt(clicks) - sqrt(expected_clicks) < -2 THEN 'low' END AS alert
FROM (SELECT d.*, sum(e.clicks) / nullif(sum(e.impressions), 0) AS baseline_ctr
      FROM days d LEFT JOIN days e ON e.country IS NOT DISTINCT FROM d.country
          AND e.event_day BETWEEN d.event_day - 28 AND d.event_day - 1
      WHERE d.impressions > 0 GROUP BY ALL)"""

CTR_BY_TEASER_AGE = f"""
WITH {EVENTS}
SELECT *, {EXACT_CTR} AS ctr
FROM (SELECT date_trunc('month', launch_day)::DATE AS launch_month,
          (event_time::DATE - launch_day)::INT AS age_days,
          count(DISTINCT teaser_id) AS teasers, {COUNTS}
      FROM counted JOIN (SELECT teaser_id, min(event_time)::DATE AS launch_day FROM log
                         WHERE event_type = 'impression' GROUP BY ALL) USING (teaser_id)
      WHERE event_time::DATE >= launch_day GROUP BY ALL)"""
