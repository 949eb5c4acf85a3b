"""DuckDB reference queries for :mod:`clickgauge.plans.exports`."""

from clickgauge.plans.inputs_sql import (
    COUNTS,
    EVENTS,
    EXPORTS,
    REPORT_CTR,
    build_top_countries_ctes,
)

CSV_EVENT_LOAD = f"WITH {EXPORTS} FROM exported"

CSV_TEASER_CTR_REPORT = f"""
WITH {EXPORTS}
SELECT *, {REPORT_CTR} AS ctr
FROM (SELECT teaser_id, {COUNTS} FROM exported WHERE year(event_time) = 2022 GROUP BY ALL)"""

CSV_TOP_COUNTRY_REPORT = (
    f"WITH {EXPORTS}, {build_top_countries_ctes('exported')} FROM country_report"
)

EVENT_QUALITY_PROFILE = f"""
WITH {EXPORTS},
profile AS (
    SELECT file_name, count(*) AS data_lines,
        count(*) FILTER (WHERE len(fields) < len(header)) AS short_lines,
        count(*) - count(user_id) AS bad_user_ids, count(*) - count(teaser_id) AS bad_teaser_ids,
        count(*) - count(event_time) AS bad_times,
        count(*) - count(*) FILTER (WHERE event_type IN ('click', 'impression')) AS other_types,
        count(*) - count(nullif(country, '')) AS no_country,
        count(*) - count(DISTINCT line_text) AS repeated_lines
    FROM data_lines GROUP BY ALL)
SELECT file_name, usable, coalesce(data_lines, 0) AS data_lines,
    CASE WHEN usable THEN coalesce(COLUMNS('^(short|bad|other|no|repeated)_'), 0) END
FROM export_files LEFT JOIN profile USING (file_name)"""

DAILY_COUNTS_MERGE = f"""
WITH {EVENTS}, {EXPORTS}
SELECT teaser_id, event_time::DATE AS event_day, {COUNTS}
FROM (FROM log UNION ALL BY NAME FROM exported) WHERE event_time IS NOT NULL GROUP BY ALL"""
