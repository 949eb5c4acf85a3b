"""DuckDB reference queries for :mod:`clickgauge.plans.state`."""

from clickgauge.plans.inputs_sql import (
    MESSAGES,
    RECORDS,
    STATE,
    build_payload_validation_ctes,
    build_winners_sql,
)

FINAL_STATE = f"""{STATE},
final_results AS (
    SELECT fed.* REPLACE (coalesce(stored.created_at, fed.created_at) AS created_at)
    FROM fed_results fed LEFT JOIN stored_results stored USING (test_id)
    UNION ALL
    FROM stored_results ANTI JOIN fed_results USING (test_id)),
final_snapshots AS (
    SELECT stored.id, fed.* REPLACE (coalesce(stored.recorded_at, fed.recorded_at) AS recorded_at)
    FROM fed_snapshots fed LEFT JOIN stored_snapshots stored USING (test_id, variant_id)
    UNION ALL
    FROM stored_snapshots ANTI JOIN fed_snapshots USING (test_id, variant_id))"""

INGESTED = f"{RECORDS}, {FINAL_STATE}"

INGEST_TEST_RESULTS = f"WITH {INGESTED} FROM final_results"

# Inserted rows may be assigned any unused id, so their id is left null here.
SNAPSHOTS_WITHOUT_NEW_IDS = f"WITH {INGESTED} FROM final_snapshots"

FIRST_START_STATE = f"""
WITH {RECORDS}
SELECT test_id, winner_variant, count(*) AS variant_count, sum(impressions)::BIGINT AS impressions,
    sum(clicks)::BIGINT AS clicks, created_at, updated_at
FROM fed_results JOIN fed_snapshots USING (test_id) GROUP BY ALL"""

QUARANTINE_REPLAY = f"""
WITH {RECORDS}
SELECT test_id, test_name, evaluated_at, winner_variant, seq AS source_seq,
    error_code IS NOT NULL AS repaired
FROM outcomes WHERE lasting_error IS NULL
QUALIFY row_number() OVER (PARTITION BY test_id ORDER BY seq DESC, record_pos DESC) = 1"""

RESULTS_BY_MESSAGE_TIME = f"""
WITH {MESSAGES}, {STATE}
FROM (SELECT test_id, test_name, evaluated_at, winner_variant, NULL AS source_seq
      FROM stored_results
      UNION ALL
      SELECT test_id, coalesce(content_id, ''), msg_timestamp, winner_variant, seq FROM judged)
QUALIFY row_number() OVER (
    PARTITION BY test_id ORDER BY evaluated_at DESC NULLS LAST, source_seq DESC NULLS LAST) = 1"""

STATE_COMMIT_RECOVERY = f"""
WITH {MESSAGES},
staged AS (
    SELECT 'interrupted' AS stage, * FROM judged WHERE received_at < TIMESTAMP '2025-03-16'
    UNION ALL
    SELECT 'recovered', * FROM judged)
SELECT stage, test_id, winner_variant, count(*) AS variant_count, sum(views)::BIGINT AS impressions
FROM (FROM staged QUALIFY seq = max(seq) OVER (PARTITION BY stage, test_id))
JOIN (SELECT stage, test_id, id, arg_max(views, seq) AS views
      FROM staged JOIN entries USING (seq, test_id) GROUP BY ALL) USING (stage, test_id)
GROUP BY ALL"""

DATABASE_STATE_MERGE = f"""
WITH {MESSAGES}, {STATE},
reported AS (
    SELECT test_id, id AS variant_id, arg_max(views, seq) AS impressions,
        arg_max(clicks, seq) AS clicks
    FROM entries GROUP BY ALL)
FROM (FROM reported
      UNION ALL
      SELECT test_id, variant_id, impressions, clicks
      FROM stored_snapshots SEMI JOIN stored_results USING (test_id)
      ANTI JOIN reported USING (test_id, variant_id))
JOIN (SELECT test_id, test_name, evaluated_at, winner_variant
      FROM stored_results ANTI JOIN judged USING (test_id)
      UNION ALL
      SELECT test_id, coalesce(content_id, ''), msg_timestamp, winner_variant FROM last_judged)
    USING (test_id)"""

COMPACT_STATE_TABLES = f"""
WITH {MESSAGES}, {STATE}
SELECT * EXCLUDE (seq)
FROM (SELECT 'results' AS table_name, test_id, NULL::BIGINT AS variant_id, winner_variant,
          received_at AS updated_at, NULL::BIGINT AS impressions, NULL::BIGINT AS clicks, seq
      FROM judged
      UNION ALL
      SELECT 'results', test_id, NULL, winner_variant, updated_at, NULL, NULL, NULL
      FROM stored_results
      UNION ALL
      SELECT 'snapshots', test_id, id, NULL, NULL, views, clicks, seq FROM entries
      UNION ALL
      SELECT 'snapshots', test_id, variant_id, NULL, NULL, impressions, clicks, NULL
      FROM stored_snapshots)
QUALIFY row_number() OVER (
    PARTITION BY table_name, test_id, variant_id ORDER BY seq DESC NULLS LAST) = 1"""

RETIRE_TESTS_CASCADE = f"""
WITH {STATE}
FROM stored_snapshots
WHERE test_id IN (SELECT test_id FROM stored_results WHERE updated_at >= TIMESTAMP '2024-09-01')"""

_STORED_PAYLOADS = f"""{STATE},
{build_payload_validation_ctes("(SELECT test_id, raw_payload AS message FROM stored_results)", "test_id")}"""

REJUDGE_STORED_RESULTS = f"""
WITH {_STORED_PAYLOADS}
SELECT test_id, stored.winner_variant AS old_winner,
    CASE WHEN payload_error IS NULL THEN again.winner_variant ELSE old_winner END AS new_winner,
    payload_error IS NULL AS rejudged, old_winner IS DISTINCT FROM new_winner AS changed
FROM stored_results stored JOIN payloads USING (test_id)
LEFT JOIN ({build_winners_sql("payload_entries", "test_id", "1.1")}) again USING (test_id)"""

STATE_INTEGRITY_AUDIT = f"""
WITH {_STORED_PAYLOADS},
compared AS (
    SELECT s.*, e.views AS payload_views, e.clicks AS payload_clicks
    FROM stored_snapshots s JOIN payloads USING (test_id)
    LEFT JOIN payload_entries e ON e.test_id = s.test_id AND e.id = s.variant_id
    WHERE payload_error IS NULL)
SELECT test_id, NULL::BIGINT AS variant_id, 'no_snapshots' AS finding
FROM stored_results ANTI JOIN stored_snapshots USING (test_id)
UNION
SELECT test_id, winner_variant, 'unknown_winner' FROM stored_results r
WHERE winner_variant IS NOT NULL AND NOT EXISTS (
    FROM stored_snapshots s WHERE s.test_id = r.test_id AND s.variant_id = r.winner_variant)
UNION
SELECT test_id, variant_id, 'orphan' FROM stored_snapshots ANTI JOIN stored_results USING (test_id)
UNION
SELECT test_id, variant_id, 'wrong_ctr' FROM stored_snapshots
WHERE CASE WHEN impressions > 0
    THEN abs((ctr * 1000000)::HUGEINT * impressions - clicks::HUGEINT * 1000000) > impressions
    ELSE abs(ctr) > 0.000001 END
UNION
SELECT test_id, variant_id, 'stale_variant' FROM compared WHERE payload_views IS NULL
UNION
SELECT test_id, variant_id, 'count_mismatch' FROM compared
WHERE payload_views <> impressions OR payload_clicks <> clicks"""

LATEST_EVALUATED_TESTS = f"""
WITH {STATE}
SELECT test_id, variant_id, recency_rank, evaluated_at, impressions, clicks, ctr,
    coalesce(variant_id = winner_variant, false) AS is_winner
FROM (SELECT *, row_number() OVER (ORDER BY evaluated_at DESC, test_id)::INT AS recency_rank
      FROM stored_results WHERE evaluated_at IS NOT NULL)
LEFT JOIN stored_snapshots USING (test_id)
WHERE recency_rank <= 100"""

ELEMENT_WIN_RATES = f"""
WITH {STATE}
SELECT CASE WHEN len(split(test_id, ':::')) = 3 THEN split(test_id, ':::')[2] END AS tested_element,
    count(*) AS tests, count(winner_variant) AS decided,
    count(*) FILTER (WHERE winner_variant <> control_id) AS challenger_wins,
    coalesce(sum(views), 0)::BIGINT AS impressions, coalesce(sum(hits), 0)::BIGINT AS clicks,
    count(winner_variant) / count(*) AS decided_share
FROM stored_results LEFT JOIN (
    SELECT test_id, min(variant_id) AS control_id, sum(impressions) AS views, sum(clicks) AS hits
    FROM stored_snapshots GROUP BY ALL) USING (test_id)
GROUP BY ALL"""
