"""DuckDB reference queries for :mod:`clickgauge.plans.feed`."""

from clickgauge.plans.inputs_sql import RECORDS

NOTIFICATION_RECORDS = f"""
WITH {RECORDS}
SELECT seq, record_pos, request_id, received_at,
    CASE WHEN json_type(record, '$.Sns.MessageId') = 'VARCHAR'
        THEN record ->> '$.Sns.MessageId' END AS message_id,
    message
FROM records"""

RECORD_VALIDATION = f"""
WITH {RECORDS}
SELECT seq, record_pos, error_code, variant_index FROM outcomes"""

EVALUATE_NOTIFICATIONS = f"""
WITH {RECORDS}
SELECT seq, record_pos, 'success' AS status, test_id, test_name, evaluated_at,
    count(*)::INT AS variant_count, winner_variant, error
FROM accepted JOIN payload_entries USING (seq, record_pos) GROUP BY ALL
UNION ALL BY NAME
SELECT seq, record_pos, 'error' AS status, error FROM outcomes WHERE error IS NOT NULL"""

_RESPONSES_CTE = """answers AS (
    SELECT seq, requests.request_id, requests.received_at, count(record_pos) AS processed,
        count(error_code) AS errors,
        CASE WHEN unreadable THEN NULL WHEN errors = 0 THEN 200 WHEN errors < processed THEN 207
            ELSE 500 END AS status_code,
        string_agg(
            CASE WHEN error_code IS NULL THEN json_object('status', 'success', 'test_id', test_id)
                ELSE json_object('status', 'error', 'error', CASE error_code
                    WHEN 'constraint_violation' THEN 'Database error'
                    WHEN 'wrong_type' THEN 'Internal error' ELSE error END) END,
            ',' ORDER BY record_pos) FILTER (WHERE record_pos IS NOT NULL) AS items
    FROM requests LEFT JOIN outcomes USING (seq)
    GROUP BY seq, requests.request_id, requests.received_at, unreadable)"""

REQUEST_RESPONSES = f"""
WITH {RECORDS}, {_RESPONSES_CTE}
SELECT seq, request_id, processed, errors, status_code,
    CASE WHEN status_code IS NOT NULL THEN concat('[', items, ']') END AS body
FROM answers"""

DAILY_FEED_HEALTH = f"""
WITH {RECORDS}, {_RESPONSES_CTE}
SELECT *, rejected / nullif(record_count, 0) AS rejected_share,
    (SELECT count(DISTINCT test_id) FROM accepted WHERE received_at::DATE = feed_day) AS tests
FROM (SELECT received_at::DATE AS feed_day, count(*) AS requests,
          count(*) FILTER (WHERE status_code IS NULL) AS unreadable,
          count(*) FILTER (WHERE status_code = 200) AS status_200,
          count(*) FILTER (WHERE status_code = 207) AS status_207,
          count(*) FILTER (WHERE status_code = 500) AS status_500,
          sum(processed)::BIGINT AS record_count, sum(errors)::BIGINT AS rejected
      FROM answers GROUP BY ALL)"""

DAILY_REJECTIONS = f"""
WITH {RECORDS}
SELECT received_at::DATE AS feed_day, error_code, count(*) AS rejected, min(seq) AS first_seq
FROM (SELECT seq, received_at, error_code FROM outcomes WHERE error_code IS NOT NULL
      UNION ALL
      SELECT seq, received_at, 'unreadable_envelope' FROM requests WHERE unreadable)
GROUP BY ALL"""

PAYLOAD_FIELD_PROFILE = f"""
WITH {RECORDS},
objects AS (
    SELECT seq, 'message' AS found_in, doc AS object FROM documents WHERE json_type(doc) = 'OBJECT'
    UNION ALL
    SELECT seq, 'variant', entry FROM given_entries WHERE json_type(entry) = 'OBJECT'),
members AS (
    SELECT seq, found_in, unnest(json_keys(object)) AS field_name,
        unnest(json_type(object, '$.*')) AS kind
    FROM objects)
SELECT found_in, field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN 'number' ELSE lower(kind) END AS json_type,
    count(*) AS occurrences, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM members JOIN requests USING (seq) GROUP BY ALL"""
