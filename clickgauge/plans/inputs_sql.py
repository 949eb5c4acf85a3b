"""DuckDB SQL fragments shared by the ``*_sql`` modules. Timestamps are timezone-naive UTC.

These statements favour the simplest formulation, such as pairwise comparison of variants, so that
they validate the Spark plans independently rather than duplicate their logic.
"""

from clickgauge.operators.feed.validation import REASONS

CLICKS = "count(*) FILTER (WHERE event_type = 'click')"
IMPRESSIONS = "count(*) FILTER (WHERE event_type = 'impression')"
COUNTS = f"{CLICKS} AS clicks, {IMPRESSIONS} AS impressions"
EXACT_CTR = "clicks / nullif(impressions, 0)"
REPORT_CTR = "((200 * clicks + impressions) // nullif(2 * impressions, 0)) / 100"


def instant(text: str) -> str:
    """Build SQL that parses ``text`` as a UTC timestamp, returning null if it is invalid."""
    time_pattern = r"([01]\d|2[0-3]):[0-5]\d"
    timestamp_pattern = rf"\d{{4}}-\d\d-\d\d([ T]{time_pattern}(:[0-5]\d(\.\d+)?)?(Z|[+-]{time_pattern})?)?"
    offset = (
        rf"regexp_extract({text}, '([+-])(\d\d):(\d\d)$', ['sign', 'hours', 'minutes'])"
    )
    return rf"""CASE WHEN regexp_full_match({text}, '{timestamp_pattern}') THEN
        try_cast(left({text}, 10) AS DATE)
        + coalesce(try_cast(regexp_extract({text}, '[ T]([0-9:.]+)', 1) AS TIME), TIME '00:00')
        - to_minutes(coalesce(try_cast({offset}.sign || {offset}.hours AS INT) * 60
                              + try_cast({offset}.sign || {offset}.minutes AS INT), 0)) END"""


def build_winners_sql(entries: str, key: str, threshold: str = "1.2") -> str:
    """Build SQL selecting ``key``, winning variant and CTR for each message with a winner."""
    join_condition = " AND ".join(
        f"rival.{column} = own.{column}" for column in key.split(", ")
    )
    return f"""SELECT {key}, id AS winner_variant, rate AS winner_ctr FROM {entries} own
        WHERE rate > 0 AND NOT EXISTS (
            SELECT 1 FROM {entries} rival WHERE {join_condition} AND rival.id <> own.id
            AND own.rate < rival.rate * {threshold}::DOUBLE)"""


def z_score(c1: str, n1: str, c0: str, n0: str) -> str:
    """Build SQL for the pooled two-proportion z-score; null unless the pooled rate is in (0, 1)."""
    p = f"(({c1} + {c0}) / ({n1} + {n0}))"
    return f"""CASE WHEN {n1} > 0 AND {n0} > 0 AND {p} > 0 AND {p} < 1 THEN
        ({c1} / {n1} - {c0} / {n0}) / sqrt({p} * (1 - {p}) * (1 / {n1} + 1 / {n0})) END"""


def build_top_countries_ctes(events: str) -> str:
    """Build the ``ranked`` and ``country_report`` CTEs for 2022."""
    return f"""ranked AS (
        SELECT *, {REPORT_CTR} AS ctr,
            row_number() OVER (
                PARTITION BY teaser_id ORDER BY clicks DESC, country NULLS FIRST)::INT
                AS click_rank
        FROM (SELECT teaser_id, country, {COUNTS} FROM {events}
              WHERE year(event_time) = 2022 GROUP BY ALL)),
    country_report AS (
        SELECT * EXCLUDE (gap, base),
            sign(gap) * ((20000 * abs(gap) + base) // nullif(2 * base, 0)) / 100 AS ctr_diff
        FROM (SELECT teaser_id, a.country AS top_country_1, a.ctr AS ctr_country_1,
                  b.country AS top_country_2, b.ctr AS ctr_country_2,
                  round(100 * (a.ctr - b.ctr))::BIGINT AS gap, round(100 * b.ctr)::BIGINT AS base
              FROM ranked a JOIN ranked b USING (teaser_id)
              WHERE a.click_rank = 1 AND b.click_rank = 2))"""


def _parse_count_sql(field: str) -> str:
    text = f"(entry ->> '$.{field}')"
    return rf"""CASE json_type(entry, '$.{field}')
        WHEN 'BOOLEAN' THEN ({text} = 'true')::BIGINT
        WHEN 'DOUBLE' THEN try_cast(trunc(try_cast({text} AS DOUBLE)) AS BIGINT)
        ELSE try_cast(regexp_extract({text}, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT) END"""


def _is_label_sql(field: str) -> str:
    return rf"""coalesce(json_type(doc, '$.{field}') = 'VARCHAR'
        OR regexp_full_match(doc ->> '$.{field}', '-?\d+'), false)"""


def build_payload_validation_ctes(source: str, key: str) -> str:
    """Build the ``payloads`` and ``payload_entries`` CTEs from ``source``'s ``message`` column."""
    return rf"""documents AS (
        SELECT {key}, message, CASE WHEN json_valid(message) THEN message::JSON END AS doc
        FROM {source}),
    given_entries AS (
        SELECT *, {_parse_count_sql("views")} AS views, {_parse_count_sql("clicks")} AS clicks,
            try_cast(regexp_extract(entry ->> '$.id', '^-?\d+$') AS BIGINT) AS id,
            CASE WHEN coalesce(json_type(entry), 'NULL') NOT IN ('OBJECT', 'ARRAY', 'VARCHAR')
                    THEN 'wrong_type'
                WHEN NOT json_exists(entry, '$.id') THEN 'missing_variant_id'
                WHEN NOT json_exists(entry, '$.views') OR NOT json_exists(entry, '$.clicks')
                    THEN 'missing_counts'
                WHEN json_type(entry, '$.views') IN ('NULL', 'ARRAY', 'OBJECT') THEN 'wrong_type'
                WHEN views IS NULL THEN 'invalid_count'
                WHEN json_type(entry, '$.clicks') IN ('NULL', 'ARRAY', 'OBJECT') THEN 'wrong_type'
                WHEN clicks IS NULL THEN 'invalid_count'
                WHEN views < 0 OR clicks < 0 THEN 'negative_count'
                WHEN clicks > views THEN 'clicks_exceed_views' END AS fault
        FROM (SELECT {key}, unnest(listed) AS entry, generate_subscripts(listed, 1) - 1 AS place
              FROM (SELECT *, json_extract(doc, '$.variants[*]') AS listed FROM documents
                    WHERE json_type(doc, '$.variants') = 'ARRAY'))),
    payloads AS (
        SELECT {key}, message, doc ->> '$.test_id' AS payload_test_id,
            if({_is_label_sql("content_id")}, doc ->> '$.content_id', '') AS test_name,
            {instant("(doc ->> '$.msg_timestamp')")} AS evaluated_at,
            CASE WHEN doc IS NULL THEN 'invalid_json'
                WHEN json_type(doc) NOT IN ('OBJECT', 'ARRAY', 'VARCHAR') THEN 'wrong_type'
                WHEN NOT json_exists(doc, '$.test_id') THEN 'missing_test_id'
                WHEN NOT json_exists(doc, '$.variants') THEN 'missing_variants'
                WHEN coalesce(entries, 0) < 2 THEN 'too_few_variants' END AS early_error,
            CASE WHEN early_error IS NULL THEN fault_place::INT END AS variant_index,
            coalesce(early_error, first_fault,
                if(NOT {_is_label_sql("test_id")} OR ids < entries, 'constraint_violation', NULL))
                AS lasting_error,
            coalesce(lasting_error,
                CASE WHEN json_exists(doc, '$.content_id') AND NOT {_is_label_sql("content_id")}
                    OR json_type(doc, '$.msg_timestamp') <> 'NULL' AND evaluated_at IS NULL
                    THEN 'constraint_violation' END) AS payload_error
        FROM documents LEFT JOIN (
            SELECT {key}, count(*) AS entries, count(id) AS ids,
                arg_min(fault, place) FILTER (WHERE fault IS NOT NULL) AS first_fault,
                min(place) FILTER (WHERE fault IS NOT NULL) AS fault_place
            FROM given_entries GROUP BY ALL) USING ({key})),
    payload_entries AS (
        SELECT {key}, id, views, clicks, coalesce(clicks / nullif(views, 0), 0) AS rate
        FROM given_entries SEMI JOIN (FROM payloads WHERE lasting_error IS NULL) USING ({key})
        QUALIFY place = max(place) OVER (PARTITION BY {key}, id))"""


EVENTS = """log AS (
        SELECT * REPLACE (timezone('UTC', event_time) AS event_time) FROM user_events),
    counted AS (FROM log WHERE event_type IN ('click', 'impression')),
    moments AS (
        FROM counted
        WHERE user_id IS NOT NULL AND teaser_id IS NOT NULL AND event_time IS NOT NULL)"""

STATE = """stored_results AS (
        SELECT * REPLACE (timezone('UTC', evaluated_at) AS evaluated_at,
            timezone('UTC', created_at) AS created_at, timezone('UTC', updated_at) AS updated_at)
        FROM ab_test_results),
    stored_snapshots AS (
        SELECT * REPLACE (timezone('UTC', recorded_at) AS recorded_at)
        FROM ab_test_variant_snapshots),
    sound_snapshots AS (FROM stored_snapshots WHERE clicks BETWEEN 0 AND impressions)"""

MESSAGES = f"""deliveries AS (
        SELECT * REPLACE (timezone('UTC', received_at) AS received_at,
            timezone('UTC', msg_timestamp) AS msg_timestamp)
        FROM test_messages),
    valid AS (
        FROM deliveries WHERE test_id IS NOT NULL AND len(variants) >= 2 AND len(variants) = len(
            list_filter(variants, lambda v: v.id IS NOT NULL AND v.clicks BETWEEN 0 AND v.views))),
    entries AS (
        SELECT seq, test_id, msg_timestamp, v.id AS id, v.views AS views, v.clicks AS clicks,
            coalesce(v.clicks / nullif(v.views, 0), 0) AS rate
        FROM (SELECT *, unnest(variants) AS v, generate_subscripts(variants, 1) AS place FROM valid)
        QUALIFY place = max(place) OVER (PARTITION BY seq, v.id)),
    judged AS (FROM valid LEFT JOIN ({build_winners_sql("entries", "seq")}) USING (seq)),
    last_judged AS (FROM judged QUALIFY seq = max(seq) OVER (PARTITION BY test_id))"""

_REASON_CASES = " ".join(
    f"WHEN '{code}' THEN $${text}$$" for code, text in REASONS.items()
)

_OUTCOMES = f"""requests AS (
        SELECT seq, request_id, timezone('UTC', received_at) AS received_at,
            CASE WHEN json_valid(envelope) THEN envelope::JSON END AS body,
            json_type(body) IS DISTINCT FROM 'OBJECT' AS unreadable
        FROM notifications),
    records AS (
        SELECT *, CASE WHEN json_type(record, '$.Sns.Message') = 'VARCHAR'
            THEN record ->> '$.Sns.Message' END AS message
        FROM (SELECT seq, request_id, received_at, unnest(listed) AS record,
                  (generate_subscripts(listed, 1) - 1)::INT AS record_pos
              FROM (SELECT *, json_extract(body, '$.Records[*]') AS listed FROM requests
                    WHERE json_type(body, '$.Records') = 'ARRAY'))),
    {build_payload_validation_ctes("records", "seq, record_pos")},
    outcomes AS (
        SELECT * EXCLUDE (payload_test_id), payload_test_id AS test_id,
            CASE WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'wrong_type'
                WHEN NOT json_exists(record, '$.Sns') THEN 'malformed_record'
                WHEN json_type(record, '$.Sns') <> 'OBJECT' THEN 'wrong_type'
                WHEN NOT json_exists(record, '$.Sns.Message') THEN 'malformed_record'
                WHEN message IS NULL THEN 'wrong_type'
                ELSE payload_error END AS error_code,
            replace(CASE error_code {_REASON_CASES} END, '#', coalesce(variant_index::VARCHAR, ''))
                AS error
        FROM records JOIN (SELECT * EXCLUDE (message) FROM payloads) USING (seq, record_pos)
        LEFT JOIN ({build_winners_sql("payload_entries", "seq, record_pos")}) USING (seq, record_pos))"""

_FEED_STATE_CTES = """fed_results AS (
        SELECT test_id, test_name, evaluated_at, winner_variant, message AS raw_payload,
            first_value(received_at) OVER arrivals AS created_at, received_at AS updated_at
        FROM accepted WINDOW arrivals AS (PARTITION BY test_id ORDER BY seq, record_pos)
        QUALIFY lead(seq) OVER arrivals IS NULL),
    fed_snapshots AS (
        SELECT test_id, id AS variant_id, views AS impressions, clicks,
            printf('%.6f', rate)::DECIMAL(10, 6) AS ctr,
            first_value(received_at) OVER arrivals AS recorded_at
        FROM accepted JOIN payload_entries USING (seq, record_pos)
        WINDOW arrivals AS (PARTITION BY test_id, id ORDER BY seq, record_pos)
        QUALIFY lead(seq) OVER arrivals IS NULL)"""


def records(predicate: str = "true") -> str:
    """Build CTEs for the feed's outcomes and the state from valid records matching ``predicate``."""
    accepted_cte = (
        f"accepted AS (FROM outcomes WHERE error_code IS NULL AND {predicate})"
    )
    return f"{_OUTCOMES}, {accepted_cte}, {_FEED_STATE_CTES}"


RECORDS = records()


def _get_field_sql(field: str) -> str:
    return f"fields[list_position(header, '{field}')]"


def _id(field: str) -> str:
    return rf"try_cast(regexp_extract({_get_field_sql(field)}, '^ *([+-]?\d+) *$', 1) AS BIGINT) AS {field}"


EXPORTS = f"""split_lines AS (
        SELECT *, list_transform(
            regexp_extract_all(line_text || ';', '("(?:[^"]|"")*"|[^;]*);', 1),
            lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
        FROM event_csv_lines),
    export_files AS (
        SELECT file_name, min(line_no) AS header_no, arg_min(fields, line_no) AS header,
            list_has_all(header,
                ['user_id', 'teaser_id', 'event_type', 'timestamp', 'device_type', 'country'])
                AS usable
        FROM split_lines GROUP BY file_name),
    data_lines AS (
        SELECT *, {_id("user_id")}, {_id("teaser_id")}, {_get_field_sql("event_type")} AS event_type,
            {instant(_get_field_sql("timestamp"))} AS event_time,
            {_get_field_sql("device_type")} AS device_type, {_get_field_sql("country")} AS country
        FROM split_lines JOIN export_files USING (file_name)
        WHERE line_no > header_no AND line_text <> ''),
    exported AS (
        SELECT file_name, user_id, teaser_id, event_type, event_time, device_type, country
        FROM data_lines WHERE usable)"""
