"""Explicit input schemas. Schema inference is never used."""

USER_EVENTS = (
    "user_id bigint, teaser_id bigint, event_type string, event_time timestamp, "
    "device_type string, country string"
)

LOGGED_EVENTS = f"{USER_EVENTS}, logged_at timestamp"

EXPORT_LINES = "file_name string, line_no bigint, line_text string"

NOTIFICATIONS = "seq bigint, received_at timestamp, request_id string, envelope string"

MESSAGES = (
    "seq bigint, received_at timestamp, message_id string, test_id string, content_id string, "
    "variants array<struct<id: bigint, clicks: bigint, views: bigint>>, msg_timestamp timestamp"
)

RESULTS = (
    "test_id string, test_name string, evaluated_at timestamp, winner_variant bigint, "
    "raw_payload string, created_at timestamp, updated_at timestamp"
)

SNAPSHOTS = (
    "id bigint, test_id string, variant_id bigint, impressions bigint, clicks bigint, "
    "ctr decimal(10,6), recorded_at timestamp"
)
