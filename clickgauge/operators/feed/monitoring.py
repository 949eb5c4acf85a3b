"""Health metrics and payload profiling for the raw notification feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    posexplode,
    posexplode_outer,
    try_divide,
    try_element_at,
    when,
)

from clickgauge.functions.json_values import json_type, parse_json_strict
from clickgauge.functions.times import utc_day
from clickgauge.operators.feed.envelopes import unpack
from clickgauge.operators.feed.evaluation import evaluate, is_rejected, request_statuses
from clickgauge.operators.frames import with_pushdown_barrier


def compute_daily_health(notifications: DataFrame) -> DataFrame:
    """Count requests by status code, rejected records and distinct tests per UTC day."""
    requests = request_statuses(
        evaluate(notifications), collect_set("test_id").alias("tests")
    )
    # Exploding repeats a request once per test, so count only its first row.
    exploded = requests.select("*", posexplode_outer("tests").alias("copy", "test_id"))
    is_first_row = coalesce("copy", lit(0)) == 0
    status_code = col("status_code")
    record_count, rejected_count = (
        F.sum(when(is_first_row, col(name))) for name in ("processed", "errors")
    )
    return exploded.groupBy(utc_day("received_at").alias("feed_day")).agg(
        count_if(is_first_row).alias("requests"),
        count_if(is_first_row & status_code.isNull()).alias("unreadable"),
        *(
            count_if(is_first_row & (status_code == code)).alias(f"status_{code}")
            for code in (200, 207, 500)
        ),
        record_count.alias("record_count"),
        rejected_count.alias("rejected"),
        try_divide(rejected_count, record_count).alias("rejected_share"),
        count_distinct("test_id").alias("tests"),
    )


def daily_rejections(notifications: DataFrame) -> DataFrame:
    """Count rejections per UTC day and error code, with the first affected request's ``seq``."""
    return (
        evaluate(notifications)
        .filter(is_rejected())
        .groupBy(utc_day("received_at").alias("feed_day"), "error_code")
        .agg(count("*").alias("rejected"), F.min("seq").alias("first_seq"))
    )


def profile_payload_fields(notifications: DataFrame) -> DataFrame:
    """Count message and variant fields by JSON type, with first-seen and last-seen timestamps."""
    payloads = with_pushdown_barrier(
        unpack(notifications).select("received_at", "message"),
        members=parse_json_strict(col("message"), "map<string, variant>"),
    )
    variants = try_element_at("members", lit("variants")).try_cast(
        "array<map<string, variant>>"
    )
    objects = concat(array("members"), coalesce(variants, array()))
    return (
        payloads.select("received_at", posexplode(objects).alias("place", "members"))
        .select("received_at", "place", explode("members").alias("field_name", "value"))
        .groupBy(
            when(col("place") == 0, "message").otherwise("variant").alias("found_in"),
            "field_name",
            json_type(col("value")).alias("json_type"),
        )
        .agg(
            count("*").alias("occurrences"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
