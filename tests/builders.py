"""Builders for small synthetic test inputs."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickgauge import schemas

START_TIME = datetime(2022, 6, 1)
CSV_HEADER = "user_id;teaser_id;event_type;timestamp;device_type;country"


def at(**offset: float) -> datetime:
    """Return the naive UTC timestamp at the given offset from ``START_TIME``."""
    return START_TIME + timedelta(**offset)


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, interpreting timestamps as UTC."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, map(_to_aware_utc, row))) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def make_event(
    event_type="impression",
    time=START_TIME,
    user=1,
    teaser=1,
    country="DE",
    device="mobile",
) -> tuple:
    return user, teaser, event_type, time, device, country


def make_events(clicks: int, impressions: int, **fields) -> list[tuple]:
    return [make_event("click", **fields)] * clicks + [
        make_event("impression", **fields)
    ] * impressions


def events(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, schemas.USER_EVENTS, rows)


def variants(*counts: tuple, ids: Iterable | None = None) -> list[dict]:
    """Build variants from (clicks, views) pairs, numbered from 0 unless ``ids`` is given."""
    counts_with_ids = zip(range(len(counts)) if ids is None else ids, counts)
    return [
        {"id": n, "clicks": clicks, "views": views}
        for n, (clicks, views) in counts_with_ids
    ]


def make_payload(*counts: tuple, test_id="t", **fields) -> dict:
    return {"test_id": test_id, "variants": variants(*counts), **fields}


def make_sns_record(payload: dict | str) -> dict:
    return {
        "Sns": {"Message": payload if isinstance(payload, str) else json.dumps(payload)}
    }


def make_notification(seq: int, *payloads: dict | str) -> tuple:
    """Build a notification row received ``seq`` minutes after ``START_TIME``."""
    envelope = json.dumps(
        {"Records": [make_sns_record(payload) for payload in payloads]}
    )
    return seq, at(minutes=seq), f"request-{seq}", envelope


def notifications(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, schemas.NOTIFICATIONS, rows)


def message(
    seq: int, *counts: tuple, test_id="t", message_id=None, received_at=None
) -> tuple:
    arrival_time = received_at or at(minutes=seq)
    return (
        seq,
        arrival_time,
        message_id,
        test_id,
        "article",
        variants(*counts),
        arrival_time,
    )


def messages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, schemas.MESSAGES, rows)


def _to_aware_utc(value):
    return value.replace(tzinfo=UTC) if isinstance(value, datetime) else value
