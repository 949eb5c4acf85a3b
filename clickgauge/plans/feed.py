"""Stateless queries over the raw notification feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from clickgauge.jobs import archive
from clickgauge.operators.feed import monitoring
from clickgauge.operators.feed.envelopes import is_record
from clickgauge.plans.scratch import create_scratch_store
from clickgauge.sources import tables


def notification_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an ordered archive of individual records for tracing and replaying messages."""
    store = create_scratch_store(spark)
    archive.archive_records(store, tables.notifications(spark, data_dir))
    return store.read(archive.RECORDS)


def record_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's first validation error, if any."""
    records = _read_archived_records(spark, data_dir)
    return records.select("seq", "record_pos", "error_code", "variant_index")


def evaluate_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's verdict, or its error if it was rejected."""
    return _read_archived_records(spark, data_dir).select(
        "seq",
        "record_pos",
        when(col("error").isNull(), "success").otherwise("error").alias("status"),
        "test_id",
        "test_name",
        "evaluated_at",
        "variant_count",
        "winner_variant",
        "error",
    )


def request_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each request: a status code and one outcome per record."""
    store = create_scratch_store(spark)
    archive.publish_responses(store, tables.notifications(spark, data_dir))
    return store.read(archive.RESPONSES)


def daily_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report request counts by status code and the record rejection rate per day."""
    return monitoring.compute_daily_health(tables.notifications(spark, data_dir))


def daily_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejections per day and error code, to show what publishers need to fix."""
    return monitoring.daily_rejections(tables.notifications(spark, data_dir))


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types that publishers send, to detect schema drift."""
    return monitoring.profile_payload_fields(tables.notifications(spark, data_dir))


def _read_archived_records(spark: SparkSession, data_dir: str) -> DataFrame:
    store = create_scratch_store(spark)
    archive.route_records(store, tables.notifications(spark, data_dir))
    snapshot = store.latest()
    rejected = snapshot.read(archive.REJECTED).filter(is_record())
    return snapshot.read(archive.ACCEPTED).unionByName(
        rejected, allowMissingColumns=True
    )
