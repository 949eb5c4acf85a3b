"""Readers for the input tables in a data folder, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickgauge import schemas
from clickgauge.operators.frames import ensure_min_partitions


def user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ingested click log, one row per event."""
    return _read(spark, data_dir, "user_events", schemas.USER_EVENTS)


def logged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read live clickstream events, including the time the collector logged them."""
    return _read(spark, data_dir, "logged_events", schemas.LOGGED_EVENTS)


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read archived CSV exports of the click log, one row per line."""
    return _read(spark, data_dir, "event_csv_lines", schemas.EXPORT_LINES)


def notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw feed, one row per request, repartitioning as its files are highly compressed."""
    return ensure_min_partitions(
        _read(spark, data_dir, "notifications", schemas.NOTIFICATIONS)
    )


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read decoded but unvalidated test messages, one row per delivery."""
    return _read(spark, data_dir, "test_messages", schemas.MESSAGES)


def results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read stored verdicts, one row per test."""
    return _read(spark, data_dir, "ab_test_results", schemas.RESULTS)


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read stored totals, one row per test and variant."""
    return _read(spark, data_dir, "ab_test_variant_snapshots", schemas.SNAPSHOTS)


def read_stored_state(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the results and snapshots tables."""
    return results(spark, data_dir), snapshots(spark, data_dir)


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or folder with an explicit schema."""
    return spark.read.schema(schema).parquet(path)


def stream_parquet(
    spark: SparkSession, path: str, schema: str, **options: str
) -> DataFrame:
    """Stream the Parquet files that arrive under ``path``."""
    reader = spark.readStream.schema(schema).options(**options)
    return reader.parquet(path, recursiveFileLookup=True)


def _read(spark: SparkSession, data_dir: str, name: str, schema: str) -> DataFrame:
    return read_parquet(spark, f"{data_dir}/{name}.parquet", schema)
