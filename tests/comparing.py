"""Helpers for comparing Spark results with DuckDB and reading Spark task metrics."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "user_events",
    "logged_events",
    "event_csv_lines",
    "notifications",
    "test_messages",
    "ab_test_results",
    "ab_test_variant_snapshots",
)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the tables in ``data_dir`` registered as views."""
    conn = duckdb.connect()
    conn.sql("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        conn.sql(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return conn


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, converting timestamps to naive UTC."""
    selected_df = df.select(*columns) if columns else df
    values = (
        map(_to_naive_utc, column.to_pylist())
        for column in selected_df.toArrow().columns
    )
    return sorted(zip(*values), key=_sort_key)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns and rows match the DuckDB query, with doubles equal to nine digits."""
    with connect(data_dir) as conn:
        result = conn.sql(sql)
        assert df.columns == result.columns
        expected = sorted(result.fetchall(), key=_sort_key)
    actual = rows(df)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def records_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the records an action reads from files and checkpoints, using Spark task metrics."""
    return sum(stage.inputRecords() for stage in _collect_stage_metrics(spark, action))


def records_shuffled(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the shuffle records an action writes, using Spark task metrics."""
    return sum(
        stage.shuffleWriteRecords() for stage in _collect_stage_metrics(spark, action)
    )


def measure_shuffle_records_per_task(
    spark: SparkSession, action: Callable[[], object]
) -> float:
    """Return the highest average of shuffle records read per task among an action's stages."""
    stages = _collect_stage_metrics(spark, action)
    return max(
        stage.shuffleReadRecords() / max(1, stage.numTasks()) for stage in stages
    )


def _collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return [status_store.lastStageAttempt(stage_id) for stage_id in stage_ids]


def _to_naive_utc(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime)
        else value
    )


def _sort_key(row: tuple) -> tuple:
    return tuple((value is not None, value) for value in row)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-18)
    return type(got) is type(wanted) and got == wanted
