"""Detection of tests that ran on the same article at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    least,
    posexplode,
    struct,
    unix_micros,
    zeroifnull,
)

from clickgauge.operators.frames import filter_not_null
from clickgauge.operators.skew import Running, explode_range, with_running_aggregates
from clickgauge.workspace import materialize


def find_overlapping_runs(messages: DataFrame) -> DataFrame:
    """Return pairs of tests that overlap on an article, with their inclusive overlap interval.

    Each article's runs are numbered by start time, so the later runs that overlap a given run form
    a contiguous range, up to the last one that starts by its end. Each number in that range is one
    equi-join lookup and one output row, so non-overlapping runs are never compared.
    """
    runs = materialize(_number_runs(messages))
    overlap_pairs = explode_range(
        runs, col("run_no") + 1, col("last_overlapped"), "other_no"
    )
    other_runs = runs.select(
        "content_id",
        col("run_no").alias("other_no"),
        struct("test_id", "start", "end").alias("other"),
    )
    return overlap_pairs.join(other_runs, ["content_id", "other_no"]).select(
        "content_id",
        least("test_id", "other.test_id").alias("test_a"),
        greatest("test_id", "other.test_id").alias("test_b"),
        col("other.start").alias("overlap_start"),
        least("end", "other.end").alias("overlap_end"),
    )


def _number_runs(messages: DataFrame) -> DataFrame:
    """Number each article's runs and find the last run each one overlaps, using a sweep line."""
    key_cols = ("content_id", "test_id")
    endpoints = materialize(
        filter_not_null(messages, "msg_timestamp")
        .filter(col("content_id") != "")
        .groupBy(*key_cols)
        .agg(array(F.min("msg_timestamp"), F.max("msg_timestamp")).alias("span"))
    ).select(*key_cols, posexplode("span").alias("is_end", "time"))
    running_counts = with_running_aggregates(
        endpoints,
        ["content_id"],
        [unix_micros("time"), col("is_end"), col("test_id")],
        {"starts_passed": Running(F.sum, 1 - col("is_end"))},
    )
    preceding_starts = zeroifnull("starts_passed")
    return running_counts.groupBy(*key_cols).agg(
        F.min("time").alias("start"),
        F.max("time").alias("end"),
        (F.min(preceding_starts) + 1).alias("run_no"),
        F.max(preceding_starts).alias("last_overlapped"),
    )
