"""Temporary stores and stream replay helpers for queries that run jobs."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickgauge.sources.replay import (
    DELIVERY_COLUMN,
    LandingFolder,
    assign_deliveries_by_position,
)
from clickgauge.sources.store import Store, Version
from clickgauge.sources.tables import stream_parquet
from clickgauge.streaming.sink import Sink
from clickgauge.workspace import create_scratch_dir, staging_dir

NUM_DELIVERIES = 3

_BYTES_PER_PARTITION = 16 * 2**20

StreamJob = Callable[[DataFrame, Sink], StreamingQuery]


def create_scratch_store(spark: SparkSession) -> Store:
    """Create an empty temporary store scoped to the Spark application."""
    return Store(spark, create_scratch_dir(spark, "store"))


def replay_stream(
    df: DataFrame,
    write_files: Callable[[DataFrame, str, str], None],
    read_stream: Callable[[SparkSession, str], DataFrame],
    job: StreamJob,
) -> Version:
    """Replay ``df`` through a streaming job by ``delivery`` and return the final store version.

    The job stops after each delivery and resumes from its checkpoint for the next one.
    """
    spark = df.sparkSession
    store_dir = create_scratch_dir(spark, "store")
    checkpoint_dir = create_scratch_dir(spark, "progress")
    with staging_dir(spark) as staging_path:
        landing_folder = LandingFolder(spark, staging_path)
        write_files(df, landing_folder.waiting, DELIVERY_COLUMN)
        num_partitions = _estimate_state_partitions(
            spark, landing_folder.waiting_bytes()
        )
        sink = Sink(store_dir, checkpoint_dir, state_partitions=num_partitions)
        stream = read_stream(spark, landing_folder.path)
        for _ in landing_folder.deliveries():
            job(stream, sink).awaitTermination()
    return Store(spark, store_dir).latest()


def replay_table(df: DataFrame, order_col: Column, job: StreamJob) -> Version:
    """Run :func:`replay_stream` with Parquet files delivered in ``order_col`` order."""
    return replay_stream(
        assign_deliveries_by_position(df, order_col, NUM_DELIVERIES),
        lambda deliveries_df, path, partition_col: deliveries_df.write.partitionBy(
            partition_col
        ).parquet(path),
        partial(stream_parquet, schema=df.schema.toDDL()),
        job,
    )


def _estimate_state_partitions(spark: SparkSession, input_bytes: int) -> int:
    """Scale the number of state partitions to the input; Spark cannot coalesce them at runtime."""
    num_partitions = max(
        spark.sparkContext.defaultParallelism, input_bytes // _BYTES_PER_PARTITION
    )
    return min(num_partitions, int(spark.conf.get("spark.sql.shuffle.partitions")))
