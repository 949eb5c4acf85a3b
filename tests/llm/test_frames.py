"""Tests for the DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from clickgauge.llm.common.frames import (
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    join_aggregate,
    map_batches,
)
from clickgauge.session import overridden

# Disable broadcast joins and make AQE treat a partition of a few thousand rows as skewed.
SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.mark.parametrize("how", ["inner", "left_semi"])
def test_join_aggregate_splits_hot_key_across_partitions(spark, how):
    skewed_df = spark.range(0, 80_000, 1, 8).selectExpr(
        "id", "if(id % 2 = 0, 0, id) AS key"
    )
    with overridden(spark, SMALL_CLUSTER_CONF):
        joined_df = join_aggregate(
            skewed_df, skewed_df.groupBy("key").count(), "key", how
        )
        stats_df = joined_df.groupBy(spark_partition_id()).agg(
            count("*").alias("rows"), F.max("id")
        )
        partition_sizes = [partition.rows for partition in stats_df.collect()]
    assert sum(partition_sizes) == 80_000 and max(partition_sizes) < 15_000


def test_map_batches_limits_batch_bytes_and_honors_session_override(spark):
    def measure_max_batch_bytes() -> int:
        texts_df = spark.range(0, 200, 1, 1).selectExpr(
            "repeat(string(id % 10), 100000) AS text"
        )
        sizes_df = map_batches(
            texts_df, lambda batches: ([[b.nbytes]] for b in batches), "size long"
        )
        return max(sizes_df.collect()).size

    assert measure_max_batch_bytes() == pytest.approx(BATCH_BYTES, abs=100_000)
    with overridden(spark, {BATCH_BYTES_SETTING: "1000000"}):
        assert measure_max_batch_bytes() == pytest.approx(1_000_000, abs=100_000)
