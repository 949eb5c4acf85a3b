"""Commit micro-batches to a store with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from clickgauge.session import overridden
from clickgauge.sources.store import Commit, Store

_QUERY_ID = "sql.streaming.queryId"

# Keep state on disk in RocksDB and upload only changelogs, unless the session overrides this.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Sink:
    """The target store, checkpoint location and trigger interval of a streaming job.

    Without an ``interval``, such as "1 minute", the job processes all available data and stops.
    ``state_partitions`` overrides the session's shuffle partition count for a stateful job and
    cannot be changed after the first run.
    """

    target: str
    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None

    def start(
        self,
        stream: DataFrame,
        process_batch: Callable[[Commit, DataFrame], None],
        stateful: bool = False,
    ) -> StreamingQuery:
        """Start a query that runs ``process_batch`` on each micro-batch in its own commit.

        Spark retries a batch that fails before the checkpoint advances. The batch id is committed
        with its rows, so a batch that was already committed is detected and skipped.
        A ``stateful`` stream runs in update mode, so each batch holds only the changed groups.
        """

        def commit_batch(batch: DataFrame, batch_id: int) -> None:
            spark = batch.sparkSession
            query_id = spark.sparkContext.getLocalProperty(_QUERY_ID)
            with Store(spark, self.target).commit() as commit:
                last_committed = commit.notes.get(
                    "stream", {"query_id": query_id, "batch": -1}
                )
                if last_committed["query_id"] != query_id:
                    raise RuntimeError(
                        f"{self.target} was filled from another checkpoint"
                    )
                if batch_id <= last_committed["batch"]:
                    # Stateful operators only save their state if the batch is computed.
                    batch.write.format("noop").mode("append").save()
                    return
                process_batch(commit, batch)
                commit.notes["stream"] = {"query_id": query_id, "batch": batch_id}

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode("update" if stateful else "append")
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .foreachBatch(commit_batch)
        )
        # A query copies the session config when it starts, so a temporary override is enough.
        session = stream.sparkSession
        with overridden(session, self._state_settings(session) if stateful else {}):
            return writer.start()

    def _state_settings(self, spark: SparkSession) -> dict[str, str]:
        settings = {
            key: spark.conf.get(key, value) for key, value in _STATE_DEFAULTS.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        return settings


def advance_max_event_time(
    commit: Commit, batch: DataFrame, time_col: Column | str
) -> int | None:
    """Record the maximum ``time_col`` seen so far in the commit and return it in microseconds."""
    max_micros = greatest(F.max(unix_micros(time_col)), lit(commit.notes.get("clock")))
    commit.notes["clock"] = batch.agg(max_micros).first()[0]
    return commit.notes["clock"]
