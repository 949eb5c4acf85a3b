"""Intermediate data, kept where it outlives any executor: under ``spark.checkpoint.dir``."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from clickgauge.session import overridden
from clickgauge.sources.files import Folder

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors.

    If none is configured, fall back to a temporary directory in local mode and raise otherwise.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    temp_root = Folder(spark, Path(tempfile.gettempdir()).as_uri())
    sc.setCheckpointDir(temp_root.make_temporary("clickgauge"))
    return sc.getCheckpointDir()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with no separate executors."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a shared scratch directory that lasts for the lifetime of the application."""
    return Folder(spark, get_shared_dir(spark)).make_temporary(label)


def staging_dir(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager for a shared staging directory that is deleted on exit."""
    return Folder(spark, get_shared_dir(spark)).temporary("staging")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly compute a DataFrame and truncate its lineage with a reliable checkpoint."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(rows.sparkSession))
    return rows.checkpoint()


def write_through(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame by writing it to a scratch Parquet table and reading it back.

    This has more startup overhead than :func:`materialize`, but the output is compact and the
    planner gets accurate size statistics. Iterative joins need this: a checkpoint inherits the
    size estimate of its plan, which each join multiplies.
    """
    path = f"{create_scratch_dir(rows.sparkSession, 'table')}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_partitioned(rows: DataFrame, flag_col: str) -> DataFrame:
    """Like :func:`write_through`, but partition by the boolean ``flag_col`` to allow pruning."""
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark, 'table')}/rows"
    # A task falls back to sorting at this many open writers; two flag values stay below the limit.
    with overridden(spark, {"spark.sql.maxConcurrentOutputFileWriters": "3"}):
        rows.write.partitionBy(flag_col).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent Spark actions concurrently. If any fails, raise after all have finished.

    A DataFrame used by several actions must be cached, checkpointed or written first. The
    optimizer evaluates some expressions during planning, and those are not thread-safe.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()
