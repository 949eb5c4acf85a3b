"""SparkSession configuration tuned for these jobs. They also run on any other session."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Every micro-batch runs the same few dozen stages, so cache their code to avoid recompiling.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column costs more than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# By default, Spark lists a batch's files with one task per file, up to 10,000 tasks.
FILE_LISTING_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64"
}

_SQL_DEFAULTS = {
    **FILE_LISTING_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default, INT96, has no Parquet statistics, which prevents data skipping on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keep the last value when a JSON object has duplicate keys.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

_SETTINGS_OVERRIDE_LOCK = threading.RLock()


def build_session(
    app_name: str = "clickgauge", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. SQL settings passed here or to ``spark-submit`` take precedence."""
    startup_settings = {**_STARTUP_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=startup_settings)
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for key, value in _SQL_DEFAULTS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, holding a lock to serialize concurrent overrides."""
    with _SETTINGS_OVERRIDE_LOCK:
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
