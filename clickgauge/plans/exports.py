"""Queries over CSV exports of the click log."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickgauge.jobs import clicklog
from clickgauge.operators.clicklog.quality import profile_export_quality
from clickgauge.plans.scratch import create_scratch_store
from clickgauge.sources import replay, tables
from clickgauge.sources.exports import Exports
from clickgauge.sources.store import Store
from clickgauge.workspace import staging_dir


def csv_event_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports and return the typed event table."""
    return _run_export_job(spark, data_dir, clicklog.load_events).read(clicklog.EVENTS)


def csv_teaser_ctr_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report clicks, impressions and CTR per teaser in 2022, from the CSV exports."""
    return _run_export_job(spark, data_dir, clicklog.publish_reports).read(
        clicklog.TEASER_REPORT
    )


def csv_top_country_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each teaser's top two countries by 2022 clicks and their gap, from the CSV exports."""
    return _run_export_job(spark, data_dir, clicklog.publish_reports).read(
        clicklog.COUNTRY_REPORT
    )


def event_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each export that the reports silently drop or misclassify."""
    return profile_export_quality(
        Exports.from_archive(tables.read_export_lines(spark, data_dir))
    )


def daily_counts_merge(spark: SparkSession, data_dir: str, loads: int = 2) -> DataFrame:
    """Build daily counts from the click log, then merge in the exports incrementally.

    To simulate a growing landing directory, each load includes all earlier files plus new ones.
    """
    store = create_scratch_store(spark)
    clicklog.rebuild_daily_counts(store, tables.user_events(spark, data_dir))
    lines = replay.assign_deliveries_by_group(
        tables.read_export_lines(spark, data_dir), "file_name", loads
    )
    for load_index in range(loads):
        available_lines = lines.filter(col(replay.DELIVERY_COLUMN) <= load_index)
        clicklog.merge_daily_counts(store, Exports.from_archive(available_lines))
    return store.read(clicklog.DAILY_COUNTS)


def _run_export_job(
    spark: SparkSession, data_dir: str, job: Callable[[Store, Exports], object]
) -> Store:
    store = create_scratch_store(spark)
    with staging_dir(spark) as staging_path:
        replay.write_exports(
            tables.read_export_lines(spark, data_dir), f"{staging_path}/exports"
        )
        job(store, Exports.from_folder(spark, f"{staging_path}/exports"))
    return store
