"""Click-through rate (CTR) reports over the loaded click log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickgauge.jobs import clicklog
from clickgauge.operators.clicklog import cleaning, reports, trends
from clickgauge.plans.scratch import create_scratch_store
from clickgauge.sources.tables import user_events


def teaser_ctr_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute clicks, impressions and CTR per teaser for 2022."""
    return reports.compute_teaser_ctr(user_events(spark, data_dir)).orderBy("teaser_id")


def top_country_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each teaser's top two countries by 2022 clicks, with CTRs and percent difference."""
    counts = reports.country_counts(user_events(spark, data_dir))
    return reports.compute_top_country_ctr(counts).orderBy("teaser_id")


def country_ctr_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's clicks, CTR and rank per teaser for 2022."""
    return reports.rank_countries(reports.country_counts(user_events(spark, data_dir)))


def country_gap_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether CTR differs significantly between each teaser's top two countries by clicks."""
    return reports.compute_country_gap_significance(
        reports.country_counts(user_events(spark, data_dir))
    )


def yearly_teaser_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly teaser report after backfilling all years and rebuilding only 2022."""
    store = create_scratch_store(spark)
    events = user_events(spark, data_dir)
    clicklog.backfill_years(store, events)
    clicklog.rebuild_year(store, events, reports.DEFAULT_YEAR)
    return store.read(clicklog.YEARLY_REPORT)


def ctr_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a CTR cube over month, country and device, including subtotals."""
    return clicklog.publish_cube(
        create_scratch_store(spark), user_events(spark, data_dir)
    )


def top_teasers_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten teasers by clicks for each country and month."""
    return reports.top_teasers_per_country(user_events(spark, data_dir))


def teaser_device_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the device type, if any, with a clear CTR lead for each teaser."""
    return reports.find_device_winners(user_events(spark, data_dir))


def filtered_teaser_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report 2022 teaser CTR excluding duplicates, bots and double clicks, alongside raw counts."""
    return cleaning.filtered_teaser_ctr(user_events(spark, data_dir))


def rolling_teaser_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven-day rolling and cumulative CTR for each teaser and day."""
    return trends.compute_rolling_ctr(user_events(spark, data_dir))


def ctr_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag daily click anomalies, such as tracking outages, against each country's recent CTR."""
    return trends.detect_daily_anomalies(user_events(spark, data_dir))


def ctr_by_teaser_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure CTR decay by days since teaser launch for each launch-month cohort."""
    return trends.compute_ctr_by_age(user_events(spark, data_dir))
