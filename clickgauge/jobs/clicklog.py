"""Jobs that load the click log and publish its reports and aggregates."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when, zeroifnull

from clickgauge import schemas
from clickgauge.functions.times import within_year
from clickgauge.operators.clicklog import audience, reports
from clickgauge.operators.clicklog.counts import (
    sum_counts,
    build_count_aggregates,
    daily_counts,
    filter_by_year,
    with_report_ctr,
)
from clickgauge.operators.clicklog.reports import DEFAULT_YEAR
from clickgauge.sources.exports import Exports
from clickgauge.sources.store import Store, Table
from clickgauge.workspace import materialize, run_concurrently

log = logging.getLogger(__name__)

COUNTS = "clicks bigint, impressions bigint"

EVENTS = Table("user_events", f"file_name string, {schemas.USER_EVENTS}")
FILES = Table(
    "files",
    "file_name string, usable boolean, missing_columns array<string>, skipped_as string",
)
MERGED_FILES = Table("merged_files", FILES.schema)
TEASER_REPORT = Table(
    "teaser_report", f"teaser_id bigint, {COUNTS}, ctr double", ("teaser_id",)
)
COUNTRY_REPORT = Table(
    "country_report",
    "teaser_id bigint, top_country_1 string, ctr_country_1 double, top_country_2 string, "
    "ctr_country_2 double, ctr_diff double",
    ("teaser_id",),
)
YEARLY_REPORT = Table(
    "yearly_report", f"report_year int, {TEASER_REPORT.schema}", partition="report_year"
)
DAILY_COUNTS = Table(
    "daily_counts",
    f"teaser_id bigint, event_day date, {COUNTS}",
    ("teaser_id", "event_day"),
    "unix_date(event_day)",
)
CUBE = Table(
    "ctr_cube",
    "rolled_up int, event_month date, country string, device_type string, event_count bigint, "
    f"{COUNTS}, ctr double",
)
VIEWER_SKETCHES = Table(
    "viewer_sketches",
    "teaser_id bigint, event_day date, impressions bigint, sketch binary",
)
CLICKER_SKETCHES = Table("clicker_sketches", "event_month date, sketch binary")


class LoadSummary(NamedTuple):
    """Counts of loaded rows and unusable files for one load."""

    rows: int
    unusable_files: int


def load_events(store: Store, exports: Exports) -> LoadSummary:
    """Overwrite the event table and the file manifest table from the given exports."""
    observation = Observation()
    with store.commit() as commit:
        commit.replace(
            EVENTS, exports.events().observe(observation, count("*").alias("rows"))
        )
        commit.replace(FILES, exports.files())
    return _summarise_load(observation.get["rows"], exports)


def publish_reports(
    store: Store, exports: Exports, year: int = DEFAULT_YEAR
) -> LoadSummary:
    """Publish the teaser and country reports, sorted by teaser ID, in one pass over the events."""
    is_in_year = coalesce(within_year(col("event_time"), year), lit(False))
    aggregated_df = materialize(
        exports.events()
        .groupBy(
            is_in_year.alias("wanted"),
            *(
                when(is_in_year, col(name)).alias(name)
                for name in ("teaser_id", "country")
            ),
        )
        .agg(count("*").alias("rows"), *build_count_aggregates())
    )
    counts_df = aggregated_df.filter("wanted")
    with store.commit() as commit:
        teaser_report_df = with_report_ctr(sum_counts(counts_df, "teaser_id"))
        country_report_df = reports.compute_top_country_ctr(counts_df)
        run_concurrently(
            store.spark,
            lambda: commit.replace(
                TEASER_REPORT, teaser_report_df.orderBy("teaser_id")
            ),
            lambda: commit.replace(
                COUNTRY_REPORT, country_report_df.orderBy("teaser_id")
            ),
            lambda: commit.replace(FILES, exports.files()),
        )
    return _summarise_load(
        aggregated_df.agg(zeroifnull(F.sum("rows"))).first()[0], exports
    )


def backfill_years(store: Store, events_df: DataFrame) -> None:
    """Publish the teaser report for all years, partitioned by year."""
    store.publish(YEARLY_REPORT, reports.compute_teaser_ctr_by_year(events_df))


def rebuild_year(store: Store, events_df: DataFrame, year: int) -> None:
    """Overwrite one year's report partition, reading only that year's events."""
    report_df = reports.compute_teaser_ctr_by_year(filter_by_year(events_df, year))
    with store.commit() as commit:
        commit.replace(YEARLY_REPORT, report_df, [year])


def rebuild_daily_counts(store: Store, events_df: DataFrame) -> None:
    """Rebuild the daily count table from the loaded events and clear the merged files table."""
    with store.commit() as commit:
        commit.replace(DAILY_COUNTS, daily_counts(events_df, "teaser_id"))
        commit.clear(MERGED_FILES)


def merge_daily_counts(store: Store, exports: Exports) -> None:
    """Merge each export into the daily counts at most once. Late events count by event date."""
    with store.commit() as commit:
        new_exports = exports.without(commit.read(MERGED_FILES))
        log_unusable_files(new_exports)
        if new_exports.tally.usable:
            new_counts_df = materialize(daily_counts(new_exports.events(), "teaser_id"))
            affected_partitions = commit.partitions_of(DAILY_COUNTS, new_counts_df)
            combined_df = new_counts_df.unionByName(
                commit.read(DAILY_COUNTS, affected_partitions)
            )
            commit.replace(
                DAILY_COUNTS,
                sum_counts(combined_df, *DAILY_COUNTS.key),
                affected_partitions,
            )
            commit.append(MERGED_FILES, new_exports.files().filter("usable"))


def publish_cube(store: Store, events_df: DataFrame) -> DataFrame:
    """Publish the CTR cube by month, country and device, including all subtotals."""
    return store.publish(CUBE, reports.ctr_cube(events_df))


def publish_viewer_sketches(store: Store, events_df: DataFrame) -> DataFrame:
    """Publish daily viewer sketches for estimating reach over any period."""
    return store.publish(
        VIEWER_SKETCHES, audience.build_daily_viewer_sketches(events_df)
    )


def publish_clicker_sketches(store: Store, events_df: DataFrame) -> DataFrame:
    """Publish monthly sketches for estimating returning clickers."""
    return store.publish(
        CLICKER_SKETCHES, audience.build_monthly_clicker_sketches(events_df)
    )


def log_unusable_files(exports: Exports) -> None:
    """Log a warning with the number of skipped files and one example file name."""
    if exports.tally.unusable:
        log.warning(
            "%d files lack a column, are empty or are hidden, and were not loaded, such as %s",
            exports.tally.unusable,
            exports.tally.first_unusable,
        )


def _summarise_load(row_count: int, exports: Exports) -> LoadSummary:
    log.info("%d rows loaded", row_count)
    log_unusable_files(exports)
    return LoadSummary(row_count, exports.tally.unusable)
