"""Streaming job for CSV exports."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clickgauge.jobs import clicklog
from clickgauge.jobs.clicklog import COUNTS, FILES, log_unusable_files
from clickgauge.operators.clicklog.counts import sum_counts, with_report_ctr
from clickgauge.operators.clicklog.reports import (
    DEFAULT_YEAR,
    country_counts,
    compute_top_country_ctr,
)
from clickgauge.sources.exports import Exports
from clickgauge.sources.store import Commit, Table, partition_by_bucket
from clickgauge.streaming.sink import Sink
from clickgauge.workspace import materialize, run_concurrently

_BY_TEASER = partition_by_bucket("teaser_id")

COUNTRY_COUNTS = Table(
    "country_counts",
    f"teaser_id bigint, country string, {COUNTS}",
    ("teaser_id", "country"),
    _BY_TEASER,
)
TEASER_REPORT = replace(clicklog.TEASER_REPORT, partition=_BY_TEASER)
COUNTRY_REPORT = replace(clicklog.COUNTRY_REPORT, partition=_BY_TEASER)


def maintain_reports(
    text_stream: DataFrame, sink: Sink, year: int = DEFAULT_YEAR
) -> StreamingQuery:
    """Incrementally update the teaser and country reports as exports arrive.

    Counts per teaser and country are stored, so each batch reads only its own export files and
    rewrites only the buckets of the affected teasers.
    """

    def update_reports(commit: Commit, batch: DataFrame) -> None:
        exports = Exports.from_text(batch)
        log_unusable_files(exports)
        batch_counts = materialize(country_counts(exports.events(), year))
        stored_counts = commit.lookup(COUNTRY_COUNTS, batch_counts, ["teaser_id"])
        totals = materialize(
            sum_counts(batch_counts.unionByName(stored_counts), *COUNTRY_COUNTS.key)
        )
        run_concurrently(
            commit.spark,
            lambda: commit.upsert(COUNTRY_COUNTS, totals),
            lambda: commit.upsert(
                TEASER_REPORT, with_report_ctr(sum_counts(totals, "teaser_id"))
            ),
            lambda: commit.upsert(COUNTRY_REPORT, compute_top_country_ctr(totals)),
            lambda: commit.append(FILES, exports.files()),
        )

    return sink.start(text_stream, update_reports)
