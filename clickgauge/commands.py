"""Path-based job entry points. :mod:`clickgauge.cli` exposes their parameters as CLI options."""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clickgauge import schemas
from clickgauge.functions.verdicts import DEFAULT_THRESHOLD
from clickgauge.jobs import archive, clicklog, compaction, database, history, state
from clickgauge.jobs import ingest as service
from clickgauge.models import clicks
from clickgauge.operators.clicklog.quality import profile_export_quality
from clickgauge.operators.clicklog.reports import DEFAULT_YEAR
from clickgauge.operators.experiments.state import Precedence, updates_from_messages
from clickgauge.operators.feed import evaluation
from clickgauge.plans.catalog import QUERIES
from clickgauge.sources import notifications
from clickgauge.sources.database import StateDatabase
from clickgauge.sources.exports import Exports, stream_text
from clickgauge.sources.store import Store
from clickgauge.sources.tables import read_parquet, stream_parquet
from clickgauge.streaming import events, exports, feed, messages
from clickgauge.streaming.sink import Sink

COMMANDS: list[Callable[..., None]] = []


def _register_command(function: Callable[..., None]) -> Callable[..., None]:
    COMMANDS.append(function)
    return function


@_register_command
def ingest(
    spark: SparkSession,
    source: str,
    target: str,
    threshold: float = DEFAULT_THRESHOLD,
    bare_envelopes: bool = False,
) -> None:
    """Validate and evaluate notification files, then upsert them into the state tables."""
    service.ingest(
        Store(spark, target),
        _read_notifications(spark, source, bare_envelopes),
        threshold,
    )


@_register_command
def ingest_database(
    spark: SparkSession,
    source: str,
    connection: str,
    target: str,
    threshold: float = DEFAULT_THRESHOLD,
    bare_envelopes: bool = False,
) -> None:
    """Upsert notification files into a database and write rejected records to the target."""
    outcomes_df = evaluation.evaluate(
        _read_notifications(spark, source, bare_envelopes), threshold
    )
    with Store(spark, target).commit() as commit:
        database.merge_outcomes(
            _load_state_database(spark, connection), commit, outcomes_df
        )


@_register_command
def evaluate(
    spark: SparkSession,
    source: str,
    target: str,
    threshold: float = DEFAULT_THRESHOLD,
    bare_envelopes: bool = False,
) -> None:
    """Split notification files into accepted and rejected records without updating state."""
    notifications_df = _read_notifications(spark, source, bare_envelopes)
    archive.route_records(Store(spark, target), notifications_df, threshold)


@_register_command
def respond(
    spark: SparkSession, source: str, target: str, bare_envelopes: bool = False
) -> None:
    """Write the response status code and body for each request."""
    archive.publish_responses(
        Store(spark, target), _read_notifications(spark, source, bare_envelopes)
    )


@_register_command
def unpack(
    spark: SparkSession, source: str, target: str, bare_envelopes: bool = False
) -> None:
    """Extract and archive the individual records in notification files."""
    archive.archive_records(
        Store(spark, target), _read_notifications(spark, source, bare_envelopes)
    )


@_register_command
def adopt(spark: SparkSession, results: str, snapshots: str, target: str) -> None:
    """Bootstrap a store from dumps of the results and snapshots tables."""
    if not state.adopt(
        Store(spark, target), *_read_state_dumps(spark, results, snapshots)
    ):
        raise SystemExit(f"{target} already holds state")


@_register_command
def adopt_database(
    spark: SparkSession, results: str, snapshots: str, connection: str, target: str
) -> None:
    """Load both state table dumps into a database and write orphan snapshots to the target."""
    dumps = _read_state_dumps(spark, results, snapshots)
    database.load_state(
        _load_state_database(spark, connection), *dumps, Store(spark, target)
    )


@_register_command
def merge_messages(
    spark: SparkSession,
    source: str,
    target: str,
    threshold: float = DEFAULT_THRESHOLD,
    by_message_time: bool = False,
) -> None:
    """Upsert decoded messages from Parquet files into the state tables."""
    updates = updates_from_messages(
        read_parquet(spark, source, schemas.MESSAGES), threshold
    )
    precedence = Precedence.MESSAGE_TIME if by_message_time else Precedence.ARRIVAL
    with Store(spark, target).commit() as commit:
        state.upsert(commit, updates, precedence)


@_register_command
def merge_database(
    spark: SparkSession,
    source: str,
    connection: str,
    target: str,
    threshold: float = DEFAULT_THRESHOLD,
) -> None:
    """Upsert decoded Parquet messages into a database and write invalid ones to the target."""
    messages_df = read_parquet(spark, source, schemas.MESSAGES)
    database.merge_messages(
        _load_state_database(spark, connection),
        messages_df,
        Store(spark, target),
        threshold,
    )


@_register_command
def replay_quarantine(
    spark: SparkSession, target: str, threshold: float = DEFAULT_THRESHOLD
) -> None:
    """Recover quarantined records that failed validation only on an optional field."""
    print(
        service.replay_quarantine(Store(spark, target), threshold), "records recovered"
    )


@_register_command
def rejudge(spark: SparkSession, target: str, threshold: float) -> None:
    """Re-evaluate every stored test with a new threshold."""
    changed_df = state.rejudge(Store(spark, target), threshold).filter("changed")
    print(changed_df.count(), "verdicts changed")


@_register_command
def retire(spark: SparkSession, target: str, cutoff: datetime) -> None:
    """Delete tests last updated before the cutoff, along with their snapshots."""
    state.retire(Store(spark, target), cutoff)


@_register_command
def winner_history(
    spark: SparkSession, source: str, target: str, threshold: float = DEFAULT_THRESHOLD
) -> None:
    """Update the winner history with decoded messages from Parquet files."""
    messages_df = read_parquet(spark, source, schemas.MESSAGES)
    history.update_winner_history(Store(spark, target), messages_df, threshold)


@_register_command
def load_events(
    spark: SparkSession, source: str, target: str, multi_line: bool = False
) -> None:
    """Load CSV exports into the typed event table."""
    files = Exports.from_folder(spark, source, multi_line)
    print(clicklog.load_events(Store(spark, target), files))


@_register_command
def reports(
    spark: SparkSession,
    source: str,
    target: str,
    year: int = DEFAULT_YEAR,
    multi_line: bool = False,
) -> None:
    """Publish the teaser report and the country report from CSV exports."""
    files = Exports.from_folder(spark, source, multi_line)
    print(clicklog.publish_reports(Store(spark, target), files, year))


@_register_command
def profile(
    spark: SparkSession,
    source: str,
    multi_line: bool = False,
    output: str | None = None,
    file_format: str = "parquet",
) -> None:
    """Count the records in each CSV export that the reports would drop or misclassify."""
    _write_or_show(
        profile_export_quality(Exports.from_folder(spark, source, multi_line)),
        output,
        file_format,
    )


@_register_command
def yearly_report(
    spark: SparkSession, source: str, target: str, year: int | None = None
) -> None:
    """Backfill the teaser report for all years from Parquet events, or rebuild a single year."""
    store = Store(spark, target)
    events_df = read_parquet(spark, source, schemas.USER_EVENTS)
    if year is None:
        clicklog.backfill_years(store, events_df)
    else:
        clicklog.rebuild_year(store, events_df, year)


@_register_command
def start_counts(spark: SparkSession, source: str, target: str) -> None:
    """Build the daily count table from Parquet events."""
    events_df = read_parquet(spark, source, schemas.USER_EVENTS)
    clicklog.rebuild_daily_counts(Store(spark, target), events_df)


@_register_command
def merge_counts(
    spark: SparkSession, source: str, target: str, multi_line: bool = False
) -> None:
    """Merge unprocessed CSV exports into the daily count table."""
    files = Exports.from_folder(spark, source, multi_line)
    clicklog.merge_daily_counts(Store(spark, target), files)


@_register_command
def train_clicks(
    spark: SparkSession, source: str, model: str, cutoff: datetime
) -> None:
    """Train the click model on Parquet events before the cutoff and save it."""
    events_df = read_parquet(spark, source, schemas.USER_EVENTS)
    clicks.train(clicks.click_examples(events_df), cutoff, model)


@_register_command
def score_clicks(
    spark: SparkSession,
    source: str,
    model: str,
    cutoff: datetime,
    output: str | None = None,
    file_format: str = "parquet",
) -> None:
    """Score impressions at or after the cutoff with a saved click model."""
    examples_df = clicks.click_examples(
        read_parquet(spark, source, schemas.USER_EVENTS)
    )
    scored_df = clicks.score(
        examples_df.filter(col("event_time") >= lit(cutoff)), model
    )
    _write_or_show(scored_df, output, file_format)


@_register_command
def stream_state(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    connection: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
    interval: str | None = None,
    files_per_batch: int | None = None,
    bare_envelopes: bool = False,
) -> None:
    """Stream notification files into the state tables, in a database if a connection is given."""
    stream_df = _read_notification_stream(
        spark, source, bare_envelopes, files_per_batch
    )
    sink = Sink(target, checkpoint, interval)
    if connection is None:
        streaming_query = feed.maintain_state(stream_df, sink, threshold)
    else:
        streaming_query = feed.maintain_database(
            stream_df, sink, _load_state_database(spark, connection), threshold
        )
    streaming_query.awaitTermination()


@_register_command
def stream_verdicts(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    threshold: float = DEFAULT_THRESHOLD,
    interval: str | None = None,
    files_per_batch: int | None = None,
    bare_envelopes: bool = False,
) -> None:
    """Log the verdict for each record in the notification stream."""
    stream_df = _read_notification_stream(
        spark, source, bare_envelopes, files_per_batch
    )
    feed.log_verdicts(
        stream_df, Sink(target, checkpoint, interval), threshold
    ).awaitTermination()


@_register_command
def stream_alerts(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    results: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
    interval: str | None = None,
) -> None:
    """Stream decoded messages and log an alert whenever a test's winner changes."""
    results_df = read_parquet(spark, results, schemas.RESULTS) if results else None
    stream_df = stream_parquet(spark, source, schemas.MESSAGES)
    sink = Sink(target, checkpoint, interval)
    messages.alert_on_winner_changes(
        stream_df, sink, results_df, threshold
    ).awaitTermination()


@_register_command
def stream_distinct(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Deduplicate and log a stream of decoded messages."""
    stream_df = stream_parquet(spark, source, schemas.MESSAGES)
    messages.log_distinct_messages(
        stream_df, Sink(target, checkpoint, interval)
    ).awaitTermination()


@_register_command
def stream_silences(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Record when tests become inactive and when their messages resume."""
    stream_df = stream_parquet(spark, source, schemas.MESSAGES)
    messages.track_silences(
        stream_df, Sink(target, checkpoint, interval)
    ).awaitTermination()


@_register_command
def stream_reports(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    year: int = DEFAULT_YEAR,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Update the teaser and country reports from a stream of CSV exports."""
    stream_df = stream_text(spark, source, **_batch_size_options(files_per_batch))
    exports.maintain_reports(
        stream_df, Sink(target, checkpoint, interval), year
    ).awaitTermination()


@_register_command
def stream_hours(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    lateness_minutes: int | None = None,
    interval: str | None = None,
) -> None:
    """Count streamed Parquet events by hour, finalizing windows by logged_at if lateness is set."""
    sink = Sink(target, checkpoint, interval)
    if lateness_minutes is None:
        stream_df = stream_parquet(spark, source, schemas.USER_EVENTS)
        streaming_query = events.maintain_hourly_ctr(stream_df, sink)
    else:
        stream_df = stream_parquet(spark, source, schemas.LOGGED_EVENTS)
        streaming_query = events.close_hours(
            stream_df, sink, timedelta(minutes=lateness_minutes)
        )
    streaming_query.awaitTermination()


@_register_command
def stream_leaderboard(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Track the most-clicked teasers per one-day sliding window from streamed Parquet events."""
    stream_df = stream_parquet(spark, source, schemas.USER_EVENTS)
    events.maintain_leaderboard(
        stream_df, Sink(target, checkpoint, interval)
    ).awaitTermination()


@_register_command
def stream_outcomes(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Label each impression in a stream of Parquet events as clicked or not clicked."""
    stream_df = stream_parquet(spark, source, schemas.USER_EVENTS)
    events.label_impression_outcomes(
        stream_df, Sink(target, checkpoint, interval)
    ).awaitTermination()


@_register_command
def query(
    spark: SparkSession,
    name: str,
    data: str,
    output: str | None = None,
    file_format: str = "parquet",
) -> None:
    """Run a named query over a data folder."""
    _write_or_show(QUERIES[name](spark, data), output, file_format)


@_register_command
def export(
    spark: SparkSession,
    target: str,
    table: str,
    output: str | None = None,
    file_format: str = "parquet",
) -> None:
    """Show a store table or export it as plain files, sorted by its key."""
    version = Store(spark, target).latest()
    if table not in version.tables:
        raise SystemExit(
            f"no table {table}; there are: {', '.join(version.tables) or 'none'}"
        )
    df = version.read(version.tables[table])
    key_columns = version.tables[table].key
    _write_or_show(df.orderBy(*key_columns) if key_columns else df, output, file_format)


@_register_command
def export_outcomes(
    spark: SparkSession,
    target: str,
    output: str | None = None,
    file_format: str = "parquet",
) -> None:
    """Show or export one row per impression with its latest label from stream-outcomes."""
    _write_or_show(
        events.impression_outcomes(Store(spark, target).latest()), output, file_format
    )


@_register_command
def compact(spark: SparkSession, target: str, output: str) -> None:
    """Export the current results and snapshots as two Parquet folders and print the parent path."""
    print(compaction.export_state(Store(spark, target), output))


@_register_command
def consolidate(spark: SparkSession, target: str) -> None:
    """Compact all tables in a store so that older folders can expire."""
    compaction.compact_tables(Store(spark, target))


def _read_notifications(
    spark: SparkSession, source: str, bare_envelopes: bool
) -> DataFrame:
    if bare_envelopes:
        return notifications.read_envelope_files(spark, source)
    return notifications.read_notifications(spark, source)


def _read_notification_stream(
    spark: SparkSession, source: str, bare_envelopes: bool, files_per_batch: int | None
) -> DataFrame:
    if bare_envelopes:
        return notifications.stream_envelope_files(
            spark, source, **_batch_size_options(files_per_batch)
        )
    return notifications.stream_notifications(
        spark, source, **_batch_size_options(files_per_batch)
    )


def _read_state_dumps(
    spark: SparkSession, results: str, snapshots: str
) -> tuple[DataFrame, DataFrame]:
    return (
        read_parquet(spark, results, schemas.RESULTS),
        read_parquet(spark, snapshots, schemas.SNAPSHOTS),
    )


def _load_state_database(spark: SparkSession, connection: str) -> StateDatabase:
    """Load connection settings from a JSON file to keep the password out of the process list."""
    settings = json.loads(Path(connection).read_text(encoding="utf-8"))
    return StateDatabase.from_settings(spark, settings)


def _batch_size_options(files_per_batch: int | None) -> dict[str, str]:
    return {"maxFilesPerTrigger": str(files_per_batch)} if files_per_batch else {}


def _write_or_show(df: DataFrame, output: str | None, file_format: str) -> None:
    if output is None:
        df.show()
    elif file_format == "csv":
        df.write.csv(
            output,
            sep=";",
            escape='"',
            header=True,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
    else:
        df.write.format(file_format).save(output)
