"""Jobs that process archived raw notifications without modifying the state tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from clickgauge.functions.verdicts import DEFAULT_THRESHOLD
from clickgauge.jobs.ingest import QUARANTINE, RECORD
from clickgauge.operators.feed import envelopes, evaluation
from clickgauge.operators.frames import cached
from clickgauge.sources.store import Commit, Store, Table

RECORDS = Table("records", f"{RECORD}, message_id string, message string")
UNREADABLE = Table(
    "unreadable",
    "seq bigint, request_id string, received_at timestamp, unreadable_text string",
)
ACCEPTED = Table(
    "accepted",
    f"{RECORD}, test_id string, test_name string, evaluated_at timestamp, variant_count int, "
    "winner_variant bigint, winner_ctr double",
)
REJECTED = Table("rejected", QUARANTINE.schema)
RECORD_OUTCOMES = Table(
    "record_outcomes", f"{RECORD}, status string, test_id string, error string"
)
RESPONSES = Table(
    "responses",
    "seq bigint, request_id string, processed bigint, errors bigint, status_code int, body string",
)


def archive_records(store: Store, notifications_df: DataFrame) -> None:
    """Publish one unparsed row per record and write unreadable envelopes to a separate table."""
    unpacked_df = envelopes.unpack(notifications_df).drop(
        "record_text", "enclosing_text"
    )
    with cached(unpacked_df) as cached_df, store.commit() as commit:
        commit.replace(RECORDS, cached_df.filter(envelopes.is_record()))
        commit.replace(UNREADABLE, cached_df.filter(envelopes.is_unreadable()))


def route_records(
    store: Store, notifications_df: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> None:
    """Publish accepted records with their verdicts and rejected records with their errors."""
    with store.commit() as commit:
        commit.clear(ACCEPTED)
        commit.clear(REJECTED)
        append_outcomes(commit, evaluation.evaluate(notifications_df, threshold))


def append_outcomes(commit: Commit, outcomes_df: DataFrame) -> None:
    """Append outcomes to the accepted or rejected table. Only rejected rows keep the message."""
    rejected_message = when(evaluation.is_rejected(), col("message"))
    with cached(
        outcomes_df.withColumn("message", rejected_message).drop("variants")
    ) as cached_df:
        commit.append(ACCEPTED, cached_df.filter(evaluation.is_accepted()))
        commit.append(REJECTED, cached_df.filter(evaluation.is_rejected()))


def publish_responses(store: Store, notifications_df: DataFrame) -> None:
    """Publish each record's outcome and each request's response."""
    outcomes_df = evaluation.evaluate(notifications_df).select(
        *envelopes.REQUEST_COLUMNS,
        "record_pos",
        "status",
        "test_id",
        "error_code",
        "error",
    )
    with cached(outcomes_df) as cached_df, store.commit() as commit:
        commit.replace(RECORD_OUTCOMES, cached_df.filter(envelopes.is_record()))
        commit.replace(RESPONSES, evaluation.responses(cached_df))
