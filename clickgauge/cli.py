"""Command-line interface for the analytics jobs."""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from datetime import UTC, datetime

from clickgauge import commands
from clickgauge.command_line import run_command
from clickgauge.functions.verdicts import validate_threshold


def _parse_threshold(text: str) -> float:
    try:
        return validate_threshold(float(text))
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


_OPTIONS = {
    "source": {"help": "folder of input files"},
    "target": {"help": "folder of the store that holds the tables"},
    "checkpoint": {"help": "folder in which the stream keeps its progress"},
    "interval": {
        "help": "run on, with a batch this often ('1 minute'); else stop when caught up"
    },
    "files_per_batch": {"type": int, "help": "most files to read in one batch"},
    "threshold": {
        "type": _parse_threshold,
        "help": "factor by which a winner must lead",
    },
    "year": {"type": int, "help": "UTC year to report on"},
    "cutoff": {
        "type": _parse_timestamp,
        "help": "ISO date or time, UTC unless it has an offset",
    },
    "lateness_minutes": {
        "type": int,
        "help": "how long an hour stays open after its end",
    },
    "bare_envelopes": {
        "action": "store_true",
        "help": "each file is one envelope, not JSON lines",
    },
    "multi_line": {
        "action": "store_true",
        "help": "quoted CSV fields may hold line breaks",
    },
    "by_message_time": {
        "action": "store_true",
        "help": "the newest message wins, not the last",
    },
    "results": {"help": "Parquet dump of a results table"},
    "snapshots": {"help": "Parquet dump of a snapshots table"},
    "connection": {
        "help": "JSON file with the JDBC 'url', 'connections', 'user' and so on"
    },
    "name": {
        "choices": sorted(commands.QUERIES),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "data": {"help": "folder that holds the input tables as <name>.parquet"},
    "table": {"help": "name of a table in the store"},
    "model": {"help": "folder of the saved model"},
    "output": {"help": "new folder to write to; without it the first rows are shown"},
    "file_format": {
        "choices": ("parquet", "csv", "json"),
        "help": "format of the output",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one of :data:`clickgauge.commands.COMMANDS`."""
    parser = argparse.ArgumentParser(
        prog="clickgauge", description="Click-through and A/B-test analytics on Spark."
    )
    run_command(parser, commands.COMMANDS, _OPTIONS, argv)
