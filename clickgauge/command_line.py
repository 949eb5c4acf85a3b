"""Expose functions as subcommands, mapping each parameter after the Spark session to an option."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import SparkSession

from clickgauge.session import build_session


def run_command(
    parser: ArgumentParser,
    commands: Sequence[Callable[..., None]],
    options: Mapping[str, dict],
    argv: Sequence[str] | None = None,
) -> None:
    """Parse ``argv`` and run the selected command, reusing the active Spark session if any.

    ``options`` maps each parameter name to its ``add_argument`` keyword arguments.
    """
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in commands:
        summary = inspect.getdoc(command)
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=parameter.default,
                **options[parameter.name],
            )
    parsed_args = vars(parser.parse_args(argv))
    command = parsed_args.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("clickgauge").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"clickgauge {command.__name__}"
    )
    command(spark, **parsed_args)
