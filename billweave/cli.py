"""CLI entry point, with one subcommand per command registered in :mod:`billweave.commands`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from billweave import periods
from billweave.commands import COMMANDS, OPTION_HELP
from billweave.runtime import build_session, logger

MAX_DISPLAY_ROWS = 20


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, deriving subcommands and options from command signatures."""
    parser = argparse.ArgumentParser(
        prog="billweave",
        description="Load, export and reconcile billing records with Spark.",
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for name, command in COMMANDS.items():
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(command=command)
        _add_options(subparser, command)
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
        option = {"help": OPTION_HELP[name]}
        if parameter.default is parameter.empty:
            option["required"] = True
        else:
            option["default"] = parameter.default
        if parameter.annotation is bool:
            option["action"] = "store_true"
        elif parameter.annotation == Sequence[str]:
            option["nargs"] = "+"
        elif parameter.annotation in (date, date | None):
            option["type"] = periods.parse_day
        parser.add_argument(f"--{name.replace('_', '-')}", **option)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then show the DataFrame or await the streaming query it returns, if any."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)

    result = options.pop("command")(build_session(), **options)
    if isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=40)
    elif isinstance(result, StreamingQuery):
        result.awaitTermination()
