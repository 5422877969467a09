"""CLI options and helpers shared by several subcommands."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tonewatch.streaming import sources
from tonewatch.streaming.job import (
    TRIGGER_AVAILABLE_NOW,
    MAINTENANCE_INTERVAL_SECONDS,
    StreamJob,
)

MODELS_HELP = "folder that releases are published in"


def add_subcommand(
    subparsers, name: str, handler: Callable[[SparkSession, Namespace], None]
) -> ArgumentParser:
    """Register a subcommand that calls ``handler`` and uses its docstring as the help text."""
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(mode=handler)
    return parser


def add_message_source(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--tables", help="data folder whose messages table is read as a stream"
    )
    source_group.add_argument(
        "--text-files", help="folder in which files of one-line messages arrive"
    )
    source_group.add_argument(
        "--socket", metavar="HOST:PORT", help="TCP source of one-line messages"
    )


def read_message_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.socket:
        host, _, port = args.socket.rpartition(":")
        return sources.read_socket_stream(spark, host, int(port))
    if args.text_files:
        return sources.read_text_stream(spark, path=args.text_files)
    return sources.read_table_stream(spark, args.tables, "messages")


def add_stream_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", required=True, help="folder for the results and the checkpoint"
    )
    parser.add_argument(
        "--fresh", action="store_true", help="start over instead of resuming"
    )
    parser.add_argument(
        "--drain", action="store_true", help="stop when no input is left"
    )
    parser.add_argument(
        "--upkeep",
        type=float,
        default=MAINTENANCE_INTERVAL_SECONDS,
        help="seconds between merges of the outputs",
    )


def run_job(job: StreamJob, args: Namespace, *inputs, **settings) -> None:
    """Start a streaming job and periodically compact its outputs until it terminates."""
    if args.drain:
        settings["trigger"] = TRIGGER_AVAILABLE_NOW
    job.await_with_upkeep(job.start(*inputs, **settings), args.upkeep)
