"""Train sentiment models, classify messages with them, and report on the results."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tonewatch.app import reporting, scoring, training
from tonewatch.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tonewatch").setLevel(logging.INFO)
    args.mode(build_session(), args)


def run(spark: SparkSession, *argv: str) -> None:
    """Run a CLI command, such as ``"train", "--corpus", ...``, in an existing Spark session."""
    args = _build_parser().parse_args(argv)
    args.mode(spark, args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tonewatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="MODE")
    for command_module in (training, scoring, reporting):
        command_module.add_modes(subparsers)
    return parser
