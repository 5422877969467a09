"""CLI subcommands for scoring messages with the latest release."""

import logging
from argparse import Namespace
from datetime import date

from pyspark.sql import SparkSession

from tonewatch.app import options
from tonewatch.jobs import archive, log_review
from tonewatch.models.release import Release
from tonewatch.operators.logs import MODELS
from tonewatch.sources import tables
from tonewatch.streaming.scoring import ScoringJob

logger = logging.getLogger(__name__)


def add_modes(subparsers) -> None:
    mode = options.add_subcommand(subparsers, "score", score)
    options.add_message_source(mode)
    mode.add_argument("--models", required=True, help=options.MODELS_HELP)
    options.add_stream_options(mode)
    mode.add_argument(
        "--once-each", action="store_true", help="log each message id only once"
    )

    mode = options.add_subcommand(subparsers, "maintain", maintain)
    mode.add_argument(
        "--logs", required=True, help="the output folder of the score mode"
    )

    mode = options.add_subcommand(subparsers, "archive", score_archive)
    mode.add_argument("--tables", required=True, help="data folder with the messages")
    mode.add_argument("--models", required=True, help=options.MODELS_HELP)
    mode.add_argument(
        "--output", required=True, help="table whose scored days are replaced"
    )
    mode.add_argument(
        "--day", type=date.fromisoformat, help="redo only this UTC day, YYYY-MM-DD"
    )

    mode = options.add_subcommand(subparsers, "backfill", backfill)
    mode.add_argument("model", choices=MODELS, help="whose log to complete")
    mode.add_argument(
        "--tables", required=True, help="data folder with the messages and the log"
    )
    mode.add_argument("--models", required=True, help=options.MODELS_HELP)
    target_group = mode.add_mutually_exclusive_group(required=True)
    target_group.add_argument(
        "--logs", help="the output folder of the score mode, completed in place"
    )
    target_group.add_argument(
        "--output", help="a completed copy of the data folder's log, which is added to"
    )


def score(spark: SparkSession, arguments: Namespace) -> None:
    """Score a message stream and append the predictions to one CSV log per model."""
    release = Release.load(spark, arguments.models)
    job = ScoringJob.under(spark, arguments.output, fresh=arguments.fresh)
    logger.info("Scoring with the models in %s into %s", arguments.models, job.folder)
    messages_df = options.read_message_stream(spark, arguments)
    options.run_job(
        job, arguments, messages_df, release, drop_redeliveries=arguments.once_each
    )


def maintain(spark: SparkSession, arguments: Namespace) -> None:
    """Compact small prediction log files in place and print the folders that can be deleted."""
    job = ScoringJob.under(spark, arguments.logs)
    job.maintain()
    for folder in job.expire():
        print(folder)


def score_archive(spark: SparkSession, arguments: Namespace) -> None:
    """Score the stored messages and write the predictions to a table partitioned by day."""
    messages_df = tables.read(spark, arguments.tables, "messages")
    release = Release.load(spark, arguments.models)
    archive.store_scores(messages_df, release, arguments.output, arguments.day)


def backfill(spark: SparkSession, arguments: Namespace) -> None:
    """Backfill predictions for messages missing from a model's log."""
    messages_df = tables.read(spark, arguments.tables, "messages")
    release = Release.load(spark, arguments.models, [arguments.model])
    if arguments.logs:
        log_review.backfill(
            ScoringJob.under(spark, arguments.logs), messages_df, release
        )
    else:
        log_df = tables.read(spark, arguments.tables, f"{arguments.model}_log")
        archive.backfill_log(
            log_df, messages_df, release, arguments.model, arguments.output
        )
