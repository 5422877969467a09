"""CLI subcommands for batch and streaming reports on prediction logs and messages."""

import inspect
from argparse import Namespace

from pyspark.sql import SparkSession

from tonewatch.app import options
from tonewatch.jobs import archive, reports
from tonewatch.jobs.class_reports import store_class_reports
from tonewatch.models.release import Release
from tonewatch.operators.logs import MODELS
from tonewatch.operators.words import top_words
from tonewatch.plans import corpus, logs, quality, scoring, text, words
from tonewatch.plans.inputs import (
    DataFolder,
    get_class_count,
    read_prediction_logs,
    get_prediction_logs,
)
from tonewatch.sources import tables
from tonewatch.sources.log_files import read_log_lines
from tonewatch.sources.prediction_logs import PredictionLog
from tonewatch.streaming.log_join import NUM_SALT_BUCKETS, LogJoin
from tonewatch.streaming.monitors import DailyF1, HourlySentiment, TrendingWords
from tonewatch.streaming.reports import LiveReport, ReportRefresh, RunningWordCounts
from tonewatch.streaming.sources import read_table_stream

MONITORS = {
    "report": LiveReport,
    "words": RunningWordCounts,
    "trending": TrendingWords,
    "sentiment": HourlySentiment,
    "f1": DailyF1,
}
QUERIES = {
    name: function
    for module in (corpus, text, words, logs, quality, scoring)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def add_modes(subparsers) -> None:
    mode = options.add_subcommand(subparsers, "report", report)
    _add_log_source(mode).add_argument(
        "--csv-logs",
        nargs=2,
        metavar=("LOGREG", "FOREST"),
        help="two logs without message ids",
    )
    mode.add_argument(
        "--output", required=True, help="folder whose two exports are replaced"
    )
    mode.add_argument(
        "--single-file", action="store_true", help="write one file per export"
    )

    mode = options.add_subcommand(subparsers, "sentiment", sentiment)
    mode.add_argument("--tables", required=True, help="data folder with the messages")
    mode.add_argument(
        "--logs", required=True, help="the output folder of the score mode"
    )
    mode.add_argument("--models", required=True, help=options.MODELS_HELP)
    mode.add_argument(
        "--output", required=True, help="table whose four reports are replaced"
    )

    mode = options.add_subcommand(subparsers, "follow", follow)
    _add_log_source(mode)
    options.add_stream_options(mode)
    mode.add_argument(
        "--pairs", action="store_true", help="append pairs logged within a day"
    )
    mode.add_argument(
        "--max-disorder", help='for --pairs: as in "1 hour"; later rows are set aside'
    )
    mode.add_argument(
        "--salts",
        type=int,
        default=NUM_SALT_BUCKETS,
        help="for --pairs: an id spreads over this squared",
    )

    mode = options.add_subcommand(subparsers, "compact", compact)
    _add_log_source(mode)
    mode.add_argument("--output", required=True, help="table that is replaced")

    mode = options.add_subcommand(subparsers, "watch", watch)
    mode.add_argument("monitor", choices=MONITORS, help="all but report need --tables")
    options.add_message_source(mode)
    mode.add_argument("--models", required=True, help=options.MODELS_HELP)
    options.add_stream_options(mode)
    mode.add_argument(
        "--horizon", help='for trending and sentiment: most disorder, as in "4 days"'
    )

    mode = options.add_subcommand(subparsers, "query", query)
    mode.add_argument("name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES))
    mode.add_argument("--tables", required=True, help="data folder to query")
    mode.add_argument(
        "--models", help=f"{options.MODELS_HELP}, instead of the data folder's models"
    )
    mode.add_argument(
        "--logs", help="the output folder of the score mode, instead of its logs"
    )
    mode.add_argument(
        "--output", help="new Parquet table for the result; else some rows are shown"
    )


def report(spark: SparkSession, arguments: Namespace) -> None:
    """Export a comparison of both models' predictions and word counts for the compared messages."""
    output = arguments.output
    single_file = arguments.single_file
    if arguments.csv_logs:
        lines_df = read_log_lines(
            spark, dict(zip(MODELS, arguments.csv_logs, strict=True))
        )
        result = reports.report_on_log_lines(lines_df, output, single_file=single_file)
    else:
        prediction_logs = _load_logs(spark, arguments)
        result = reports.report_on_logs(
            spark, prediction_logs, output, single_file=single_file
        )
    if result:
        result.comparison.show(truncate=False)
        top_words(result.word_counts).show(truncate=False)


def sentiment(spark: SparkSession, arguments: Namespace) -> None:
    """Count logged messages per class: overall, by topic and day or hour, and by hashtag."""
    folder = DataFolder(arguments.tables, arguments.models, arguments.logs)
    log_dfs = read_prediction_logs(spark, folder)
    messages_df = tables.read(spark, folder, "messages")
    store_class_reports(
        log_dfs, messages_df, get_class_count(spark, folder), arguments.output
    )


def follow(spark: SparkSession, arguments: Namespace) -> None:
    """Stream the prediction logs to keep the model comparison and word counts up to date."""
    name, job_class = (
        ("pairs", LogJoin) if arguments.pairs else ("comparison", ReportRefresh)
    )
    job = job_class.under(spark, f"{arguments.output}/{name}", fresh=arguments.fresh)
    streams = {
        model: log.stream(spark) for model, log in _load_logs(spark, arguments).items()
    }
    join_options = {"max_disorder": arguments.max_disorder, "salts": arguments.salts}
    options.run_job(
        job, arguments, streams, **(join_options if arguments.pairs else {})
    )


def compact(spark: SparkSession, arguments: Namespace) -> None:
    """Compact both logs into one deduplicated table, partitioned by model and day."""
    log_dfs = {
        model: log.read(spark) for model, log in _load_logs(spark, arguments).items()
    }
    archive.compact_logs(log_dfs, arguments.output)


def watch(spark: SparkSession, arguments: Namespace) -> None:
    """Run a monitor: live report, word counts, trending words, hourly sentiment or daily F1."""
    monitor = arguments.monitor
    if monitor != "report" and not arguments.tables:
        raise ValueError(f"The {monitor} monitor needs the ids and times of --tables")
    release = Release.load(spark, arguments.models)
    job_kwargs = {}
    match monitor:
        case "report":
            job_kwargs = {"release": release}
        case "trending":
            job_kwargs = {"cleaner": release.cleaner, "horizon": arguments.horizon}
        case "sentiment":
            job_kwargs = {"release": release, "horizon": arguments.horizon}
        case "f1":
            labels_df = read_table_stream(spark, arguments.tables, "message_labels")
            job_kwargs = {"release": release, "labels": labels_df}
    job = MONITORS[monitor].under(
        spark, f"{arguments.output}/{monitor}", fresh=arguments.fresh
    )
    messages_df = options.read_message_stream(spark, arguments)
    options.run_job(job, arguments, messages_df, **job_kwargs)


def query(spark: SparkSession, arguments: Namespace) -> None:
    """Run a predefined query against a data folder."""
    result_df = QUERIES[arguments.name](
        spark, DataFolder(arguments.tables, arguments.models, arguments.logs)
    )
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show()


def _add_log_source(mode):
    source_group = mode.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--logs", help="the output folder of the score mode")
    source_group.add_argument(
        "--tables", help="data folder with logreg_log and forest_log"
    )
    return source_group


def _load_logs(spark: SparkSession, arguments: Namespace) -> dict[str, PredictionLog]:
    return get_prediction_logs(
        spark, DataFolder(arguments.tables or "", logs=arguments.logs)
    )
