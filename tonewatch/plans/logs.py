"""Queries that read, compare, audit and report on the two models' prediction logs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tonewatch.jobs import archive, reports
from tonewatch.operators import agreement, log_health
from tonewatch.operators.logs import get_latest_rows, join_latest_predictions
from tonewatch.operators.messages import topic_sentiment
from tonewatch.operators.ordering import top_rows
from tonewatch.plans.inputs import (
    get_class_count,
    read_prediction_logs,
    get_prediction_logs,
)
from tonewatch.session import create_literal_df
from tonewatch.sources import tables
from tonewatch.sources.log_files import count_skipped, parse_log_lines
from tonewatch.storage import new_work_folder

logger = logging.getLogger(__name__)

CLASS_COLUMNS = ("logreg_class", "forest_class")


def scan_prediction_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the committed CSV logs into typed rows, logging the count of skipped malformed lines."""
    for model, line_count, skipped_count in skipped_log_lines(
        spark, data_dir
    ).collect():
        logger.info(
            "Skipped %d of the %d lines of %s", skipped_count, line_count, model
        )
    parsed = parse_log_lines(tables.read(spark, data_dir, "log_lines"))
    return parsed.filter("ok").select("model", "logged_at", "text", "prediction")


def skipped_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and malformed lines in each model's committed CSV logs."""
    return count_skipped(parse_log_lines(tables.read(spark, data_dir, "log_lines")))


def join_model_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join both models' latest predictions, returning one row per message present in both logs."""
    return join_latest_predictions(read_prediction_logs(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent rows of the model comparison in a deterministic order."""
    comparison = join_model_outputs(spark, data_dir)
    latest_rows = top_rows(comparison, 20, [desc("logged_at"), desc("message_id")])
    return latest_rows.select("rank", *comparison.columns)


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the two models' logged predictions, counting messages per class pair."""
    return agreement.cross_tabulate(join_model_outputs(spark, data_dir), *CLASS_COLUMNS)


def agreement_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily agreement rate and Cohen's kappa between the two models."""
    return agreement.daily_agreement(
        join_model_outputs(spark, data_dir), *CLASS_COLUMNS
    )


def disputed_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 texts on which the models disagree most often."""
    return agreement.top_disputed_texts(
        join_model_outputs(spark, data_dir), *CLASS_COLUMNS
    )


def topic_sentiment_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the logistic regression log by topic and day, with 7-day rolling net sentiment."""
    predictions = get_latest_rows(read_prediction_logs(spark, data_dir)["logreg"])
    messages = tables.read(spark, data_dir, "messages")
    return topic_sentiment(predictions, messages, get_class_count(spark, data_dir))


def audit_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each log's duplicate rows, replays, changed predictions and unmatched messages."""
    return log_health.audit_logs(read_prediction_logs(spark, data_dir))


def log_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of consecutive messages missing from each model's log."""
    messages = tables.read(spark, data_dir, "messages")
    return log_health.find_log_gaps(messages, read_prediction_logs(spark, data_dir))


def batch_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's per-batch throughput, which shows load, stalls and backlog recovery."""
    return log_health.batch_history(read_prediction_logs(spark, data_dir))


def scoring_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute latency quantiles from message arrival to first prediction, per model and day."""
    messages = tables.read(spark, data_dir, "messages")
    return log_health.scoring_latency(messages, read_prediction_logs(spark, data_dir))


def compact_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact both logs into one deduplicated table, partitioned by model and day."""
    return archive.compact_logs(
        read_prediction_logs(spark, data_dir), new_work_folder(spark, "compacted")
    )


def compare_and_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the comparison and its word counts as CSV; return the counts (empty without logs)."""
    logs = get_prediction_logs(spark, data_dir)
    report = reports.report_on_logs(spark, logs, new_work_folder(spark, "report"))
    return (
        report.word_counts
        if report
        else create_literal_df(spark, [], "word string, count bigint")
    )


def report_from_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the comparison and word counts from CSV logs that lack message IDs, and return the
    comparison."""
    lines = tables.read(spark, data_dir, "log_lines")
    return reports.report_on_log_lines(
        lines, new_work_folder(spark, "report")
    ).comparison
