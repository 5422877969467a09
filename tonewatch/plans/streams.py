"""Queries that run the streaming jobs over the message archive with an available-now trigger."""

from pyspark.sql import DataFrame, SparkSession

from tonewatch.plans.inputs import load_cleaner, load_release
from tonewatch.storage import new_work_folder
from tonewatch.streaming.job import TRIGGER_AVAILABLE_NOW
from tonewatch.streaming.monitors import DailyF1, HourlySentiment, TrendingWords
from tonewatch.streaming.reports import LiveReport
from tonewatch.streaming.scoring import ScoringJob
from tonewatch.streaming.sources import read_table_stream


def stream_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each incoming message with the saved logistic regression; return its log."""
    log = _run_scoring_job(spark, data_dir, ["logreg"])
    return log.select("message_id", "text", "prediction")


def stream_multi_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each incoming message with both saved models; return the two CSV logs."""
    logs = _run_scoring_job(spark, data_dir, ["logreg", "forest"])
    return logs.select("model", "message_id", "text", "prediction", "logged_at")


def stream_score_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming messages and classify them with the saved forest; return its log."""
    log = _run_scoring_job(spark, data_dir, ["forest"], drop_redeliveries=True)
    return log.select("message_id", "text", "prediction")


def stream_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stream, incrementally updating the comparison and word counts; return the counts."""
    job = LiveReport(spark, new_work_folder(spark, "live-report"))
    messages = read_table_stream(spark, data_dir, "messages")
    job.start(
        messages, load_release(spark, data_dir), TRIGGER_AVAILABLE_NOW
    ).awaitTermination()
    return job.word_counts()


def stream_daily_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved classifier's daily weighted F1 on the stream's labelled messages."""
    job = DailyF1(spark, new_work_folder(spark, "daily-f1"))
    messages = read_table_stream(spark, data_dir, "messages")
    labels = read_table_stream(spark, data_dir, "message_labels")
    job.start(
        messages, labels, load_release(spark, data_dir), TRIGGER_AVAILABLE_NOW
    ).awaitTermination()
    return job.read()


def stream_sentiment_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by sentiment and topic in one-hour tumbling windows on ``sent_at``."""
    job = HourlySentiment(spark, new_work_folder(spark, "hourly-sentiment"))
    messages = read_table_stream(spark, data_dir, "messages")
    release = load_release(spark, data_dir, ["logreg"])
    job.start(messages, release, trigger=TRIGGER_AVAILABLE_NOW).awaitTermination()
    return job.read()


def stream_trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent words per one-hour sliding window, excluding stop words."""
    job = TrendingWords(spark, new_work_folder(spark, "trending"))
    messages = read_table_stream(spark, data_dir, "messages")
    job.start(
        messages, load_cleaner(spark, data_dir), TRIGGER_AVAILABLE_NOW
    ).awaitTermination()
    return job.read()


def _run_scoring_job(
    spark: SparkSession,
    data_dir: str,
    models: list[str],
    *,
    drop_redeliveries: bool = False
) -> DataFrame:
    job = ScoringJob(spark, new_work_folder(spark, "scoring"))
    job.start(
        read_table_stream(spark, data_dir, "messages"),
        load_release(spark, data_dir, models),
        TRIGGER_AVAILABLE_NOW,
        drop_redeliveries=drop_redeliveries,
    ).awaitTermination()
    return job.read(models)
