"""Audit, backfill and evaluate the CSV prediction logs written by a scoring job."""

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from tonewatch import storage
from tonewatch.functions.labels import class_counts
from tonewatch.models.release import Release
from tonewatch.operators import corpus, evaluation, log_health
from tonewatch.operators.logs import get_latest_by_model, union_models
from tonewatch.operators.messages import once_each
from tonewatch.session import create_literal_df
from tonewatch.sources.prediction_logs import PredictionLog
from tonewatch.streaming.scoring import ScoringJob

logger = logging.getLogger(__name__)


def backfill(
    job: ScoringJob,
    messages: DataFrame,
    release: Release,
    logs: Mapping[str, DataFrame] | None = None,
) -> None:
    """Score the deduplicated messages missing from each of the job's logs and append them.

    New rows are committed with a single rename under the next negative batch id (-1, -2, ...),
    which streams never use. Existing rows are unchanged, and nothing is appended if no messages are
    missing. All models share one scan of the messages. Pass ``logs`` to reuse logs already read.
    """
    spark = job.spark
    models = list(release.classifiers)
    if not models:
        return
    for model in models:
        storage.make_folder(spark, job.log(model).path)
    logs = logs or {model: job.log(model).read(spark) for model in models}
    with storage.Scratch(spark, "backfill") as scratch:
        unlogged = scratch.store(_find_unlogged_messages(messages, logs), "missing")
        for model in models:
            missing = unlogged.filter(f"{model}_lacks").select("message_id", "text")
            if missing.isEmpty():
                continue
            predictions = (
                release.only(model)
                .score(missing)
                .select(
                    current_timestamp(),
                    "message_id",
                    "text",
                    f"{model}_class",
                    lit(release.number).cast("int"),
                )
            )
            table = job.log(model).table(spark)
            table.append(
                predictions,
                min([0, *(span.first for span in table.folders.live())]) - 1,
            )


def review(
    job: ScoringJob, messages: DataFrame, labels: DataFrame, release: Release
) -> DataFrame:
    """Audit the job's logs, report and backfill their gaps, and summarize the updated logs.

    Returns one row per model with ``streamed_rows``, ``streamed_messages``, the ``backfilled`` row
    count, a message count for each of the release's classes, the number of labelled messages
    (``reviewed``) and their weighted ``f1``. All steps share a single read of each log file.
    """
    with ExitStack() as stack:
        readers = {
            model: stack.enter_context(_cached_log_reader(job.spark, job.log(model)))
            for model in release.classifiers
        }

        def read_logs() -> dict[str, DataFrame]:
            return {model: read() for model, read in readers.items()}

        for audit in log_health.audit_logs(read_logs()).collect():
            logger.info("Audit: %s", audit.asDict())
        may_be_missing = _report_gaps(log_health.find_log_gaps(messages, read_logs()))
        backfill(job, messages.filter(may_be_missing), release, read_logs())
        return _summarize_logs(read_logs(), labels, release.classes)


def _report_gaps(gaps: DataFrame) -> Column:
    """Warn about each log's gaps and return a predicate that matches every unlogged message."""
    by_model = gaps.groupBy("model").agg(
        count("*"), unix_micros(F.min("first_at")), unix_micros(F.max("last_at"))
    )
    # Gap detection does not cover messages with a null timestamp or id.
    may_be_missing = col("received_at").isNull() | col("message_id").isNull()
    for model, gap_count, *time_bounds in by_model.collect():
        logger.warning("The log of %s has %d gaps", model, gap_count)
        first_at, last_at = (timestamp_micros(lit(micros)) for micros in time_bounds)
        may_be_missing |= col("received_at").between(first_at, last_at)
    return may_be_missing


def _find_unlogged_messages(
    messages: DataFrame, logs: Mapping[str, DataFrame]
) -> DataFrame:
    """Return deduplicated messages missing from any log, with a ``<model>_lacks`` flag per log."""
    missing_flags = {
        f"{model}_lacks": bool_and(col("model") != model) for model in logs
    }
    logged = (
        union_models(logs)
        .groupBy("message_id")
        .agg(*(flag.alias(name) for name, flag in missing_flags.items()))
    )
    return (
        once_each(messages)
        .select("message_id", "text")
        .join(logged, "message_id", "left")
        .fillna(True, list(missing_flags))
        .filter(" OR ".join(missing_flags))
    )


def _summarize_logs(
    logs: Mapping[str, DataFrame], labels: DataFrame, num_classes: int
) -> DataFrame:
    """Build the summary returned by :func:`review`, grouping each log by message only once."""
    spark = labels.sparkSession
    streamed = col("streamed")
    latest = get_latest_by_model(logs, count_if(col("batch") >= 0).alias("streamed"))
    with _persist_on_disk(latest.drop("logged_at", "text")) as latest:
        counts = latest.groupBy("model").agg(
            F.sum(streamed).alias("streamed_rows"),
            count(when(streamed > 0, col("message_id"))).alias("streamed_messages"),
            F.sum(col("source_rows") - streamed).alias("backfilled"),
            *class_counts("prediction", num_classes),
        )
        labelled = corpus.join_message_labels(latest, labels, num_classes)
        f1_scores = evaluation.weighted_f1(labelled, ["model"]).select(
            "model", col("examples").alias("reviewed"), "f1"
        )
        summary = create_literal_df(spark, [(model,) for model in logs], "model string")
        for metrics in (counts, f1_scores):
            per_model = create_literal_df(
                spark, metrics.collect(), metrics.schema.toDDL()
            )
            summary = summary.join(per_model, "model", "left")
    return summary.fillna(0, summary.columns[1:-1])


@contextmanager
def _cached_log_reader(
    spark: SparkSession, log: PredictionLog
) -> Iterator[Callable[[], DataFrame]]:
    """Yield a function that reads the log's currently committed rows, with ``text`` set to null.

    Reading any CSV column parses the whole file, so the other columns of the existing batches are
    cached on executor disks until the context exits. Committed folders are immutable, so only new
    batches need to be read, unless compaction has replaced cached folders in the meantime.
    """
    folders = log.table(spark).folders
    spans = folders.live()
    is_cached = (
        col("batch").between(spans[0].first, spans[-1].last) if spans else lit(False)
    )
    columns = "message_id", "logged_at", "prediction", "batch"

    def read() -> DataFrame:
        df = log.read(spark).select(*columns)
        live_spans = folders.live()
        if set(spans) <= set(live_spans):
            df = (
                cached_df
                if live_spans == spans
                else cached_df.union(df.filter(~is_cached))
            )
        return df.withColumn("text", lit(None).cast("string"))

    with _persist_on_disk(
        log.read(spark).select(*columns).filter(is_cached)
    ) as cached_df:
        yield read


@contextmanager
def _persist_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the context, on disk only because the data grows with the logs."""
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()
