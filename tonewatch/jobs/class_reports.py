"""Sentiment reports overall and by topic, day, hour and hashtag, for any number of classes."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    inline,
    lit,
    struct,
    timestamp_seconds,
    transform,
    when,
)

from tonewatch.functions.labels import class_counts, is_valid_class
from tonewatch.functions.text import extract_hashtags, null_to_empty
from tonewatch.functions.times import SECONDS_PER_DAY, period_number, utc_hour
from tonewatch.operators.logs import get_latest_by_model, union_models
from tonewatch.operators.messages import has_valid_event_time, once_each


def build_class_reports(
    log_dfs: Mapping[str, DataFrame], messages_df: DataFrame, num_classes: int
) -> DataFrame:
    """Aggregate each message's latest prediction by ``model``, ``report``, ``subject`` and
    ``period_start`` into a ``messages`` total and per-class ``counts``, including zeros.

    ``total`` covers all messages. ``day`` groups by topic and UTC arrival day. ``hour`` groups by
    topic and UTC hour sent, excluding messages with an invalid event time. ``hashtag`` counts a
    message once per distinct tag. Null topics form their own group.

    All four reports share one join, which shuffles no message text, and use map-side aggregation.
    """
    _validate_logged_classes(union_models(log_dfs), num_classes)
    dimensions_df = messages_df.select(
        "message_id",
        "topic",
        timestamp_seconds(
            period_number("received_at", SECONDS_PER_DAY) * SECONDS_PER_DAY
        ).alias("day"),
        when(has_valid_event_time(), utc_hour("sent_at")).alias("hour"),
        extract_hashtags(null_to_empty("text")).alias("tags"),
    )
    base_keys = array(
        _report_key("total"),
        _report_key("day", col("topic"), col("day")),
        _report_key("hour", col("topic"), col("hour")),
    )
    report_keys = concat(
        base_keys, transform("tags", lambda tag: _report_key("hashtag", tag))
    )
    counts = array(*class_counts("prediction", num_classes))
    return (
        get_latest_by_model(log_dfs)
        .join(once_each(dimensions_df), "message_id")
        .select("model", "prediction", inline(report_keys))
        .filter((col("report") != "hour") | col("period_start").isNotNull())
        .groupBy("model", "report", "subject", "period_start")
        .agg(count("*").alias("messages"), counts.alias("counts"))
    )


def store_class_reports(
    log_dfs: Mapping[str, DataFrame],
    messages_df: DataFrame,
    num_classes: int,
    path: str,
) -> DataFrame:
    """Overwrite ``path`` with :func:`build_class_reports`, partitioned by report, and return it."""
    reports_df = build_class_reports(log_dfs, messages_df, num_classes)
    writer = reports_df.write.partitionBy("report").option(
        "partitionOverwriteMode", "static"
    )
    writer.mode("overwrite").parquet(path)
    return (
        reports_df.sparkSession.read.schema(reports_df.schema)
        .parquet(path)
        .select(*reports_df.columns)
    )


def _report_key(
    report: str, subject: Column | None = None, period_start: Column | None = None
) -> Column:
    return struct(
        lit(report).alias("report"),
        lit(subject).cast("string").alias("subject"),
        lit(period_start).cast("timestamp").alias("period_start"),
    )


def _validate_logged_classes(predictions_df: DataFrame, num_classes: int) -> None:
    """Fail fast on invalid classes, so a mismatched release leaves existing reports intact."""
    invalid_df = predictions_df.filter(~is_valid_class("prediction", num_classes))
    if invalid_row := invalid_df.agg(F.min(struct("model", "prediction"))).first()[0]:
        raise ValueError(
            f"The log of {invalid_row.model} holds class {invalid_row.prediction},"
            f" but the release has only the classes 0 to {num_classes - 1}"
        )
