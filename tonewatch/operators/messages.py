"""Transformations on the message archive, where a redelivered message is an exact duplicate."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
    unix_date,
)

from tonewatch.functions.labels import SENTIMENTS, class_counts, class_names
from tonewatch.functions.text import extract_hashtags
from tonewatch.functions.times import SECONDS_PER_DAY, seconds_between, utc_day

TREND_DAYS = 7


def once_each(messages_df: DataFrame) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame on ``message_id``.

    Duplicates are reduced before the shuffle, so a heavily redelivered message causes no skew, and
    only the columns used downstream are shuffled.
    """
    if messages_df.isStreaming:
        messages_df = deduplicate_within_batches(messages_df, ["message_id"])
    return messages_df.dropDuplicates(["message_id"])


def deduplicate_within_batches(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key within each Arrow batch (a few thousand rows) that a task reads.

    Streaming ``dropDuplicates`` has no map-side step and shuffles all duplicates of a key to one
    task. This function provides that step. The keys must be non-null integers or timestamps.
    """

    @arrow_udf("boolean")
    def is_first(key_struct: pa.Array) -> pa.Array:
        columns = np.array([field.cast(pa.int64()) for field in key_struct.flatten()])
        sort_indices = np.lexsort(columns)
        mask = np.ones(len(key_struct), bool)
        mask[sort_indices[1:]] = np.diff(columns[:, sort_indices]).any(axis=0)
        return pa.array(mask)

    return stream_df.filter(is_first.asNondeterministic()(struct(*keys)))


def has_valid_event_time(max_drift_seconds: int = SECONDS_PER_DAY) -> Column:
    """Check that ``sent_at`` is non-null and within ``max_drift_seconds`` of ``received_at``."""
    drift = F.abs(seconds_between("sent_at", "received_at"))
    return coalesce(drift <= max_drift_seconds, lit(False))


def topic_sentiment(
    predictions_df: DataFrame, messages_df: DataFrame, classes: int = len(SENTIMENTS)
) -> DataFrame:
    """Aggregate per ``topic`` and arrival day: message counts by class, ``net`` (the share in the
    upper half of the classes minus the lower) and ``net_7d``, the same over the trailing 7 days.
    """
    daily_df = (
        predictions_df.select("message_id", "prediction")
        .join(once_each(messages_df), "message_id")
        .groupBy("topic", utc_day("received_at").alias("day"))
        .agg(*class_counts("prediction", classes))
    )
    counts = [col(name) for name in class_names(classes)]
    net_count = sum(counts[(classes + 1) // 2 :]) - sum(counts[: classes // 2])
    total = sum(counts)
    trend_window = (
        Window.partitionBy("topic")
        .orderBy(unix_date("day"))
        .rangeBetween(1 - TREND_DAYS, 0)
    )
    return daily_df.withColumns(
        {
            "net": net_count / total,
            "net_7d": F.sum(net_count).over(trend_window)
            / F.sum(total).over(trend_window),
        }
    )


def hashtag_sentiment(
    scored_df: DataFrame, class_col: str, classes: int = len(SENTIMENTS)
) -> DataFrame:
    """Count the scored ``messages`` that contain each ``hashtag``, in total and by class."""
    return (
        scored_df.select(class_col, explode(extract_hashtags("text")).alias("hashtag"))
        .groupBy("hashtag")
        .agg(count("*").alias("messages"), *class_counts(class_col, classes))
    )
