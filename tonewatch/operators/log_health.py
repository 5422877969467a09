"""Scorer health metrics from prediction logs: duplicates, gaps, throughput and latency."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    percentile_approx,
    struct,
    when,
)

from tonewatch.functions.times import (
    SECONDS_PER_DAY,
    period_number,
    seconds_between,
    utc_day,
)
from tonewatch.operators.logs import union_models
from tonewatch.operators.messages import once_each
from tonewatch.operators.ordering import with_running_totals

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# The relative rank error of an approximate quantile is about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def audit_logs(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per model, even for an empty log, counting its rows, messages and exact
    duplicates, and the messages that were ``replayed`` in a later batch, ``changed`` class, or
    appear in no other log."""
    entries_df = (
        union_models(logs)
        .groupBy("message_id", "model", "logged_at", "prediction")
        .agg(count("*").alias("copies"))
    )

    def aggregate_message_stats(model: str) -> Column:
        is_model = col("model") == model
        prediction = when(is_model, col("prediction"))
        return struct(
            F.sum(when(is_model, col("copies"))).alias("rows"),
            count_if(is_model).alias("batches"),
            (F.min(prediction) < F.max(prediction)).alias("changed"),
            bool_and(is_model).alias("alone"),
        ).alias(model)

    def aggregate_model_totals(model: str) -> Column:
        stats = col(model)
        return struct(
            lit(model).alias("model"),
            coalesce(F.sum(stats.rows), lit(0)).alias("log_rows"),
            count_if(stats.batches > 0).alias("messages"),
            coalesce(F.sum(stats.rows - stats.batches), lit(0)).alias("repeated_rows"),
            count_if(stats.batches > 1).alias("replayed"),
            count_if(stats.changed).alias("changed"),
            count_if(stats.alone).alias("only_here"),
        )

    message_stats_df = entries_df.groupBy("message_id").agg(
        *map(aggregate_message_stats, logs)
    )
    return message_stats_df.agg(
        array(*map(aggregate_model_totals, logs)).alias("models")
    ).select(inline("models"))


def find_log_gaps(messages_df: DataFrame, logs: Mapping[str, DataFrame]) -> DataFrame:
    """Find each run of consecutive messages, in arrival order, that is missing from a model's log.

    This is a gaps-and-islands query. All messages in a gap follow the same number of logged
    messages, so a running count serves as the gap id and a plain aggregation summarises gaps of
    any length.
    """
    combined_df = messages_df.select("message_id", "received_at").unionByName(
        union_models(logs).select("message_id", "model"), allowMissingColumns=True
    )
    presence_df = (
        combined_df.groupBy("message_id")
        .agg(
            F.max("received_at").alias("received_at"),
            *((count_if(col("model") == model) > 0).alias(model) for model in logs),
        )
        .filter(col("received_at").isNotNull())
    )
    running_counts_df = with_running_totals(
        presence_df,
        order=["received_at", "message_id"],
        amounts={"position": lit(1)}
        | {f"{m}_logged": col(m).cast("int") for m in logs},
    )
    gap_ids = [when(~col(model), col(f"{model}_logged")).alias(model) for model in logs]
    return (
        running_counts_df.unpivot(
            ["message_id", "received_at", "position"], gap_ids, "model", "gap"
        )
        .filter(col("gap").isNotNull())
        .groupBy("model", "gap")
        .agg(
            min_by("message_id", "position").alias("first_id"),
            max_by("message_id", "position").alias("last_id"),
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            count("*").alias("messages"),
        )
        .drop("gap")
    )


def batch_history(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, time since the previous batch and throughput per model and batch.

    The window is partitioned by day. The first batch of a day gets its predecessor from a daily
    aggregate, so no single task sorts a model's entire history.
    """
    batches_df = (
        union_models(logs)
        .groupBy("model", "logged_at")
        .agg(count("*").alias("batch_rows"))
        .withColumn("day", period_number("logged_at", SECONDS_PER_DAY))
    )
    previous_day_df = (
        batches_df.groupBy("model", "day")
        .agg(F.max("logged_at").alias("last_at"))
        .withColumn(
            "last_at", lag("last_at").over(Window.partitionBy("model").orderBy("day"))
        )
    )
    previous_in_day = lag("logged_at").over(
        Window.partitionBy("model", "day").orderBy("logged_at")
    )
    gap_seconds = seconds_between(coalesce("previous_at", "last_at"), "logged_at")
    return (
        batches_df.withColumn("previous_at", previous_in_day)
        .join(previous_day_df, ["model", "day"])
        .select("model", "logged_at", "batch_rows", gap_seconds.alias("gap_seconds"))
        .withColumn("rows_per_second", col("batch_rows") / col("gap_seconds"))
    )


def scoring_latency(messages_df: DataFrame, logs: Mapping[str, DataFrame]) -> DataFrame:
    """Return approximate quantiles and the exact maximum of the latency, in seconds, from arrival
    to first prediction, per model and arrival day."""
    first_logged_df = union_models(
        {
            model: log_df.groupBy("message_id").agg(
                F.min("logged_at").alias("logged_at")
            )
            for model, log_df in logs.items()
        }
    )
    latency = seconds_between("received_at", "logged_at")
    percentiles = percentile_approx(
        latency, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        first_logged_df.join(once_each(messages_df), "message_id")
        .groupBy("model", utc_day("received_at").alias("day"))
        .agg(
            count("*").alias("messages"),
            *(percentiles[index].alias(name) for index, name in enumerate(QUANTILES)),
            F.max(latency).alias("max_seconds"),
        )
    )
