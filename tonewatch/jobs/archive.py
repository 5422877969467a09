"""Batch jobs for archive scoring, log compaction and log backfills."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit, max_by, struct

from tonewatch import storage
from tonewatch.functions.times import is_on_utc_day, utc_day
from tonewatch.models.release import Release
from tonewatch.operators.logs import get_latest_by_model, get_latest_rows
from tonewatch.operators.messages import once_each
from tonewatch.sources.tables import LOG_SCHEMA


def store_scores(
    messages_df: DataFrame, release: Release, path: str, day: date | None = None
) -> DataFrame:
    """Score deduplicated messages, write them partitioned by UTC arrival day and return the table.

    Uses dynamic partition overwrite, so passing ``day`` reprocesses only that partition.
    """
    if day is not None:
        messages_df = messages_df.filter(is_on_utc_day("received_at", day))
    class_cols = [f"{model}_class" for model in release.classifiers]
    scores_df = release.score(once_each(messages_df)).select(
        "message_id", utc_day("received_at").alias("day"), *class_cols
    )
    return _write_partitioned(scores_df, path, ["day"], "dynamic")


def compact_logs(log_dfs: Mapping[str, DataFrame], path: str) -> DataFrame:
    """Overwrite the table at ``path`` with the latest row per message and model, partitioned by
    model and day, and return it. The source logs are not modified."""
    latest_df = get_latest_by_model(log_dfs).withColumn("day", utc_day("logged_at"))
    columns = [
        "model",
        "message_id",
        "day",
        "logged_at",
        "text",
        "prediction",
        "source_rows",
    ]
    return _write_partitioned(
        latest_df.select(*columns), path, ["model", "day"], "static"
    )


def backfill_log(
    log_df: DataFrame, messages_df: DataFrame, release: Release, model: str, path: str
) -> DataFrame:
    """Maintain a copy of a model's log at ``path`` with missing messages backfilled. Return one
    row per message, with an ``origin`` of ``logged`` or ``backfilled``.

    Each run appends only new log rows and predictions for messages absent from both the log and the
    copy. The job is idempotent, safe to rerun after an interruption and never updates stored rows.
    """
    spark = log_df.sparkSession
    storage.make_folder(spark, path)
    existing_df = _read_backfilled_log(spark, path)
    join_keys = ["message_id", "logged_at"]
    new_logged_df = (
        get_latest_rows(log_df)
        .join(existing_df.filter(col("origin") == "logged"), join_keys, "left_anti")
        .select(*join_keys, "text", "prediction", lit("logged").alias("origin"))
    )
    scored_ids_df = (
        log_df.select("message_id").union(existing_df.select("message_id")).distinct()
    )
    missing_df = once_each(messages_df).join(scored_ids_df, "message_id", "left_anti")
    backfilled_df = release.score(missing_df.select("message_id", "text")).select(
        "message_id",
        current_timestamp().alias("logged_at"),
        "text",
        col(f"{model}_class").alias("prediction"),
        lit("backfilled").alias("origin"),
    )
    new_logged_df.unionByName(backfilled_df).write.mode("append").parquet(path)

    # Predictions logged later, e.g. when the scorer catches up, override backfilled ones.
    precedence = struct(col("origin") == "logged", "logged_at")
    return (
        _read_backfilled_log(spark, path)
        .groupBy("message_id")
        .agg(
            *(max_by(name, precedence).alias(name) for name in ("prediction", "origin"))
        )
    )


def _read_backfilled_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{LOG_SCHEMA}, origin string").parquet(path)


def _write_partitioned(
    df: DataFrame, path: str, partition_cols: list[str], overwrite_mode: str
) -> DataFrame:
    # Rebalance to avoid small files on low-volume days and split skewed days across tasks.
    writer = df.hint("rebalance", *partition_cols).write.partitionBy(*partition_cols)
    writer.mode("overwrite").option("partitionOverwriteMode", overwrite_mode).parquet(
        path
    )
    storage.make_folder(df.sparkSession, path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
