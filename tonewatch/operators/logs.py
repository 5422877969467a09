"""Transformations on prediction logs (``message_id``, ``logged_at``, ``text``, ``prediction``).

A log is append-only. A scorer that replays a batch logs its messages again, possibly with a
different class, and the latest row takes precedence. Multiple logs are passed keyed by model name.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from tonewatch.operators.ordering import with_running_totals

MODELS = ("logreg", "forest")


def union_models(dfs_by_model: Mapping[str, DataFrame]) -> DataFrame:
    """Union the per-model DataFrames, adding the model name as a ``model`` column."""
    tagged_dfs = (
        df.select(lit(model).alias("model"), "*") for model, df in dfs_by_model.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def unpivot_predictions(
    scored_df: DataFrame, models: Sequence[str], *keep: Column | str
) -> DataFrame:
    """Unpivot ``<model>_class`` columns into rows of ``model``, ``keep`` and ``prediction``."""
    class_cols = [col(f"{model}_class").alias(model) for model in models]
    return scored_df.unpivot(list(keep), class_cols, "model", "prediction").select(
        "model", *keep, "prediction"
    )


def unpivot_with_confidence(
    scored_df: DataFrame, models: Sequence[str], *keep: str
) -> DataFrame:
    """Like :func:`unpivot_predictions`, adding each prediction's probability as ``confidence``."""
    model_structs = (
        struct(
            lit(model).alias("model"),
            col(f"{model}_class").alias("prediction"),
            array_max(f"{model}_probabilities").alias("confidence"),
        )
        for model in models
    )
    return scored_df.select(*keep, inline(array(*model_structs)))


def unpivot_with_probabilities(
    scored_df: DataFrame, models: Sequence[str], *keep: str
) -> DataFrame:
    """Like :func:`unpivot_predictions`, adding the ``probabilities`` of all classes."""
    model_structs = (
        struct(
            lit(model).alias("model"),
            *keep,
            col(f"{model}_class").alias("prediction"),
            col(f"{model}_probabilities").alias("probabilities"),
        )
        for model in models
    )
    return scored_df.select(inline(array(*model_structs)))


def get_latest_rows(log_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each message's latest row, its row count as ``source_rows``, and any ``aggregates``.

    This uses an aggregation rather than a window, so duplicates of a message are reduced on the map
    side, and ``text`` is pruned from the scan unless a downstream step uses it.
    """
    return log_df.groupBy("message_id").agg(
        F.max("logged_at").alias("logged_at"),
        max_by("text", "logged_at").alias("text"),
        max_by("prediction", "logged_at").alias("prediction"),
        count("*").alias("source_rows"),
        *aggregates,
    )


def get_latest_by_model(
    logs: Mapping[str, DataFrame], *aggregates: Column
) -> DataFrame:
    return union_models(
        {model: get_latest_rows(log_df, *aggregates) for model, log_df in logs.items()}
    )


def join_latest_predictions(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per message present in every log, with the first log's ``logged_at`` and
    ``text`` and each model's latest class as ``<model>_class``.

    The only join key is ``message_id``. Messages in a batch share a timestamp and reposts share
    their text, so joining on either would produce a many-to-many match.
    """
    joined_df, *other_dfs = (
        get_latest_rows(log_df).withColumnRenamed("prediction", f"{model}_class")
        for model, log_df in logs.items()
    )
    for other_df in other_dfs:
        joined_df = joined_df.join(
            other_df.drop("logged_at", "text", "source_rows"), "message_id"
        )
    return joined_df.select(
        "message_id", "logged_at", "text", *(f"{model}_class" for model in logs)
    )


def pair_by_occurrence(
    lines_df: DataFrame, models: Sequence[str] = MODELS
) -> DataFrame:
    """Match parsed log lines that have no message id across models, by text and occurrence number.

    Both scorers saw the same messages in the same order, so the n-th line with a given text in one
    log is paired with the n-th in the other. No line is used twice and unmatched lines are dropped.
    """
    numbered_df = with_running_totals(
        lines_df.filter(col("model").isin(*models)),
        order=["logged_at", "file_name", "line_no"],
        amounts={"occurrence": lit(1)},
        by=["text", "model"],
    )

    def get_model_value(model: str, column: str) -> Column:
        return F.max(when(col("model") == model, col(column)))

    return (
        numbered_df.groupBy("text", "occurrence")
        .agg(
            get_model_value(models[0], "logged_at").alias("logged_at"),
            *(
                get_model_value(model, "prediction").alias(f"{model}_class")
                for model in models
            ),
            count("*").alias("_lines"),
        )
        .filter(col("_lines") == len(models))
        .drop("_lines")
    )
