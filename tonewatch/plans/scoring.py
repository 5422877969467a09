"""Batch scoring of stored messages and logs with the saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from tonewatch.functions.labels import probability_columns
from tonewatch.functions.times import utc_day
from tonewatch.jobs import archive
from tonewatch.jobs.exporting import export_release
from tonewatch.jobs.importing import SparkMlModels
from tonewatch.operators import agreement, messages
from tonewatch.operators.logs import MODELS, get_latest_rows, unpivot_with_probabilities
from tonewatch.plans.inputs import read_prediction_logs, load_release
from tonewatch.sources import tables
from tonewatch.storage import new_work_folder


def word2vec_embed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's feature ``vector`` with its total and in-vocabulary term counts."""
    release = load_release(spark, data_dir, models=[])
    embedded = release.embed(
        messages.once_each(tables.read(spark, data_dir, "messages"))
    )
    return embedded.select(
        "message_id", size("terms").alias("terms"), "known_terms", "vector"
    )


def logreg_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each message's class and class probabilities with the saved logistic regression."""
    return _predict(spark, data_dir, "logreg")


def forest_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each message's class and class probabilities with the saved random forest."""
    return _predict(spark, data_dir, "forest")


def hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate message sentiment by hashtag using the saved logistic regression."""
    tagged = tables.read(spark, data_dir, "messages").filter(col("text").contains("#"))
    release = load_release(spark, data_dir, ["logreg"])
    scored = release.score(messages.once_each(tagged))
    return messages.hashtag_sentiment(scored, "logreg_class", release.classes)


def rescore_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the random forest log with the saved model and cross-tabulate old and new classes."""
    logged = get_latest_rows(read_prediction_logs(spark, data_dir)["forest"])
    rescored = (
        load_release(spark, data_dir, ["forest"])
        .score(logged)
        .withColumnsRenamed({"prediction": "old_class", "forest_class": "new_class"})
    )
    return agreement.cross_tabulate(
        rescored, "old_class", "new_class", share_within=("old_class",)
    )


def score_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both models' predictions for the whole archive, partitioned by day, then refresh the
    latest partition, since more messages may have arrived for that day in the meantime.
    """
    release = load_release(spark, data_dir)
    path = new_work_folder(spark, "scores")
    archived = tables.read(spark, data_dir, "messages")
    stored_scores = archive.store_scores(archived, release, path)
    latest_day = archived.agg(utc_day(F.max("received_at"))).first()[0]
    return (
        archive.store_scores(archived, release, path, latest_day)
        if latest_day
        else stored_scores
    )


def backfill_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the logistic regression log with predictions for the messages missing from it."""
    return archive.backfill_log(
        read_prediction_logs(spark, data_dir)["logreg"],
        tables.read(spark, data_dir, "messages"),
        load_release(spark, data_dir, ["logreg"]),
        "logreg",
        new_work_folder(spark, "backfilled"),
    )


def export_model_folders(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Export the saved models to ``target`` in Spark ML format, log how many predictions change,
    and score every message using only the exported models."""
    release = load_release(spark, data_dir)
    model_folders = SparkMlModels.under(target or new_work_folder(spark, "exported"))
    unique_messages = messages.once_each(tables.read(spark, data_dir, "messages"))
    export_release(release, model_folders, unique_messages)
    scored = model_folders.to_release(spark, release.cleaner).score(
        unique_messages, probabilities=True
    )
    return unpivot_with_probabilities(scored, MODELS, "message_id")


def _predict(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    # Redeliveries are rare, so scoring them and deduplicating the numeric output is cheaper than
    # shuffling the text to deduplicate first.
    release = load_release(spark, data_dir, [model])
    scored = release.score(tables.read(spark, data_dir, "messages"), probabilities=True)
    prediction = col(f"{model}_class").alias("prediction")
    probability_cols = probability_columns(model, release.classes)
    return messages.once_each(
        scored.select("message_id", prediction, *probability_cols)
    )
