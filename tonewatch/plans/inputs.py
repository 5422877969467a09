"""Loaders for inputs shared by several queries."""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tonewatch.functions.labels import SENTIMENTS
from tonewatch.models.release import Release, resolve_release_folder
from tonewatch.operators import corpus
from tonewatch.operators.cleaning import Cleaner
from tonewatch.operators.logs import MODELS
from tonewatch.sources import tables
from tonewatch.sources.prediction_logs import PredictionLog
from tonewatch.streaming.scoring import ScoringJob


class DataFolder(str):
    """A data folder path with optional overrides for the model and prediction log locations.

    ``models`` is the folder that releases are published to, and ``logs`` is a scoring job's output
    folder. Any query accepts this in place of a plain path.
    """

    models: str | None
    logs: str | None

    def __new__(
        cls, path: str, models: str | None = None, logs: str | None = None
    ) -> Self:
        folder = super().__new__(cls, path)
        folder.models, folder.logs = models, logs
        return folder


def load_release(
    spark: SparkSession, data_dir: str, models: Sequence[str] = MODELS
) -> Release:
    return Release.load(spark, getattr(data_dir, "models", None) or data_dir, models)


def load_cleaner(spark: SparkSession, data_dir: str) -> Cleaner:
    return Cleaner.load(
        spark,
        resolve_release_folder(spark, getattr(data_dir, "models", None) or data_dir),
    )


def get_prediction_logs(spark: SparkSession, data_dir: str) -> dict[str, PredictionLog]:
    if output_dir := getattr(data_dir, "logs", None):
        job = ScoringJob.under(spark, output_dir)
        return {model: job.log(model) for model in MODELS}
    return {model: PredictionLog.in_tables(data_dir, model) for model in MODELS}


def read_prediction_logs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    columns = "message_id", "logged_at", "text", "prediction"
    return {
        model: log.read(spark).select(*columns)
        for model, log in get_prediction_logs(spark, data_dir).items()
    }


def read_phrase_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return tables.read(spark, data_dir, "phrases"), tables.read(
        spark, data_dir, "phrase_labels"
    )


def read_phrase_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.build_examples(*read_phrase_tables(spark, data_dir))


def get_class_count(spark: SparkSession, data_dir: str) -> int:
    """Return the class count of the specified release, defaulting to the three sentiments."""
    if getattr(data_dir, "models", None):
        return load_release(spark, data_dir, ["logreg"]).classes
    return len(SENTIMENTS)
