"""Evaluation metrics for logged predictions and saved models, plus saved-model diagnostics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tonewatch.functions.times import utc_day
from tonewatch.operators import corpus, diagnostics, evaluation
from tonewatch.operators.logs import (
    MODELS,
    unpivot_with_confidence,
    get_latest_by_model,
    unpivot_predictions,
    join_latest_predictions,
)
from tonewatch.operators.messages import once_each
from tonewatch.operators.ordering import rebalance_partitions
from tonewatch.plans.inputs import (
    get_class_count,
    read_phrase_tables,
    read_prediction_logs,
    load_release,
)
from tonewatch.sources import tables


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's weighted F1 on the labelled messages in its own log."""
    scores = evaluation.weighted_f1(
        _labelled_predictions(spark, data_dir), by=["model"]
    )
    return scores.select("model", col("examples").alias("messages"), "f1")


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1 from each model's logged predictions."""
    return evaluation.class_metrics(
        _labelled_predictions(spark, data_dir), by=["model"]
    )


def f1_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-topic accuracy and weighted F1 from each model's logged predictions."""
    topics = once_each(tables.read(spark, data_dir, "messages")).select(
        "message_id", "topic"
    )
    predictions = _labelled_predictions(spark, data_dir).join(topics, "message_id")
    return evaluation.weighted_f1(predictions, by=["model", "topic"]).select(
        "model",
        "topic",
        col("examples").alias("messages"),
        (col("correct") / col("examples")).alias("accuracy"),
        "f1",
    )


def f1_difference_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a 95% confidence interval for the F1 difference between the two logged models."""
    comparison = join_latest_predictions(read_prediction_logs(spark, data_dir))
    labels = tables.read(spark, data_dir, "message_labels")
    num_classes = get_class_count(spark, data_dir)
    labelled = corpus.join_message_labels(comparison, labels, num_classes)
    return evaluation.f1_difference_interval(labelled, *MODELS, classes=num_classes)


def project_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the corpus with both saved models and select the columns needed for evaluation."""
    phrases, labels = read_phrase_tables(spark, data_dir)
    release = load_release(spark, data_dir)
    scored = release.score(rebalance_partitions(phrases)).drop("text")
    examples = corpus.build_examples(scored, labels, classes=release.classes)
    return unpivot_predictions(examples, MODELS, "item_id", "label")


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved classifier's weighted F1 on the labelled corpus."""
    return evaluation.weighted_f1(
        _corpus_predictions(spark, data_dir), ["model"], weight="copies"
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved classifier's confusion matrix on the labelled corpus."""
    return evaluation.confusion_counts(
        _corpus_predictions(spark, data_dir), ["model"], weight="copies"
    )


def worst_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 examples that the saved logistic regression misclassifies with the highest
    confidence. Many of them are labelling errors."""
    phrases, labels = read_phrase_tables(spark, data_dir)
    release = load_release(spark, data_dir, ["logreg"])
    scored = release.score(rebalance_partitions(phrases), probabilities=True)
    predictions = unpivot_with_confidence(scored, ["logreg"], "item_id")
    examples = corpus.build_counted_examples(
        predictions, labels, classes=release.classes
    )
    return evaluation.top_confident_errors(examples, "item_id")


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved classifier's accuracy on labelled messages per confidence bin."""
    messages = once_each(tables.read(spark, data_dir, "messages"))
    labels = tables.read(spark, data_dir, "message_labels")
    release = load_release(spark, data_dir)
    labelled = corpus.join_message_labels(messages, labels, release.classes)
    scored = release.score(labelled, probabilities=True)
    return diagnostics.compute_calibration(
        unpivot_with_confidence(scored, MODELS, "label"), by=["model"]
    )


def influential_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 terms per class, ranked by their total contribution to the saved logistic
    regression's scores across the message archive."""
    release = load_release(spark, data_dir, ["logreg"])
    cleaned = release.cleaner.clean(once_each(tables.read(spark, data_dir, "messages")))
    weights = release.classifiers["logreg"].weights
    return diagnostics.top_influential_terms(
        cleaned, release.embedding.vectors, weights
    )


def input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift in message embeddings against the phrase baseline and the previous day."""
    release = load_release(spark, data_dir, models=[])
    messages = once_each(tables.read(spark, data_dir, "messages"))
    return diagnostics.compute_daily_drift(
        release.embed(messages).withColumn("day", utc_day("received_at")),
        release.embed(rebalance_partitions(tables.read(spark, data_dir, "phrases"))),
        release.embedding.size,
    )


def _labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions = get_latest_by_model(read_prediction_logs(spark, data_dir))
    labels = tables.read(spark, data_dir, "message_labels")
    return corpus.join_message_labels(
        predictions, labels, get_class_count(spark, data_dir)
    )


def _corpus_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    # Score before the join so that it shuffles the predicted classes instead of the text.
    phrases, labels = read_phrase_tables(spark, data_dir)
    release = load_release(spark, data_dir)
    scored = release.score(rebalance_partitions(phrases)).drop("text")
    examples = corpus.build_counted_examples(scored, labels, classes=release.classes)
    return unpivot_predictions(examples, MODELS, "label", "copies")
