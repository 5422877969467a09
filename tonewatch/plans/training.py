"""Model training queries. Each query saves its fitted models to the ``models`` folder, overwriting
any previous version. If ``models`` is not set, a new work folder is used and its path is logged.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tonewatch import app
from tonewatch.functions.labels import probability_columns
from tonewatch.jobs import retraining, training
from tonewatch.models import tuning
from tonewatch.models.classifiers import classify
from tonewatch.models.embedding import Embedding
from tonewatch.models.release import Release
from tonewatch.models.skipgram import SkipGram
from tonewatch.operators import corpus
from tonewatch.operators.cleaning import Cleaner
from tonewatch.operators.ordering import rebalance_partitions
from tonewatch.plans.inputs import read_phrase_examples, read_phrase_tables
from tonewatch.session import create_literal_df
from tonewatch.sources import tables
from tonewatch.storage import Scratch, new_work_folder
from tonewatch.streaming.scoring import ScoringJob

logger = logging.getLogger(__name__)

# Train until the loss converges rather than for a fixed number of iterations.
CONVERGED_LOGREG_PARAMS = {"regParam": 0.01, "maxIter": 1000, "tol": 1e-10}


def word2vec_fit(
    spark: SparkSession, data_dir: str, *, models: str | None = None
) -> DataFrame:
    """Train and save a vector for each term that occurs at least five times in the phrases."""
    terms = Cleaner.load(spark, data_dir).terms()
    output_dir = _resolve_output_folder(spark, models)

    def save_vectors(vectors_df: DataFrame, _label: str) -> DataFrame:
        tables.replace(vectors_df, output_dir, Embedding.TABLE)
        return spark.read.schema(vectors_df.schema).parquet(
            tables.get_table_path(output_dir, Embedding.TABLE)
        )

    with Scratch(spark, "word2vec") as scratch:
        sentences_df = rebalance_partitions(
            tables.read(spark, data_dir, "phrases")
        ).select(terms.alias("terms"))
        return SkipGram().fit(scratch.store(sentences_df, "sentences"), save_vectors)


def logreg_fit(
    spark: SparkSession, data_dir: str, *, models: str | None = None
) -> DataFrame:
    """Fit and save a logistic regression on the saved embedding; return class probabilities."""
    examples_df, embedding = _load_cleaned_examples(spark, data_dir)
    with Scratch(spark, "logreg") as scratch:
        training_set = tuning.TrainingSet.build(examples_df, embedding, pin=scratch.pin)
        classifier = tuning.fit("logreg", training_set, CONVERGED_LOGREG_PARAMS)
    classifier.save(spark, _resolve_output_folder(spark, models))
    scored_df = classify(
        embedding.embed(examples_df), {"logreg": classifier}, probabilities=True
    )
    return scored_df.select(
        "item_id", "label", *probability_columns("logreg", classifier.classes)
    )


def forest_fit(
    spark: SparkSession, data_dir: str, *, models: str | None = None
) -> DataFrame:
    """Fit and save a random forest on 90% of the ids; return predictions for all examples."""
    examples_df, embedding = _load_cleaned_examples(spark, data_dir)
    examples_df = examples_df.withColumn("held_out", corpus.is_held_out("item_id"))
    with Scratch(spark, "forest") as scratch:
        training_set = tuning.TrainingSet.build(
            examples_df.filter(~col("held_out")), embedding, pin=scratch.pin
        )
        classifier = tuning.fit("forest", training_set, tuning.UNTUNED["forest"])
    classifier.save(spark, _resolve_output_folder(spark, models))
    scored_df = classify(embedding.embed(examples_df), {"forest": classifier})
    return scored_df.select(
        "item_id", "label", "held_out", col("forest_class").alias("prediction")
    )


def logreg_grid_search(
    spark: SparkSession, data_dir: str, *, models: str | None = None
) -> DataFrame:
    """Cross-validate the logistic regression's ``regParam`` and ``maxIter``; save the best model."""
    return _grid_search(
        spark, data_dir, models, "logreg", "reg_param double, max_iter int"
    )


def forest_grid_search(
    spark: SparkSession, data_dir: str, *, models: str | None = None
) -> DataFrame:
    """Cross-validate the random forest's tree count and maximum depth; save the best model."""
    return _grid_search(
        spark, data_dir, models, "forest", "num_trees int, max_depth int"
    )


def model_save_load(
    spark: SparkSession, data_dir: str, *, models: str | None = None
) -> DataFrame:
    """Fit three models, save them over a copy of the data folder's release, and reload them.
    Return each example's predictions before and after the round trip."""
    examples_df = read_phrase_examples(spark, data_dir)
    output_dir = _resolve_output_folder(spark, models)
    Release.load(spark, data_dir).publish(output_dir)
    fitted_release = training.fit_untuned(
        examples_df, Cleaner.load(spark, data_dir), tuning.UNTUNED
    )
    fitted_release.publish(output_dir)
    for stage, release in {
        "before": fitted_release,
        "after": Release.load(spark, output_dir),
    }.items():
        embedded_df = release.embed(examples_df).withColumn(
            f"vector_{stage}", col("vector")
        )
        examples_df = classify(embedded_df, release.classifiers).withColumnsRenamed(
            {f"{model}_class": f"{model}_{stage}" for model in release.classifiers}
        )
    same_vector = (col("vector_before") == col("vector_after")).alias("same_vector")
    prediction_cols = ["logreg_before", "logreg_after", "forest_before", "forest_after"]
    return examples_df.select("item_id", "label", *prediction_cols, same_vector)


def train_models(
    spark: SparkSession, data_dir: str, *, models: str | None = None
) -> DataFrame:
    """Run the full training job on the raw corpus files; return both models' predictions."""
    output_dir = _resolve_output_folder(spark, models)
    lines_df = tables.read(spark, data_dir, "corpus_lines")
    examples_df = training.load_corpus(lines_df, f"{output_dir}/quarantine")
    return training.train(
        examples_df, Cleaner.load(spark, data_dir), output_dir
    ).predictions


def train_with_settings(
    spark: SparkSession, data_dir: str, *, models: str | None = None
) -> DataFrame:
    """Train with a custom split, seed, vector size and minimum count, and score every example with
    the saved release. The output is deterministic across runs."""
    settings = training.TrainingSettings(
        train_share=0.8, seed=7, vector_size=32, min_count=3
    )
    examples_df = read_phrase_examples(spark, data_dir)
    cleaner = Cleaner.load(spark, data_dir)
    release = training.train(
        examples_df, cleaner, _resolve_output_folder(spark, models), settings
    ).release
    held_out = corpus.is_held_out("item_id", settings.train_share, settings.seed)
    embedded_df = release.embed(
        examples_df.select("item_id", "text", "label", held_out.alias("held_out"))
    )
    scored_df = classify(
        embedded_df.drop("terms").withColumn("features", col("vector")),
        release.classifiers,
    )
    return scored_df.withColumnRenamed("features", "vector")


def train_document_classifier(
    spark: SparkSession, data_dir: str, *, models: str | None = None
) -> DataFrame:
    """Run the training job on the corpus of long documents, which has binary quality labels."""
    settings = training.TrainingSettings(
        id_col="doc_id", label_col="quality", classes=2
    )
    documents_df, labels_df = (
        tables.read(spark, data_dir, name) for name in ("documents", "labels")
    )
    labels_df = corpus.filter_valid_labels(
        labels_df, settings.label_col, settings.classes
    )
    examples_df = corpus.join_labels(
        rebalance_partitions(documents_df), labels_df, settings.id_col
    )
    cleaner = Cleaner.load(spark, data_dir)
    return training.train(
        examples_df, cleaner, _resolve_output_folder(spark, models), settings
    ).predictions


def retrain_with_reviews(
    spark: SparkSession, data_dir: str, *, models: str | None = None
) -> DataFrame:
    """Retrain with the labelled messages, evaluate against the saved models on the last week of
    messages, and publish the new models if they score higher."""
    result = retraining.retrain(
        Release.load(spark, data_dir, ["logreg"]),
        *read_phrase_tables(spark, data_dir),
        tables.read(spark, data_dir, "messages"),
        tables.read(spark, data_dir, "message_labels"),
        _resolve_output_folder(spark, models),
    )
    return result.predictions.withColumn("promoted", lit(result.promoted))


def train_then_score(
    spark: SparkSession, data_dir: str, *, models: str | None = None
) -> DataFrame:
    """Run the ``train`` command, then ``score`` the message stream; return the prediction logs."""
    models = _resolve_output_folder(spark, models)
    logs_dir = new_work_folder(spark, "logs")
    app.run(spark, "train", "--tables", data_dir, "--models", models)
    app.run(
        spark,
        "score",
        "--tables",
        data_dir,
        "--models",
        models,
        "--output",
        logs_dir,
        "--drain",
    )
    logs_df = ScoringJob.under(spark, logs_dir).read()
    return logs_df.select("model", "message_id", "prediction")


def _load_cleaned_examples(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Embedding]:
    release = Release.load(spark, data_dir, models=[])
    terms = release.cleaner.terms().alias("terms")
    examples_df = read_phrase_examples(spark, data_dir).select(
        "item_id", "label", terms
    )
    return examples_df, release.embedding


def _resolve_output_folder(spark: SparkSession, models: str | None) -> str:
    output_dir = models or new_work_folder(spark, "models")
    logger.info("Saving in %s", output_dir)
    return output_dir


def _grid_search(
    spark: SparkSession,
    data_dir: str,
    models: str | None,
    model_name: str,
    params_schema: str,
) -> DataFrame:
    with Scratch(spark, "grid-search") as scratch:
        training_set = tuning.TrainingSet.build(
            *_load_cleaned_examples(spark, data_dir), pin=scratch.pin
        )
        result = tuning.tune(model_name, training_set)
    result.classifier.save(spark, _resolve_output_folder(spark, models))
    rows = [
        (*params.values(), f1, params == result.best) for params, f1 in result.scores
    ]
    return create_literal_df(
        spark, rows, f"{params_schema}, mean_f1 double, is_best boolean"
    )
