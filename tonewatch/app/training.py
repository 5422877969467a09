"""CLI subcommands for training, importing and exporting model releases."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from tonewatch.app.options import MODELS_HELP, add_subcommand
from tonewatch.jobs import exporting, importing, retraining, training
from tonewatch.models.release import Release
from tonewatch.operators import corpus
from tonewatch.operators.cleaning import Cleaner
from tonewatch.sources import tables
from tonewatch.sources.corpus_files import read_corpus_lines, read_delimited
from tonewatch.storage import Scratch

# Training settings exposed as CLI options, mapped to their help text.
SETTINGS_HELP = {
    "classes": "labels run from 0 to this less one",
    "train_share": "share of the ids that are not held out",
    "seed": "governs the split, the embedding, the folds and the forest",
    "vector_size": "numbers per word",
    "min_count": "occurrences that a term needs to get a vector",
    "shards": "least number of tasks that train the embedding side by side",
}


def add_modes(subparsers) -> None:
    mode = add_subcommand(subparsers, "train", train)
    source_group = mode.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--corpus", help="folder of phrase and label files to check and load"
    )
    source_group.add_argument(
        "--tables", help="data folder with phrases, phrase_labels and stop_words"
    )
    metavars = ("TEXTS", "LABELS")
    source_group.add_argument(
        "--delimited", nargs=2, metavar=metavars, help="pipe-delimited, with headers"
    )
    source_group.add_argument(
        "--parquet", nargs=2, metavar=metavars, help="any two Parquet tables"
    )
    for column, default in {"id": "item_id", "text": "text", "label": "label"}.items():
        mode.add_argument(
            f"--{column}-col", default=default, help="for --delimited and --parquet"
        )
    mode.add_argument("--models", required=True, help=MODELS_HELP)
    for name, help_text in SETTINGS_HELP.items():
        default = getattr(training.TrainingSettings, name)
        mode.add_argument(
            f"--{name.replace('_', '-')}",
            type=type(default),
            default=default,
            help=help_text,
        )
    mode.add_argument(
        "--any-script", action="store_true", help="keep non-ASCII words, fold case"
    )

    mode = add_subcommand(subparsers, "retrain", retrain)
    mode.add_argument(
        "--tables", required=True, help="data folder with the corpus and messages"
    )
    mode.add_argument("--models", required=True, help=MODELS_HELP)

    mode = add_subcommand(subparsers, "import", import_models)
    for name in ("word2vec", "logreg", "forest"):
        mode.add_argument(
            f"--{name}", required=True, help="folder of the saved Spark ML model"
        )
    mode.add_argument(
        "--tables", help="data folder on whose messages to compare old and new classes"
    )
    mode.add_argument("--models", required=True, help=MODELS_HELP)

    mode = add_subcommand(subparsers, "export", export_models)
    mode.add_argument("--models", required=True, help=MODELS_HELP)
    mode.add_argument(
        "--output", required=True, help="folder whose three models are replaced"
    )
    mode.add_argument(
        "--tables", help="data folder on whose messages to compare the classes"
    )


def train(spark: SparkSession, arguments: Namespace) -> None:
    """Fit, tune, publish and evaluate an embedding and both classifiers."""
    columns = arguments.id_col, arguments.text_col, arguments.label_col
    settings = training.TrainingSettings(
        *columns, **{name: getattr(arguments, name) for name in SETTINGS_HELP}
    )
    cleaner = (
        Cleaner.load(spark, arguments.tables) if arguments.tables else Cleaner.english()
    )
    if arguments.any_script:
        cleaner = cleaner.for_any_script()
    with Scratch(spark, "corpus") as scratch:
        if arguments.corpus:
            lines_df = read_corpus_lines(spark, arguments.corpus)
            quarantine_path = f"{arguments.models}/quarantine"
            examples_df = training.load_corpus(
                lines_df, quarantine_path, settings.classes, scratch.store
            )
        else:
            texts_df, labels_df = _read_texts_and_labels(spark, arguments)
            examples_df = corpus.join_labels(
                texts_df.select(settings.id_col, settings.text_col),
                corpus.filter_valid_labels(
                    labels_df, settings.label_col, settings.classes
                ),
                settings.id_col,
            )
        training.train(examples_df, cleaner, arguments.models, settings)


def retrain(spark: SparkSession, arguments: Namespace) -> None:
    """Retrain with labelled messages added and publish if it outperforms the latest release."""
    table_names = ("phrases", "phrase_labels", "messages", "message_labels")
    input_dfs = (tables.read(spark, arguments.tables, name) for name in table_names)
    retraining.retrain(
        Release.load(spark, arguments.models), *input_dfs, arguments.models
    )


def import_models(spark: SparkSession, arguments: Namespace) -> None:
    """Import three saved Spark ML models and publish them as a release."""
    models = importing.SparkMlModels(
        arguments.word2vec, arguments.logreg, arguments.forest
    )
    texts_df = (
        tables.read(spark, arguments.tables, "messages") if arguments.tables else None
    )
    importing.import_release(
        spark, models, Cleaner.english(), arguments.models, texts_df
    )


def export_models(spark: SparkSession, arguments: Namespace) -> None:
    """Export the latest release as three Spark ML models."""
    models = importing.SparkMlModels.under(arguments.output)
    texts_df = (
        tables.read(spark, arguments.tables, "messages") if arguments.tables else None
    )
    exporting.export_release(Release.load(spark, arguments.models), models, texts_df)


def _read_texts_and_labels(
    spark: SparkSession, arguments: Namespace
) -> list[DataFrame]:
    if arguments.delimited:
        return [read_delimited(spark, path) for path in arguments.delimited]
    if arguments.parquet:
        return [spark.read.parquet(path) for path in arguments.parquet]
    return [
        tables.read(spark, arguments.tables, name)
        for name in ("phrases", "phrase_labels")
    ]
