"""Tests for exporting a release in Spark ML format and reading saved models of any size."""

import json
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.ml.classification import (
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.ml.feature import Word2VecModel
from pyspark.ml.functions import vector_to_array

from tests.support import assert_same_rows, data_dir, read_data_files, rows_of
from tests.test_release import forest, make_leaf_node
from tonewatch import app
from tonewatch.jobs import importing
from tonewatch.jobs.exporting import TERMS_COL, export_release
from tonewatch.jobs.importing import SparkMlModels
from tonewatch.models.classifiers import LogisticModel
from tonewatch.models.embedding import Embedding
from tonewatch.models.release import Release
from tonewatch.sources import tables


@pytest.fixture(scope="module")
def exported(release, tmp_path_factory):
    model_paths = SparkMlModels.under(str(tmp_path_factory.mktemp("exported")))
    export_release(release, model_paths)
    return model_paths


@pytest.fixture
def messages(spark):
    return tables.read(spark, data_dir("sf0.001"), "messages")


@pytest.fixture
def tiny_release(spark, release):
    """Build a release with two embedding dimensions and four classes.

    The first tree lists some children before their parent and has an unreachable node.
    """

    def make_split_node(feature, left, right):
        return {
            **make_leaf_node(),
            "feature": feature,
            "left_node": left,
            "right_node": right,
        }

    word_vectors = [("", [1.0, -1.0]), ("Up", [1.0, 1.0]), ("up_", [-1.0, 0.1])]
    weights = {
        "label": range(4),
        "intercept": [0.0, 0.1, 0.2, 0.3],
        "weights": [[1.0, 2.0], [3.0, -4.0], [-5.0, 0.0], [0.0, 0.0]],
    }
    leaves = [
        make_leaf_node(1.0, 0, 0, 3.0),
        make_leaf_node(0, 2.0, 0, 0),
        make_leaf_node(9.0, 0, 0, 0),
        make_leaf_node(0, 0, 5.0, 1.0),
    ]
    forest_model = forest(
        [make_split_node(0, 4, 5), *leaves, make_split_node(1, 2, 1)],
        [make_leaf_node(1.0, 1.0, 1.0, 1.0)],
    )
    embedding = Embedding(
        spark.createDataFrame(word_vectors, tables.SCHEMAS["word_vectors"])
    )
    classifiers = {"logreg": LogisticModel(pa.table(weights)), "forest": forest_model}
    return Release(
        replace(release.cleaner, stop_words=frozenset()), embedding, classifiers
    )


def assert_scores_match_spark_ml(release, model_paths, df):
    scored_df = release.score(df.select("text"), probabilities=True)
    cleaned_df = df.select("text", release.cleaner.terms().alias(TERMS_COL))
    features_df = Word2VecModel.load(model_paths.word2vec).transform(cleaned_df)
    spark_ml_models = {
        "logreg": LogisticRegressionModel.load(model_paths.logreg),
        "forest": RandomForestClassificationModel.load(model_paths.forest),
    }
    for name, model in spark_ml_models.items():
        probabilities = vector_to_array("probability")
        actual_df = model.transform(features_df).select(
            "text", "prediction", probabilities
        )
        expected_df = scored_df.select("text", f"{name}_class", f"{name}_probabilities")
        assert_same_rows(rows_of(actual_df), rows_of(expected_df))


def test_exported_models_load_in_spark_ml_with_matching_scores(
    release, exported, messages
):
    assert_scores_match_spark_ml(release, exported, messages)


def test_export_overwrites_previous_export_with_different_dimensions(
    spark, release, tiny_release, tmp_path
):
    models_dir = tmp_path / "models"
    output_dir = tmp_path / "output"
    release.publish(str(models_dir))
    published_files = read_data_files(models_dir)
    app.run(spark, "export", "--models", str(models_dir), "--output", str(output_dir))
    assert read_data_files(models_dir) == published_files

    model_paths = SparkMlModels.under(str(output_dir))
    texts_df = spark.createDataFrame(
        [(None,), ("Up",), ("up_ up",), ("Up up_ up_",)], "text string"
    )
    assert export_release(tiny_release, model_paths, texts_df) == {
        "logreg": 0,
        "forest": 0,
    }
    assert_scores_match_spark_ml(tiny_release, model_paths, texts_df)
    assert [path.name for path in output_dir.glob("*/metadata/part-*")] == [
        "part-00000"
    ] * 3
    metadata = json.loads(
        Path(model_paths.forest, "metadata", "part-00000").read_text()
    )
    assert (metadata["numFeatures"], metadata["numClasses"], metadata["numTrees"]) == (
        2,
        4,
        2,
    )
    nodes_df = (
        spark.read.parquet(f"{model_paths.forest}/data")
        .filter("treeID = 0")
        .select("nodeData.*")
    )
    assert rows_of(
        nodes_df.select("id", "leftChild", "rightChild", "impurityStats")
    ) == [
        (0, 1, 2, [1, 2, 5, 4]),
        (1, -1, -1, [0, 0, 5, 1]),
        (2, 3, 4, [1, 2, 0, 3]),
        (3, -1, -1, [0, 2, 0, 0]),
        (4, -1, -1, [1, 0, 0, 3]),
    ]


def test_class_changes_falls_back_to_join_for_oversized_embedding(
    release, exported, messages, monkeypatch
):
    swapped = dict(
        zip(release.classifiers, reversed(release.classifiers.values()), strict=True)
    )
    modified_release = replace(
        release, classifiers={**release.classifiers, "logreg": swapped["logreg"]}
    )
    disagreement_count = (
        release.score(messages).filter("logreg_class != forest_class").count()
    )
    assert exported.class_changes(modified_release, messages) == {
        "logreg": disagreement_count,
        "forest": 0,
    }

    monkeypatch.setattr(Word2VecModel, "load", None)
    monkeypatch.setattr(importing, "USES_PER_TASK", 10)
    oversized_models = replace(exported, max_embedding_bytes=100_000)
    assert oversized_models.class_changes(modified_release, messages) == {
        "logreg": disagreement_count,
        "forest": 0,
    }
    assert disagreement_count > 0


def test_import_rejects_forest_exceeding_max_nodes(
    spark, release, exported, monkeypatch
):
    monkeypatch.setattr(importing, "MAX_NODES", 100)
    with pytest.raises(ValueError, match="100 nodes at most"):
        exported.to_release(spark, release.cleaner)
