import subprocess
import sys
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col, concat, lit

from tests.support import assert_same_rows, data_dir, rows_of
from tonewatch import app
from tonewatch.jobs.importing import SparkMlModels
from tonewatch.models.classifiers import ForestModel, LogisticModel, classify
from tonewatch.models.release import MissingModelError, Release
from tonewatch.plans.inputs import read_phrase_examples
from tonewatch.sources import tables


def make_leaf_node(*counts):
    return {
        "feature": -1,
        "threshold": 0.0,
        "left_node": -1,
        "right_node": -1,
        "counts": counts,
    }


def forest(*trees):
    return ForestModel(pa.table({"tree_id": range(len(trees)), "nodes": list(trees)}))


def predict(spark, classifier, *vectors):
    df = spark.createDataFrame(
        [(vector,) for vector in vectors], "vector array<double>"
    )
    return [
        tuple(row)
        for row in classify(df, {"m": classifier}, probabilities=True).collect()
    ]


def test_forest_averages_probabilities_instead_of_majority_voting(spark):
    model = forest(
        [make_leaf_node(6.0, 4.0)],
        [make_leaf_node(3.0, 2.0)],
        [make_leaf_node(0.0, 1.0)],
    )
    assert predict(spark, model, [0.0]) == [(1.0, pytest.approx([0.4, 0.6]))]


def test_value_equal_to_threshold_takes_left_branch(spark):
    root = {
        "feature": 1,
        "threshold": 0.5,
        "left_node": 2,
        "right_node": 1,
        "counts": [],
    }
    model = forest([root, make_leaf_node(0.0, 1.0), make_leaf_node(1.0, 0.0)])
    assert [row[0] for row in predict(spark, model, [9.0, 0.5], [0.0, 0.5001])] == [
        0.0,
        1.0,
    ]


def test_ties_resolve_to_lowest_class_and_large_logits_do_not_overflow(spark):
    weights = {
        "label": [0, 1, 2],
        "intercept": [-1.0, 0.0, 0.0],
        "weights": [[0.0], [1.0], [1.0]],
    }
    assert predict(spark, LogisticModel(pa.table(weights)), [1e6]) == [
        (1.0, [0.0, 0.5, 0.5])
    ]
    assert predict(spark, forest([make_leaf_node(0.0, 2.0, 2.0)]), [0.0]) == [
        (1.0, [0.0, 0.5, 0.5])
    ]


def test_predictors_unpickle_without_importing_tonewatch(release, tmp_path):
    pickled = cloudpickle.dumps(
        [model.predictor() for model in release.classifiers.values()]
    )
    script = "import pickle, sys; pickle.load(sys.stdin.buffer); exit('tonewatch' in sys.modules)"
    subprocess.run(
        [sys.executable, "-c", script], input=pickled, cwd=tmp_path, check=True
    )


def test_identical_texts_get_identical_probabilities(spark, release):
    texts_df = spark.range(5000).select(
        concat(lit("a dull film "), col("id") % 7).alias("text")
    )
    assert release.score(texts_df, probabilities=True).distinct().count() == 7


@pytest.mark.parametrize("family", ["multinomial", "binomial"])
def test_imported_spark_ml_models_produce_same_scores(spark, release, tmp_path, family):
    examples_df = read_phrase_examples(spark, data_dir("sf0.001"))
    if family == "binomial":
        examples_df = examples_df.filter("label < 2")
    transformed_df = release.cleaner.clean(examples_df)
    output_params = ("predictionCol", "rawPredictionCol", "probabilityCol")
    stages = [
        Word2Vec(
            inputCol="terms", outputCol="features", vectorSize=8, minCount=2, seed=1
        ),
        LogisticRegression(
            family=family, maxIter=10, **{name: f"a_{name}" for name in output_params}
        ),
        RandomForestClassifier(
            numTrees=3, seed=1, **{name: f"b_{name}" for name in output_params}
        ),
    ]
    cli_args = []
    for name, model in zip(
        ("word2vec", "logreg", "forest"),
        Pipeline(stages=stages).fit(transformed_df).stages,
        strict=True,
    ):
        model.save(str(tmp_path / name))
        cli_args += [f"--{name}", str(tmp_path / name)]
        transformed_df = (
            type(model).load(str(tmp_path / name)).transform(transformed_df)
        )

    app.run(spark, "import", *cli_args, "--models", str(tmp_path / "models"))

    scored_df = Release.load(spark, str(tmp_path / "models")).score(
        examples_df, probabilities=True
    )
    expected_df = transformed_df.select(
        *examples_df.columns,
        "a_predictionCol",
        vector_to_array("a_probabilityCol").alias("a"),
        "b_predictionCol",
        vector_to_array("b_probabilityCol").alias("b"),
    )
    assert_same_rows(rows_of(scored_df), rows_of(expected_df))

    saved_models = SparkMlModels(*cli_args[1::2])
    assert saved_models.class_changes(
        Release.load(spark, str(tmp_path / "models")), examples_df
    ) == {"logreg": 0, "forest": 0}
    with pytest.raises(MissingModelError, match="Word2VecModel"):
        replace(saved_models, word2vec=str(tmp_path / "none")).to_release(
            spark, release.cleaner
        )
    with pytest.raises(ValueError, match="not a LogisticRegressionModel"):
        replace(saved_models, logreg=saved_models.forest).to_release(
            spark, release.cleaner
        )
    release.embedding.vectors.write.mode("overwrite").parquet(
        f"{saved_models.word2vec}/data"
    )
    with pytest.raises(
        ValueError, match="gives 50 features, but the regression takes 8"
    ):
        saved_models.to_release(spark, release.cleaner)


def test_loads_latest_complete_release_and_retains_older_releases(
    spark, release, tmp_path
):
    weights_table = release.classifiers["logreg"].table
    biased_model = LogisticModel(
        weights_table.set_column(1, "intercept", pa.array(np.array([50.0, 0, 0])))
    )
    assert release.publish(str(tmp_path)).number == 1
    assert (
        replace(release, classifiers={"logreg": biased_model})
        .publish(str(tmp_path))
        .number
        == 2
    )
    (tmp_path / "_pending-cut-off" / "word_vectors.parquet").mkdir(parents=True)
    phrases_df = tables.read(spark, data_dir("sf0.001"), "phrases")

    latest_release = Release.load(spark, str(tmp_path), ["logreg"])
    assert latest_release.number == 2
    assert rows_of(
        latest_release.score(phrases_df).select("logreg_class").distinct()
    ) == [(0.0,)]
    first_release = Release.load(spark, str(tmp_path / "release=1"))
    assert first_release.number == 1
    assert rows_of(first_release.score(phrases_df, probabilities=True)) == rows_of(
        release.score(phrases_df, probabilities=True)
    )
    with pytest.raises(MissingModelError, match="forest_trees"):
        Release.load(spark, str(tmp_path))


def test_read_small_table_enforces_row_limit(spark):
    with pytest.raises(ValueError, match="more than 100 rows"):
        tables.read_small_table(spark, data_dir("sf0.001"), "stop_words", 100)
