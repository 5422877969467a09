import math
import time
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tests.support import timestamp_at, data_dir, rows_of, weighted_f1
from tonewatch.models.embedding import Embedding
from tonewatch.operators.evaluation import f1_difference_interval
from tonewatch.plans import corpus as corpus_plans
from tonewatch.plans import training as plans
from tonewatch.plans.inputs import read_phrase_examples
from tonewatch.sources import tables
from tonewatch.storage import Scratch

SAMPLE_DATA_DIR = data_dir("sf0.01")
# One phrase per class. The words are made up so they are out of vocabulary for the saved models.
PHRASES = ["zeb zeg zep zet", "mub mug mup mut", "vib vig vip vit"]
SMALL_GRIDS = {
    "logreg": {"regParam": (0.01,), "maxIter": (20,)},
    "forest": {"numTrees": (3,)},
}


def create_separable_df(spark, ids=range(300)):
    rows = [
        (item_id, " ".join([PHRASES[item_id % 3]] * 10), float(item_id % 3))
        for item_id in ids
    ]
    return spark.createDataFrame(rows, "item_id bigint, text string, label double")


def held_out_f1(rows, prediction_col):
    return weighted_f1(
        [(row.label, row[prediction_col]) for row in rows if row.held_out]
    )


@pytest.mark.parametrize("folder", ["sample", "awkward"])
def test_logistic_regression_minimises_regularised_loss(
    spark, release, awkward_dir, folder
):
    folder = SAMPLE_DATA_DIR if folder == "sample" else awkward_dir
    embedded_df = release.embed(read_phrase_examples(spark, folder))
    examples = rows_of(embedded_df.select("item_id", "label", "vector"))
    vectors = np.array([row[2] for row in examples])
    scaled = (vectors - vectors.mean(axis=0)) / vectors.std(axis=0, ddof=1)
    design = np.column_stack([scaled, np.ones(len(scaled))])
    targets = np.eye(3)[[int(row[1]) for row in examples]]
    penalty = np.append(np.full(50, 0.01), 0.0)

    # Compute a reference solution with Newton's method, independent of the optimiser under test.
    weights = np.zeros((3, 51))
    for _ in range(25):
        exp_logits = np.exp(design @ weights.T)
        probs = exp_logits / exp_logits.sum(axis=1, keepdims=True)
        gradient = (probs - targets).T @ design / len(design) + penalty * weights
        softmax_jacobian = probs[:, :, None] * (np.eye(3) - probs[:, None, :])
        hessian = np.einsum(
            "nab,ni,nj->aibj", softmax_jacobian, design, design, optimize=True
        ) / len(design)
        hessian = hessian.reshape(153, 153) + np.diag(np.tile(penalty, 3))
        weights -= np.linalg.lstsq(hessian, gradient.ravel())[0].reshape(3, 51)

    expected = sorted(
        (*row[:2], *row_probs) for row, row_probs in zip(examples, probs, strict=True)
    )
    actual = sorted(rows_of(plans.logreg_fit(spark, folder)))
    np.testing.assert_allclose(actual, expected, atol=2e-5)


def test_forest_meets_held_out_f1_threshold_and_is_deterministic(spark):
    predictions_df = plans.forest_fit(spark, SAMPLE_DATA_DIR)
    rows = predictions_df.collect()
    assert len(rows) == read_phrase_examples(spark, SAMPLE_DATA_DIR).count()
    assert 0.07 < np.mean([row.held_out for row in rows]) < 0.13
    assert held_out_f1(rows, "prediction") > 0.75
    assert rows_of(plans.forest_fit(spark, SAMPLE_DATA_DIR)) == rows_of(predictions_df)


@pytest.mark.parametrize(
    ("query", "settings"),
    [
        (
            plans.logreg_grid_search,
            [(p, n) for p in (0.0, 0.01, 0.1) for n in (50, 100)],
        ),
        (
            plans.forest_grid_search,
            [(trees, depth) for trees in (5, 10) for depth in (5, 10)],
        ),
    ],
    ids=["logreg", "forest"],
)
def test_grid_search_flags_first_best_hyperparameters(spark, query, settings):
    rows = rows_of(query(spark, SAMPLE_DATA_DIR))
    assert [row[:2] for row in rows] == settings
    assert all(0.75 < row[2] < 0.9 for row in rows)
    assert [row for row in rows if row[3]] == [max(rows, key=lambda row: row[2])]


def test_word2vec_fit_overwrites_saved_embedding(spark, release, tmp_path):
    release.embedding.save(str(tmp_path))
    vectors_df = plans.word2vec_fit(spark, data_dir("sf0.001"), models=str(tmp_path))
    assert rows_of(Embedding.load(spark, str(tmp_path)).vectors) == rows_of(
        vectors_df.drop("count")
    )


def test_save_load_round_trip_preserves_predictions(spark, tmp_path):
    rows = plans.model_save_load(spark, SAMPLE_DATA_DIR, models=str(tmp_path)).collect()
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "release=1",
        "release=2",
    ]
    assert len(rows) == read_phrase_examples(spark, SAMPLE_DATA_DIR).count()
    assert all(row.same_vector for row in rows)
    for model in ("logreg", "forest"):
        assert all(row[f"{model}_before"] == row[f"{model}_after"] for row in rows)
        assert weighted_f1([(row.label, row[f"{model}_after"]) for row in rows]) > 0.65


def test_training_job_on_raw_corpus_files(spark):
    rows = plans.train_models(spark, SAMPLE_DATA_DIR).collect()
    corpus_df = corpus_plans.load_training_files(spark, SAMPLE_DATA_DIR).select(
        "item_id", "label"
    )
    assert sorted(row[:2] for row in rows) == rows_of(corpus_df)
    splits_by_item = defaultdict(set)
    for row in rows:
        splits_by_item[row.item_id].add(row.held_out)
    assert all(len(splits) == 1 for splits in splits_by_item.values())
    assert 0.07 < np.mean([row.held_out for row in rows]) < 0.13
    assert (
        min(held_out_f1(rows, "logreg_class"), held_out_f1(rows, "forest_class")) > 0.6
    )


def test_document_classifiers_beat_majority_baseline_on_imbalanced_classes(spark):
    rows = plans.train_document_classifier(spark, data_dir("sf0.1")).collect()
    baseline_f1 = weighted_f1([(row.label, 1.0) for row in rows if row.held_out])
    assert (
        min(held_out_f1(rows, "logreg_class"), held_out_f1(rows, "forest_class"))
        > baseline_f1
    )


def test_retraining_is_evaluated_on_last_week_of_labelled_messages(spark):
    rows = plans.retrain_with_reviews(spark, SAMPLE_DATA_DIR).collect()
    messages_df = tables.read(spark, SAMPLE_DATA_DIR, "messages")
    cutoff = messages_df.agg(F.max("received_at") - expr("INTERVAL 168 HOURS")).first()[
        0
    ]
    labels_df = tables.read(spark, SAMPLE_DATA_DIR, "message_labels").filter(
        "label IN (0, 1, 2)"
    )
    expected_df = labels_df.join(
        messages_df.filter(col("received_at") > cutoff), "message_id", "left_semi"
    )
    assert sorted(row[:2] for row in rows) == rows_of(expected_df)

    old_f1 = weighted_f1([(row.label, row.old_class) for row in rows])
    new_f1 = weighted_f1([(row.label, row.new_class) for row in rows])
    assert new_f1 > 0.6
    assert {row.promoted for row in rows} == {new_f1 > old_f1}
