import random

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lit

from tests.support import timestamp_at, rows_of
from tonewatch.operators import corpus
from tonewatch.operators.agreement import daily_agreement
from tonewatch.operators.evaluation import class_metrics, confusion_counts, weighted_f1

PAIRS_SCHEMA = "label double, prediction double"


def test_never_predicted_class_contributes_zero_to_weighted_f1(spark):
    pairs = [(0.0, 0.0), (0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 0.0), (2.0, 1.0)]
    df = spark.createDataFrame(pairs, PAIRS_SCHEMA)
    assert weighted_f1(df).first() == pytest.approx((6, 3, 7 / 15))
    assert rows_of(class_metrics(df))[2] == (2.0, 1, 0, 0, 0.0, 0.0, 0.0)


def test_weighted_f1_matches_spark_ml_for_raw_and_aggregated_input(spark):
    rng = random.Random(5)
    pairs = [(float(rng.randrange(4)), float(rng.randrange(1, 6))) for _ in range(500)]
    df = spark.createDataFrame(pairs, PAIRS_SCHEMA)
    expected = pytest.approx(
        MulticlassClassificationEvaluator(metricName="f1").evaluate(df)
    )
    assert weighted_f1(df).first().f1 == expected
    assert weighted_f1(confusion_counts(df), weight="examples").first().f1 == expected


def test_kappa_is_null_only_when_chance_agreement_is_one(spark):
    rows = [(timestamp_at(), 1.0, 1.0)] * 2 + [
        (timestamp_at(days=1), 0.0, 0.0),
        (timestamp_at(days=1), 2.0, 2.0),
    ]
    df = spark.createDataFrame(
        [*rows, (timestamp_at(days=2), 0.0, 1.0)], ["logged_at", "a", "b"]
    )
    metrics = [row[1:] for row in rows_of(daily_agreement(df, "a", "b"))]
    assert metrics == [(2, 1.0, None), (2, 1.0, 1.0), (1, 0.0, 0.0)]


def test_holdout_split_is_ten_percent_and_independent_of_partitioning(spark):
    def collect_holdout_ids(df, **options):
        return {
            row.id for row in df.filter(corpus.is_held_out("id", **options)).collect()
        }

    ids_df = spark.range(10_000)
    holdout_ids = collect_holdout_ids(ids_df)
    assert 900 < len(holdout_ids) < 1100
    assert 400 < sum(item_id < 5000 for item_id in holdout_ids) < 600
    assert collect_holdout_ids(ids_df.orderBy(desc("id")).repartition(7)) == holdout_ids
    assert len(collect_holdout_ids(ids_df, seed=1) & holdout_ids) < 200


def test_counted_examples_avoid_many_to_many_join_explosion(spark):
    texts_df = spark.range(1000).select(lit(1).alias("item_id"))
    counted_df = corpus.build_counted_examples(
        texts_df, texts_df.withColumn("label", lit(2.0))
    )
    assert counted_df.agg(count("*"), F.sum("copies")).first() == (1000, 1_000_000)
