"""Tests that compare approximate queries against exact, brute-force results."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, floor, lit, sqrt, when

from tests.support import rows_of, weighted_f1
from tonewatch.operators.words import estimate_frequent_words
from tonewatch.plans import logs, quality, words
from tonewatch.plans.inputs import read_prediction_logs
from tonewatch.sources import tables


def collect_messages(spark, input_dir):
    messages_df = tables.read(spark, input_dir, "messages")
    return rows_of(messages_df.select("message_id", "received_at", "text"))


def tokenize_words(text):
    return re.findall(r"\w+", text or "", re.ASCII)


def assert_finds_frequent_words(actual, exact_counts):
    total = exact_counts.total()
    estimates = {word: estimate for word, estimate, _ in actual}
    assert {row[2] for row in actual} <= {total}
    assert {
        word for word, count in exact_counts.items() if count >= 0.001 * total
    } <= set(estimates)
    for word, estimate in estimates.items():
        assert exact_counts[word] >= 0.0005 * total
        assert abs(estimate - exact_counts[word]) <= 0.00025 * total


@pytest.mark.parametrize(
    "adaptive", ["true", "false"], ids=["coalesced", "empty_partitions"]
)
def test_frequent_words(spark, any_dir, configure, adaptive):
    configure("spark.sql.adaptive.enabled", adaptive)
    exact_counts = Counter(
        word
        for *_, text in collect_messages(spark, any_dir)
        for word in tokenize_words(text)
    )
    assert_finds_frequent_words(
        rows_of(words.approx_frequent_words(spark, any_dir)), exact_counts
    )


def test_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark):
    id_col = col("id")
    word_id = when(id_col % 2 == 0, id_col).otherwise(-floor(sqrt(id_col)))
    text_col = concat_ws(
        "_", lit("w"), (word_id < 0).cast("int"), F.abs(word_id)
    ).alias("text")
    texts_df = spark.range(600_000, numPartitions=3).select(text_col)
    exact_counts = Counter(texts_df.toArrow()["text"].to_pylist())
    actual = rows_of(estimate_frequent_words(texts_df))
    assert len(exact_counts) > 300_000 and actual
    assert_finds_frequent_words(actual, exact_counts)


def test_vocabulary_growth(spark, any_dir):
    words_by_day = defaultdict(list)
    for _, received_at, text in collect_messages(spark, any_dir):
        words_by_day[received_at.date()] += tokenize_words(text)

    actual = rows_of(words.approx_vocabulary_growth(spark, any_dir))
    vocabulary = set()
    assert [row[0] for row in actual] == sorted(words_by_day)
    for day, occurrences, daily_distinct, cumulative_distinct in actual:
        vocabulary.update(words_by_day[day])
        assert occurrences == len(words_by_day[day])
        assert daily_distinct == pytest.approx(len(set(words_by_day[day])), rel=0.04)
        assert cumulative_distinct == pytest.approx(len(vocabulary), rel=0.04)


def test_latency_quantiles(spark, any_dir):
    received_at = {
        message_id: timestamp
        for message_id, timestamp, _ in collect_messages(spark, any_dir)
    }
    latencies = defaultdict(list)
    for model, log_df in read_prediction_logs(spark, any_dir).items():
        first_logged_at = dict(
            reversed(rows_of(log_df.select("message_id", "logged_at")))
        )
        for message_id in first_logged_at.keys() & received_at.keys():
            latency = first_logged_at[message_id] - received_at[message_id]
            latencies[model, received_at[message_id].date()].append(
                latency.total_seconds()
            )

    actual = rows_of(logs.scoring_latency_quantiles(spark, any_dir))
    assert [row[:2] for row in actual] == sorted(latencies)
    for model, day, count, *estimates, max_latency in actual:
        exact = np.array(latencies[model, day])
        assert (count, max_latency) == (len(exact), exact.max())
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            assert (exact < estimate).mean() <= quantile + 0.001
            assert (exact <= estimate).mean() >= quantile - 0.001


def test_f1_difference_interval_matches_message_level_bootstrap(spark, any_dir):
    labels_df = tables.read(spark, any_dir, "message_labels").filter(
        "label IN (0, 1, 2)"
    )
    labelled_df = logs.join_model_outputs(spark, any_dir).join(labels_df, "message_id")
    rows = rows_of(labelled_df.select("label", "logreg_class", "forest_class"))

    actual = rows_of(quality.f1_difference_interval(spark, any_dir))
    assert actual == rows_of(quality.f1_difference_interval(spark, any_dir))
    if not rows:
        assert actual == []
        return

    def compute_f1_scores(sample):
        return [
            weighted_f1([(row[0], row[model_index]) for row in sample])
            for model_index in (1, 2)
        ]

    resamples = np.random.default_rng(0).integers(len(rows), size=(3000, len(rows)))
    differences = [
        np.subtract(*compute_f1_scores([rows[index] for index in indices]))
        for indices in resamples
    ]
    low, high = np.quantile(differences, [0.025, 0.975])
    ((count, *f1_scores, actual_low, actual_high),) = actual
    assert (count, *f1_scores) == pytest.approx((len(rows), *compute_f1_scores(rows)))
    assert (actual_low, actual_high) == pytest.approx(
        (low, high), abs=0.08 * (high - low)
    )
