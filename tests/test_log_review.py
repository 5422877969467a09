"""Tests for the scoring log review: metrics on edge-case rows and the number of records read."""

import pytest

from tests.support import timestamp_at, rows_of, count_input_records
from tonewatch.jobs import log_review
from tonewatch.operators.logs import MODELS
from tonewatch.session import create_literal_df
from tonewatch.sources import tables
from tonewatch.sources.prediction_logs import CSV_SCHEMA
from tonewatch.streaming.scoring import ScoringJob

MESSAGES_SCHEMA = "message_id bigint, received_at timestamp, text string"
LABELS = tables.SCHEMAS["message_labels"]
# Synthetic text that both models classify as positive.
POSITIVE_TEXT = "great great great lovely superb"


@pytest.fixture
def job(spark, tmp_path):
    return ScoringJob(spark, str(tmp_path / "job"))


def append(job, model, batch_id, *entries):
    rows = [
        (timestamp_at(minutes=batch_id), message_id, None, prediction, 1)
        for message_id, prediction in entries
    ]
    job.log(model).table(job.spark).append(
        create_literal_df(job.spark, rows, CSV_SCHEMA), batch_id
    )


def run_review(job, release, messages, labels=()):
    input_dfs = create_literal_df(
        job.spark, messages, MESSAGES_SCHEMA
    ), create_literal_df(job.spark, labels, LABELS)
    return rows_of(log_review.review(job, *input_dfs, release))


def test_review_handles_null_duplicate_replayed_and_backfilled_rows(job, release):
    append(job, "logreg", 0, (1, 0.0), (1, 0.0), (None, 0.0))
    append(job, "logreg", 1, (1, 1.0), (2, 0.0))
    append(job, "logreg", -1, (2, 1.0), (3, 0.0))
    append(job, "forest", 0)
    timestamped_messages = [
        (message_id, timestamp_at(days=message_id), POSITIVE_TEXT)
        for message_id in (1, 2, 3, 4, 4)
    ]
    messages = [
        *timestamped_messages,
        (5, None, POSITIVE_TEXT),
        (None, timestamp_at(days=9), POSITIVE_TEXT),
    ]
    labels = [(1, 1.0), (2, None), (3, 7.0), (None, 2.0)]

    assert run_review(job, release, messages, labels) == [
        ("forest", 0, 0, 6, 0, 0, 6, 1, 0.0),
        ("logreg", 5, 2, 5, 2, 1, 3, 1, 1.0),
    ]


@pytest.mark.parametrize("merged", [False, True])
def test_batch_appended_during_review_is_counted_once(
    job, release, monkeypatch, merged
):
    def append_next_batch(_message, model, _gaps):
        append(job, model, 1, (2, 1.0))
        if merged:
            job.log(model).table(job.spark).compact()

    for model in MODELS:
        append(job, model, 0, (1, 0.0))
    monkeypatch.setattr(log_review.logger, "warning", append_next_batch)

    summary = run_review(
        job,
        release,
        [(message_id, timestamp_at(), POSITIVE_TEXT) for message_id in (1, 2, 3)],
    )
    assert summary == [(model, 2, 2, 1, 1, 1, 1, 0, None) for model in sorted(MODELS)]


def test_review_scans_each_log_once_and_leaves_nothing_cached(spark, job, release):
    for model in MODELS:
        append(job, model, 0, *((message_id, 0.0) for message_id in range(5_000)))
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())

    records_read = count_input_records(
        spark,
        lambda: run_review(
            job, release, [(1, timestamp_at(), None), (-1, timestamp_at(), None)]
        ),
    )
    assert 10_000 <= records_read < 11_000
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_backfill_scans_messages_once_for_both_logs(spark, tmp_path, job, release):
    archived_messages = [
        (message_id, timestamp_at(), None) for message_id in range(1_000)
    ]
    create_literal_df(spark, archived_messages, MESSAGES_SCHEMA).write.parquet(
        str(tmp_path / "messages")
    )
    messages_df = spark.read.parquet(str(tmp_path / "messages"))
    for missing_id, model in enumerate(MODELS):
        append(
            job,
            model,
            0,
            *(
                (message_id, 0.0)
                for message_id in range(1_000)
                if message_id != missing_id
            ),
        )

    for _ in range(2):
        assert (
            count_input_records(
                spark, lambda: log_review.backfill(job, messages_df, release)
            )
            < 3_100
        )
        backfilled_df = (
            job.read().filter("batch < 0").select("model", "message_id", "text")
        )
        assert rows_of(backfilled_df) == [("forest", 1, ""), ("logreg", 0, "")]
