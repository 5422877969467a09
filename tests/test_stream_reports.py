"""Tests for streaming reports and monitors.

Results must not depend on batch boundaries, arrival order, restarts or crashes.
"""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.arrivals import (
    StreamInput,
    delete_last_commit,
    replay_last_batch_at,
    split_out_of_order,
)
from tests.support import assert_matches_sql, timestamp_at, rows_of
from tonewatch.operators.logs import MODELS, join_latest_predictions
from tonewatch.operators.words import word_counts
from tonewatch.plans import logs_sql, streams_sql, words_sql
from tonewatch.plans.inputs import read_prediction_logs
from tonewatch.sources import tables
from tonewatch.streaming.append_table import AppendTable
from tonewatch.streaming.job import TRIGGER_AVAILABLE_NOW
from tonewatch.streaming.keyed_table import UpsertTable
from tonewatch.streaming.log_join import NUM_SALT_BUCKETS, LogJoin
from tonewatch.streaming.reports import LiveReport, ReportRefresh, RunningWordCounts
from tonewatch.streaming.sources import read_table_stream

FAR_FUTURE_MS = 5 * 10**12


@pytest.fixture
def messages(spark, awkward_dir):
    return tables.read(spark, awkward_dir, "messages")


@pytest.fixture
def run_roughly(spark, tmp_path, messages):
    """Run a job over three out-of-order message batches, simulating a crash after the second."""

    def run(job_class, *args):
        stream_input = StreamInput(
            spark, tmp_path / "arrivals", tables.SCHEMAS["messages"]
        )
        job = job_class(spark, str(tmp_path / "job"))
        for batch_index, batch in enumerate(split_out_of_order(messages, 3)):
            stream_input.add(batch)
            job.start(
                stream_input.stream(), *args, trigger=TRIGGER_AVAILABLE_NOW
            ).awaitTermination()
            if batch_index == 1:
                delete_last_commit(tmp_path / "job")
        job.start(
            stream_input.stream(), *args, trigger=TRIGGER_AVAILABLE_NOW
        ).awaitTermination()
        return job

    return run


@pytest.fixture
def log_arrivals(spark, tmp_path):
    return {
        model: StreamInput(spark, tmp_path / model, tables.LOG_SCHEMA)
        for model in MODELS
    }


def make_log_row(message_id, **time_offset):
    return (message_id, timestamp_at(**time_offset), None, float(message_id % 3))


def drain_logs(job, log_inputs, **options):
    streams = {
        model: stream_input.stream() for model, stream_input in log_inputs.items()
    }
    query = job.start(streams, TRIGGER_AVAILABLE_NOW, **options)
    query.awaitTermination()
    return query


def test_live_report(run_roughly, awkward_dir, messages, release):
    job = run_roughly(LiveReport, release)
    assert_matches_sql(job.word_counts(), awkward_dir, streams_sql.DISPUTED_WORD_COUNTS)
    expected_df = release.score(messages.select("message_id", "text").fillna(""))
    assert rows_of(job.comparison().drop("logged_at")) == rows_of(expected_df)


def test_running_word_counts(run_roughly, awkward_dir, messages):
    counts_df = run_roughly(RunningWordCounts).read()
    assert_matches_sql(counts_df.drop("last_seen"), awkward_dir, words_sql.WORD_COUNTS)
    last_seen_df = messages.filter(col("text").contains("warm")).agg(
        F.max("received_at")
    )
    assert rows_of(counts_df.filter("word = 'warm'").select("last_seen")) == rows_of(
        last_seen_df
    )


def test_incremental_report_matches_batch_report_after_each_refresh(
    spark, awkward_dir, tmp_path, log_arrivals
):
    batches = {
        model: split_out_of_order(log_df, 3)
        for model, log_df in read_prediction_logs(spark, awkward_dir).items()
    }
    job = ReportRefresh(spark, str(tmp_path / "job"))
    for batch_index in range(3):
        for model, stream_input in log_arrivals.items():
            stream_input.add(batches[model][batch_index])
        drain_logs(job, log_arrivals)
        if batch_index == 1:
            delete_last_commit(tmp_path / "job")
            drain_logs(job, log_arrivals)
        received_logs = {
            model: spark.read.parquet(log_arrivals[model].folder) for model in MODELS
        }
        expected_df = (
            join_latest_predictions(received_logs).drop("logged_at").fillna("")
        )
        assert rows_of(job.comparison()) == rows_of(expected_df)
        assert rows_of(job.word_counts()) == rows_of(word_counts(expected_df))
    assert_matches_sql(job.word_counts(), awkward_dir, logs_sql.COMPARISON_WORD_COUNTS)


def test_replay_reads_no_stored_rows_and_is_idempotent_after_clock_rollback(
    spark, tmp_path, log_arrivals, monkeypatch
):
    job = ReportRefresh(spark, str(tmp_path / "job"))
    for stream_input in log_arrivals.values():
        stream_input.add(
            [
                (message_id, timestamp_at(), "same words", 0.0)
                for message_id in range(50)
            ]
        )
    drain_logs(job, log_arrivals)
    replay_last_batch_at(tmp_path / "job", FAR_FUTURE_MS)
    log_arrivals["logreg"].add([(1, timestamp_at(days=3), "same words", 2.0)])
    with monkeypatch.context() as patch:
        patch.delattr(UpsertTable, "_load")
        drain_logs(job, log_arrivals)
    assert rows_of(job.comparison().filter("logreg_class > 0")) == [
        (1, "same words", 2.0, 0.0)
    ]
    assert rows_of(job.word_counts()) == [("same", 50), ("words", 50)]


def test_updated_text_retracts_previous_word_counts(spark, tmp_path, log_arrivals):
    job = ReportRefresh(spark, str(tmp_path / "job"))
    log_arrivals["forest"].add([(1, timestamp_at(), None, 0.0)])
    for minute, text in ((1, "old words"), (2, "new words"), (0, "older still")):
        log_arrivals["logreg"].add(
            [(1, timestamp_at(minutes=minute), text, float(minute))]
        )
        drain_logs(job, log_arrivals)
    assert rows_of(job.comparison()) == [(1, "new words", 2.0, 0.0)]
    assert rows_of(job.word_counts()) == [("new", 1), ("words", 1)]


def test_log_join_matches_within_one_day_regardless_of_stream_lag(
    spark, tmp_path, log_arrivals
):
    job, (logreg_input, forest_input) = (
        LogJoin(spark, str(tmp_path / "job")),
        log_arrivals.values(),
    )
    logreg_input.add(
        [
            make_log_row(1),
            make_log_row(1),
            make_log_row(2),
            make_log_row(1, days=2),
            make_log_row(3, days=30),
        ]
    )
    forest_input.add([make_log_row(4)])
    drain_logs(job, log_arrivals)
    forest_input.add(
        [
            make_log_row(1, days=1),
            make_log_row(2, days=1, microseconds=1),
            make_log_row(3, days=29),
        ]
    )
    drain_logs(job, log_arrivals)
    delete_last_commit(tmp_path / "job")
    forest_input.add([make_log_row(3, days=29)])
    drain_logs(job, log_arrivals)

    assert rows_of(job.read()) == [
        (1, timestamp_at(), timestamp_at(days=1), 1.0, 1.0),
        (1, timestamp_at(days=2), timestamp_at(days=1), 1.0, 1.0),
        (3, timestamp_at(days=30), timestamp_at(days=29), 0.0, 0.0),
    ]


def test_log_join_disables_rocksdb_preallocation_and_handles_nulls(
    spark, tmp_path, log_arrivals, monkeypatch
):
    conf_key = "spark.sql.streaming.stateStore.rocksdb.allowFAllocate"
    batch_conf_values = []
    original_append = AppendTable.append

    def append_spy(table, pairs_df, batch_id):
        batch_conf_values.append(pairs_df.sparkSession.conf.get(conf_key, None))
        original_append(table, pairs_df, batch_id)

    monkeypatch.setattr(AppendTable, "append", append_spy)
    job = LogJoin(spark, str(tmp_path / "job"))
    rows_with_nulls = [
        (None, timestamp_at(), None, 0.0),
        (1, None, "", 0.0),
        *[(2, timestamp_at(), None, None)] * 2,
    ]
    for stream_input in log_arrivals.values():
        stream_input.add(rows_with_nulls)
        drain_logs(job, log_arrivals)
    assert rows_of(job.read()) == [(2, timestamp_at(), timestamp_at(), None, None)]
    assert batch_conf_values == ["false"] * 2 and spark.conf.get(conf_key, None) is None


@pytest.mark.parametrize(
    ("minutes_apart", "salts"),
    [(1, 4), (480, NUM_SALT_BUCKETS)],
    ids=["burst", "weeks"],
)
def test_salting_spreads_hot_key_across_partitions_without_changing_results(
    spark, tmp_path, log_arrivals, minutes_apart, salts
):
    job = LogJoin(spark, str(tmp_path / "job"))
    rows = [make_log_row(7, minutes=minutes_apart * i) for i in range(120)]
    for batch_index in range(2):
        for side, stream_input in enumerate(log_arrivals.values()):
            stream_input.add(rows[(batch_index + side) % 2 :: 2] + rows[:5])
        drain_logs(job, log_arrivals, salts=salts)

    timestamps = [row[1] for row in rows]
    expected = [
        (a, b)
        for a in timestamps
        for b in timestamps
        if abs(a - b) <= timestamp_at(days=1) - timestamp_at()
    ]
    assert rows_of(job.read().select("logreg_at", "forest_at")) == expected
    for side in ("left", "right"):
        state_df = spark.read.format("statestore").load(
            job.path("checkpoint"), joinSide=side
        )
        partition_sizes = [
            size for _, size in state_df.groupBy("partition_id").count().collect()
        ]
        assert len(partition_sizes) >= 4 and max(partition_sizes) < 0.4 * sum(
            partition_sizes
        )
    with pytest.raises(ValueError, match=f"started with salts={salts}"):
        drain_logs(job, log_arrivals, salts=salts + 1)


@pytest.mark.parametrize("max_disorder", ["1 hour", None])
def test_watermark_evicts_join_state_only_when_max_disorder_is_set(
    spark, tmp_path, log_arrivals, max_disorder
):
    job, (logreg_input, forest_input) = (
        LogJoin(spark, str(tmp_path / "job")),
        log_arrivals.values(),
    )
    logreg_input.add([make_log_row(1), make_log_row(2, days=5)])
    forest_input.add([make_log_row(3, days=5)])
    drain_logs(job, log_arrivals, max_disorder=max_disorder)
    forest_input.add([make_log_row(2, days=5)])
    progress = drain_logs(job, log_arrivals, max_disorder=max_disorder).lastProgress
    forest_input.add([make_log_row(1)])
    drain_logs(job, log_arrivals, max_disorder=max_disorder)

    rows_removed = {
        operator.operatorName: operator.numRowsRemoved
        for operator in progress.stateOperators
    }
    assert rows_removed["symmetricHashJoin"] == (
        NUM_SALT_BUCKETS if max_disorder else 0
    )
    assert rows_of(job.read().select("message_id")) == (
        [(2,)] if max_disorder else [(1,), (2,)]
    )
    if max_disorder:
        assert rows_of(job.late().select("model", "message_id")) == [("forest", 1)]


def test_rejects_unsupported_offset_log_version(spark, tmp_path):
    (offsets_dir := tmp_path / "checkpoint" / "offsets").mkdir(parents=True)
    (offsets_dir / "0").write_text('v9\n{"batchWatermarkMs": 5}\n')
    with pytest.raises(RuntimeError, match="version v9"):
        LogJoin(spark, str(tmp_path))._watermark(1)
