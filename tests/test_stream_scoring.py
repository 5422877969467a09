"""Tests for sources, sinks and the scoring job across restarts, crashes and release changes."""

import shutil
from dataclasses import replace
from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, when

from tests.arrivals import StreamInput, delete_last_commit, split_out_of_order
from tests.awkward_tables import TEXTS
from tests.support import timestamp_at, read_data_files, rows_of
from tonewatch.models.embedding import Embedding
from tonewatch.operators.logs import MODELS, unpivot_predictions
from tonewatch.operators.messages import deduplicate_within_batches
from tonewatch.sources import tables
from tonewatch.streaming import sources
from tonewatch.streaming.job import TRIGGER_AVAILABLE_NOW
from tonewatch.streaming.scoring import ScoringJob
from tonewatch.streaming.sinks import ParquetBatchSink, CsvSink

SCHEMA = "message_id bigint, text string"


@pytest.fixture
def arrivals(spark, tmp_path):
    return StreamInput(spark, tmp_path / "arrivals", SCHEMA)


@pytest.fixture
def job(spark, tmp_path):
    return ScoringJob(spark, str(tmp_path / "job"))


def drain(job, *args, **options):
    job.start(*args, trigger=TRIGGER_AVAILABLE_NOW, **options).awaitTermination()


def collect_log_rows(job, *columns):
    return rows_of(job.read().select(*columns))


def test_text_stream_reads_lines_verbatim_exactly_once(spark, tmp_path):
    lines = ["", " ", '"quoted", \\ | é', "again", "again", "x" * 50_000]
    input_dir = tmp_path / "lines"
    input_dir.mkdir()
    stream_df = sources.read_text_stream(spark, path=str(input_dir))
    sink = CsvSink(spark, str(tmp_path / "sink"))
    for name in ("first", "second"):
        (input_dir / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
        drain(sink, stream_df)
    assert rows_of(sink.read(stream_df.schema)) == sorted((line,) for line in lines * 2)


def test_socket_stream_has_text_schema_and_connects_lazily(spark):
    stream_df = sources.read_socket_stream(spark, "messages.invalid", 9999)
    assert stream_df.isStreaming and stream_df.dtypes == [("text", "string")]


def test_csv_sink_writes_exactly_once(spark, tmp_path):
    schema = "time timestamp, text string"
    rows = [(timestamp_at(microseconds=i), text) for i, text in enumerate(TEXTS)]
    stream_input = StreamInput(spark, tmp_path / "in", schema)
    sink = CsvSink(spark, str(tmp_path / "sink"))
    stream_input.add(rows[:10])
    drain(sink, stream_input.stream())
    files_before = read_data_files(tmp_path / "sink")
    (tmp_path / "sink" / "rows" / "part-failed.csv").write_text('"2025-03-01T00:')
    stream_input.add(rows[10:])
    drain(sink, stream_input.stream())
    delete_last_commit(tmp_path / "sink")
    drain(sink, stream_input.stream())

    assert rows_of(sink.read(schema)) == [(time, text or "") for time, text in rows]
    assert files_before.items() <= read_data_files(tmp_path / "sink").items()


def test_each_batch_has_one_processing_time(spark, tmp_path, arrivals):
    start_time = datetime.now(UTC)
    for batch in range(3):
        arrivals.add([(batch, "a"), (batch, "b")])
    timestamped_df = sources.with_processing_time(
        arrivals.stream(maxFilesPerTrigger="1")
    )
    sink = ParquetBatchSink(spark, str(tmp_path / "archive"))
    drain(sink, timestamped_df)

    batch_times = rows_of(
        sink.read(timestamped_df.schema).groupBy("batch", "processed_at").count()
    )
    assert [(batch, count) for batch, _, count in batch_times] == [
        (0, 2),
        (1, 2),
        (2, 2),
    ]
    assert (
        start_time
        <= batch_times[0][1]
        <= batch_times[1][1]
        <= batch_times[2][1]
        <= datetime.now(UTC)
    )


@pytest.mark.parametrize("max_broadcast_bytes", [10**8, 0], ids=["broadcast", "join"])
def test_stream_scoring_matches_batch_scoring(
    spark, awkward_dir, release, arrivals, job, max_broadcast_bytes
):
    messages_df = tables.read(spark, awkward_dir, "messages").select(
        "message_id", "text"
    )
    for batch in split_out_of_order(messages_df, 2):
        arrivals.add(batch)
    embedding = Embedding(release.embedding.vectors, max_broadcast_bytes)
    drain(
        job,
        arrivals.stream(maxFilesPerTrigger="1"),
        replace(release, embedding=embedding),
    )

    expected_df = unpivot_predictions(
        release.score(messages_df.fillna("")), MODELS, "message_id", "text"
    )
    assert collect_log_rows(job, *expected_df.columns) == rows_of(expected_df)


def test_recovers_from_crash_between_log_commits(tmp_path, release, arrivals, job):
    arrivals.add([(1, "great")])
    drain(job, arrivals.stream(), release)
    arrivals.add([(2, "dull"), (2, "dull")])
    drain(job, arrivals.stream(), release)
    expected = collect_log_rows(job, "model", "message_id", "logged_at")
    logreg_files = read_data_files(tmp_path / "job" / "logreg")

    delete_last_commit(tmp_path / "job")
    pending_dir = tmp_path / "job" / "_pending" / "model=forest"
    shutil.move(tmp_path / "job" / "forest" / "batch=1", pending_dir)
    assert collect_log_rows(job, "message_id") == [(1,), (1,), (2,), (2,)]

    for _ in range(2):
        drain(job, arrivals.stream(), release)
        assert collect_log_rows(job, "model", "message_id", "logged_at") == expected
    assert read_data_files(tmp_path / "job" / "logreg") == logreg_files


def test_generated_message_ids_are_unique_and_consistent_across_logs(
    spark, tmp_path, release, job
):
    input_dir = tmp_path / "lines"
    input_dir.mkdir()
    for batch in range(2):
        for part in range(3):
            (input_dir / f"{batch}-{part}").write_text(
                "same\n" * (part + 1) + f"line {batch} {part}"
            )
        drain(job, sources.read_text_stream(spark, path=str(input_dir)), release)

    logreg_rows, forest_rows = (
        rows_of(job.read([model]).select("message_id", "text")) for model in MODELS
    )
    assert logreg_rows == forest_rows
    assert len(dict(logreg_rows)) == len(logreg_rows) == 18
    with pytest.raises(ValueError, match="message_id from the source"):
        drain(
            job,
            sources.read_text_stream(spark, path=str(input_dir)),
            release,
            drop_redeliveries=True,
        )


def test_with_message_id_rejects_batch_exceeding_id_range(spark, monkeypatch):
    monkeypatch.setattr(sources, "IDS_PER_BATCH", 10)
    with_ids_df = sources.with_message_id(spark.range(10, numPartitions=2), 3)
    assert rows_of(with_ids_df.select("message_id")) == [
        (message_id,) for message_id in range(30, 40)
    ]
    with pytest.raises(PySparkException, match="too many lines"):
        sources.with_message_id(spark.range(11, numPartitions=2), 3).collect()


def test_redeliveries_are_deduplicated_across_restarts(
    tmp_path, release, arrivals, job
):
    first = (1, "same")
    second = (2, "same")
    third = (3, None)
    for batch in ([first, first, second], [first], [third, second]):
        arrivals.add(batch)
        drain(job, arrivals.stream(), release, drop_redeliveries=True)
    delete_last_commit(tmp_path / "job")
    drain(job, arrivals.stream(), release, drop_redeliveries=True)
    assert collect_log_rows(job, "message_id") == [(1,), (1,), (2,), (2,), (3,), (3,)]


@pytest.mark.parametrize("chosen", [None, 3])
def test_state_partitions_default_to_local_core_count_unless_configured(
    spark, release, arrivals, job, configure, chosen
):
    conf_key = "spark.sql.shuffle.partitions"
    configure(conf_key, str(chosen or 1))
    if chosen is None:
        spark.conf.unset(conf_key)
    arrivals.add([(1, "great")])
    query = job.start(
        arrivals.stream(), release, TRIGGER_AVAILABLE_NOW, drop_redeliveries=True
    )
    query.awaitTermination()

    (state_operator,) = query.lastProgress.stateOperators
    assert state_operator.numShufflePartitions == (
        chosen or spark.sparkContext.defaultParallelism
    )
    assert spark.conf.get(conf_key) == str(chosen or 200)


def test_rows_are_partially_deduplicated_before_shuffle(spark):
    key = when(col("id") % 2 == 0, -1).otherwise(col("id")).alias("key")
    df = spark.range(40_000, numPartitions=2).select(
        key, lit(timestamp_at()).alias("time")
    )
    deduplicated_df = deduplicate_within_batches(df, ["key", "time"])
    assert deduplicated_df.distinct().count() == 20_001
    assert deduplicated_df.filter("key = -1").count() < 10


def test_new_release_appends_to_existing_log(tmp_path, release, arrivals, job):
    swapped = dict(zip(MODELS, reversed(release.classifiers.values()), strict=True))
    for message_id, classifiers in enumerate([release.classifiers, swapped], 1):
        files_before = read_data_files(tmp_path / "job" / "logreg")
        arrivals.add([(message_id, "great")])
        published_release = replace(release, classifiers=classifiers).publish(
            str(tmp_path / "models")
        )
        drain(job, arrivals.stream(), published_release)
        assert (
            files_before.items() <= read_data_files(tmp_path / "job" / "logreg").items()
        )
    assert collect_log_rows(job, "message_id", "release") == [
        (1, 1),
        (1, 1),
        (2, 2),
        (2, 2),
    ]
