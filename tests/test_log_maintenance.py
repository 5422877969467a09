"""Tests that in-place log compaction never loses or duplicates rows, even after a failure."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.arrivals import StreamInput, delete_last_commit
from tests.awkward_tables import TEXTS
from tests.support import timestamp_at, read_data_files, rows_of, count_input_records
from tonewatch import app, storage
from tonewatch.jobs import log_review
from tonewatch.jobs.reports import report_on_logs
from tonewatch.operators.logs import MODELS
from tonewatch.session import create_literal_df
from tonewatch.streaming import append_table
from tonewatch.streaming.append_table import AppendTable
from tonewatch.streaming.job import TRIGGER_ASAP, TRIGGER_AVAILABLE_NOW
from tonewatch.streaming.reports import LiveReport, ReportRefresh
from tonewatch.streaming.scoring import ScoringJob

SCHEMA = "message_id bigint, text string"
MESSAGES = [*enumerate(TEXTS), (99, "twice"), (99, "twice")]


@pytest.fixture
def arrivals(spark, tmp_path):
    return StreamInput(spark, tmp_path / "arrivals", SCHEMA)


@pytest.fixture
def score(spark, tmp_path, arrivals, release):
    """Provide a function that scores each message list as one micro-batch and returns the job."""
    job = ScoringJob.under(spark, str(tmp_path / "logs"))

    def score_batches(*batches):
        for batch in batches:
            arrivals.add(batch)
        stream_df = arrivals.stream(maxFilesPerTrigger="1")
        job.start(stream_df, release, TRIGGER_AVAILABLE_NOW).awaitTermination()
        return job

    return score_batches


def collect_log_rows(job):
    return rows_of(job.read().drop("batch"))


def list_folder_names(tmp_path, pattern="logs/*/forest/*"):
    return sorted(path.name for path in tmp_path.glob(pattern))


def test_compaction_preserves_rows_and_job_resumes(spark, tmp_path, score):
    job = score(*(MESSAGES[offset::3] for offset in range(3)))
    rows_before = collect_log_rows(job)
    (tmp_path / "logs/start=1/_pending/model=forest").mkdir()
    (tmp_path / "logs/start=1/_pending/model=forest/part-0.csv").write_text(
        '"2025-03-01T00:'
    )

    for old_stats, new_stats in job.maintain().values():
        assert (
            old_stats.rows == new_stats.rows == len(MESSAGES)
            and old_stats.files >= 3
            and new_stats.files == 1
        )
    assert collect_log_rows(job) == rows_before and list_folder_names(tmp_path) == [
        "batch=0_2"
    ]
    compacted_files = read_data_files(tmp_path / "logs")
    job.maintain()
    assert read_data_files(tmp_path / "logs") == compacted_files

    delete_last_commit(tmp_path / "logs/start=1")
    assert collect_log_rows(score()) == rows_before
    assert len(collect_log_rows(score([(100, "later")]))) == len(rows_before) + 2
    assert list_folder_names(tmp_path) == ["batch=0_2", "batch=3"]
    report = report_on_logs(
        spark, {m: job.log(m) for m in MODELS}, str(tmp_path / "report")
    )
    assert report.comparison.count() == len(TEXTS) + 2


def test_maintenance_counts_each_folder_once_regardless_of_contents(spark, tmp_path):
    job = ScoringJob(spark, str(tmp_path))

    def get_table():
        return job.log("forest").table(spark)

    rows = [
        (timestamp_at(), message_id, text, 0.0, 1) for message_id, text in MESSAGES
    ] + [(None,) * 5]
    for batch_id, batch_rows in [
        (0, rows),
        (1, []),
        (2, []),
        (3, rows),
        (4, []),
        (-1, rows),
    ]:
        get_table().append(
            create_literal_df(spark, batch_rows, get_table().schema), batch_id
        )
        if batch_id == 2:
            get_table().compact()
    rows_before = rows_of(get_table().read().drop("batch"))
    stats_before = get_table().extent()
    report = {}

    records_read = count_input_records(spark, lambda: report.update(job.maintain()))

    # The already compacted folder is only counted. Batches 3 and -1 are each scanned three
    # times: to count them, to rewrite them and to read the output back.
    assert records_read == (1 + 2 * 3) * len(rows) and stats_before.rows == 3 * len(
        rows
    )
    assert report == {
        "logreg": ((0, 0, 0),) * 2,
        "forest": (stats_before, get_table().extent()),
    }
    assert rows_of(get_table().read().drop("batch")) == rows_before


def test_interrupted_compaction_can_be_retried(tmp_path, score, monkeypatch):
    job = score(MESSAGES[:5], MESSAGES[5:])
    rows_before = collect_log_rows(job)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(storage, "move_into_place", None)
        job.maintain()
    assert collect_log_rows(job) == rows_before and list_folder_names(tmp_path) == [
        "batch=0",
        "batch=1",
    ]

    job.compact()
    assert collect_log_rows(job) == rows_before and list_folder_names(tmp_path) == [
        "batch=0",
        "batch=0_1",
        "batch=1",
    ]
    job.maintain()
    assert collect_log_rows(job) == rows_before and list_folder_names(tmp_path) == [
        "batch=0_1"
    ]


def test_folders_from_another_run_are_compacted_but_not_deleted(
    spark, tmp_path, score, capsys
):
    rows_before = collect_log_rows(score(MESSAGES[:5], MESSAGES[5:]))
    shutil.copytree(tmp_path / "logs", tmp_path / "earlier")
    files_before = read_data_files(tmp_path / "earlier")

    app.run(spark, "maintain", "--logs", str(tmp_path / "earlier"))

    job = ScoringJob.under(spark, str(tmp_path / "earlier"))
    assert files_before.items() < read_data_files(tmp_path / "earlier").items()
    assert collect_log_rows(job) == rows_before and len(job.read().inputFiles()) == 2
    superseded_paths = [
        f"{job.folder}/{model}/batch={n}" for model in MODELS for n in range(2)
    ]
    assert capsys.readouterr().out.split() == superseded_paths


def test_backfilled_and_streamed_rows_are_compacted_separately(
    spark, tmp_path, score, release
):
    job = score(MESSAGES[:2])
    for count in (3, 5, 6):
        log_review.backfill(
            job, spark.createDataFrame(MESSAGES[:count], SCHEMA), release
        )
        job.maintain()
    assert list_folder_names(tmp_path) == ["batch=-2_-1", "batch=-3_-3", "batch=0_0"]
    backfill_flags_df = job.read(["forest"]).selectExpr("message_id", "batch < 0")
    assert rows_of(backfill_flags_df) == [
        (message_id, message_id >= 2) for message_id in range(6)
    ]


def test_downstream_job_deduplicates_rows_redelivered_by_compaction(
    spark, tmp_path, score
):
    refresh_job = ReportRefresh(spark, str(tmp_path / "follower"))
    for iteration in range(2):
        job = score([(iteration, "word")])
        if iteration:
            job.maintain()
        streams = {model: job.log(model).stream(spark) for model in MODELS}
        refresh_job.start(streams, TRIGGER_AVAILABLE_NOW).awaitTermination()
    assert rows_of(refresh_job.word_counts()) == [("word", 2)]


def test_compaction_sizes_files_by_bytes_and_skips_large_compacted_folders(
    spark, tmp_path, monkeypatch
):
    for name, value in {
        "FILE_BYTES": 2_500,
        "MIN_ROWS_PER_FILE": 9,
        "SETTLED_BYTES": 1,
    }.items():
        monkeypatch.setattr(append_table, name, value)
    table = AppendTable(spark, str(tmp_path), "id bigint", "csv")
    for batch_id in range(2):
        table.append(spark.range(1_000, 2_000, numPartitions=8), batch_id)
        table.compact()
    assert [batch_range.name for batch_range in table.folders.live()] == [
        "batch=0_0",
        "batch=1_1",
    ]
    assert table.extent() == (2_000, 6, 14_000)


def test_running_job_is_compacted_in_background(spark, tmp_path, arrivals, release):
    job = LiveReport(spark, str(tmp_path / "job"))
    for message_id in range(4):
        arrivals.add([(message_id, "word")])
    query = job.start(arrivals.stream(maxFilesPerTrigger="1"), release, TRIGGER_ASAP)
    with ThreadPoolExecutor() as pool:
        maintenance_future = pool.submit(job.await_with_upkeep, query, 0.5)
        query.processAllAvailable()
        deadline = time.monotonic() + 60
        while (
            len(list_folder_names(tmp_path, "job/*/batch=?")) > 1
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)
        query.stop()
        maintenance_future.result()
    assert list_folder_names(tmp_path, "job/*/batch=?") == ["batch=3"]
    assert job.comparison().count() == 4
    assert rows_of(job.word_counts().drop("disputed")) == [("word", 4)]
