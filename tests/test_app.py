"""End-to-end CLI tests, from input files to the exported report."""

import csv
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest

from tests.support import (
    assert_matches_sql,
    data_dir,
    read_data_files,
    rows_of,
    weighted_f1,
)
from tonewatch import app
from tonewatch.models.embedding import Embedding
from tonewatch.models.release import MissingModelError, Release
from tonewatch.plans import logs_sql, quality_sql, scoring_sql, training
from tonewatch.sources import tables
from tonewatch.streaming.job import TRIGGER_ASAP
from tonewatch.streaming.log_join import LogJoin
from tonewatch.streaming.reports import ReportRefresh
from tonewatch.streaming.scoring import ScoringJob

SMALL_DATA_DIR = data_dir("sf0.001")
INPUT_ARGS = ("--tables", SMALL_DATA_DIR, "--models", SMALL_DATA_DIR)


def run_cli(spark, *args):
    app.run(spark, *map(str, args))


def read_exported_rows(directory):
    files = sorted(directory.glob("*.csv"))
    return sorted(row for file in files for row in csv.reader(file.open(newline="")))


@pytest.mark.parametrize("source", ["corpus", "delimited"])
def test_train_score_and_report_from_text_files(spark, tmp_path, source):
    corpus_dir, input_dir, models_dir, logs_dir = map(
        tmp_path.joinpath, ("corpus", "lines", "models", "logs")
    )
    phrases = ["скучно плохо", "ουδέτερο μέτριο", "génial épatant"]
    corpus_dir.mkdir()
    input_dir.mkdir()
    files = {
        "dictionary.txt": ("Body", phrases),
        "sentiment_labels.txt": ("Stars", range(3)),
    }
    for name, (column, values) in files.items():
        rows = "".join(
            f"{phrase_id}|{values[phrase_id % 3]}\n" for phrase_id in range(150)
        )
        (corpus_dir / name).write_text(f"Key|{column}\n{rows}", encoding="utf-8")
    (input_dir / "first").write_text("\n".join(phrases * 2).upper(), encoding="utf-8")

    options = ["--corpus", corpus_dir]
    if source == "delimited":
        options = ["--delimited", *(corpus_dir / name for name in files)]
        options += ["--id-col", "Key", "--text-col", "Body", "--label-col", "Stars"]
    run_cli(spark, "train", *options, "--models", models_dir, "--any-script")
    run_cli(
        spark,
        "score",
        "--text-files",
        input_dir,
        "--models",
        models_dir,
        "--output",
        logs_dir,
        "--drain",
    )
    run_cli(spark, "report", "--logs", logs_dir, "--output", tmp_path / "report")

    expected = [
        [text.upper(), f"{label}.0", f"{label}.0"] for label, text in enumerate(phrases)
    ]
    comparison = read_exported_rows(tmp_path / "report" / "comparison")
    assert sorted(row[2:] for row in comparison) == sorted(expected * 2)
    assert rows_of(
        ScoringJob.under(spark, str(logs_dir)).read().select("release").distinct()
    ) == [(1,)]


def test_score_without_saved_models_raises_and_writes_nothing(spark, tmp_path):
    with pytest.raises(MissingModelError, match="word_vectors.*train first"):
        run_cli(
            spark,
            "score",
            "--tables",
            SMALL_DATA_DIR,
            "--models",
            tmp_path,
            "--output",
            tmp_path / "out",
        )
    assert not (tmp_path / "out").exists()


def test_score_resumes_from_checkpoint_unless_fresh_is_set(spark, tmp_path):
    def score_and_count(*options):
        run_cli(spark, "score", *INPUT_ARGS, "--output", tmp_path, *options)
        return ScoringJob.under(spark, str(tmp_path)).read().count()

    messages_df = tables.read(spark, SMALL_DATA_DIR, "messages")
    assert score_and_count("--drain") == 2 * messages_df.count()
    first_run_files = read_data_files(tmp_path)
    assert score_and_count("--drain") == 2 * messages_df.count()
    assert read_data_files(tmp_path) == first_run_files
    assert (
        score_and_count("--drain", "--fresh", "--once-each")
        == 2 * messages_df.distinct().count()
    )


def test_batch_and_streaming_reports_agree_on_scoring_logs(
    spark, awkward_dir, tmp_path
):
    logs_dir = tmp_path / "logs"
    report_dir = tmp_path / "report"
    follow_dir = tmp_path / "followed"
    run_cli(spark, "report", "--logs", logs_dir, "--output", report_dir)
    assert not report_dir.exists()

    run_cli(
        spark,
        "score",
        "--tables",
        awkward_dir,
        "--models",
        SMALL_DATA_DIR,
        "--output",
        logs_dir,
        "--drain",
    )
    run_cli(spark, "report", "--logs", logs_dir, "--output", report_dir)
    run_cli(spark, "follow", "--logs", logs_dir, "--output", follow_dir, "--drain")

    refresh_job = ReportRefresh.under(spark, str(follow_dir / "comparison"))
    assert (
        refresh_job.comparison().count()
        == len(read_exported_rows(report_dir / "comparison"))
        == 200
    )
    word_counts = [
        (word, int(count))
        for word, count in read_exported_rows(report_dir / "word_counts")
    ]
    assert word_counts == rows_of(refresh_job.word_counts())


def test_log_stream_can_start_before_first_batch(spark, tmp_path):
    scoring_job = ScoringJob.under(spark, str(tmp_path / "logs"))
    for model in ("logreg", "forest"):
        Path(scoring_job.log(model).path).mkdir(parents=True)
    refresh_job = ReportRefresh(spark, str(tmp_path / "followed"))
    streams = {
        model: scoring_job.log(model).stream(spark) for model in ("logreg", "forest")
    }
    query = refresh_job.start(streams, TRIGGER_ASAP)
    try:
        run_cli(spark, "score", *INPUT_ARGS, "--output", tmp_path / "logs", "--drain")
        query.processAllAvailable()
    finally:
        query.stop()
    assert (
        refresh_job.comparison().count()
        == tables.read(spark, SMALL_DATA_DIR, "messages").distinct().count()
    )


def test_stored_logs_can_be_joined_and_compacted(spark, tmp_path):
    run_cli(
        spark,
        "follow",
        "--pairs",
        "--tables",
        SMALL_DATA_DIR,
        "--output",
        tmp_path,
        "--drain",
    )
    assert not LogJoin.under(spark, str(tmp_path / "pairs")).read().isEmpty()

    run_cli(
        spark, "compact", "--tables", SMALL_DATA_DIR, "--output", tmp_path / "compact"
    )
    columns = [
        "model",
        "message_id",
        "day",
        "logged_at",
        "text",
        "prediction",
        "source_rows",
    ]
    compacted_df = spark.read.parquet(str(tmp_path / "compact")).select(*columns)
    assert_matches_sql(compacted_df, SMALL_DATA_DIR, logs_sql.COMPACTED_LOGS)


def test_archive_scoring_and_log_backfill_match_sql(spark, tmp_path):
    run_cli(spark, "archive", *INPUT_ARGS, "--output", tmp_path / "scores")
    run_cli(
        spark,
        "archive",
        *INPUT_ARGS,
        "--output",
        tmp_path / "scores",
        "--day",
        "2025-03-02",
    )
    scores_df = spark.read.parquet(str(tmp_path / "scores"))
    scores_df = scores_df.select("message_id", "day", "logreg_class", "forest_class")
    assert_matches_sql(scores_df, SMALL_DATA_DIR, scoring_sql.ARCHIVE_CLASSES)

    run_cli(spark, "backfill", "logreg", *INPUT_ARGS, "--output", tmp_path / "log")
    log_df = spark.read.parquet(str(tmp_path / "log")).select(
        "message_id", "prediction", "origin"
    )
    assert_matches_sql(log_df, SMALL_DATA_DIR, scoring_sql.COMPLETED_LOG)


def test_query_prints_or_writes_result(spark, tmp_path, capsys):
    run_cli(spark, "query", "weighted_f1", "--tables", SMALL_DATA_DIR)
    assert "logreg" in capsys.readouterr().out
    run_cli(
        spark,
        "query",
        "weighted_f1",
        "--tables",
        SMALL_DATA_DIR,
        "--output",
        tmp_path / "f1",
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "f1")), SMALL_DATA_DIR, quality_sql.LOGGED_F1
    )


def test_query_and_backfill_use_trained_models_and_scoring_logs(spark, tmp_path):
    models_dir = tmp_path / "models"
    logs_dir = tmp_path / "logs"
    input_dir = str(tmp_path / "arrived")
    train_args = (
        "--seed 7 --train-share 0.8 --vector-size 8 --min-count 2 --shards 3".split()
    )
    messages_df = tables.read(spark, SMALL_DATA_DIR, "messages")
    tables.replace(messages_df.filter("message_id % 4 > 0"), input_dir, "messages")
    run_cli(
        spark, "train", "--tables", SMALL_DATA_DIR, "--models", models_dir, *train_args
    )
    run_cli(
        spark,
        "score",
        "--tables",
        input_dir,
        "--models",
        models_dir,
        "--output",
        logs_dir,
        "--drain",
    )
    release = Release.load(spark, str(models_dir))
    streamed_files = read_data_files(logs_dir)
    assert list(release.settings.values()) == [3, 0.8, 7, 8, 2, 3]

    common_args = (
        "--tables",
        SMALL_DATA_DIR,
        "--models",
        models_dir,
        "--logs",
        logs_dir,
    )
    for model in ("logreg", "forest", "logreg"):
        run_cli(spark, "backfill", model, *common_args)
    assert streamed_files.items() < read_data_files(logs_dir).items()
    assert sorted(
        path.name for path in (logs_dir / "start=1" / "logreg").iterdir()
    ) == ["batch=-1", "batch=0"]

    run_cli(spark, "query", "weighted_f1", *common_args, "--output", tmp_path / "f1")
    labels_df = tables.read(spark, SMALL_DATA_DIR, "message_labels").filter(
        "label IN (0, 1, 2)"
    )
    labeled_rows = (
        release.score(messages_df.distinct()).join(labels_df, "message_id").collect()
    )
    assert rows_of(spark.read.parquet(str(tmp_path / "f1"))) == [
        (
            model,
            len(labeled_rows),
            pytest.approx(
                weighted_f1([(r.label, r[f"{model}_class"]) for r in labeled_rows])
            ),
        )
        for model in ("forest", "logreg")
    ]
    run_cli(
        spark, "query", "word2vec_embed", *common_args, "--output", tmp_path / "vectors"
    )
    assert len(spark.read.parquet(str(tmp_path / "vectors")).first().vector) == 8


def test_retrain_replaces_underperforming_release_with_complete_release(
    spark, release, tmp_path
):
    empty_embedding = Embedding(release.embedding.vectors.limit(0))
    replace(release, embedding=empty_embedding).publish(str(tmp_path))
    run_cli(spark, "retrain", "--tables", data_dir("sf0.01"), "--models", tmp_path)
    latest_release = Release.load(spark, str(tmp_path))
    assert (latest_release.number, list(latest_release.classifiers)) == (
        2,
        ["logreg", "forest"],
    )


def test_logs_without_ids_are_joined_by_occurrence_number(spark, tmp_path):
    lines_by_model = {
        "logreg": ["so so,0.0", "so so,1.0", "alone,2.0"],
        "forest": ["so so,2.0"] * 3,
    }
    for model, rows in lines_by_model.items():
        (tmp_path / model).mkdir()
        timestamped_lines = (
            f"2025-03-01T00:00:0{second}.000Z,{row}\n"
            for second, row in enumerate(rows)
        )
        (tmp_path / model / "part-0.csv").write_text("".join(timestamped_lines))

    log_dirs = [tmp_path / model for model in lines_by_model]
    run_cli(
        spark,
        "report",
        "--csv-logs",
        *log_dirs,
        "--output",
        tmp_path / "report",
        "--single-file",
    )

    assert read_exported_rows(tmp_path / "report" / "comparison") == [
        ["so so", "1", "2025-03-01T00:00:00.000000Z", "0.0", "2.0"],
        ["so so", "2", "2025-03-01T00:00:01.000000Z", "1.0", "2.0"],
    ]
    assert read_exported_rows(tmp_path / "report" / "word_counts") == [["so", "4"]]


def test_models_trained_on_phrases_generalize_to_messages(spark):
    input_dir = data_dir("sf0.01")
    log_rows = rows_of(training.train_then_score(spark, input_dir))
    message_ids = [
        row.message_id for row in tables.read(spark, input_dir, "messages").collect()
    ]
    labels = dict(
        rows_of(
            tables.read(spark, input_dir, "message_labels").filter("label IN (0, 1, 2)")
        )
    )
    for model in ("logreg", "forest"):
        predictions = [row[1:] for row in log_rows if row[0] == model]
        assert Counter(message_id for message_id, _ in predictions) == Counter(
            message_ids
        )
        assert (
            weighted_f1(
                [(labels[key], y_pred) for key, y_pred in predictions if key in labels]
            )
            > 0.6
        )
