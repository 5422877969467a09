"""Tests that class reports count every class in a release, for any number of classes."""

import re
from collections import defaultdict
from dataclasses import replace
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pytest

from tests.support import timestamp_at, rows_of
from tonewatch.jobs.class_reports import store_class_reports
from tonewatch.operators.logs import MODELS, union_models
from tonewatch.operators.messages import hashtag_sentiment, topic_sentiment
from tonewatch.sources import tables
from tonewatch.streaming.sources import read_table_stream

CLASS_NAMES = [f"class_{number}" for number in range(5)]


def reference_reports(
    predictions: list[tuple], messages: list[tuple], num_classes: int
) -> dict[tuple, tuple]:
    """Compute each group's total and per-class counts from (model, message_id, prediction) rows."""
    messages_by_id = {row[0]: row[1:] for row in messages}
    counts_by_group = defaultdict(lambda: [0] * num_classes)
    for model, message_id, prediction in set(predictions):
        topic, sent_at, received_at, text = messages_by_id[message_id]
        day = received_at.replace(hour=0, minute=0, second=0, microsecond=0)
        group_keys = [("total", None, None), ("day", topic, day)]
        if sent_at is not None and abs(sent_at - received_at) <= timedelta(days=1):
            group_keys.append(
                ("hour", topic, sent_at.replace(minute=0, second=0, microsecond=0))
            )
        tags = {tag.lower() for tag in re.findall(r"#(\w+)", text or "", re.ASCII)}
        for group in group_keys + [("hashtag", tag, None) for tag in tags]:
            counts_by_group[model, *group][int(prediction)] += 1
    return {group: (sum(counts), counts) for group, counts in counts_by_group.items()}


def test_reports_match_reference_and_overwrite_previous_output(
    spark, any_dir, tmp_path
):
    messages_df = tables.read(spark, any_dir, "messages")
    logs = {
        model: messages_df.selectExpr(
            "*",
            "received_at AS logged_at",
            f"double(pmod(message_id, {n})) AS prediction",
        )
        for model, n in zip(MODELS, (5, 2), strict=True)
    }
    (tmp_path / "report=earlier").mkdir()
    actual = rows_of(store_class_reports(logs, messages_df, 6, str(tmp_path)))
    predictions_df = union_models(logs).select("model", "message_id", "prediction")
    expected = reference_reports(rows_of(predictions_df), rows_of(messages_df), 6)
    assert {row[:4]: row[4:] for row in actual} == expected and len(actual) == len(
        expected
    )
    assert not (tmp_path / "report=earlier").exists()

    if actual:
        with pytest.raises(ValueError, match="logreg holds class 3.0.* 0 to 2"):
            store_class_reports(logs, messages_df, 3, str(tmp_path))
        assert spark.read.parquet(str(tmp_path)).count() == len(actual)


def test_topic_and_hashtag_reports_count_valid_classes_and_reject_out_of_range(spark):
    rows = [
        (n, "t", timestamp_at(), "#Tag", float(class_id))
        for n, class_id in enumerate([0, 2, 3, 4, 4])
    ]
    scored_df = spark.createDataFrame(
        rows, ["message_id", "topic", "received_at", "text", "class"]
    )
    predictions_df = scored_df.withColumnRenamed("class", "prediction")
    topic_df = topic_sentiment(predictions_df, scored_df, 5).select(*CLASS_NAMES, "net")
    assert rows_of(topic_df) == [(1, 0, 1, 1, 2, 0.4)]
    assert rows_of(hashtag_sentiment(scored_df, "class", 5)) == [
        ("tag", 5, 1, 0, 1, 1, 2)
    ]
    for report_df in (
        topic_sentiment(predictions_df, scored_df),
        hashtag_sentiment(scored_df, "class"),
    ):
        with pytest.raises(Exception, match="Class [34].0 is not one of the 3"):
            report_df.collect()
