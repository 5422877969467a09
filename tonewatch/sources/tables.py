"""Schemas and I/O for the Parquet tables of a data folder, each stored as ``<name>.parquet``.

Training corpus
    ``phrases`` and ``phrase_labels`` join on ``item_id``; both may contain null and duplicate ids.
    ``corpus_lines`` holds the unparsed lines of the raw corpus files. ``documents`` and
    ``labels`` form a second corpus of long texts.
Messages
    ``messages`` is the archive of the live stream; rows with the same id are exact duplicates.
    ``message_labels`` holds human labels for a subset of messages, at most one per message.
Prediction logs
    ``logreg_log`` and ``forest_log`` may log a message again in a later batch. ``log_lines`` holds
    the unparsed lines of legacy CSV logs, which have no message ids.
Saved models
    ``stop_words``, ``word_vectors``, ``logreg_weights``, ``forest_trees`` and, optionally,
    ``cleaning`` make up a :class:`~tonewatch.models.release.Release`. Training also writes its
    ``settings`` and ``scores``, the weighted F1 of every candidate it evaluated.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

LOG_SCHEMA = "message_id bigint, logged_at timestamp, text string, prediction double"
_TREE_NODE_SCHEMA = (
    "feature int, threshold double, left_node int, right_node int, counts array<double>"
)

SCHEMAS = {
    "phrases": "item_id bigint, text string",
    "phrase_labels": "item_id bigint, label double",
    "corpus_lines": "file_name string, line_no bigint, line string",
    "documents": "doc_id bigint, text string",
    "labels": "doc_id bigint, quality int",
    "messages": (
        "message_id bigint, topic string, sent_at timestamp, received_at timestamp, text string"
    ),
    "message_labels": "message_id bigint, label double",
    "logreg_log": LOG_SCHEMA,
    "forest_log": LOG_SCHEMA,
    "log_lines": (
        "file_name string, line_no bigint, model string, is_committed boolean, line string"
    ),
    "stop_words": "word string",
    "cleaning": "punctuation string, separators string, lowercase boolean, drop_empty boolean",
    "word_vectors": "word string, vector array<float>",
    "logreg_weights": "label bigint, intercept double, weights array<double>",
    "forest_trees": f"tree_id bigint, nodes array<struct<{_TREE_NODE_SCHEMA}>>",
    "settings": (
        "classes int, train_share double, seed bigint, vector_size int, min_count int, shards int"
    ),
    "scores": "model string, settings string, tuning_f1 double, held_out_f1 double",
}


def get_table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(folder, name))


def read_small_table(
    spark: SparkSession, folder: str, name: str, max_rows: int
) -> pa.Table:
    """Collect a small table (e.g. a classifier) as Arrow, raising if it exceeds ``max_rows``."""
    table = read(spark, folder, name).limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(
            f"{get_table_path(folder, name)} has more than {max_rows:,} rows"
        )
    return table


def replace(rows: DataFrame, folder: str, name: str) -> None:
    rows.write.mode("overwrite").parquet(get_table_path(folder, name))


def replace_small(spark: SparkSession, table: pa.Table, folder: str, name: str) -> None:
    """Overwrite a table with Arrow data in one file. Counterpart of :func:`read_small_table`."""
    replace(spark.createDataFrame(table, SCHEMAS[name]).coalesce(1), folder, name)
