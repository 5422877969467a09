"""Helpers for feeding test data to a stream and simulating a crash before the last commit."""

import re
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tonewatch.streaming.sources import read_file_stream


class StreamInput:
    """A file stream source directory that tests can append rows to."""

    def __init__(self, spark: SparkSession, input_dir: Path, schema: str):
        input_dir.mkdir()
        self.spark = spark
        self.folder = str(input_dir)
        self.schema = schema

    def add(self, rows: DataFrame | list[tuple]) -> None:
        if isinstance(rows, list):
            rows = self.spark.createDataFrame(rows, self.schema)
        rows.coalesce(1).write.mode("append").parquet(self.folder)

    def stream(self, **options: str) -> DataFrame:
        return read_file_stream(self.spark, self.folder, self.schema, **options)


def split_out_of_order(df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split rows round-robin into out-of-order batches, spreading duplicates across batches."""
    table = df.toArrow()
    batches = (
        table.take(list(range(i, len(table), num_batches))) for i in range(num_batches)
    )
    return [df.sparkSession.createDataFrame(batch, df.schema) for batch in batches]


def delete_last_commit(job_dir: Path) -> None:
    """Simulate a crash after a batch's output is written but before the batch is committed to the
    checkpoint. The job replays that batch on restart."""
    commits_dir = job_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def replay_last_batch_at(job_dir: Path, timestamp_ms: int) -> None:
    """Edit the checkpoint so that the last batch is replayed with the given batch timestamp."""
    delete_last_commit(job_dir)
    offsets_dir = job_dir / "checkpoint" / "offsets"
    last_file = max(
        (p for p in offsets_dir.iterdir() if p.name.isdigit()),
        key=lambda p: int(p.name),
    )
    last_file.write_text(
        re.sub(r'(?<="batchTimestampMs":)\d+', str(timestamp_ms), last_file.read_text())
    )
    (offsets_dir / f".{last_file.name}.crc").unlink(missing_ok=True)
