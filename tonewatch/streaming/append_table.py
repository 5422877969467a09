"""An append-only CSV or Parquet table for streaming output, with small-file compaction."""

import logging
import math
from dataclasses import dataclass, field
from functools import partial
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit

from tonewatch import storage
from tonewatch.sources import csv_files
from tonewatch.streaming.batch_folders import BatchFolders, BatchRange
from tonewatch.streaming.sources import read_file_stream

logger = logging.getLogger(__name__)

# Target size and minimum average row count of compacted files.
FILE_BYTES = 128 * 2**20
MIN_ROWS_PER_FILE = 100_000
# Compacting a folder of this size again would not improve read performance.
SETTLED_BYTES = 64 * FILE_BYTES


class FolderStats(NamedTuple):
    rows: int
    files: int
    bytes: int


@dataclass(frozen=True)
class AppendTable:
    """A table with one folder of small files per batch, which :meth:`compact` merges in place.

    Rows from outside the stream can be appended with batch ids -1, -2 and so on. They are never
    compacted with streamed batches, so the sign of ``batch`` always distinguishes the two.
    """

    spark: SparkSession
    path: str
    schema: str
    format: Literal["csv", "parquet"] = "parquet"
    # Committed folders are immutable, so their stats are computed once and cached.
    _extents: dict[BatchRange, FolderStats] = field(
        default_factory=dict, compare=False, repr=False
    )

    @property
    def folders(self) -> BatchFolders:
        return BatchFolders(self.spark, self.path)

    def append(self, df: DataFrame, batch_id: int) -> None:
        self.folders.append(self._writer(df), batch_id)

    def read(self) -> DataFrame:
        """Read all committed rows. For compacted rows, ``batch`` is the last id in their range."""
        return self._restore(self._load(self.folders.live()))

    def stream(self) -> DataFrame:
        """Stream committed rows at least once: compaction redelivers the rows it rewrites."""
        storage.make_folder(self.spark, self.path)
        schema = f"{self.schema}, batch string"
        stream_df = read_file_stream(
            self.spark, self.path, schema, self.format, **self._read_options
        )
        return self._restore(stream_df.drop("batch"))

    def extent(self) -> FolderStats:
        """Return total rows, files and bytes. Scans any folders this instance has not cached."""
        return self._extent_of(self.folders.live())

    def compact(self) -> None:
        """Compact the batches committed since the last call into a few large files.

        Rows are preserved exactly, without a shuffle. The new files are read back and their row
        count is verified before they replace the old ones. This is a no-op without new batches.
        """
        live_ranges = self.folders.live()
        streamed_ranges = [
            batch_range for batch_range in live_ranges if batch_range.first >= 0
        ]
        external_ranges = [
            batch_range
            for batch_range in reversed(live_ranges)
            if batch_range.first < 0
        ]
        for batch_ranges in (streamed_ranges, external_ranges):
            if ranges_to_compact := self.folders.due(batch_ranges, SETTLED_BYTES):
                self.folders.merge(
                    ranges_to_compact, partial(self._rewrite, ranges_to_compact)
                )

    def _rewrite(self, batch_ranges: list[BatchRange], path: str) -> None:
        df = self._load(batch_ranges)
        stats_before = self._extent_of(batch_ranges)
        num_files = min(
            math.ceil(stats_before.bytes / FILE_BYTES),
            stats_before.rows // MIN_ROWS_PER_FILE,
        )
        self._writer(df.drop("batch").coalesce(max(num_files, 1))).save(path)
        merged_range = BatchRange(batch_ranges[0].first, batch_ranges[-1].last, True)
        written_df = self._reader.schema(self.schema).load(path)
        stats_after = _compute_folder_stats(
            written_df.withColumn("batch", lit(merged_range.last)), [merged_range]
        )[merged_range]
        if stats_after.rows != stats_before.rows:
            raise OSError(
                f"A merge of {stats_before.rows:,} rows in {self.path} gave {stats_after.rows:,}"
            )
        self._extents[merged_range] = stats_after
        logger.info("Merged %s into %s in %s", stats_before, stats_after, self.path)

    def _extent_of(self, batch_ranges: list[BatchRange]) -> FolderStats:
        if uncached := [
            batch_range
            for batch_range in batch_ranges
            if batch_range not in self._extents
        ]:
            self._extents.update(_compute_folder_stats(self._load(uncached), uncached))
        return _sum_folder_stats(
            [self._extents[batch_range] for batch_range in batch_ranges]
        )

    def _load(self, batch_ranges: list[BatchRange]) -> DataFrame:
        return self.folders.load(self._reader, self.schema, batch_ranges)

    def _restore(self, df: DataFrame) -> DataFrame:
        return df.fillna("") if self.format == "csv" else df

    @property
    def _read_options(self) -> dict[str, str]:
        return csv_files.READ_OPTIONS if self.format == "csv" else {}

    @property
    def _reader(self) -> DataFrameReader:
        return self.spark.read.format(self.format).options(**self._read_options)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        options = csv_files.WRITE_OPTIONS if self.format == "csv" else {}
        return df.write.format(self.format).options(**options)


def _compute_folder_stats(
    df: DataFrame, batch_ranges: list[BatchRange]
) -> dict[BatchRange, FolderStats]:
    """Compute the row, file and byte counts of each batch folder in a single scan of ``df``."""
    file_stats_df = df.groupBy(
        "batch", "_metadata.file_path", "_metadata.file_size"
    ).count()
    stats_by_batch = {batch_range.last: [] for batch_range in batch_ranges}
    for batch_id, row_count, file_size in file_stats_df.select(
        "batch", "count", "file_size"
    ).collect():
        stats_by_batch[batch_id].append(FolderStats(row_count, 1, file_size))
    return {
        batch_range: _sum_folder_stats(stats_by_batch[batch_range.last])
        for batch_range in batch_ranges
    }


def _sum_folder_stats(stats: list[FolderStats]) -> FolderStats:
    return FolderStats(*map(sum, zip(FolderStats(0, 0, 0), *stats, strict=True)))
