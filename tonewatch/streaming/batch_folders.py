"""Per-batch output directories for a stream, with atomic commits and safe compaction."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import substring_index

from tonewatch import storage

# Spark's readers ignore paths whose names begin with an underscore.
PENDING_DIR = "_pending"


class BatchRange(NamedTuple):
    """The batch IDs in one directory: ``batch=7`` as written, or ``batch=0_7`` after compaction."""

    first: int
    last: int
    is_merged: bool

    @property
    def name(self) -> str:
        return (
            f"batch={self.first}_{self.last}"
            if self.is_merged
            else f"batch={self.last}"
        )

    @property
    def batches(self) -> int:
        return self.last - self.first + 1


@dataclass(frozen=True)
class BatchFolders:
    """Manages immutable batch directories, each committed by a single rename.

    A compacted directory *supersedes* all directories whose batches it covers: readers ignore
    those, whether or not they have been deleted. Compaction can therefore be interrupted at any
    point, and can run concurrently with the stream.
    """

    spark: SparkSession
    path: str

    def append(self, writer: DataFrameWriter, batch_id: int) -> None:
        """Write a batch idempotently. A retry still computes the rows, because upstream stateful
        operators must reprocess them."""
        staging_path = f"{self.path}/{PENDING_DIR}"
        writer.mode("overwrite").save(staging_path)
        self.adopt(staging_path, batch_id)

    def adopt(self, staging_path: str, batch_id: int) -> None:
        """Commit a fully written directory as a batch, unless that batch exists, compacted or not."""
        if not self.holds(batch_id):
            storage.move_into_place(
                self.spark,
                staging_path,
                self._folder(BatchRange(batch_id, batch_id, False)),
            )

    def holds(self, batch_id: int) -> bool:
        return any(
            batch_range.first <= batch_id <= batch_range.last
            for batch_range in self._spans()
        )

    def live(self, max_batch_id: int | None = None) -> list[BatchRange]:
        """Return the active batch ranges in order, optionally as of ``max_batch_id``."""
        return _drop_covered_ranges(
            [r for r in self._spans() if max_batch_id is None or r.last <= max_batch_id]
        )

    def load(
        self, reader: DataFrameReader, schema: str, ranges: list[BatchRange]
    ) -> DataFrame:
        """Read the given ranges, setting each row's ``batch`` to the last batch ID of its range."""
        reader = reader.schema(f"{schema}, batch string")
        if ranges:
            reader = reader.option("basePath", self.path)
        df = reader.load([self._folder(batch_range) for batch_range in ranges])
        return df.withColumn("batch", substring_index("batch", "_", -1).cast("long"))

    def due(
        self, ranges: list[BatchRange], target_bytes: int | None = None
    ) -> list[BatchRange]:
        """Select the ranges to compact next from adjacent ``ranges``, given oldest first.

        Selects the uncompacted batches, plus each earlier range that covers no more batches than
        all later ones combined. Both the directory count and write amplification therefore grow
        logarithmically with the number of batches. A compacted directory that has reached
        ``target_bytes`` is never rewritten.
        """
        selected, num_batches = [], 0
        for batch_range in reversed(ranges):
            if batch_range.is_merged and (
                batch_range.batches > num_batches
                or self._reaches(batch_range, target_bytes)
            ):
                break
            selected.append(batch_range)
            num_batches += batch_range.batches
        return sorted(selected)

    def merge(self, ranges: list[BatchRange], write_fn: Callable[[str], None]) -> None:
        """Supersede adjacent ranges with the output that ``write_fn`` writes to the given path."""
        with storage.Scratch(self.spark, "_merging", parent=self.path) as scratch:
            write_fn(staging_path := scratch.path("rows"))
            merged_range = BatchRange(ranges[0].first, ranges[-1].last, True)
            storage.move_into_place(
                self.spark, staging_path, self._folder(merged_range)
            )

    def expire(self) -> list[str]:
        """Delete superseded directories written by this run, and return the paths of the rest.

        Those come from earlier runs. No reader needs them, but deleting them is left to the owner.
        """
        ranges = self._spans()
        superseded_paths = map(
            self._folder, sorted(set(ranges) - set(_drop_covered_ranges(ranges)))
        )
        return [
            path
            for path in superseded_paths
            if not storage.remove_if_owned(self.spark, path)
        ]

    def _spans(self) -> list[BatchRange]:
        all_bounds = (
            value.split("_")
            for value in storage.list_partition_values(self.spark, self.path, "batch")
        )
        return [
            BatchRange(int(bounds[0]), int(bounds[-1]), len(bounds) > 1)
            for bounds in all_bounds
        ]

    def _folder(self, batch_range: BatchRange) -> str:
        return f"{self.path}/{batch_range.name}"

    def _reaches(self, batch_range: BatchRange, min_bytes: int | None) -> bool:
        return (
            min_bytes is not None
            and storage.get_folder_size(self.spark, self._folder(batch_range))
            >= min_bytes
        )


def _drop_covered_ranges(ranges: list[BatchRange]) -> list[BatchRange]:
    """Return the ranges that are not covered by another range, in order."""
    active_ranges: list[BatchRange] = []
    for batch_range in sorted(
        ranges, key=lambda r: (r.first, -r.last, not r.is_merged)
    ):
        if not active_ranges or batch_range.first > active_ranges[-1].last:
            active_ranges.append(batch_range)
        elif batch_range.last > active_ranges[-1].last:
            raise ValueError(
                f"The folders {active_ranges[-1].name} and {batch_range.name} overlap"
            )
    return active_ranges
