"""A Parquet table with one row per key, maintained by streaming upserts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by
from pyspark.sql.types import StructType

from tonewatch.streaming.batch_folders import BatchFolders, BatchRange


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that each batch upserts into. New keys are inserted; an existing key's
    values are overwritten or, if the table is ``additive``, incremented.

    Parquet cannot be updated in place, and rewriting the table for every batch would get steadily
    more expensive. Each batch therefore writes only its changes, which are merged by key on read.
    To keep reads fast, :meth:`compact` materializes the merge separately, so that no batch ever
    rewrites existing data.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    additive: bool = False

    @property
    def folders(self) -> BatchFolders:
        return BatchFolders(self.spark, self.path)

    def merge(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch's changes, which must have at most one row per key. Must be called for
        every batch, in order, even when there are no changes."""
        self.folders.append(
            changes_df.select(*self._columns).write.format("parquet"), batch_id
        )

    def read(
        self, as_of: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return a snapshot as of batch ``as_of``, by default the latest. The previous batch's
        snapshot is always available, and earlier ones until their directories expire.

        If ``matching`` is given, semi-join against it on all of its columns. The filter is applied
        before merging by key, so the rest of the table is not shuffled.
        """
        ranges = self.folders.live(as_of)
        if (
            as_of is not None
            and sum(batch_range.batches for batch_range in ranges) <= as_of
        ):
            raise ValueError(f"{self.path} does not hold the table as of batch {as_of}")
        versions_df = self._load(ranges)
        if matching is not None:
            versions_df = versions_df.join(
                matching.distinct(), matching.columns, "left_semi"
            )
        return (
            self._fold(versions_df)
            if len(ranges) > 1
            else versions_df.select(*self._columns)
        )

    def compact(self) -> None:
        """Compact the batches written since the last call into one directory. The latest batch is
        excluded, because retrying it requires the previous snapshot."""
        if ranges_to_compact := self.folders.due(self.folders.live()[:-1]):
            # Sort by key so that lookups can use Parquet statistics to skip most of the data.
            compacted_df = self._fold(
                self._load(ranges_to_compact)
            ).sortWithinPartitions(*self.keys)
            self.folders.merge(ranges_to_compact, compacted_df.write.parquet)

    @property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _load(self, ranges: list[BatchRange]) -> DataFrame:
        return self.folders.load(self.spark.read.format("parquet"), self.schema, ranges)

    def _fold(self, versions_df: DataFrame) -> DataFrame:
        def aggregate_column(name: str):
            return (F.sum(name) if self.additive else max_by(name, "batch")).alias(name)

        agg_exprs = [
            aggregate_column(name) for name in self._columns if name not in self.keys
        ]
        return versions_df.groupBy(*self.keys).agg(*agg_exprs).select(*self._columns)
