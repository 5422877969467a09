"""Shared streaming job support: output paths, checkpoints, triggers, state config and maintenance."""

import json
import logging
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, timestamp_millis
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tonewatch import storage
from tonewatch.streaming.append_table import AppendTable
from tonewatch.streaming.batch_folders import BatchFolders
from tonewatch.streaming.keyed_table import UpsertTable

logger = logging.getLogger(__name__)

Trigger = Mapping[str, str | bool]

TRIGGER_ASAP: Trigger = {"processingTime": "0 seconds"}
TRIGGER_EVERY_TEN_SECONDS: Trigger = {"processingTime": "10 seconds"}
# Process all available data, in as many micro-batches as needed, then stop.
TRIGGER_AVAILABLE_NOW: Trigger = {"availableNow": True}
MAINTENANCE_INTERVAL_SECONDS = 600
# Supported version of the checkpoint's offset log, from which a job reads its watermark.
OFFSET_LOG_VERSION = "v1"

_STATE_DEFAULTS = {
    # State grows with the stream, so keep it on disk and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics would cost an extra lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # No output here waits for a watermark, so state eviction can wait for the next non-empty batch.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """Base class for a streaming job that stores its outputs and checkpoint under ``folder``.

    Restarting on the same directory resumes the job; a new directory starts from scratch. Outputs
    detect a retried batch by its batch ID, so they must not outlive their checkpoint.
    """

    spark: SparkSession
    folder: str
    _batch_lock: threading.Lock = field(
        default_factory=threading.Lock, compare=False, repr=False
    )

    @classmethod
    def under(
        cls, spark: SparkSession, output_dir: str, *, fresh: bool = False
    ) -> Self:
        """Return the job for the latest ``start=<n>`` directory in ``output_dir``.

        With ``fresh``, use the next directory instead. The job then has no data or checkpoint, and
        a mistyped command cannot destroy earlier output.
        """
        latest_start = storage.max_partition_value(spark, output_dir, "start") or 0
        return cls(
            spark,
            f"{output_dir}/start={latest_start + 1 if fresh or not latest_start else latest_start}",
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def late(self) -> DataFrame:
        """Return the rows that arrived behind the watermark, if the job was configured with one."""
        return self.spark.read.parquet(self.path("late")).drop("batch")

    def compact(self) -> None:
        """Compact new batches in each output table. Safe to call while the job is running."""
        for table in self._outputs:
            table.compact()

    def expire(self) -> list[str]:
        """Delete the directories that this run wrote and :meth:`compact` has since superseded.

        Returns the superseded directories from earlier runs, which their owner can safely delete.
        """
        with self._batch_lock:
            return [path for table in self._outputs for path in table.folders.expire()]

    def await_with_upkeep(
        self,
        query: StreamingQuery,
        interval_seconds: float = MAINTENANCE_INTERVAL_SECONDS,
    ) -> None:
        """Wait for the query to terminate, periodically compacting the outputs.

        Superseded directories are retained for one interval so that concurrent readers can finish.
        A failed compaction leaves the data unchanged; it is logged and retried at the next interval.
        """
        while not query.awaitTermination(interval_seconds):
            try:
                self.expire()
                self.compact()
            except Exception:
                logger.exception("Could not compact the outputs in %s", self.folder)

    @property
    def _outputs(self) -> Sequence[AppendTable | UpsertTable]:
        return ()

    def _fix_settings(self, **settings: int) -> None:
        """Persist settings that the state or outputs depend on, and reject changes on restart."""
        for name, value in settings.items():
            if self._setting(name) not in (None, value):
                raise ValueError(
                    f"{self.folder} was started with {name}={self._setting(name)} and cannot be"
                    f" resumed with {value}; start afresh instead"
                )
            storage.make_folder(self.spark, self.path(f"settings/{name}={value}"))

    def _setting(self, name: str) -> int | None:
        return storage.max_partition_value(self.spark, self.path("settings"), name)

    def _start(self, writer: DataStreamWriter, trigger: Trigger) -> StreamingQuery:
        writer = writer.option("checkpointLocation", self.path("checkpoint")).trigger(
            **trigger
        )
        settings = dict(_STATE_DEFAULTS)
        sc = self.spark.sparkContext
        if sc.master.startswith("local"):
            # Each state partition adds fixed overhead per batch, and local mode needs only a few.
            settings["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
        with _temporary_session_defaults(self.spark, settings):
            return writer.start()

    def _start_batches(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        trigger: Trigger,
        output_mode: str = "append",
    ) -> StreamingQuery:
        def process_with_lock(batch: DataFrame, batch_id: int) -> None:
            # A batch may be reading directories that were just superseded, so expiry must wait.
            with self._batch_lock:
                process_batch(batch, batch_id)

        writer = stream_df.writeStream.outputMode(output_mode)
        return self._start(writer.foreachBatch(process_with_lock), trigger)

    def _start_keeping_late_rows(
        self,
        stream_df: DataFrame,
        input_df: DataFrame,
        event_time_col: str,
        process_batch: Callable[[DataFrame, int], None],
        trigger: Trigger,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a stream watermarked on ``event_time_col`` of ``input_df``, capturing late rows.

        Spark drops late rows silently, so a copy of the input bypasses the stateful operators, and
        rows behind the watermark are stored and counted.
        """
        bypass_df = input_df.select(struct("*").alias("_arrival"))
        late_folders = BatchFolders(self.spark, self.path("late"))

        def route_late_rows(batch: DataFrame, batch_id: int) -> None:
            with cached(batch):
                late_df = batch.select("_arrival.*").filter(
                    col(event_time_col) <= self._watermark(batch_id)
                )
                late_folders.append(late_df.write.format("parquet"), batch_id)
                if late_count := late_df.count():
                    logger.warning(
                        "Set %d late rows aside in %s", late_count, late_folders.path
                    )
                process_batch(
                    batch.filter(col("_arrival").isNull()).drop("_arrival"), batch_id
                )

        combined_df = stream_df.unionByName(bypass_df, allowMissingColumns=True)
        return self._start_batches(combined_df, route_late_rows, trigger, output_mode)

    def _watermark(self, batch_id: int) -> Column:
        """Return the late-data cutoff for this batch: the watermark that the checkpoint records
        for the previous batch."""
        if batch_id == 0:
            return timestamp_millis(lit(0))
        offset_log_df = self.spark.read.text(
            self.path(f"checkpoint/offsets/{batch_id - 1}"), wholetext=True
        )
        version, metadata, *_ = offset_log_df.first().value.splitlines()
        if version != OFFSET_LOG_VERSION:
            raise RuntimeError(
                f"Cannot tell late rows from an offset log of version {version}"
            )
        return timestamp_millis(lit(json.loads(metadata)["batchWatermarkMs"]))


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a batch for reuse across outputs, so that its state is updated only once."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()


@contextmanager
def _temporary_session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any settings not already set on the session, so that a starting query can
    copy them."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
