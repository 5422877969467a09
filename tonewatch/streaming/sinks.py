"""Append-only streaming sinks with exactly-once semantics."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

from tonewatch import storage
from tonewatch.sources import csv_files
from tonewatch.streaming.batch_folders import BatchFolders
from tonewatch.streaming.job import TRIGGER_ASAP, StreamJob, Trigger


class CsvSink(StreamJob):
    """Appends any stream to a directory of headerless CSV files that round-trip losslessly."""

    def start(
        self, stream_df: DataFrame, trigger: Trigger = TRIGGER_ASAP
    ) -> StreamingQuery:
        writer = stream_df.writeStream.format("csv").options(**csv_files.WRITE_OPTIONS)
        return self._start(writer.option("path", self.path("rows")), trigger)

    def read(self, schema: StructType | str) -> DataFrame:
        """Return the committed rows, ignoring files left behind by failed batches."""
        return csv_files.read_csv(self.spark, self.path("rows"), schema)


class ParquetBatchSink(StreamJob):
    """Writes any stream as Parquet, partitioned by micro-batch ID in the ``batch`` column."""

    def start(
        self, stream_df: DataFrame, trigger: Trigger = TRIGGER_ASAP
    ) -> StreamingQuery:
        storage.make_folder(self.spark, self.path("rows"))
        folders = BatchFolders(self.spark, self.path("rows"))
        return self._start_batches(
            stream_df,
            lambda df, batch_id: folders.append(df.write.format("parquet"), batch_id),
            trigger,
        )

    def read(self, schema: StructType) -> DataFrame:
        schema_with_batch = StructType(list(schema)).add("batch", LongType())
        return self.spark.read.schema(schema_with_batch).parquet(self.path("rows"))
