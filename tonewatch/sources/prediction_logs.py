"""Locate a model's prediction log and read it in batch or streaming mode."""

from dataclasses import dataclass
from typing import Literal, Self

from pyspark.sql import DataFrame, SparkSession

from tonewatch import storage
from tonewatch.sources import tables
from tonewatch.streaming.append_table import AppendTable
from tonewatch.streaming.sources import read_parquet_stream

# Schema of the scoring job's CSV output, in file column order.
CSV_SCHEMA = "logged_at timestamp, message_id bigint, text string, prediction double, release int"


@dataclass(frozen=True)
class PredictionLog:
    """A prediction log: a CSV folder the scoring job appends to, or an archived Parquet table."""

    path: str
    format: Literal["csv", "parquet"] = "csv"

    @classmethod
    def in_tables(cls, data_dir: str, model: str) -> Self:
        return cls(tables.get_table_path(data_dir, f"{model}_log"), "parquet")

    def exists(self, spark: SparkSession) -> bool:
        return storage.exists(spark, self.path)

    def table(self, spark: SparkSession) -> AppendTable:
        """Return a CSV log as an :class:`AppendTable`, for appends and compaction."""
        return AppendTable(spark, self.path, CSV_SCHEMA, "csv")

    def read(self, spark: SparkSession) -> DataFrame:
        self._require(spark)
        if self.format == "csv":
            return self.table(spark).read()
        return spark.read.schema(tables.LOG_SCHEMA).parquet(self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the log with at-least-once delivery. Downstream jobs ignore exact duplicates."""
        self._require(spark)
        if self.format == "csv":
            return self.table(spark).stream()
        return read_parquet_stream(spark, self.path, tables.LOG_SCHEMA)

    def _require(self, spark: SparkSession) -> None:
        if not self.exists(spark):
            raise FileNotFoundError(f"There is no prediction log at {self.path}")
