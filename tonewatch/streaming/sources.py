"""Streaming source readers and helpers that add ingestion metadata to messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    monotonically_increasing_id,
    raise_error,
    spark_partition_id,
    when,
)
from pyspark.sql.types import StructType

from tonewatch.sources import tables

# Approximate input size per cluster core for each micro-batch when processing a backlog.
BATCH_BYTES_PER_CORE = 256 * 2**20
# Size of the ID range reserved for each batch, used for rows that arrive without an ID.
IDS_PER_BATCH = 2**35
# monotonically_increasing_id stores the row number within a partition in the lower 33 bits.
_ROWS_PER_PARTITION = 2**33


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Stream existing and newly arriving files at ``path``, processing each file once."""
    reader = spark.readStream.format(file_format).schema(schema)
    return reader.options(**_with_default_batch_limit(spark, options)).load(path)


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, **options: str
) -> DataFrame:
    """Stream a Parquet table stored as either a single file or a directory."""
    # The file source requires a directory unless given a glob, so use one matching only this path.
    parent_dir, separator, name = path.rstrip("/").rpartition("/")
    return read_file_stream(
        spark, f"{parent_dir}{separator}{{{name}}}", schema, **options
    )


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, **options: str
) -> DataFrame:
    return read_parquet_stream(
        spark, tables.get_table_path(data_dir, name), tables.SCHEMAS[name], **options
    )


def read_text_stream(
    spark: SparkSession, source: str = "text", **options: str
) -> DataFrame:
    """Stream one unmodified ``text`` row per line from any source with a ``value`` column.

    For example ``read_text_stream(spark, path=input_dir)`` for UTF-8 files, or ``source="kafka"``
    with that connector's options.
    """
    if source == "text":
        options = _with_default_batch_limit(spark, options)
    lines_df = spark.readStream.format(source).options(**options).load()
    return lines_df.select(col("value").cast("string").alias("text"))


def read_socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream lines from a TCP socket via :func:`read_text_stream`, connecting when a query starts.

    A socket is read by a single process and cannot be replayed, so lines in flight are lost when
    the job stops. Use it for trying out models; use files or a message queue in production.
    """
    return read_text_stream(spark, "socket", host=host, port=str(port))


def with_processing_time(df: DataFrame, output_col: str = "processed_at") -> DataFrame:
    """Add the micro-batch start time as a column. A retried batch keeps its original timestamp."""
    return df.withColumn(output_col, current_timestamp())


def select_id_and_text(messages: DataFrame) -> DataFrame:
    """Select ``text`` and, if present, ``message_id``."""
    return messages.select(
        *(name for name in ("message_id", "text") if name in messages.columns)
    )


def with_message_id(batch_df: DataFrame, number: int) -> DataFrame:
    """Add a ``message_id`` unique across the stream if the source has none, so that the logs can be
    joined as usual. ``number`` is the batch ID. Tasks assign IDs without coordination.
    """
    if "message_id" in batch_df.columns:
        return batch_df
    row_index = monotonically_increasing_id() % _ROWS_PER_PARTITION
    num_partitions = batch_df.rdd.getNumPartitions()
    indexed_df = batch_df.withColumn(
        "_index", row_index * num_partitions + spark_partition_id()
    )
    message_id = when(
        col("_index") < IDS_PER_BATCH, col("_index") + number * IDS_PER_BATCH
    )
    overflow_error = raise_error(
        "A batch has too many lines to number; limit the source's batch size"
    )
    return indexed_df.select(
        message_id.otherwise(overflow_error).alias("message_id"), *batch_df.columns
    )


def _with_default_batch_limit(
    spark: SparkSession, options: dict[str, str]
) -> dict[str, str]:
    if "maxFilesPerTrigger" in options:
        return options
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return {"maxBytesPerTrigger": str(batch_bytes), **options}
