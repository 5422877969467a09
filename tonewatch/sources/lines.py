"""Read text files with line numbers, so that a malformed line can be traced to its source."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from tonewatch.storage import materialize


def read_lines(spark: SparkSession, path: str | list[str], **options: str) -> DataFrame:
    """Read the text files at ``path`` as ``file_name``, ``line_no`` (1-based) and ``line``.

    Lines are numbered within each file split and then offset by the line counts of the preceding
    splits. This avoids sorting the lines or processing a large file in a single task.
    """
    split_keys = ["file_name", "_split_start"]
    # Split boundaries depend on the available cores, so materialize the scan to keep them stable.
    lines_df = materialize(
        spark.read.options(**options)
        .text(path)
        .select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("_split_start"),
            col("value").alias("line"),
            monotonically_increasing_id().alias("_counter"),
        ),
        "lines",
    )
    cumulative_window = Window.partitionBy("file_name").orderBy("_split_start")
    offsets_df = materialize(
        lines_df.groupBy(*split_keys)
        .agg(count("*").alias("lines"), F.max("_counter").alias("last"))
        .select(
            *split_keys,
            (F.sum("lines").over(cumulative_window) - col("last")).alias("_shift")
        ),
        "line-shifts",
    )
    line_no = col("_counter") + col("_shift")
    return lines_df.join(offsets_df, split_keys).select(
        "file_name", line_no.alias("line_no"), "line"
    )
