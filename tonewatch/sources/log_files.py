"""Legacy prediction logs: headerless ``timestamp,text,prediction`` CSV without message ids."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, inline_outer, lit, struct

from tonewatch.functions import fields
from tonewatch.operators.logs import union_models
from tonewatch.sources.lines import read_lines


def read_log_lines(spark: SparkSession, log_dirs: Mapping[str, str]) -> DataFrame:
    """Read each model's log folder into a DataFrame with the columns of the ``log_lines`` table.

    Reading a streaming sink from its root folder makes Spark use the sink's commit log, so
    uncommitted files from a failed write are ignored.
    """
    lines_df = union_models(
        {model: read_lines(spark, log_dir) for model, log_dir in log_dirs.items()}
    )
    return lines_df.withColumn("is_committed", lit(True))


def parse_log_lines(lines_df: DataFrame) -> DataFrame:
    """Parse lines of committed files into ``logged_at``, ``text``, ``prediction`` and ``ok``."""
    logged_at, text, prediction = (
        fields.field("_fields", position) for position in range(3)
    )
    parsed_struct = struct(
        fields.to_utc_timestamp(logged_at).alias("logged_at"),
        text.alias("text"),
        fields.to_decimal(prediction).alias("prediction"),
    )
    # The generator blocks predicate pushdown, so a later filter on `ok` does not re-parse the line.
    return (
        lines_df.filter("is_committed")
        .withColumn("_fields", fields.split_fields("line", ",", 3))
        .select("model", "file_name", "line_no", inline_outer(array(parsed_struct)))
        .withColumn("ok", col("logged_at").isNotNull() & col("prediction").isNotNull())
    )


def count_skipped(parsed_df: DataFrame) -> DataFrame:
    """Count each model's committed ``lines`` and how many were ``skipped`` as malformed."""
    return parsed_df.groupBy("model").agg(
        count("*").alias("lines"), count_if(~col("ok")).alias("skipped")
    )
