"""Hash-bucketed storage for large word vector tables, so that lookups can prune partitions."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, collect_set, lit, pmod, xxhash64

# With smaller buckets, opening a file would take longer than reading it.
WORDS_PER_BUCKET = 4_096
MAX_BUCKETS = 2**16


def write_buckets(vectors: DataFrame, words: int, path: str) -> None:
    """Overwrite ``path`` with one file per bucket. ``words`` is the approximate vocabulary size.

    Files are partitioned as ``buckets=<n>/bucket=<i>``, so the table records its own bucket count and
    can still be read as a regular Parquet table.
    """
    buckets = min(max(1, math.ceil(words / WORDS_PER_BUCKET)), MAX_BUCKETS)
    bucketed_df = vectors.withColumns(
        {"buckets": lit(buckets), "bucket": _hash_to_bucket(buckets)}
    )
    writer = bucketed_df.repartition("bucket").write.partitionBy("buckets", "bucket")
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)


def bucket_count(vectors: DataFrame) -> Column:
    """Return an aggregate expression for the table's bucket count, null if it is not bucketed."""
    return F.max("buckets" if "buckets" in vectors.columns else lit(None))


def read_matching_buckets(
    vectors: DataFrame, buckets: int, lookup_df: DataFrame
) -> DataFrame:
    """Read only the buckets that a ``word`` in ``lookup_df`` hashes to. No other file is opened."""
    bucket_ids = lookup_df.agg(collect_set(_hash_to_bucket(buckets))).scalar()
    return vectors.filter(array_contains(bucket_ids, col("bucket")))


def _hash_to_bucket(buckets: int) -> Column:
    return pmod(xxhash64("word"), lit(buckets)).cast("int")
