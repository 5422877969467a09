"""Joins that tolerate arbitrary skew in the join key.

Adaptive query execution splits a skewed partition only in some plans, and only on one side of an
outer join. These joins detect hot keys up front and salt each across as many tasks as it needs.
"""

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tonewatch.functions.labels import SEED
from tonewatch.operators.key_filter import KeyBloomFilter
from tonewatch.session import create_literal_df

MAX_BROADCAST_BYTES = 32 * 2**20
# Estimated size of a row with a few numeric columns in a broadcast hash table.
BYTES_PER_ROW = 64
# Target number of narrow rows of one key per task, and how many of those to sample.
ROWS_PER_TASK, SAMPLES_PER_TASK = 1_000_000, 200
# Any key beyond this limit holds under 1 / MAX_HOT_KEYS of the rows and is joined without salting.
MAX_HOT_KEYS = 100_000


def fits_broadcast(df: DataFrame, *text_columns: str) -> bool:
    """Check whether a materialized table of numeric and ``text_columns`` data can be broadcast."""
    text_sizes = (coalesce(octet_length(name), lit(0)) for name in text_columns)
    size_bytes = df.agg(F.sum(sum(text_sizes, lit(BYTES_PER_ROW)))).first()[0] or 0
    return size_bytes <= MAX_BROADCAST_BYTES


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    text_columns: Sequence[str] = (),
    rows_per_task: int | None = None,
) -> DataFrame:
    """Left join a materialized lookup table: broadcast it if small, else use :func:`spread_join`."""
    if fits_broadcast(lookup_df, *text_columns):
        return df.join(broadcast(lookup_df), key, "left")
    return spread_join(df, lookup_df, key, "left", rows_per_task)


def lookup_join_wide(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    text_columns: Sequence[str] = (),
    rows_per_task: int | None = None,
) -> DataFrame:
    """Like :func:`lookup_join`, for wide rows (e.g. full texts) cheaper to rescan than to shuffle.

    If the lookup table is too large to broadcast, a Bloom filter of its keys is broadcast instead,
    and only the rows that pass it are shuffled. If it has too many keys for the filter to be
    selective, all rows are shuffled.
    """
    if fits_broadcast(lookup_df, *text_columns):
        return df.join(broadcast(lookup_df), key, "left")
    key_hash = _hash_join_key(df, lookup_df, key)
    bloom_filter = KeyBloomFilter(lookup_df, key_hash)
    if not bloom_filter.is_selective:
        return spread_join(df, lookup_df, key, "left", rows_per_task)
    candidates_df, unmatched_df = bloom_filter.split(df, key_hash)
    # Sample the unfiltered input, since the Bloom filter would have to compute every row's key.
    hot_keys = _find_hot_keys([df], key_hash, rows_per_task or ROWS_PER_TASK)
    joined_df = _salted_join(candidates_df, lookup_df, key, "left", key_hash, hot_keys)
    return joined_df.union(unmatched_df.join(lookup_df.limit(0), key, "left"))


def spread_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    rows_per_task: int | None = None,
    both_sides: bool = False,
) -> DataFrame:
    """Run ``left.join(right, key, how)``, salted to about ``rows_per_task`` rows per key and task.

    Hot keys, including null, are detected in ``left``, or in ``both_sides`` of an inner join.
    Detection eagerly samples the keys; it affects only partitioning, never the result. Each hot key
    gets a grid of salt buckets. A left row is replicated across one grid row and a right row across
    one grid column, so every pair matches exactly once. With no hot keys, this is a plain join.
    """
    if how not in (("inner",) if both_sides else ("inner", "left")):
        raise ValueError(
            "Only an inner join, or the left side of a left join, can be spread"
        )
    key_hash = _hash_join_key(left, right, key)
    hot_keys = _find_hot_keys(
        [left, right] if both_sides else [left],
        key_hash,
        rows_per_task or ROWS_PER_TASK,
    )
    return _salted_join(left, right, key, how, key_hash, hot_keys)


def _hash_join_key(left: DataFrame, right: DataFrame, key: str) -> Column:
    """Hash the join key as a common type, so that equal keys of different types hash equally."""
    common_type = left.select(key).union(right.select(key)).schema[0].dataType
    return xxhash64(col(key).cast(common_type))


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str,
    key_hash: Column,
    hot: list[tuple],
) -> DataFrame:
    if not hot:
        return left.join(right, key, how)

    hash_col, left_salt, right_salt = (
        f"{prefix}_{uuid.uuid4().hex}" for prefix in ("hash", "down", "across")
    )
    schema = f"{hash_col} long, {left_salt} int, {right_salt} int"
    salt_counts_df = broadcast(create_literal_df(left.sparkSession, hot, schema))

    def add_salt(df: DataFrame, own_salt: str, other_salt: str) -> DataFrame:
        with_counts_df = (
            df.join(salt_counts_df, key_hash == col(hash_col), "left")
            .drop(hash_col)
            .fillna(1, [own_salt, other_salt])
        )
        # Salt by partition id: it is stable across task retries and spreads even exact duplicates.
        salted_df = with_counts_df.withColumn(
            own_salt, spark_partition_id() % col(own_salt)
        )
        return salted_df.withColumn(
            other_salt, explode(sequence(lit(0), col(other_salt) - 1))
        )

    left = add_salt(left, left_salt, right_salt)
    right = add_salt(right, right_salt, left_salt)
    return left.join(right, [key, left_salt, right_salt], how).drop(
        left_salt, right_salt
    )


def _find_hot_keys(
    dfs: Sequence[DataFrame], key_hash: Column, rows_per_task: int
) -> list[tuple]:
    """Return each hot key's hash and the number of salt buckets its left and right rows need."""
    fraction = min(1.0, SAMPLES_PER_TASK / rows_per_task)
    samples = (
        df.sample(fraction, SEED).select(
            key_hash.alias("hash"), lit(side).alias("side")
        )
        for side, df in enumerate(dfs)
    )
    task_counts = (
        ceil(count_if(col("side") == side) / fraction / rows_per_task)
        for side in (0, 1)
    )
    left_buckets, right_buckets = (
        greatest(task_count, lit(1)) for task_count in task_counts
    )
    total_buckets = col("down") * col("across")
    return (
        reduce(DataFrame.union, samples)
        .groupBy("hash")
        .agg(left_buckets.alias("down"), right_buckets.alias("across"))
        .filter(total_buckets > 1)
        .orderBy(total_buckets.desc())
        .take(MAX_HOT_KEYS)
    )
