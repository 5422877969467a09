import random
from collections import Counter

from pyspark.sql.functions import col, desc, lit, sha2

from tests.support import rows_of
from tonewatch.operators.ordering import (
    with_running_totals,
    rebalance_partitions,
    top_rows,
)


def test_running_totals_with_skewed_group_spanning_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "23")
    rng = random.Random(3)
    groups = ["large"] * 30 + list("abcdefghijklmnopqrstuvwxyz")
    records = [(rng.choice(groups), step, rng.randrange(4)) for step in range(1500)]
    df = spark.createDataFrame(
        rng.sample(records, len(records)), ["name", "step", "amount"]
    )

    totals_df = with_running_totals(
        df, ["step"], {"n": lit(1), "sum": col("amount")}, by=["name"]
    )

    counts, sums, expected = Counter(), Counter(), []
    for name, step, amount in records:
        counts[name] += 1
        sums[name] += amount
        expected.append((name, step, amount, counts[name], sums[name]))
    assert rows_of(totals_df) == sorted(expected)


def test_running_totals_without_grouping(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    totals_df = with_running_totals(
        spark.range(1000).repartition(5), ["id"], {"sum": col("id")}
    )
    assert rows_of(totals_df) == [(n, n * (n + 1) // 2) for n in range(1000)]


def test_top_rows_overall_and_per_group(spark):
    df = spark.range(10).withColumn("odd", col("id") % 2)
    assert rows_of(top_rows(df, 2, [desc("id")])) == [(8, 0, 2), (9, 1, 1)]
    assert rows_of(top_rows(df, 1, ["id"], by=["odd"])) == [(0, 0, 1), (1, 1, 1)]


def test_rebalance_repartitions_only_large_underpartitioned_input(spark):
    balanced_df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert rebalance_partitions(balanced_df) is balanced_df
    assert (
        rebalance_partitions(spark.range(100, numPartitions=1)).rdd.getNumPartitions()
        == 1
    )
    large_df = spark.range(200_000, numPartitions=1).select(
        sha2(col("id").cast("string"), 256)
    )
    assert rebalance_partitions(large_df).rdd.getNumPartitions() > 1
