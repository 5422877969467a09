"""Ranking, running totals and rebalancing that avoid processing a large group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from tonewatch.storage import materialize


def top_rows(
    df: DataFrame, limit: int, order: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``limit`` rows, overall or per group, with a 1-based ``rank``.

    In both cases Spark applies the limit within each partition before the shuffle.
    """
    if not by:
        df = df.orderBy(*order).limit(limit)
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("rank", rank).filter(col("rank") <= limit)


def with_running_totals(
    df: DataFrame,
    order: Sequence[str],
    amounts: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative sum of each of ``amounts`` within its group, including the current row.

    A plain window would sort a whole group, or the whole table, in one task. Instead the rows are
    range-partitioned evenly; each partition computes a local running total and adds an offset from
    earlier partitions. ``by`` and ``order`` together must be unique, and ``by`` must not be null.
    """
    # Range boundaries are sampled, so materialize to give both branches the same partitioning.
    partitioned_df = materialize(
        df.withColumns(dict(amounts))
        .repartitionByRange(*by, *order)
        .withColumn("_range", spark_partition_id()),
        "ranges",
    )
    running_window = (
        Window.partitionBy("_range", *by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_totals_df = partitioned_df.withColumns(
        {name: F.sum(name).over(running_window) for name in amounts}
    )
    # Safe to broadcast: at most two rows per range partition, regardless of table size.
    offsets_df = broadcast(_compute_range_offsets(partitioned_df, list(amounts), by))
    return local_totals_df.join(offsets_df, ["_range", *by], "left").select(
        *df.columns,
        *(
            (col(name) + coalesce(f"_carried_{name}", lit(0))).alias(name)
            for name in amounts
        ),
    )


def rebalance_partitions(df: DataFrame) -> DataFrame:
    """Rebalance a scan with too few partitions to use more cores for expensive per-row work.

    Adaptive query execution picks the partition count by data size, so a tiny input stays in one
    task and one file. A large table already has enough partitions and is returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.hint("rebalance") if df.rdd.getNumPartitions() * 2 <= cores else df


def _compute_range_offsets(
    partitioned_df: DataFrame, amounts: list[str], by: Sequence[str]
) -> DataFrame:
    """Sum the amounts in all preceding range partitions for groups that may span a boundary."""
    if by:
        group_key = struct(*by)
        bounds_df = partitioned_df.groupBy("_range").agg(
            array(F.min(group_key), F.max(group_key)).alias("_bounds")
        )
        partitioned_df = partitioned_df.join(broadcast(bounds_df), "_range").filter(
            array_contains("_bounds", group_key)
        )
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals_df = partitioned_df.groupBy("_range", *by).agg(
        *(F.sum(name).alias(name) for name in amounts)
    )
    offsets = (
        F.sum(name).over(preceding_window).alias(f"_carried_{name}") for name in amounts
    )
    return totals_df.select("_range", *by, *offsets)
