"""Distributed connected components for graphs too large for a single machine."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    posexplode,
    when,
)

from tonewatch.operators import joins
from tonewatch.storage import Scratch

JoinFunction = Callable[[DataFrame, DataFrame, str, str], DataFrame]


def find_component_roots(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has the integer columns ``node`` and ``root``; either may be the larger. Large-star
    and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014)
    alternate until the graph is a forest of stars, which takes a logarithmic number of rounds.
    Neighbours are only aggregated to their minimum, and both steps use salted joins while any
    node's degree exceeds the per-task row limit, so nodes can have arbitrarily high degree.
    """
    oriented = edges.filter(col("node") != col("root")).select(
        greatest("node", "root").alias("node"), least("node", "root").alias("root")
    )
    edges = scratch.store(oriented.distinct(), "edges")
    while (stats := _compute_graph_stats(edges)).unsettled:
        join = joins.spread_join if stats.degree > joins.ROWS_PER_TASK else _plain_join
        previous = edges
        edges = scratch.store(_small_star(_large_star(edges, join), join), "edges")
        scratch.release(previous)
    return edges


def _plain_join(left: DataFrame, right: DataFrame, key: str, how: str) -> DataFrame:
    return left.join(right, key, how)


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame, join: JoinFunction) -> DataFrame:
    """Link each node's larger neighbours to its smallest one. High-degree roots skew this join."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return join(edges, min_neighbours, "root", "left").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame, join: JoinFunction) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest one."""
    new_source = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined = join(edges, _min_neighbours(edges), "node", "inner")
    return joined.select(
        new_source.alias("node"), col("lowest").alias("root")
    ).distinct()


def _compute_graph_stats(edges: DataFrame) -> Row:
    """Return the maximum ``degree`` and the count of ``unsettled`` nodes: those with multiple
    outgoing edges, or both outgoing and incoming edges. A forest of stars has none."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.sum("points").alias("points"), count("*").alias("edges")
    )
    unsettled = count_if((col("points") > 0) & (col("edges") > 1))
    return degrees.agg(
        unsettled.alias("unsettled"), F.max("edges").alias("degree")
    ).first()
