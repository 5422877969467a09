"""Cluster blocks of candidate matches into connected components without materializing all pairs.

A similarity operator assigns its *nodes* (distinct texts or vectors) to *blocks* so that every
linked pair shares a block. Large blocks are split into *tiles* of bounded size, and each task
compares one pair of tiles. A task emits only a link count and one edge per node, which is enough to
preserve connectivity. Output is therefore linear in the size of a near-duplicate cluster. When link
counts are not needed, so is the running time.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from tonewatch.llm.batches import map_groups
from tonewatch.llm.components import find_component_roots
from tonewatch.operators.joins import spread_join
from tonewatch.storage import Scratch

ROWS_PER_OUTPUT_BATCH = 10_000
# For blocks with at most this many tiles, comparing all tile pairs is cheaper than pruning them.
FEW_TILES = 8

# Takes the rows of two tiles (or one tile twice) and returns a mask of pairs linked in this block.
CompareFn = Callable[[pa.Table, pa.Table], np.ndarray]


def with_tile_counts(members: DataFrame, tile_fraction: Column) -> DataFrame:
    """Add ``tiles``, the tile count per ``block``, given the fraction of a tile each row fills.

    Single-member blocks contain no pairs and are dropped.
    """
    block_stats = members.groupBy("block").agg(
        F.count("*").alias("members"), ceil(F.sum(tile_fraction)).alias("tiles")
    )
    return spread_join(
        members, block_stats.filter(col("members") > 1).drop("members"), "block"
    )


def link_tiles(members: DataFrame, compare: CompareFn) -> DataFrame:
    """Compare all tile pairs in each block and return ``node``, ``links`` and ``root``.

    ``members`` must have ``block``, ``tiles``, ``node`` and ``copies``; extra columns are passed to
    ``compare``. ``links`` is the sum of ``copies`` over a node's neighbors. A node gets one row for
    each tile pair in which it has links.
    """
    return _link_tile_pairs(_replicate_for_tile_pairs(_assign_tiles(members)), compare)


def connect_tiles(
    members: DataFrame,
    tile_fraction: Column,
    add_features: Callable[[DataFrame], DataFrame],
    compare: CompareFn,
    scratch: Scratch,
) -> DataFrame:
    """Return edges with the same connectivity as :func:`link_tiles`, but no valid ``links`` counts.

    The first pass arranges a large block's tiles in a binary tree and compares only adjacent ones,
    which connects most of a near-duplicate cluster. The block's largest component needs no more
    internal links, so the second pass compares only pairs with a member outside it.
    ``add_features`` adds the columns ``compare`` needs, for just the members involved in each pass.
    """
    members = scratch.store(members, "tiled")
    tile, num_tiles = col("tile"), col("tiles")
    tree_tiles = array(shiftright(tile - 1, 1), tile, 2 * tile + 1, 2 * tile + 2)
    neighbors = F.filter(tree_tiles, lambda other: other.between(0, num_tiles - 1))
    other_tiles = when(num_tiles > FEW_TILES, neighbors).otherwise(_all_tile_ids())
    edges = _link_tile_pairs(
        _replicate_for_tile_pairs(add_features(_assign_tiles(members)), other_tiles),
        compare,
    )
    large_blocks = members.filter(num_tiles > FEW_TILES)
    if large_blocks.isEmpty():
        return edges

    roots = find_component_roots(edges.select("node", "root"), scratch)
    with_roots = large_blocks.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    unresolved = _retile_unresolved_blocks(
        scratch.store(with_roots, "rooted"), tile_fraction, scratch
    )
    extra_edges = _link_tile_pairs(
        _replicate_for_tile_pairs(
            add_features(unresolved.select(*members.columns, "tile"))
        ),
        compare,
    )
    endpoints = explode(array("node", "root")).alias("node")
    return extra_edges.unionByName(
        roots.select(endpoints, lit(1).alias("links"), "root")
    )


def filter_linked_members(members: DataFrame, compare: CompareFn) -> DataFrame:
    """Return the members with a link in their block. Takes the same input as :func:`link_tiles`."""
    output_df = members.drop("tiles")
    output_cols = output_df.columns

    def select_linked(groups: Iterable[pa.Table]) -> Iterator[list]:
        for group in groups:
            linked = group.select(output_cols).take(
                np.union1d(*_find_linked_pairs(group, compare))
            )
            yield from (batch.columns for batch in linked.to_batches())

    pairs = _replicate_for_tile_pairs(_assign_tiles(members))
    return map_groups(pairs, "task", select_linked, output_df.schema.toDDL()).distinct()


def classes(
    rows: DataFrame, nodes: DataFrame, edges: DataFrame, scratch: Scratch
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``root`` (null if unlinked) to ``id``/``node`` rows.

    ``nodes`` holds ``copies`` and ``first_id`` for every node that can be linked, and ``edges`` is
    the output of :func:`link_tiles`. Duplicates of a node count as linked to each other.
    """
    edges = scratch.store(edges, "links")
    roots = find_component_roots(edges.select("node", "root"), scratch)
    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    linked = (
        nodes.join(degrees, "node", "left")
        .filter(col("links").isNotNull() | (col("copies") > 1))
        .join(roots, "node", "left")
        .select(
            "node",
            "first_id",
            coalesce("root", "node").alias("root"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        )
    )
    linked = scratch.store(linked, "linked")
    component_ids = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = spread_join(linked, component_ids, "root").drop("first_id")
    return spread_join(rows, labels, "node", "left").withColumns(
        {
            "n_links": coalesce("n_links", lit(0)),
            "component_id": coalesce("component_id", "id"),
        }
    )


def _hash_to_tile(tiles: str) -> Column:
    return pmod(xxhash64("node", "block"), tiles)


def _assign_tiles(members: DataFrame) -> DataFrame:
    return members.withColumn("tile", _hash_to_tile("tiles"))


def _all_tile_ids() -> Column:
    return sequence(lit(0), col("tiles") - 1)


def _retile_unresolved_blocks(
    members: DataFrame, tile_fraction: Column, scratch: Scratch
) -> DataFrame:
    """Reassign tiles in blocks with multiple roots, placing the largest component in the last ones.

    For members of that component, ``tiles`` counts only the preceding tiles, so they are never
    compared with each other.
    """
    component_sizes = members.groupBy("block", "root").agg(
        F.sum(tile_fraction).alias("share")
    )
    layouts = component_sizes.groupBy("block").agg(
        F.count("*").alias("classes"),
        max_by("root", "share").alias("largest"),
        ceil(F.max("share")).alias("settled"),
        (floor(F.sum("share") - F.max("share")) + 1).alias("open"),
    )
    layouts = scratch.store(layouts.filter(col("classes") > 1), "layouts")
    is_unresolved = col("root") != col("largest")
    tile_offset = col("open")
    return spread_join(members, layouts, "block").withColumns(
        {
            "tile": when(is_unresolved, _hash_to_tile("open")).otherwise(
                tile_offset + _hash_to_tile("settled")
            ),
            "tiles": when(is_unresolved, tile_offset + col("settled")).otherwise(
                tile_offset
            ),
        }
    )


def _replicate_for_tile_pairs(
    members: DataFrame, other_tiles: Column | None = None
) -> DataFrame:
    """Replicate each member for every ``task`` that compares its ``tile`` with a tile ``other``."""
    paired = members.withColumn(
        "other", explode(_all_tile_ids() if other_tiles is None else other_tiles)
    )
    task_key = xxhash64("block", least("tile", "other"), greatest("tile", "other"))
    return paired.withColumn("task", task_key)


def _link_tile_pairs(pairs: DataFrame, compare: CompareFn) -> DataFrame:
    def emit_edges(groups: Iterable[pa.Table]) -> Iterator[np.ndarray]:
        buffer, num_rows = [], 0
        for group in groups:
            buffer.append(_link_two_tiles(group, compare))
            num_rows += buffer[-1].shape[1]
            if num_rows >= ROWS_PER_OUTPUT_BATCH:
                yield np.hstack(buffer)
                buffer, num_rows = [], 0
        if num_rows:
            yield np.hstack(buffer)

    return map_groups(pairs, "task", emit_edges, "node long, links long, root long")


def _find_linked_pairs(
    group: pa.Table, compare: CompareFn
) -> tuple[np.ndarray, np.ndarray]:
    tile = group["tile"].to_numpy()
    other_tile = group["other"].to_numpy()
    left = np.flatnonzero(tile <= other_tile)
    right = np.flatnonzero(tile >= other_tile)
    if not len(left) or not len(right):
        return left[:0], right[:0]
    if tile[0] == other_tile[0]:
        is_linked = np.triu(compare(group, group), 1)
    else:
        is_linked = compare(group.take(left), group.take(right))
    left_idx, right_idx = np.nonzero(is_linked)
    return left[left_idx], right[right_idx]


def _link_two_tiles(group: pa.Table, compare: CompareFn) -> np.ndarray:
    nodes = group["node"].to_numpy()
    copy_counts = group["copies"].to_numpy()
    src, dst = _find_linked_pairs(group, compare)
    link_counts = np.bincount(src, copy_counts[dst], len(nodes))
    link_counts += np.bincount(dst, copy_counts[src], len(nodes))

    order = np.argsort(nodes)
    rank = np.argsort(order)
    roots = nodes[order][_connected_components(rank[src], rank[dst], len(nodes))][rank]
    return np.array([nodes, link_counts.astype(np.int64), roots])[:, link_counts > 0]


def _connected_components(
    first: np.ndarray, second: np.ndarray, count: int
) -> np.ndarray:
    """Label each vertex in ``range(count)`` with the smallest vertex in its connected component."""
    roots = np.arange(count)
    while (is_unmerged := roots[first] != roots[second]).any():
        first = roots[first[is_unmerged]]
        second = roots[second[is_unmerged]]
        np.minimum.at(roots, np.maximum(first, second), np.minimum(first, second))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots
