"""Detect near-duplicate embeddings by counting collisions of one-dimensional projections.

Each vector is shuffled to its cells as a sketch of one byte per projection, and collisions are
counted within each cell (see :mod:`~tonewatch.llm.collisions`). Full vectors are fetched only for
candidate pairs that reach the collision threshold, which are then verified by cosine similarity.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, exists, lit, pmod, when, xxhash64

from tonewatch.llm import copies, tiles
from tonewatch.llm.batches import (
    Batches,
    column,
    from_string_array,
    map_batches,
    map_groups,
    run_boundaries,
    slice_batches,
    to_matrix,
    to_string_array,
)
from tonewatch.llm.bounded import broadcast_if_small
from tonewatch.llm.collisions import CollisionPlan, normalize_vectors
from tonewatch.llm.vectors import is_finite
from tonewatch.storage import Scratch, materialize

VECTORS_PER_TILE = 1_500
# Vectors sampled from a large group to choose how to partition it. Affects cost, not recall.
SAMPLE_SIZE = 256


def cluster_embeddings(
    vectors: DataFrame,
    threshold: float = 0.98,
    recall: float = 0.999,
    projections: int = 64,
    seed: int = 42,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
    vectors_per_tile: int = VECTORS_PER_TILE,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two vectors with the same label and dimension are linked if their double-precision cosine
    similarity is at least ``threshold``. There are no false positives, and each qualifying pair is
    found with probability at least ``recall``. ``component_id`` is the smallest id in the connected
    component, and that row is marked ``kept``. If ``label_col`` is None, all vectors are compared.

    A row has no links if its label is null, or if its vector is null, empty, zero or has a null or
    non-finite element. Duplicate rows are linked to each other. A row with a null id is linked as
    usual, but never supplies the ``component_id`` and is kept only if all ids in its component are
    null. Empty input gives empty output. Identical vectors are detected by 128 bits of hashes.
    """
    plan = CollisionPlan.calibrate(threshold, recall, projections, seed)
    vector = column(vector_col).cast("array<double>")
    label = lit(0) if label_col is None else column(label_col)
    is_valid = label.isNotNull() & is_finite(vector) & exists(vector, lambda x: x != 0)
    rows = vectors.select(
        column(id_col).cast("long").alias("id"),
        when(is_valid, copies.name_of(label, vector)).alias("node"),
        copies.secondary_hash(label, vector).alias("check"),
        xxhash64(label, F.size(vector)).alias("group"),
        column(vector_col).alias("vector"),
    )
    with Scratch(vectors.sparkSession, "vector-dedup") as scratch:
        distinct_nodes = copies.DistinctNodes(rows, scratch, "group", "vector")
        rows, nodes = distinct_nodes.rename(rows), distinct_nodes.table
        cuts = scratch.store(
            _choose_cuts(nodes, plan, vectors_per_tile, scratch), "cuts"
        )
        members = _assign_cells(nodes, cuts, plan)
        add_tile_counts = partial(_with_tile_counts, vectors_per_tile, scratch)
        candidates = tiles.filter_linked_members(
            add_tile_counts(members), partial(_is_first_collision, plan)
        )
        candidates = broadcast_if_small(
            scratch.store(candidates, "candidates"), "sketch"
        )
        candidate_vectors = scratch.store(nodes.join(candidates, "node"), "fetched")
        links = tiles.link_tiles(
            add_tile_counts(candidate_vectors), partial(_verify_candidates, plan)
        )
        result = tiles.classes(rows.select("id", "node"), nodes, links, scratch).select(
            col("id").alias("vec_id"),
            "n_links",
            "component_id",
            col("id").eqNullSafe(col("component_id")).alias("kept"),
        )
        return materialize(result, "vector-classes")


def _choose_cuts(
    nodes: DataFrame, plan: CollisionPlan, size_threshold: int, scratch: Scratch
) -> DataFrame:
    """Return the ``size`` and ``cuts`` of each ``group`` larger than ``size_threshold``."""
    sizes = (
        nodes.groupBy("group")
        .agg(count("*").alias("size"))
        .filter(col("size") > size_threshold)
    )
    large_groups = nodes.join(
        broadcast_if_small(scratch.store(sizes, "sizes")), "group"
    )
    sample = large_groups.filter(pmod(xxhash64("node"), "size") < SAMPLE_SIZE)

    def choose_group_cuts(groups: Iterable[pa.Table]) -> Iterator[list]:
        for group in groups:
            size = group["size"][0].as_py()
            unit_vectors = normalize_vectors(to_matrix(group["vector"]))
            yield [group["group"][0].as_py()], [size], [
                plan.cheapest_cuts(unit_vectors, size)
            ]

    return map_groups(
        sample, "group", choose_group_cuts, "group long, size long, cuts long"
    )


def _assign_cells(nodes: DataFrame, cuts: DataFrame, plan: CollisionPlan) -> DataFrame:
    """Return one row per node and hashing round (``turn``).

    The ``sketch`` holds the node's projection codes, followed by its cells from earlier rounds.
    """
    rows = nodes.join(broadcast_if_small(cuts), "group", "left").fillna(
        0, ["size", "cuts"]
    )
    layout = xxhash64("size", "cuts", F.size("vector")).alias("layout")

    def assign_batches(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches, "vector", 2**18):
            batch = batch.sort_by("layout")
            for start, stop in pairwise(run_boundaries(batch["layout"].to_numpy())):
                layout_rows = batch.slice(start, stop - start)
                unit_vectors = normalize_vectors(to_matrix(layout_rows["vector"]))
                cells = plan.cells(
                    unit_vectors,
                    layout_rows["cuts"][0].as_py(),
                    layout_rows["size"][0].as_py(),
                )
                full_sketches = np.hstack(
                    [plan.codes(unit_vectors), cells.view(np.uint8)]
                )
                for round_idx in range(cells.shape[1]):
                    width = plan.projections + cells.itemsize * round_idx
                    sketches = to_string_array(
                        np.arange(len(layout_rows) + 1) * width,
                        full_sketches[:, :width],
                    )
                    cell_key = np.full(len(layout_rows), round_idx), cells[:, round_idx]
                    yield layout_rows["node"], layout_rows[
                        "group"
                    ], *cell_key, sketches.view(pa.binary())

    rows = rows.select("node", "group", "vector", "size", "cuts", layout)
    assignments = map_batches(
        rows,
        assign_batches,
        "node long, group long, turn long, cell int, sketch binary",
    )
    return assignments.select(
        "node", xxhash64("group", "turn", "cell").alias("block"), "sketch"
    )


def _with_tile_counts(
    vectors_per_tile: int, scratch: Scratch, members: DataFrame
) -> DataFrame:
    """Add the number of ``tiles`` in each member's block.

    Few blocks need more than one tile, so joining only those avoids shuffling the members.
    """
    counts = members.groupBy("block").agg(
        ceil(count("*") / vectors_per_tile).alias("tiles")
    )
    large_blocks = broadcast_if_small(
        scratch.store(counts.filter(col("tiles") > 1), "large-blocks")
    )
    return members.join(large_blocks, "block", "left").fillna(1, "tiles")


def _is_first_collision(
    plan: CollisionPlan, left: pa.Table, right: pa.Table
) -> np.ndarray:
    """Return a mask of the pairs that reach the collision threshold.

    Two vectors may share a cell in several rounds, but are compared only in the first.
    """
    a, b = (
        from_string_array(t["sketch"].chunk(0))[1].reshape(len(t), -1)
        for t in (left, right)
    )
    is_eligible = left["node"].to_numpy()[:, None] != right["node"].to_numpy()
    earlier_cells = (
        sketches[:, plan.projections :].copy().view(np.int32).T for sketches in (a, b)
    )
    for left_cells, right_cells in zip(*earlier_cells, strict=True):
        is_eligible &= left_cells[:, None] != right_cells.copy()
    return plan.passes(a[:, : plan.projections], b[:, : plan.projections], is_eligible)


def _verify_candidates(
    plan: CollisionPlan, left: pa.Table, right: pa.Table
) -> np.ndarray:
    a, b = (normalize_vectors(to_matrix(side["vector"])) for side in (left, right))
    return _is_first_collision(plan, left, right) & (a @ b.T >= plan.threshold)
