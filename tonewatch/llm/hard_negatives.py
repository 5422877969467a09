"""Hard negative mining for contrastive training, using a secondary sort on pair scores.

Each (anchor, candidate) pair is packed into a binary key that sorts by anchor, descending score and
id. The shuffle sorts the keys, which are then processed in a single pass: each positive defines a
score window, and a negative is emitted for every window that contains its score.

Tasks keep only their local top-k pairs to reduce the shuffle. The first scan finds the positives,
which determine the windows. The second emits each task's top negatives per window.
"""

import struct
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tonewatch.llm.batches import Batches, column, map_batches, slice_batches
from tonewatch.llm.integer_vectors import (
    MAX_SCORE,
    SCORE_OVERFLOW_MESSAGE,
    IntegerVectors,
    group_by_length,
    select_finite_vectors,
)
from tonewatch.llm.running_best import TopKAccumulator
from tonewatch.llm.waves import WAVE_BYTES, coalesce_to_cores, run_in_waves
from tonewatch.session import shared
from tonewatch.storage import Scratch

TRIPLETS_SCHEMA = (
    "anchor_id long, positive_id long, rank int, negative_id long,"
    " positive_score long, negative_score long"
)
# Vector components per candidate slice, and (anchor, candidate) pairs a task scores at a time.
SLICE_COMPONENTS, PAIRS_PER_BLOCK = 2**18, 2**20

# Positives sort first on tied scores, so each window exists before its negatives are processed.
POSITIVE, NEGATIVE = 0, 1
_KEY_FORMAT = ">IQBQ"
_KEY_FIELDS = np.dtype(
    [("anchor", ">u4"), ("score", ">u8"), ("kind", "u1"), ("id", ">u8")]
)


@dataclass(frozen=True)
class NegativeMiner:
    """Select the top ``positives`` per anchor and, per positive, the top ``negatives`` that score
    between ``min_percent`` and ``max_percent`` of it. The upper bound excludes mislabelled
    positives. Scores are exact inner products of vectors quantised with ``floor(scale * x)``.
    """

    positives: int = 5
    negatives: int = 10
    min_percent: int = 30
    max_percent: int = 90
    scale: int = 256
    wave_bytes: int = WAVE_BYTES

    def __post_init__(self):
        if not 0 <= self.min_percent < self.max_percent <= 100:
            raise ValueError("The percentages must rise, and lie between 0 and 100")
        if min(self.positives, self.negatives) < 1:
            raise ValueError("At least one positive and one negative must be asked for")

    def mine(
        self,
        candidates_df: DataFrame,
        anchors_df: DataFrame,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        label_col: str = "label",
    ) -> DataFrame:
        """Return triplets of ``anchor_id``, ``positive_id`` and ``negative_id``, with ``rank`` and
        both scores.

        Each anchor is compared with all candidates that have the same dimension and a different id.
        Candidates with the anchor's label are positives and the rest are negatives. They are ranked
        by descending score, then ascending id. If fewer are available than requested, all are used.
        A positive that scores below zero has no negatives.

        Candidates and anchors are skipped if their id or label is null, or if their vector is null,
        empty or has a null or non-finite component. Finite vectors of any magnitude are supported;
        an error is raised only if the score of a positive that has negatives overflows a long.
        Duplicate candidates count separately, while duplicate anchors are mined once. The result is
        empty if either input is empty.
        """
        label = column(label_col).cast("string").alias("label")
        candidates_df, anchors_df = (
            select_finite_vectors(df, id_col, vector_col, label).filter(
                col("label").isNotNull()
            )
            for df in (candidates_df, anchors_df)
        )
        mine_wave = partial(self._mine_wave, coalesce_to_cores(candidates_df))
        return run_in_waves(anchors_df, mine_wave, "hard-negatives", self.wave_bytes)

    def window(self, positive_score: int) -> tuple[int, int]:
        """Return the inclusive score bounds for the negatives of a given positive."""
        min_score = -(-self.min_percent * positive_score // 100)
        if positive_score == MAX_SCORE:
            return min_score, MAX_SCORE
        return min_score, self.max_percent * positive_score // 100

    def triplets(self, keys: Iterable[bytes], anchor_ids: list[int]) -> Iterator[tuple]:
        """Yield triplets from sorted keys, holding only one anchor's windows in memory."""
        for anchor_index, pairs in groupby(map(unpack_key, keys), itemgetter(0)):
            anchor_id, windows = anchor_ids[anchor_index], []
            for _, score, kind, row_id in pairs:
                if kind == POSITIVE:
                    windows.append(_Window(row_id, score, *self.window(score)))
                    continue
                for window in windows:
                    if (
                        window.lowest <= score <= window.highest
                        and window.taken < self.negatives
                    ):
                        if window.score == MAX_SCORE:
                            raise OverflowError(SCORE_OVERFLOW_MESSAGE)
                        window.taken += 1
                        yield anchor_id, window.id, window.taken, row_id, window.score, score

    def _mine_wave(
        self, candidates_df: DataFrame, wave: Broadcast, scratch: Scratch
    ) -> DataFrame:
        spark = candidates_df.sparkSession
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))

        def scan_candidates(batch_fn: Callable[[Batches], Iterable[list]]) -> RDD:
            return map_batches(candidates_df, batch_fn, "key binary").rdd.map(
                lambda row: bytes(row.key)
            )

        def take_top_positives(keys: Iterable[bytes]) -> Iterator[bytes]:
            for _, anchor_keys in groupby(keys, _unpack_anchor):
                yield from islice(anchor_keys, self.positives)

        keys_rdd = scan_candidates(
            lambda batches: self._best_positives(batches, wave.value)
        )
        # Safe to collect: there are only a few keys per anchor, and the wave size has been checked.
        positives = (
            _secondary_sort(keys_rdd, num_partitions)
            .mapPartitions(take_top_positives)
            .collect()
        )
        with shared(spark, self._windows(positives, len(wave.value))) as windows:
            keys_rdd = scan_candidates(
                lambda batches: self._best_negatives(batches, wave.value, windows.value)
            )
            sorted_rdd = _secondary_sort(
                keys_rdd + spark.sparkContext.parallelize(positives, 1), num_partitions
            )
            triplets_rdd = sorted_rdd.mapPartitions(
                lambda keys: self.triplets(keys, wave.value["id"].to_pylist())
            )
            return scratch.store(
                spark.createDataFrame(triplets_rdd, TRIPLETS_SCHEMA), "triplets"
            )

    def _windows(self, positives: list[bytes], num_anchors: int) -> np.ndarray:
        """Return score bounds by positive rank and anchor. Missing positives get an empty range."""
        windows = np.tile([1, 0], (self.positives, num_anchors, 1))
        for anchor_index, pairs in groupby(map(unpack_key, positives), itemgetter(0)):
            for rank, (_, score, _, _) in enumerate(pairs):
                windows[rank, anchor_index] = self.window(score)
        return windows

    def _best_positives(self, batches: Batches, anchors: pa.Table) -> Iterator[list]:
        top_k = TopKAccumulator(len(anchors), self.positives)
        for block in _score_blocks(batches, anchors, self.scale):
            top_k.offer(
                block.anchors,
                block.ids,
                block.scores,
                block.is_other & block.same_label,
            )
        yield [pack_keys(*top_k.entries().T[:3], POSITIVE)]

    def _best_negatives(
        self, batches: Batches, anchors: pa.Table, windows: np.ndarray
    ) -> Iterator[list]:
        accumulators = [TopKAccumulator(len(anchors), self.negatives) for _ in windows]
        for block in _score_blocks(batches, anchors, self.scale):
            is_negative = block.is_other & ~block.same_label
            for top_k, bounds in zip(
                accumulators, windows[:, block.anchors], strict=True
            ):
                in_window = (block.scores >= bounds[:, :1]) & (
                    block.scores <= bounds[:, 1:]
                )
                top_k.offer(
                    block.anchors, block.ids, block.scores, is_negative & in_window
                )
        # Deduplicate pairs selected by multiple windows so each is shuffled once.
        entries = np.unique(
            np.vstack([top_k.entries() for top_k in accumulators]), axis=0
        )
        yield [pack_keys(*entries.T[:3], NEGATIVE)]


def pack_keys(
    anchor_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray, kind: int
) -> pa.Array:
    """Pack big-endian sort keys, encoding signed fields so scores descend and ids ascend."""
    keys = np.empty(len(anchor_indices), _KEY_FIELDS)
    keys["anchor"], keys["kind"] = anchor_indices, kind
    keys["score"] = scores.astype(np.uint64) ^ np.uint64(MAX_SCORE)
    keys["id"] = ids.astype(np.uint64) ^ np.uint64(2**63)
    fixed_width = pa.Array.from_buffers(
        pa.binary(keys.itemsize), len(keys), [None, pa.py_buffer(keys)]
    )
    return fixed_width.cast(pa.binary())


def unpack_key(key: bytes) -> tuple[int, int, int, int]:
    """Decode a sort key into (anchor index within the wave, score, kind, candidate id)."""
    anchor_index, score, kind, row_id = struct.unpack(_KEY_FORMAT, key)
    return anchor_index, MAX_SCORE - score, kind, row_id - 2**63


def _unpack_anchor(key: bytes) -> int:
    return struct.unpack(_KEY_FORMAT, key)[0]


def _secondary_sort(keys_rdd: RDD, num_partitions: int) -> RDD:
    pair_rdd = keys_rdd.map(lambda key: (key, None))
    return pair_rdd.repartitionAndSortWithinPartitions(
        num_partitions, _unpack_anchor
    ).keys()


@dataclass
class _Window:
    id: int
    score: int
    lowest: int
    highest: int
    taken: int = 0


class _ScoreBlock(NamedTuple):
    """Pairwise scores between ``anchors`` (indices within the wave) and candidate ``ids``."""

    anchors: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    same_label: np.ndarray
    is_other: np.ndarray


def _score_blocks(
    batches: Batches, anchors: pa.Table, scale: int
) -> Iterator[_ScoreBlock]:
    anchor_ids = anchors["id"].to_numpy()
    distinct_labels = anchors["label"].unique()
    anchor_labels = pc.index_in(anchors["label"], distinct_labels).to_numpy()
    anchors_by_dim = {
        matrix.shape[1]: (rows, matrix)
        for rows, matrix in group_by_length(anchors["vector"])
    }
    for batch in slice_batches(batches, "vector", SLICE_COMPONENTS):
        labels = pc.index_in(batch["label"], distinct_labels).fill_null(-1).to_numpy()
        for rows, matrix in group_by_length(batch["vector"]):
            ids = batch["id"].to_numpy()[rows]
            vectors = IntegerVectors(matrix, scale)
            anchor_indices, anchor_matrix = anchors_by_dim.get(
                matrix.shape[1], ((), ())
            )
            block_size = max(1, PAIRS_PER_BLOCK // len(rows))
            for start in range(0, len(anchor_indices), block_size):
                block_indices = anchor_indices[start : start + block_size]
                scores = IntegerVectors(
                    anchor_matrix[start : start + block_size], scale
                ).scores(vectors)
                same_label = anchor_labels[block_indices, None] == labels[rows]
                yield _ScoreBlock(
                    block_indices,
                    ids,
                    scores,
                    same_label,
                    anchor_ids[block_indices, None] != ids,
                )
