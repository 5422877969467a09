"""Find similar vectors with locality-sensitive hashing (LSH) by counting projection collisions.

Under a Gaussian projection, unit vectors at distance r differ by a normal variable with standard
deviation r. A window is centred on each vector in every sorted projection, and a pair *collides* if
one lies in the other's window (Huang et al., "Query-Aware Locality-Sensitive Hashing", 2015). The
required collision count comes from the binomial distribution, so that a pair exactly at the
similarity threshold reaches it with the target probability.

Large groups are first bucketed by random hyperplanes through the origin, each of which separates
two vectors with probability equal to their angle divided by pi (Charikar, 2002). This is repeated
for enough independent hash tables (``turns``) that a similar pair is likely to share a bucket in at
least one.
"""

import math
from dataclasses import dataclass
from statistics import NormalDist
from typing import Self

import numpy as np

from tonewatch.llm.batches import mix64

# Window half-width, in standard deviations of the projected difference of a pair at the threshold.
WINDOW_DEVIATIONS = 2.0
# Each projection is quantized to one byte, with this many steps per standard deviation.
QUANTIZATION_STEPS = 32
MAX_CUTOFFS = 60
# Small buckets are merged to about VECTORS_PER_CELL vectors. Shuffling a vector's codes to a bucket
# costs about as much as PAIRS_PER_COPY comparisons.
VECTORS_PER_CELL, PAIRS_PER_COPY = 256, 500
PROJECTIONS_PER_PASS = 8


@dataclass(frozen=True)
class CollisionPlan:
    """LSH parameters. A pair must be within ``window`` steps in ``collisions`` of ``projections``.
    Collision counting and bucketing may each miss a fraction ``misses`` of pairs at the threshold.
    """

    threshold: float
    projections: int
    seed: int
    window: int
    collisions: int
    misses: float

    @classmethod
    def calibrate(
        cls, threshold: float, recall: float, projections: int, seed: int
    ) -> Self:
        if not (0 < threshold < 1 and 0 < recall < 1):
            raise ValueError("The threshold and the recall must lie between 0 and 1")
        p_collision = 2 * NormalDist().cdf(WINDOW_DEVIATIONS) - 1
        miss_rate = (1 - recall) / 2
        binomial_pmf = [
            math.comb(projections, k)
            * p_collision**k
            * (1 - p_collision) ** (projections - k)
            for k in range(projections + 1)
        ]
        min_collisions = int(
            np.searchsorted(np.cumsum(binomial_pmf), miss_rate, "right")
        )
        window = math.ceil(
            QUANTIZATION_STEPS * WINDOW_DEVIATIONS * math.sqrt(2 - 2 * threshold)
        )
        return cls(threshold, projections, seed, window, min_collisions, miss_rate)

    def turns(self, num_planes: int) -> int:
        p_same_bucket = (1 - math.acos(self.threshold) / math.pi) ** num_planes
        return (
            math.ceil(math.log(self.misses) / math.log1p(-p_same_bucket))
            if num_planes
            else 1
        )

    def cheapest_cuts(self, sample: np.ndarray, group_size: int) -> int:
        """Return the hyperplane count that minimizes a group's cost, estimated from sample angles.
        Tightly clustered vectors get more hyperplanes. Recall is the same for any count.
        """
        cosines = (sample @ sample.T)[np.triu_indices(len(sample), 1)]
        p_same_side = 1 - np.arccos(cosines.clip(-1, 1)) / np.pi

        def estimate_cost(num_planes: int) -> float:
            expected_candidates = (
                group_size * np.sum(p_same_side**num_planes) / max(len(cosines), 1)
            )
            return self.turns(num_planes) * (
                PAIRS_PER_COPY + VECTORS_PER_CELL + expected_candidates
            )

        return min(range(MAX_CUTOFFS + 1), key=estimate_cost)

    def codes(self, unit_vectors: np.ndarray) -> np.ndarray:
        projected = unit_vectors @ self._directions(
            0, unit_vectors.shape[1], self.projections
        )
        return (
            np.floor(QUANTIZATION_STEPS * projected + 128).clip(0, 255).astype(np.uint8)
        )

    def cells(
        self, unit_vectors: np.ndarray, num_planes: int, group_size: int
    ) -> np.ndarray:
        """Return each vector's bucket in every hash table, for a group of the given size."""
        signatures = (
            (
                unit_vectors
                @ self._directions(table + 1, unit_vectors.shape[1], num_planes)
                > 0
            )
            @ (1 << np.arange(num_planes))
            for table in range(self.turns(num_planes))
        )
        hashes = mix64(np.column_stack(list(signatures)).astype(np.uint64))
        return (hashes % np.uint64(group_size // VECTORS_PER_CELL + 1)).astype(np.int32)

    def passes(
        self, queries: np.ndarray, targets: np.ndarray, is_candidate: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the candidate code pairs that reach the required collision count. A
        vector is pruned from later projections once all its pairs exceed the allowed misses.
        """
        max_misses = self.projections - self.collisions
        rows = np.arange(len(queries))
        columns = np.arange(len(targets))
        miss_counts = (~is_candidate).astype(
            np.min_scalar_type(2 * self.projections + 1)
        ) * (max_misses + 1)
        for start in range(0, self.projections, PROJECTIONS_PER_PASS):
            row_mask, column_mask = (
                (miss_counts <= max_misses).any(axis=axis) for axis in (1, 0)
            )
            if 2 * row_mask.sum() * column_mask.sum() < miss_counts.size:
                rows = rows[row_mask]
                columns = columns[column_mask]
                miss_counts = miss_counts[np.ix_(row_mask, column_mask)]
            if miss_counts.size:
                block = slice(start, start + PROJECTIONS_PER_PASS)
                self._count_misses(
                    queries[rows, block], targets[columns, block], miss_counts
                )
        passed = np.zeros(is_candidate.shape, bool)
        row_indices, column_indices = np.nonzero(miss_counts <= max_misses)
        passed[rows[row_indices], columns[column_indices]] = True
        return passed

    def _count_misses(
        self, queries: np.ndarray, targets: np.ndarray, miss_counts: np.ndarray
    ) -> None:
        """Update ``miss_counts`` in place, testing each window's rank range with one unsigned compare."""
        ranks = np.empty(len(targets), np.min_scalar_type(len(targets)))
        for centres, values in zip(queries.T.astype(int), targets.T, strict=True):
            order = np.argsort(values, kind="stable")
            ranks[order] = np.arange(len(targets))
            window_bounds = [centres - self.window, centres + self.window + 1]
            low, high = np.searchsorted(values[order], window_bounds).astype(
                ranks.dtype
            )[..., None]
            miss_counts += (ranks - low >= high - low).view(np.uint8)

    def _directions(self, stream_id: int, dimensions: int, count: int) -> np.ndarray:
        return np.random.default_rng([self.seed, stream_id]).standard_normal(
            (dimensions, count)
        )


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    # Rescale first so that the squares neither overflow nor underflow.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
