"""Vector approximation file (VA-file): a shard quantized to 8 bits for bounding inner products."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

from tonewatch.llm.integer_vectors import MAX_SCORE, IntegerVectors

NUM_CELLS = 256
# Queries are batched so that each scan computes bounds for about this many query-row pairs.
PAIRS_PER_SCAN = 2**19
# Larger bounds could overflow a long, so they are treated as unbounded.
_MAX_BOUND = 2.0**62


@dataclass(frozen=True)
class ApproximationFile:
    """Quantized vectors, in the same row order as ``ids``. Cell ``c`` of dimension ``d`` covers the
    integers from ``edges[c, d]`` (inclusive) to ``edges[c + 1, d]`` (exclusive)."""

    ids: np.ndarray
    edges: np.ndarray
    codes: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: IntegerVectors) -> Self:
        """Quantize into equal-frequency cells, so dense regions get tight bounds. A value spanning
        several cells gets its own, which makes the bounds exact for heavily duplicated rows.
        """
        quantiles = np.linspace(0, len(ids) - 1, min(NUM_CELLS, len(ids)) + 1).astype(
            int
        )
        edges = np.sort(vectors.values, axis=0)[quantiles]
        edges[-1] += 1
        edges[1:] += edges[1:] == edges[:-1]
        columns = zip(edges[1:-1].T, vectors.values.T, strict=True)
        codes = [
            np.searchsorted(inner_edges, values, "right")
            for inner_edges, values in columns
        ]
        return cls(ids, edges, np.column_stack(codes).astype(np.uint8))

    @classmethod
    def from_bytes(cls, ids: bytes, edges: bytes, codes: bytes) -> Self:
        ids = np.frombuffer(ids, np.int64)
        codes = np.frombuffer(codes, np.uint8).reshape(len(ids), -1)
        return cls(ids, np.frombuffer(edges).reshape(-1, codes.shape[1]), codes)

    def to_bytes(self) -> tuple[bytes, bytes, bytes]:
        return self.ids.tobytes(), self.edges.tobytes(), self.codes.tobytes()

    def bounds(
        self, queries: IntegerVectors
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each query batch's slice with the lower and upper score bounds for every row."""
        dimensions = np.arange(self.codes.shape[1])
        batch_size = PAIRS_PER_SCAN // len(self.ids) + 1
        with np.errstate(over="ignore", invalid="ignore"):
            low, high = (
                edges[self.codes, dimensions]
                for edges in (self.edges, self.edges[1:] - 1)
            )
            centres = (low + high) / 2
            # Widen the cells slightly so that floating-point rounding never tightens a bound.
            slack = (np.abs(low) + np.abs(high)) * (len(dimensions) + 4) * 2.0**-50
            radii = (high - low) / 2 + slack
        for start in range(0, len(queries.values), batch_size):
            query_slice = slice(start, start + batch_size)
            with np.errstate(over="ignore", invalid="ignore"):
                estimates = queries.values[query_slice] @ centres.T
                errors = np.abs(queries.values[query_slice]) @ radii.T
                lower = np.ceil(estimates - errors).astype(np.int64)
                upper = np.floor(estimates + errors).astype(np.int64)
                is_unbounded = ~(np.abs(estimates) + errors < _MAX_BOUND)
            lower[is_unbounded], upper[is_unbounded] = -MAX_SCORE, MAX_SCORE
            yield query_slice, lower, upper


def search_best_first(
    vectors: IntegerVectors,
    query: IntegerVectors,
    candidates: np.ndarray,
    upper: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the top ``k`` candidate rows, their scores, and the number of exact vectors read.

    A row whose upper bound equals the kth score is still read, because ties go to the earlier row.
    """
    unread = candidates[np.argsort(~upper[candidates], kind="stable")]
    rows = unread[:0]
    scores = np.zeros(0, np.int64)
    page_size = 2 * k
    while len(unread) and (len(rows) < k or upper[unread[0]] >= scores[-1]):
        page = unread[:page_size]
        unread = unread[page_size:]
        page_size = 2 * page_size
        rows = np.append(rows, page)
        scores = np.append(scores, query.scores(vectors[page]))
        top_k = np.lexsort((rows, ~scores))[:k]
        rows, scores = rows[top_k], scores[top_k]
    return rows, scores, len(candidates) - len(unread)
