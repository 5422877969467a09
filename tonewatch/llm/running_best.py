"""Maintain the running top-k scores for each query while a task scans its partition."""

import numpy as np

from tonewatch.llm.batches import run_boundaries
from tonewatch.llm.integer_vectors import MAX_SCORE

_EMPTY_SLOT_SCORE = -MAX_SCORE - 1


class TopKAccumulator:
    """Tracks the ``k`` highest scores for each query, breaking ties by smallest id."""

    def __init__(self, num_queries: int, k: int):
        self._k = k
        self._scores = np.full((num_queries, k), _EMPTY_SLOT_SCORE)
        self._ids = np.zeros((num_queries, k), np.int64)

    def offer(
        self,
        query_indices: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
        is_candidate: np.ndarray,
    ) -> None:
        """Merge a batch of candidates into the top k.

        ``scores`` and ``is_candidate`` have one row per query and one column per id.
        """
        k = self._k
        is_candidate = is_candidate & (scores >= self._scores[query_indices, -1:])
        if np.count_nonzero(is_candidate) > 4 * k * len(query_indices):
            thresholds = np.partition(
                np.where(is_candidate, scores, _EMPTY_SLOT_SCORE), -k
            )[:, -k, None]
            is_candidate &= scores >= thresholds
        rows, columns = np.nonzero(is_candidate)
        affected_queries = np.unique(query_indices[rows])
        query_indices = np.append(np.repeat(affected_queries, k), query_indices[rows])
        scores = np.append(self._scores[affected_queries], scores[rows, columns])
        ids = np.append(self._ids[affected_queries], ids[columns])
        order = np.lexsort((ids, ~scores, query_indices))
        top_k = order[
            np.searchsorted(query_indices[order], affected_queries)[:, None]
            + np.arange(k)
        ]
        self._scores[affected_queries], self._ids[affected_queries] = (
            scores[top_k],
            ids[top_k],
        )

    def reaches(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        """Return whether each (score, id) pair ranks at or above its query's current kth result."""
        thresholds = self._scores[query_indices, -1]
        return (scores > thresholds) | (
            (scores == thresholds) & (ids <= self._ids[query_indices, -1])
        )

    def entries(self) -> np.ndarray:
        """Rows of query, score, id, and which copy it is of a repeated row."""
        is_filled = self._scores != _EMPTY_SLOT_SCORE
        rows = np.column_stack(
            [np.nonzero(is_filled)[0], self._scores[is_filled], self._ids[is_filled]]
        )
        bounds = run_boundaries(
            np.cumsum(np.diff(rows, axis=0, prepend=rows[:1]).any(axis=1))
        )
        duplicate_indices = np.arange(len(rows)) - np.repeat(
            bounds[:-1], np.diff(bounds)
        )
        return np.column_stack([rows, duplicate_indices])
