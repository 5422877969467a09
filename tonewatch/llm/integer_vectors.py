"""Integer quantisation of embeddings, with exact inner products."""

import math
import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tonewatch.llm.batches import column, to_matrix
from tonewatch.llm.vectors import is_finite

# Scores that overflow a long are clamped to +/- this value. They can be ranked but not reported.
MAX_SCORE = 2**63 - 1
SCORE_OVERFLOW_MESSAGE = "A score that is among the results does not fit a 64-bit integer; use a smaller scale"
# Bounds on the product of two norms below which double and long inner products are always exact.
_EXACT_AS_DOUBLE = 2.0**52
_EXACT_AS_LONG = 2.0**62


def select_finite_vectors(
    df: DataFrame, id_col: str, vector_col: str, *extra_cols: Column
) -> DataFrame:
    """Select ``id``, ``vector`` and ``extra_cols`` for rows with a non-null id and finite vector."""
    selected_df = df.select(
        column(id_col).cast("long").alias("id"),
        column(vector_col).alias("vector"),
        *extra_cols
    )
    return selected_df.filter(
        col("id").isNotNull() & is_finite(col("vector").cast("array<double>"))
    )


def group_by_length(
    vectors: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension, yielding the row indices and matrix of each group."""
    lengths = pc.list_value_length(vectors).to_numpy()
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        yield indices, to_matrix(vectors.take(indices))


@dataclass(frozen=True)
class IntegerVectors:
    """A matrix quantised with ``floor(scale * x)`` in double precision, at any magnitude."""

    source: np.ndarray
    scale: int

    def __getitem__(self, indices: np.ndarray | slice) -> Self:
        return type(self)(self.source[indices], self.scale)

    @cached_property
    def values(self) -> np.ndarray:
        with np.errstate(over="ignore"):
            return np.floor(self.source.astype(np.float64) * self.scale)

    @cached_property
    def norms(self) -> np.ndarray:
        with np.errstate(over="ignore"):
            return np.linalg.norm(self.values, axis=1)

    def scores(self, other: Self) -> np.ndarray:
        """Return the pairwise inner products with the rows of ``other``, as longs.

        Each pair uses the fastest numeric type that is guaranteed to be exact given its norms.
        """
        with np.errstate(over="ignore", invalid="ignore"):
            scores = (self.values @ other.values.T).astype(np.int64)
            maybe_inexact = ~(
                self.norms * other.norms.max(initial=0) < _EXACT_AS_DOUBLE
            )
            for row in np.flatnonzero(maybe_inexact):
                scores[row] = other.values.astype(np.int64) @ self.values[row].astype(
                    np.int64
                )
                for other_row in np.flatnonzero(
                    ~(self.norms[row] * other.norms < _EXACT_AS_LONG)
                ):
                    score = sum(
                        map(
                            operator.mul,
                            self._integers(row),
                            other._integers(other_row),
                        )
                    )
                    scores[row, other_row] = max(-MAX_SCORE, min(score, MAX_SCORE))
        return scores

    def _integers(self, row: int) -> list[int]:
        # A component large enough to overflow a double when scaled is already an integer.
        pairs = zip(self.values[row].tolist(), self.source[row].tolist(), strict=True)
        return [
            int(value) if math.isfinite(value) else int(x) * self.scale
            for value, x in pairs
        ]
