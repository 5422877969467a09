"""Nearest-neighbour search over word embeddings by cosine similarity."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tonewatch.operators.ordering import top_rows

WORDS_PER_BLOCK = 2_000
# Round cosines before comparing them so that floating-point noise does not affect the order.
COSINE_DECIMALS = 9


def find_nearest_words(
    vectors_df: DataFrame, limit: int = 10, words_per_block: int = WORDS_PER_BLOCK
) -> DataFrame:
    """Return ``word``, ``rank``, ``neighbour`` and ``cosine`` for each word's ``limit`` neighbours.

    Ties are broken lexicographically by neighbour, and zero vectors are excluded from both sides.
    The search is exact: words are hash-partitioned into blocks, and each task multiplies a pair of
    blocks and emits only the top candidates for each word.
    """
    nonzero_df = vectors_df.filter(exists("vector", lambda value: value != 0)).select(
        "word", "vector"
    )
    num_blocks = nonzero_df.count() // words_per_block + 1
    block_id = pmod(xxhash64("word"), lit(num_blocks))
    all_block_ids = explode(sequence(lit(0).cast("long"), lit(num_blocks - 1)))
    queries_df = nonzero_df.select(
        "*", block_id.alias("row"), all_block_ids.alias("column")
    )
    candidates_df = nonzero_df.select(
        "*", all_block_ids.alias("row"), block_id.alias("column")
    )

    def find_block_neighbours(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("word")
        cosines = np.zeros((len(queries), len(candidates)))
        if cosines.size:
            matrices = (
                t["vector"].combine_chunks().flatten().to_numpy().reshape(len(t), -1)
                for t in (queries, candidates)
            )
            query_vectors, candidate_vectors = (
                m / np.linalg.norm(m.astype(float), axis=1, keepdims=True)
                for m in matrices
            )
            cosines = query_vectors @ candidate_vectors.T
        rounded = cosines.round(COSINE_DECIMALS)
        # Take one extra candidate, since a word may match itself.
        top_indices = np.argsort(-rounded, axis=1, kind="stable")[:, : limit + 1]
        rows = np.repeat(np.arange(len(queries)), top_indices.shape[1])
        columns = top_indices.ravel()
        result_arrays = (
            queries["word"].take(rows),
            candidates["word"].take(columns),
            cosines[rows, columns],
            rounded[rows, columns],
        )
        return pa.table(list(result_arrays), ["word", "neighbour", "cosine", "rounded"])

    neighbours_df = (
        queries_df.groupBy("row", "column")
        .cogroup(candidates_df.groupBy("row", "column"))
        .applyInArrow(
            find_block_neighbours,
            "word string, neighbour string, cosine double, rounded double",
        )
        .filter(col("word") != col("neighbour"))
    )
    ranked_df = top_rows(
        neighbours_df, limit, [desc("rounded"), "neighbour"], by=["word"]
    )
    return ranked_df.select("word", "rank", "neighbour", "cosine")
