"""Exact top-k inner product search over vector-approximation files (VA-files).

Follows Weber, Schek and Blott (1998). Each vector component is quantised into a cell. The first
pass scans only these codes and computes lower and upper bounds for every score, which gives a
pruning threshold for each query's kth result. The second pass probes only the shards that can reach
that threshold. It reads exact vectors in descending order of upper bound, and stops once no
remaining vector can enter the top k.

Queries are broadcast to the shards in batches (waves), so the index is read in place.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    pmod,
    raise_error,
    size,
    struct,
    when,
    xxhash64,
)

from tonewatch.llm.approximation_file import ApproximationFile, search_best_first
from tonewatch.llm.batches import Batches, map_batches, map_groups, to_matrix
from tonewatch.llm.integer_vectors import (
    MAX_SCORE,
    SCORE_OVERFLOW_MESSAGE,
    IntegerVectors,
    group_by_length,
    select_finite_vectors,
)
from tonewatch.llm.running_best import TopKAccumulator
from tonewatch.llm.waves import WAVE_BYTES, coalesce_to_cores, run_in_waves
from tonewatch.operators.ordering import top_rows
from tonewatch.operators.joins import MAX_BROADCAST_BYTES
from tonewatch.storage import Scratch, StoreFn, materialize

# Vector components per index shard. Bounds the memory used by a task.
SHARD_COMPONENTS = 2**18
BYTES_PER_VISIT = 32
_CODE_COLUMNS = ("ids", "edges", "codes")


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    The score is the exact inner product of two vectors quantised with ``floor(scale * x)``. A query
    is compared with every row that has the same dimension and a different id. Ties are broken by
    the smaller id, and a query with fewer than ``k`` candidates returns all of them.

    A row is ignored if its id is null, or if its vector is null, empty or has a null or non-finite
    component. Finite vectors of any magnitude are supported, and an error is raised only if a
    returned score overflows a long. Duplicate rows are separate candidates, while duplicate queries
    are deduplicated. If either input is empty, the result is empty.
    """
    with Scratch(vectors.sparkSession, "vector-search") as scratch:
        index = VectorIndex.build(
            vectors, scale, id_col, vector_col, store=scratch.store
        )
        return index.search(queries, k, id_col, vector_col)


@dataclass(frozen=True)
class VectorIndex:
    """A materialised table with one row per shard, holding the shard's VA-file and, in a separate
    column, its ``exact`` vectors."""

    table: DataFrame
    scale: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        scale: int = 256,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        shard_components: int = SHARD_COMPONENTS,
        store: StoreFn = materialize,
    ) -> Self:
        def serialize_shards(groups: Iterable[pa.Table]) -> Iterator[list]:
            for group in groups:
                group = group.sort_by("id").combine_chunks()
                exact = IntegerVectors(to_matrix(group["vector"]), scale)
                va_file = ApproximationFile.build(group["id"].to_numpy(), exact)
                exact_fields = exact.source.tobytes(), exact.source.dtype.name
                yield [
                    [value]
                    for value in (
                        group["shard"][0].as_py(),
                        *va_file.to_bytes(),
                        *exact_fields,
                    )
                ]

        shards = _assign_shards(
            select_finite_vectors(vectors, id_col, vector_col), shard_components
        )
        schema = "shard long, ids binary, edges binary, codes binary, exact binary, dtype string"
        return cls(
            store(
                map_groups(shards, "shard", serialize_shards, schema), "vector-index"
            ),
            scale,
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 5,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        wave_bytes: int = WAVE_BYTES,
    ) -> DataFrame:
        queries = select_finite_vectors(queries, id_col, vector_col)
        return run_in_waves(queries, partial(self._search_wave, k), "top-k", wave_bytes)

    def scan(self, wave: Broadcast, k: int) -> DataFrame:
        """Compute score bounds from the quantised codes alone.

        Rows with a ``shard`` hold a query's highest upper bound in that candidate shard. Rows with
        a null ``shard`` hold each task's top ``k`` lower bounds for the query.
        """
        scan_fn = partial(_scan_codes, wave=wave, scale=self.scale, k=k)
        codes = coalesce_to_cores(self.table.select("shard", *_CODE_COLUMNS))
        return map_batches(
            codes, scan_fn, "query long, bound long, id long, shard long"
        )

    def _search_wave(self, k: int, wave: Broadcast, scratch: Scratch) -> DataFrame:
        bounds = scratch.store(self.scan(wave, k), "bounds")
        # Bitwise NOT reverses the id order, so a larger struct always ranks higher.
        sort_key = struct("bound", bitwise_not("id").alias("id"))
        lower_bounds = top_rows(
            bounds.filter("shard IS NULL"), k, [desc("bound"), "id"], ["query"]
        )
        thresholds = lower_bounds.filter(col("rank") == k).select(
            "query", sort_key.alias("floor")
        )
        threshold = coalesce("floor.bound", lit(-MAX_SCORE)).alias("floor")
        visits = (
            bounds.filter("shard IS NOT NULL")
            .join(thresholds, "query", "left")
            .filter(col("floor").isNull() | (sort_key >= col("floor")))
            .groupBy("shard")
            .agg(collect_list(struct("query", threshold)).alias("visitors"))
        )
        visits = scratch.store(visits, "visits")
        n_visits = visits.agg(F.sum(size("visitors"))).first()[0] or 0
        if n_visits * BYTES_PER_VISIT <= MAX_BROADCAST_BYTES:
            visits = broadcast(visits)

        candidate_shards = self.table.join(visits, "shard").select(
            "visitors", "exact", "dtype", *_CODE_COLUMNS
        )
        scan_fn = partial(_scan_exact_vectors, wave=wave, scale=self.scale, k=k)
        matches = map_batches(
            candidate_shards,
            scan_fn,
            "query long, query_id long, vec_id long, score long",
        )
        ranked = top_rows(matches, k, [desc("score"), "vec_id"], ["query"])
        score = when(F.abs("score") < MAX_SCORE, col("score"))
        checked_score = score.otherwise(raise_error(SCORE_OVERFLOW_MESSAGE)).alias(
            "score"
        )
        return ranked.select("query_id", "rank", "vec_id", checked_score)


def _scan_codes(
    batches: Batches, wave: Broadcast, scale: int, k: int
) -> Iterator[list]:
    query_ids = wave.value["id"].to_numpy()
    top_k = TopKAccumulator(len(wave.value), k)
    queries_by_dim = {
        matrix.shape[1]: (positions, IntegerVectors(matrix, scale))
        for positions, matrix in group_by_length(wave.value["vector"])
    }
    for shard, *file_parts in _iter_rows(batches):
        va_file = ApproximationFile.from_bytes(
            *(part.as_buffer() for part in file_parts)
        )
        if va_file.codes.shape[1] not in queries_by_dim:
            continue
        positions, queries = queries_by_dim[va_file.codes.shape[1]]
        for chunk, lower, upper in va_file.bounds(queries):
            is_candidate = query_ids[positions[chunk], None] != va_file.ids
            top_k.offer(positions[chunk], va_file.ids, lower, is_candidate)
            upper[~is_candidate] = -MAX_SCORE
            max_upper = upper.max(axis=1)
            ids = va_file.ids[upper.argmax(axis=1)]
            shard_bounds = np.array(
                [positions[chunk], max_upper, ids, np.full(len(ids), shard.as_py())]
            )
            yield shard_bounds[
                :, top_k.reaches(positions[chunk], ids, max_upper)
            ].copy()
    entries = top_k.entries()
    yield [*entries.T[:3].copy(), pa.nulls(len(entries), pa.int64())]


def _scan_exact_vectors(
    batches: Batches, wave: Broadcast, scale: int, k: int
) -> Iterator[np.ndarray]:
    query_ids = wave.value["id"].to_numpy()
    for shard_queries, exact_bytes, dtype, *file_parts in _iter_rows(batches):
        va_file = ApproximationFile.from_bytes(
            *(part.as_buffer() for part in file_parts)
        )
        source = np.frombuffer(exact_bytes.as_buffer(), dtype.as_py()).reshape(
            va_file.codes.shape
        )
        positions, thresholds = (
            field.to_numpy() for field in shard_queries.values.flatten()
        )
        exact, matches = IntegerVectors(source, scale), []
        queries = IntegerVectors(to_matrix(wave.value["vector"].take(positions)), scale)
        for chunk, _, upper_bounds in va_file.bounds(queries):
            for i, upper in enumerate(upper_bounds, chunk.start):
                query_id = query_ids[positions[i]]
                candidates = np.flatnonzero(
                    (upper >= thresholds[i]) & (va_file.ids != query_id)
                )
                rows, scores, _ = search_best_first(
                    exact, queries[i : i + 1], candidates, upper, k
                )
                matches.append(
                    np.broadcast_arrays(
                        positions[i], query_id, va_file.ids[rows], scores
                    )
                )
        yield np.hstack(matches)


def _iter_rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*batch.columns, strict=True)


def _assign_shards(rows: DataFrame, shard_components: int) -> DataFrame:
    """Hash-partition the vectors of each dimension evenly into shards of bounded size."""
    rows = rows.withColumn("length", size("vector"))
    counts = rows.groupBy("length").agg(
        ceil(F.sum("length") / shard_components).alias("shards")
    )
    # Safe to broadcast the counts: n distinct lengths need at least n * (n + 1) / 2 components.
    shard = xxhash64("length", pmod(xxhash64("id", "vector"), "shards"))
    return rows.join(broadcast(counts), "length").select(
        "id", "vector", shard.alias("shard")
    )
