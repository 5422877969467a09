import numpy as np
import pytest

from tests.llm.corpus import sort_rows
from tests.llm.embeddings import INVALID_VECTORS, create_embeddings_df, score
from tonewatch.llm import vector_search
from tonewatch.llm.approximation_file import ApproximationFile, search_best_first
from tonewatch.llm.integer_vectors import IntegerVectors, select_finite_vectors
from tonewatch.llm.vector_search import VectorIndex, top_inner_products
from tonewatch.session import shared


def reference_search(rows, queries):
    for query_id, query, _ in queries:
        scores = [
            (-score(query, v), i)
            for i, v, _ in rows
            if i != query_id and len(v) == len(query)
        ]
        yield from (
            (query_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:5], 1)
        )


@pytest.mark.parametrize(
    ("shard_components", "wave_bytes", "broadcast_bytes"),
    [(6_000, 10**6, 10**6), (400, 9_000, 0)],
)
def test_search_matches_brute_force(
    spark, monkeypatch, shard_components, wave_bytes, broadcast_bytes
):
    monkeypatch.setattr(vector_search, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = np.random.default_rng(2)
    vectors = [
        *rng.normal(0, 9, (1_200, 8)).tolist(),
        *[[30.0] * 8] * 90,
        [0.0] * 8,
        [5e5] * 8,
    ]
    rows = [
        (-3 * n, v, 0)
        for n, v in enumerate([*vectors, [1.0, 2.0], [-0.001, 4.0], [1.0]])
    ]
    queries = rows[:-5:10] + rows[-5:]
    rows += rows[:20]
    invalid_rows = [
        (None, vectors[0], 0),
        *((n + 1, vector, 0) for n, vector in enumerate(INVALID_VECTORS)),
    ]

    index = VectorIndex.build(
        create_embeddings_df(spark, rows + invalid_rows),
        shard_components=shard_components,
    )
    result_df = index.search(
        create_embeddings_df(spark, queries * 2 + invalid_rows), wave_bytes=wave_bytes
    )
    assert sort_rows(result_df.collect()) == sort_rows(reference_search(rows, queries))


def test_large_magnitudes_are_supported_unless_result_overflows_int64(spark):
    large_vectors = [
        [1e7, 0.0],
        [1e30, -1e30],
        [-1.7e300, 0.0],
        [2.0**45 + 1, -(2.0**45)],
    ]
    rows = [
        (n, v, 0)
        for n, v in enumerate(
            [*large_vectors, *([n / 4, 1.0] for n in range(-9, 0))], 1
        )
    ]
    queries = [(0, [1.0, 1.0], 0), (50, [9e6, 9e6], 0), (100, [0.0, 0.0], 0)]
    actual = top_inner_products(
        create_embeddings_df(spark, rows), create_embeddings_df(spark, queries)
    ).collect()
    assert sort_rows(actual) == sort_rows(reference_search(rows, queries))
    assert (0, 1, 1, 655_360_000_000) in actual
    with pytest.raises(Exception, match="does not fit a 64-bit integer"):
        top_inner_products(
            create_embeddings_df(spark, rows),
            create_embeddings_df(spark, [(0, [1.0, 0.0], 0)]),
        )


def test_scan_reads_only_quantized_codes_and_prunes_shards_with_duplicates(spark):
    vectors = np.random.default_rng(4).normal(0, 0.2, (9_000, 8))
    vectors[::3] = 1.0
    embeddings_df = create_embeddings_df(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    )
    base_index = VectorIndex.build(embeddings_df, shard_components=360)
    index = VectorIndex(base_index.table.coalesce(1), base_index.scale)
    queries = select_finite_vectors(
        embeddings_df.filter("vec_id % 300 = 0"), "vec_id", "embedding"
    ).toArrow()
    with shared(spark, queries.combine_chunks()) as query_batch:
        scan_df = index.scan(query_batch, 5)
        assert "exact" not in scan_df._jdf.queryExecution().executedPlan().toString()
        max_shards_per_query = (
            scan_df.groupBy("query").count().agg({"count": "max"}).first()[0]
        )
    assert index.table.count() == 200 and max_shards_per_query < 50


def test_best_first_search_reads_few_exact_vectors():
    vectors = IntegerVectors(
        np.random.default_rng(3).integers(-999, 999, (5_000, 64)), 1
    )
    ((_, lower, upper),) = ApproximationFile.build(np.arange(5_000), vectors).bounds(
        vectors[:20]
    )
    scores = vectors.source[:20] @ vectors.source.T
    assert ((lower <= scores) & (scores <= upper)).all()
    for n in range(20):
        _, top_scores, num_reads = search_best_first(
            vectors, vectors[n : n + 1], np.arange(5_000), upper[n], 5
        )
        assert (
            top_scores.tolist() == np.sort(scores[n])[:-6:-1].tolist()
            and num_reads <= 30
        )


def test_empty_embeddings_or_queries_return_no_results(spark):
    non_empty_df = create_embeddings_df(spark, [(1, [1.0], 0)])
    empty_df = create_embeddings_df(spark, [])
    assert top_inner_products(non_empty_df, empty_df).collect() == []
    assert top_inner_products(empty_df, non_empty_df).collect() == []
