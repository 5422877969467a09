import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_components,
    create_documents_df,
    sort_rows,
    generate_text,
    tokenize_words,
)
from tonewatch.llm import shingle_join, tiles
from tonewatch.llm.batches import lengths_to_offsets
from tonewatch.llm.components import find_component_roots
from tonewatch.operators import joins
from tonewatch.session import create_literal_df
from tonewatch.storage import Scratch


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"e{rng.random()}"
    return " ".join(words)


def corpus():
    shared_prefix = generate_text(1, 60)
    chain_words = generate_text(2, 400).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "one two",
        *(apply_random_edits(generate_text(3, 120), n, n % 4) for n in range(60)),
        *(f"{shared_prefix} {generate_text(10 + n, n)}" for n in range(40)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)),
        *(generate_text(100 + n, 12 + n % 9, vocabulary=2) for n in range(80)),
        *(
            apply_random_edits(generate_text(200 + n // 2, 300), n, n // 5)
            for n in range(40)
        ),
        # Threshold boundary: one pair shares exactly 17 of 20 four-word shingles, the other 16.
        *(generate_text(4, num_words) for num_words in (23, 20)),
        *(generate_text(5, num_words) for num_words in (23, 19)),
    ]
    ids = random.Random(0).sample(range(-50, 5_000), len(texts))
    return [
        *zip(ids, texts, strict=True),
        (None, texts[20]),
        (None, "alone"),
        (ids[30], texts[30]),
    ]


def reference_jaccard_classes(rows, width, threshold):
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, len(words) > 0))
        }
        for words in (tokenize_words(text) for _, text in rows)
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and len(a & b) >= Fraction(str(threshold)) * len(a | b)
    ]
    ids = [doc_id for doc_id, _ in rows]
    degrees = np.bincount(np.ravel(edges), minlength=len(rows)).tolist()
    return zip(
        ids,
        map(len, shingle_sets),
        reference_components(ids, edges),
        degrees,
        strict=True,
    )


@pytest.mark.parametrize(
    ("width", "threshold", "frequent", "texts_per_tile"),
    [(4, 0.85, 500_000, 1_000), (5, 0.8, 0, 7), (2, 0.5, 150, 25)],
)
def test_clusters_and_edge_counts_match_brute_force(
    spark, monkeypatch, width, threshold, frequent, texts_per_tile
):
    monkeypatch.setattr(shingle_join, "MAX_FREQUENT_NGRAMS", frequent)
    monkeypatch.setattr(shingle_join, "POSTINGS_PER_BUCKET", 2_000)
    rows = corpus()
    result_df = shingle_join.jaccard_classes(
        create_documents_df(spark, rows, 3),
        width,
        threshold,
        texts_per_tile=texts_per_tile,
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        reference_jaccard_classes(rows, width, threshold)
    )


def test_clusters_match_brute_force_without_edge_counts(spark, monkeypatch):
    monkeypatch.setattr(tiles, "FEW_TILES", 2)
    rows = corpus()
    result_df = shingle_join.jaccard_classes(
        create_documents_df(spark, rows, 3), texts_per_tile=3, count_links=False
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        row[:3] for row in reference_jaccard_classes(rows, 5, 0.8)
    )


def test_large_cluster_prunes_most_pairs_but_includes_single_edge_nodes(spark):
    """Nodes below 2,000 form a clique. The next ten have one edge each; five are isolated."""
    comparison_count = spark.sparkContext.accumulator(0)

    def compare(left, right):
        a = left["node"].to_numpy()[:, None]
        b = right["node"].to_numpy()
        comparison_count.add(a.size * b.size)
        high, low = np.maximum(a, b), np.minimum(a, b)
        return (high < 2_000) | ((high == low + 2_000) & (low < 10))

    members_df = spark.range(2_015).selectExpr(
        "id AS node", "0L AS block", "1L AS copies"
    )
    tile_fraction = lit(1 / 20)
    with Scratch(spark, "test") as scratch:
        members_df = tiles.with_tile_counts(members_df, tile_fraction)
        edges = tiles.connect_tiles(
            members_df, tile_fraction, lambda rows: rows, compare, scratch
        ).collect()
    components = reference_components(
        list(range(2_015)), [(row.node, row.root) for row in edges]
    )
    assert components == [0] * 2_010 + list(range(2_010, 2_015))
    assert comparison_count.value < 0.1 * 2_015**2 / 2


def test_hash_collisions_do_not_merge_distinct_texts(spark, clashing_hashes):
    texts = [
        None,
        " ",
        *(generate_text(n // 2, 40 + n % 2) for n in range(24)),
        generate_text(0, 40),
        generate_text(99, 9),
    ]
    rows = list(enumerate(texts))
    docs_df = create_documents_df(spark, rows)
    actual = shingle_join.jaccard_classes(docs_df).collect()
    assert sort_rows(actual) == sort_rows(reference_jaccard_classes(rows, 5, 0.8))
    deduplicated_rows = shingle_join.drop_near_duplicates(docs_df).collect()
    assert sorted(row.doc_id for row in deduplicated_rows) == [
        0,
        1,
        *range(2, 26, 2),
        27,
    ]


def test_overlap_counts_sum_sparse_and_dense_columns():
    rng = random.Random(0)
    sides = [
        [{0, *rng.sample(range(3_000), rng.randrange(60))} for _ in range(n)]
        for n in (70, 90)
    ]
    matrices = (
        (
            lengths_to_offsets([len(s) for s in sets]),
            np.array([k for s in sets for k in s]),
        )
        for sets in sides
    )
    expected = [[len(a & b) for b in sides[1]] for a in sides[0]]
    assert shingle_join.overlap_counts(*matrices).tolist() == expected


def test_dedup_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(0, 200)
    duplicate_rows = [
        (9, text),
        (None, text),
        (7, apply_random_edits(text, 1, 1)),
        (3, "twice"),
        (4, "ONE"),
    ]
    expected_rows = [
        (2, apply_random_edits(text, 2, 1)),
        (3, "twice"),
        (4, "other"),
        (1, "one"),
        (5, None),
        (5, None),
    ]
    docs_df = create_documents_df(spark, duplicate_rows + expected_rows)
    deduplicated_df = shingle_join.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sort_rows(row[:2] for row in deduplicated_df.collect()) == sort_rows(
        expected_rows
    )


def test_dedup_handles_empty_input(spark):
    assert (
        shingle_join.drop_near_duplicates(create_documents_df(spark, [])).collect()
        == []
    )


@pytest.mark.parametrize("rows_per_task", [50, joins.ROWS_PER_TASK])
def test_connected_components_of_path_and_star_graphs(
    spark, monkeypatch, rows_per_task
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", rows_per_task)
    path = random.Random(0).sample(range(1_000, 1_040), 40)
    edges = [
        *zip(path, path[1:], strict=False),
        *((999, leaf) for leaf in range(300)),
        (5_000, 5_000),
    ]
    with Scratch(spark, "test") as scratch:
        roots = find_component_roots(
            create_literal_df(spark, edges, "node long, root long"), scratch
        ).collect()
    expected = [(node, 0) for node in [*range(1, 300), 999]] + [
        (n, 1_000) for n in range(1_001, 1_040)
    ]
    assert sorted(roots) == expected
