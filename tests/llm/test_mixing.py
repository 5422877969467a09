from collections import Counter
from fractions import Fraction
from itertools import cycle, islice

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, xxhash64

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    sort_rows,
    generate_text,
    tokenize_words,
)
from tonewatch.llm import mixing

ROWS = [
    *((n, generate_text(n, 5 + n % 40), "hot") for n in range(1_200)),
    *((2_000 + n, generate_text(n, 300), "Zed") for n in range(30)),
    (3_000, generate_text(0, 100), "é tiny"),
    (3_001, " ", "without words"),
    *((4_000 + n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)),
    (None, generate_text(1, 20), "hot"),
    *[(5_000, generate_text(2, 20), "hot")] * 2,
]


def reference_sainte_lague(weights, total, limits):
    allocation = [0] * len(weights)
    for _ in range(total):
        eligible = [
            i for i in range(len(weights)) if weights[i] and allocation[i] < limits[i]
        ]
        if eligible:
            allocation[
                max(
                    eligible,
                    key=lambda i: Fraction(weights[i]) / (2 * allocation[i] + 1),
                )
            ] += 1
    return allocation


@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(0, 12)), min_size=1),
    st.integers(0, 60),
)
@example([(2, 1), (2, 1), (2, 1), (5, 2), (12, 4), (15, 5), (5, 2)], 15)
def test_allocation_matches_sequential_reference(weights_and_limits, total):
    weights, limits = np.array(weights_and_limits).T
    expected = reference_sainte_lague(weights.tolist(), total, limits)
    assert mixing.allocate_sainte_lague(weights, total, limits).tolist() == expected


def test_allocation_breaks_ties_between_odd_multiples_by_lowest_index():
    for weights in ([5, 15, 5, 35, 45], [0.1, 0.3, 0.7, 2.1], [21, 7, 63, 1]):
        for total in range(120):
            actual = mixing.allocate_sainte_lague(
                np.array(weights), total, np.full(len(weights), 99)
            )
            assert actual.tolist() == reference_sainte_lague(
                weights, total, [99] * len(weights)
            )


def test_mix_matches_sequential_block_sampling(spark, monkeypatch):
    monkeypatch.setattr(mixing, "DOCUMENTS_PER_SHARD", 20)
    docs = create_documents_df(
        spark, [(n, generate_text(n, 3 + n % 17), "ab"[n % 4 == 0]) for n in range(100)]
    )
    sort_key = xxhash64(lit(42), "doc_id", "text")
    ordered_rows = (
        docs.orderBy(sort_key)
        .select("doc_id", "text", "source", xxhash64(sort_key))
        .collect()
    )
    sizes = {doc_id: len(tokenize_words(text)) for doc_id, text, *_ in ordered_rows}

    expected = Counter()
    num_blocks = round(sum(sizes.values()) / 16)
    for source, source_blocks in zip(
        "ab", reference_sainte_lague([1, 1], num_blocks, [num_blocks] * 2), strict=True
    ):
        source_rows = [row for row in ordered_rows if row.source == source]
        shards = [[] for _ in range(len(source_rows) // 20 + 1)]
        for doc_id, *_, shard_hash in source_rows:
            shards[shard_hash % len(shards)] += [doc_id] * sizes[doc_id]
        quotas = reference_sainte_lague(
            list(map(len, shards)), source_blocks, [source_blocks] * len(shards)
        )
        for shard, quota in zip(shards, quotas, strict=True):
            expected.update(islice(cycle(shard), 16 * quota))
    mixed_df = mixing.mix_sources(docs, {"a": 1, "b": 1}).select("doc_id", "taken")
    assert Counter(dict(mixed_df.collect())) == expected


def test_excess_over_cap_is_fully_redistributed():
    targets = mixing.compute_capped_targets(
        np.array([1.0, 2, 3, 0]), 120, np.array([999, 45, 30, 999])
    )
    assert targets.tolist() == [45, 45, 30, 0]


def test_mix_meets_source_targets_and_is_deterministic(spark):
    def run_mix(num_partitions, **options):
        docs = create_documents_df(spark, ROWS, num_partitions)
        weights = mixing.cyclic_weights(1, 2, 3)
        return mixing.mix_sources(
            docs, weights, keep=["doc_id", "source", "size"], **options
        )

    rows = run_mix(2).collect()
    assert sort_rows(row[:3] for row in rows) == sort_rows(
        (i, s, len(tokenize_words(t))) for i, t, s in ROWS
    )
    source_sizes, sampled_words = Counter(), Counter()
    for row in rows:
        source_sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
        assert 0 <= row.taken <= 3 * row.size
    share = (source_sizes.total() - 300) / 5
    targets = {
        "Zed": share,
        "hot": 2 * share,
        "without words": 0,
        "é tiny": 300,
        None: 2 * share,
    }
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert {row.source: row.source_size for row in rows} == source_sizes
    assert dict(sampled_words) == pytest.approx(targets, abs=48)
    assert sum(row.taken % row.size > 0 for row in rows if row.source == "hot") <= 3
    assert (
        sort_rows(run_mix(5).collect())
        == sort_rows(rows)
        != sort_rows(run_mix(2, seed=1).collect())
    )


def test_samples_whole_documents_from_weighted_sources_only(spark):
    docs = create_documents_df(
        spark,
        [
            (1, generate_text(1, 32), "a"),
            (2, generate_text(2, 32), "b"),
            (3, None, "a"),
        ],
    )
    expected_row = docs.filter("doc_id = 1").first()
    assert mixing.sample_documents(docs, {"a": 1}).collect() == [expected_row] * 2
    assert (
        mixing.sample_documents(docs.union(docs), {"a": 1}).collect()
        == [expected_row] * 4
    )


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert mixing.mix_sources(create_documents_df(spark, []), {"a": 1}).collect() == []
    with pytest.raises(ValueError, match="not negative"):
        mixing.mix_sources(create_documents_df(spark, [(1, "a")]), {"web": -1})
