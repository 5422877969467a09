from itertools import chain, count, islice

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import sort_rows
from tests.llm.embeddings import INVALID_VECTORS, create_embeddings_df, score
from tonewatch.llm.hard_negatives import (
    NEGATIVE,
    POSITIVE,
    NegativeMiner,
    pack_keys,
    unpack_key,
)
from tonewatch.llm.integer_vectors import MAX_SCORE, IntegerVectors

SCORES = st.integers(-MAX_SCORE, MAX_SCORE)
IDS = st.integers(-(2**63), 2**63 - 1)


def key(anchor, score, kind, row_id):
    return pack_keys(*(np.array([value]) for value in (anchor, score, row_id)), kind)[
        0
    ].as_py()


def reference_triplets(miner, rows, anchors):
    for anchor_id, anchor_vector, anchor_label in anchors:
        ranked = sorted(
            (-score(anchor_vector, vector), row_id, label == anchor_label)
            for row_id, vector, label in rows
            if row_id != anchor_id and len(vector) == len(anchor_vector)
        )
        positives = [(-s, row_id) for s, row_id, same_label in ranked if same_label][
            : miner.positives
        ]
        for positive_score, positive_id in positives:
            negatives = [
                (-s, row_id)
                for s, row_id, same_label in ranked
                if not same_label
                and miner.min_percent * positive_score
                <= -100 * s
                <= miner.max_percent * positive_score
            ]
            for rank, (negative_score, negative_id) in enumerate(
                negatives[: miner.negatives], 1
            ):
                yield anchor_id, positive_id, rank, negative_id, positive_score, negative_score


@given(st.lists(st.tuples(st.integers(0, 3), SCORES, st.integers(0, 1), IDS)))
def test_keys_sort_by_anchor_descending_score_kind_and_id(pairs):
    sorted_by_bytes = [
        unpack_key(packed) for packed in sorted(key(*pair) for pair in pairs)
    ]
    assert sorted_by_bytes == sorted(
        pairs, key=lambda pair: (pair[0], -pair[1], *pair[2:])
    )


@given(
    st.lists(
        st.lists(st.floats(-1e12, 1e12), min_size=3, max_size=3), min_size=1, max_size=6
    )
)
def test_scores_are_exact_at_any_magnitude(vectors):
    matrix = IntegerVectors(np.array(vectors), 256)
    expected = np.array([[score(a, b) for b in vectors] for a in vectors], object)
    assert (
        matrix.scores(matrix).tolist() == expected.clip(-MAX_SCORE, MAX_SCORE).tolist()
    )


def test_triplets_are_yielded_lazily():
    infinite_keys = chain(
        [key(0, 1_000, POSITIVE, 7)], (key(0, 950 - n, NEGATIVE, n) for n in count())
    )
    assert list(islice(NegativeMiner().triplets(infinite_keys, [42]), 2)) == [
        (42, 7, 1, 50, 1_000, 900),
        (42, 7, 2, 51, 1_000, 899),
    ]


@pytest.mark.parametrize(
    "miner",
    [NegativeMiner(), NegativeMiner(2, 3, 0, 100, wave_bytes=6_000)],
    ids=["one", "waves"],
)
def test_triplets_match_brute_force_reference(spark, configure, miner):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "70")
    rng = np.random.default_rng(0)
    vectors = [
        *rng.uniform(-1, 1, (400, 6)).tolist(),
        *(rng.integers(-2, 3, (150, 6)) / 256).tolist(),
        *[[0.5] * 6] * 200,
        *[[0.0] * 6] * 12,
        *([x, 1.0] for x in (1e7, 8e6, 5e6, -4e6, 1.0, 0.9, 0.8, 0.7, 0.6, 0.5, 0.4)),
    ]
    rows = [(300 - n, vector, n % 3) for n, vector in enumerate(vectors)]
    anchors = [*rows[::9], rows[-2], (5_000, vectors[1], 77)]
    rows += rows[:60]
    invalid_rows = [(None, vectors[0], 0), (900, vectors[0], None)]
    invalid_rows += [(901 + n, vector, 0) for n, vector in enumerate(INVALID_VECTORS)]

    result_df = miner.mine(
        create_embeddings_df(spark, rows + invalid_rows),
        create_embeddings_df(spark, anchors * 2 + invalid_rows),
    )
    expected = list(reference_triplets(miner, rows, anchors))
    assert sort_rows(result_df.collect()) == sort_rows(expected)
    assert any(triplet[4] == 0 for triplet in expected) and len(expected) > 400


def test_overflow_raises_only_for_scores_in_output(spark):
    anchor = (0, [1.0, 1.0], 0)
    rows = [
        (1, [1e300, 0.0], 0),
        (2, [1.0, 1.0], 0),
        (3, [1.0, 0.0], 1),
        (4, [-1.7e308, 0.0], 1),
    ]
    result_df = NegativeMiner().mine(
        create_embeddings_df(spark, rows), create_embeddings_df(spark, [anchor])
    )
    assert sort_rows(result_df.collect()) == [(0, 2, 1, 3, 131_072, 65_536)]
    with pytest.raises(Exception, match="does not fit a 64-bit integer"):
        rows.append((5, [5e299, 0.0], 1))
        NegativeMiner().mine(
            create_embeddings_df(spark, rows), create_embeddings_df(spark, [anchor])
        )


def test_handles_empty_inputs_and_rejects_invalid_percent_range(spark):
    non_empty_df = create_embeddings_df(spark, [(1, [1.0], 0)])
    empty_df = create_embeddings_df(spark, [])
    assert NegativeMiner().mine(non_empty_df, empty_df).collect() == []
    assert NegativeMiner().mine(empty_df, non_empty_df).collect() == []
    with pytest.raises(ValueError, match="must rise"):
        NegativeMiner(min_percent=90, max_percent=30)
