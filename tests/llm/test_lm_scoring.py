import math
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    tokenize_words,
)
from tonewatch.llm import lm_scoring
from tonewatch.llm.lattice import Lattice, PieceTrie
from tonewatch.operators import joins

WORDS = ["the", "unable", "é漢🙂", "a", "x\x00y"]


def enumerate_segmentations(model):
    """Return a function that lists every segmentation of a byte string into piece ids."""
    ids_by_surface = {}
    for piece_id, surface in enumerate(model.surfaces[3:], 3):
        ids_by_surface.setdefault(surface, []).append(piece_id)

    @cache
    def segment(data):
        prefixes = (
            (piece_id, n)
            for n in range(1, len(data) + 1)
            for piece_id in ids_by_surface.get(data[:n], ())
        )
        return (
            [
                (piece_id, *rest)
                for piece_id, n in prefixes
                for rest in segment(data[n:])
            ]
            if data
            else [()]
        )

    return segment


def test_forward_backward_matches_sum_over_all_segmentations(piece_model):
    weights = lm_scoring.prior_weights(piece_model)
    segment = enumerate_segmentations(piece_model)
    lattice = Lattice(pa.array(WORDS), PieceTrie.of(piece_model))
    marginals = []
    expected_counts = np.zeros(len(weights))
    for count, word in enumerate(WORDS, 1):
        path_probs = {
            path: math.exp(weights[list(path)].sum())
            for path in segment(f" {word}".encode())
        }
        marginals.append(total := sum(path_probs.values()))
        for path, prob in path_probs.items():
            np.add.at(expected_counts, list(path), count * prob / total)

    assert np.exp(weights).sum() == pytest.approx(1)
    np.testing.assert_allclose(lattice.log_marginals(weights), np.log(marginals))
    np.testing.assert_allclose(
        lattice.expected_counts(weights, np.arange(1, 6)), expected_counts, atol=1e-12
    )


@pytest.mark.parametrize("max_common_words", [10_000, 3, 0])
def test_counts_and_scores_for_edge_case_rows(
    spark, monkeypatch, piece_model, max_common_words
):
    # Words resolved by a join rather than a lookup become hot keys at six or more occurrences.
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 5)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "The THE the end", "new " * 9]),
        (8, "the"),
        (8, "the"),
        (None, "one"),
    ]
    scored_rows = lm_scoring.score_texts(
        create_documents_df(spark, rows),
        piece_model,
        col("doc_id") % 2 == 0,
        em_steps=0,
        keep=["text", "score"],
        max_common_words=max_common_words,
    ).collect()

    eos_token = object()
    weights = lm_scoring.prior_weights(piece_model)
    trie = PieceTrie.of(piece_model)
    counts = Counter(
        t
        for i, text in rows
        if i is not None and i % 2 == 0
        for t in [*tokenize_words(text), eos_token]
    )
    assert Counter(row.text for row in scored_rows) == Counter(text for _, text in rows)
    for row in scored_rows:
        words = tokenize_words(row.text)
        token_counts = [counts[token] for token in [*words, eos_token]]
        assert row[1:4] == (
            len(token_counts),
            np.count_nonzero(token_counts),
            counts.total(),
        )
        expected_base_score = sum(
            math.log10((c + 1) / (counts.total() + len(counts) + 1))
            for c in token_counts
        )
        log_marginals = (
            Lattice(pa.array(words), trie).log_marginals(weights) if words else []
        )
        assert row.base_score == pytest.approx(expected_base_score)
        assert row.score == pytest.approx(
            (sum(log_marginals) + weights[piece_model.end_id]) / math.log(10)
        )


def test_training_increases_likelihood_of_in_domain_held_out_text(spark, piece_model):
    docs = create_documents_df(
        spark,
        [(n, generate_text(n, 200)) for n in range(20)] + [(99, "quite another style")],
    )

    def train_and_score(em_steps):
        scored_df = lm_scoring.score_texts(
            docs, piece_model, col("doc_id") < 19, em_steps
        )
        return {row.doc_id: row.score for row in scored_df.collect()}

    before = train_and_score(0)
    after = train_and_score(2)
    assert before[19] < after[19] < 0 and after[99] < before[99]


def test_handles_empty_training_set_and_empty_input(spark, piece_model):
    row = lm_scoring.score_texts(
        create_documents_df(spark, [(1, "a b")]), piece_model, lit(False)
    ).first()
    assert row[1:5] == (3, 0, 0, 0.0) and row.score < 0
    assert (
        lm_scoring.score_texts(create_documents_df(spark, []), piece_model).collect()
        == []
    )
