"""Lexicon-based toxicity scoring with fuzzy matching and quotation detection.

The lexicon is seeded with common insults. Training on labelled texts adds the words and stems, in
any language, that best cover the toxic examples, and calibrates the mapping from matches to a
probability.
"""

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from tonewatch.llm.batches import (
    Batches,
    column,
    map_batches,
    map_rows,
    lengths_to_offsets,
    parent_indices,
    slice_batches,
    text_or_empty,
    to_list_array,
)
from tonewatch.llm.fuzzy_lexicon import PREFIX_WILDCARD, FuzzyLexicon
from tonewatch.llm.toxic_terms import (
    INSULTS,
    PASSAGE_WORDS,
    TermMatcher,
    Tokens,
    compute_match_features,
    tokenize,
)
from tonewatch.session import shared
from tonewatch.storage import Scratch

MAX_EXAMPLES = 20_000
# A term is selected if its coverage of toxic texts, minus that of clean texts, exceeds this value.
MIN_GAIN = 1
STEM_LENGTHS = range(4, 9)
# A term that makes up this fraction of a text's words gives it a coverage of 1 - 1/e.
SHARE_SATURATION_SCALE = 0.02
# Default intercept and feature weights, and the strength of the L2 regularisation towards them.
PRIOR_WEIGHTS = (-4.0, 1.0, 2.0, 1.0)
PRIOR_STRENGTH = 0.2
SCORE_SCHEMA = "score double, predicted int, terms array<string>, n_quoted long"


@dataclass(frozen=True)
class ToxicityModel:
    """A toxic-term lexicon, an allowlist of false fuzzy matches, and the regression weights."""

    terms: Sequence[str] = tuple(INSULTS)
    innocent: Sequence[str] = ()
    weights: Sequence[float] = PRIOR_WEIGHTS

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "toxic",
    ) -> Self:
        """Train on the texts of at most ``max_examples`` labelled ids, sampled by hash.

        Null ids and labels other than 0 and 1 are ignored. An id with several texts uses the first
        in sort order. Duplicate texts are counted once and labelled by majority vote. With no
        examples, the defaults are returned. The lexicon has no size limit: terms are added while
        their gain exceeds ``MIN_GAIN``. Ties prefer whole words, then longer stems, then
        lexicographic order.
        """
        sampled_labels = (
            labels.select(
                column(id_col).alias("id"),
                column(label_col).cast("double").alias("toxic"),
            )
            .filter(col("id").isNotNull() & col("toxic").isin(0, 1))
            .orderBy(xxhash64("id"), "id", "toxic")
            .limit(max_examples)
        )
        labelled = (
            documents.select(
                column(id_col).alias("id"), text_or_empty(text_col).alias("text")
            )
            .join(broadcast(sampled_labels), "id")
            .groupBy("id")
            .agg(F.min("text").alias("text"), avg("toxic").alias("toxic"))
        )
        with Scratch(documents.sparkSession, "toxicity") as scratch:
            labelled = scratch.store(labelled, "labelled")
            deduplicated = labelled.groupBy(xxhash64("text").alias("example")).agg(
                F.min("id").alias("id"), (avg("toxic") > 0.5).alias("toxic")
            )
            examples = labelled.drop("toxic").join(
                broadcast(scratch.store(deduplicated, "firsts")), "id"
            )
            statistics = scratch.store(
                _compute_term_statistics(examples), "term-statistics"
            )
            terms = _select_terms(examples, statistics)
            model = cls(terms, _build_allowlist(statistics, terms))
            return replace(model, weights=model._calibrate(examples))

    def score(
        self,
        documents: DataFrame,
        text_col: str = "text",
        keep: Sequence[str] = ("doc_id",),
    ) -> DataFrame:
        """Return the ``keep`` columns and a prediction for each full text, one row per input row.

        ``score`` is the probability that the text is toxic, and ``predicted`` is 1 if it is at
        least 0.5. ``terms`` lists the lexicon terms used directly. ``n_quoted`` counts matches in
        quoted or reported speech, which get a much lower weight. Scores depend only on the text.

        A null or empty text is scored as having no matches. A word equally close to two terms
        matches the earlier one. Texts may have any length, duplicate rows are each scored, and
        empty input gives empty output. No shuffle is required.
        """
        terms = self.terms
        allowlist = self.innocent
        weights = self.weights

        def make_scorer():
            matcher = TermMatcher(terms, allowlist)
            term_names = pa.array(terms, pa.string())

            def score_texts(texts: pa.Array) -> tuple:
                tokens = tokenize(texts)
                hits = matcher.find(tokens)
                score = _sigmoid(
                    weights[0] + compute_match_features(tokens, hits) @ weights[1:]
                )
                unquoted = np.unique(
                    np.column_stack([hits.rows, hits.terms])[~hits.is_quoted], axis=0
                )
                offsets = lengths_to_offsets(
                    np.bincount(unquoted[:, 0], minlength=len(texts))
                )
                n_quoted = np.bincount(hits.rows[hits.is_quoted], minlength=len(texts))
                matched_terms = to_list_array(offsets, term_names.take(unquoted[:, 1]))
                return score, (score >= 0.5).astype(np.int32), matched_terms, n_quoted

            return score_texts

        return map_rows(documents, [text_col], make_scorer, SCORE_SCHEMA, keep)

    def drop_toxic(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Filter out the rows that :meth:`score` predicts to be toxic, preserving all columns."""
        aliases = [f"column_{i}" for i in range(len(documents.columns))]
        text_alias = aliases[documents.columns.index(text_col)]
        scored = self.score(documents.toDF(*aliases), text_alias, aliases)
        return (
            scored.filter(col("predicted") == 0)
            .select(*aliases)
            .toDF(*documents.columns)
        )

    def _calibrate(self, examples: DataFrame) -> tuple[float, ...]:
        """Fit a logistic regression by Newton's method, regularised towards the prior weights."""
        terms, allowlist = self.terms, self.innocent

        def make_featurizer():
            matcher = TermMatcher(terms, allowlist)
            return lambda texts: compute_match_features(
                tokens := tokenize(texts), matcher.find(tokens)
            ).T.copy()

        schema = "total double, share double, worst double"
        table = map_rows(
            examples, [col("text")], make_featurizer, schema, ["example", "toxic"]
        ).toArrow()
        _, labels, *features = (
            values.to_numpy() for values in table.sort_by("example").columns
        )
        inputs = np.column_stack([np.ones(len(labels)), *features])
        prior = np.array(PRIOR_WEIGHTS)
        weights = prior.copy()
        for _ in range(100):
            probs = _sigmoid(inputs @ weights)
            gradient = inputs.T @ (probs - labels) + PRIOR_STRENGTH * (weights - prior)
            hessian = (
                inputs.T * probs * (1 - probs)
            ) @ inputs + PRIOR_STRENGTH * np.eye(len(prior))
            step = np.linalg.solve(hessian, gradient)
            weights -= step / max(1.0, np.abs(step).max())
            # Keep feature weights non-negative so that more matches never lower the score.
            weights[1:] = np.maximum(weights[1:], 0)
        return tuple(weights.tolist())


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _saturate_shares(shares: np.ndarray) -> np.ndarray:
    return -np.expm1(-shares / SHARE_SATURATION_SCALE)


def _extract_candidate_terms(
    tokens: Tokens,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary of words and stems, and sparse (row, term id, word share) arrays."""
    words = tokens.words
    lengths = pc.utf8_length(tokens.words).to_numpy()
    is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
    forms = [pc.if_else(is_alpha & (lengths > 2), words, None)]
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), PREFIX_WILDCARD, ""
        )
        forms.append(pc.if_else(is_alpha & (lengths >= length), stems, None))
    encoded = pa.concat_arrays(forms).dictionary_encode()
    term_ids = (
        encoded.indices.fill_null(-1)
        .to_numpy()
        .reshape(len(forms), -1)[:, tokens.codes]
    )
    pair_keys = (parent_indices(tokens.offsets) * len(encoded.dictionary) + term_ids)[
        term_ids >= 0
    ]
    pair_keys, counts = np.unique(pair_keys, return_counts=True)
    rows, term_ids = np.divmod(pair_keys, max(len(encoded.dictionary), 1))
    text_lengths = np.maximum(np.diff(tokens.offsets), PASSAGE_WORDS)
    return encoded.dictionary, rows, term_ids, counts / text_lengths[rows]


def _compute_term_statistics(examples: DataFrame) -> DataFrame:
    """Compute each word's and stem's document frequency and coverage in toxic and clean texts."""

    def aggregate_batches(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches, "text"):
            vocabulary, rows, term_ids, shares = _extract_candidate_terms(
                tokenize(batch["text"])
            )
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[rows]
            coverage = _saturate_shares(shares)
            metrics = is_toxic, ~is_toxic, coverage * is_toxic, coverage * ~is_toxic
            yield [
                vocabulary,
                *(np.bincount(term_ids, values, len(vocabulary)) for values in metrics),
            ]

    sum_cols = ("toxic_texts", "clean_texts", "toxic_mass", "clean_mass")
    partial_sums = map_batches(
        examples,
        aggregate_batches,
        "term string, " + ", ".join(f"{name} double" for name in sum_cols),
    )
    return (
        partial_sums.repartition("term")
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
    )


def _select_terms(examples: DataFrame, statistics: DataFrame) -> tuple[str, ...]:
    """Greedily select the terms with the highest marginal coverage of the toxic texts.

    Words that merely co-occur with toxic terms have little gain once those terms are selected. The
    selection is seeded with the known insults, except those that the labels show to be harmless.
    """
    gain = F.round(col("toxic_mass") - col("clean_mass"), 6)
    candidates_df = statistics.filter(col("term").isin(INSULTS) | (gain > MIN_GAIN))
    candidates = candidates_df.select("term", gain, "clean_mass").collect()
    candidates.sort(
        key=lambda row: (row.term.endswith(PREFIX_WILDCARD), -len(row.term), row.term)
    )
    terms, gains, costs = ([row[field] for row in candidates] for field in range(3))
    offsets, text_ids, coverage = _build_inverted_index(examples.filter("toxic"), terms)
    uncovered = np.ones(len(text_ids))

    def compute_marginal_gain(term_id: int) -> float:
        postings = slice(offsets[term_id], offsets[term_id + 1])
        return round(
            coverage[postings] @ uncovered[text_ids[postings]] - costs[term_id], 6
        )

    def apply_coverage(term_id: int) -> None:
        postings = slice(offsets[term_id], offsets[term_id + 1])
        uncovered[text_ids[postings]] *= 1 - coverage[postings]

    harmless = {
        term for term, gain in zip(terms, gains, strict=True) if gain <= -MIN_GAIN
    }
    selected = [term for term in INSULTS if term not in harmless]
    for term_id, term in enumerate(terms):
        if term in selected:
            apply_coverage(term_id)
    # Lazy greedy: gains never increase, so a popped term with an up-to-date gain is the best one.
    heap = sorted((-gain, term_id) for term_id, gain in enumerate(gains))
    while heap:
        neg_cached_gain, term_id = heapq.heappop(heap)
        if (current_gain := compute_marginal_gain(term_id)) <= MIN_GAIN:
            continue
        if current_gain < -neg_cached_gain:
            heapq.heappush(heap, (-current_gain, term_id))
        elif not any(_terms_overlap(terms[term_id], other) for other in selected):
            selected.append(terms[term_id])
            apply_coverage(term_id)
    return tuple(sorted(selected))


def _build_inverted_index(
    examples: DataFrame, terms: list[str]
) -> tuple[np.ndarray, ...]:
    """Return each term's posting-list offset, and each posting's example index and coverage."""
    with shared(examples.sparkSession, pa.array(terms, pa.string())) as broadcast_terms:

        def extract_postings(batches: Batches) -> Iterator[tuple]:
            for batch in slice_batches(batches, "text"):
                vocabulary, rows, term_ids, shares = _extract_candidate_terms(
                    tokenize(batch["text"])
                )
                term_ids = (
                    pc.index_in(vocabulary, broadcast_terms.value)
                    .fill_null(-1)
                    .to_numpy()[term_ids]
                )
                yield batch["example"].take(rows[term_ids >= 0]), term_ids[
                    term_ids >= 0
                ], shares[term_ids >= 0]

        table = map_batches(
            examples, extract_postings, "example long, term int, share double"
        ).toArrow()
    table = table.sort_by([("term", "ascending"), ("example", "ascending")])
    text_hashes, term_ids, shares = (values.to_numpy() for values in table.columns)
    offsets = np.searchsorted(term_ids, np.arange(len(terms) + 1))
    return (
        offsets,
        np.unique(text_hashes, return_inverse=True)[1],
        _saturate_shares(shares),
    )


def _terms_overlap(term: str, other: str) -> bool:
    """Return whether a single word could match both terms."""
    pairs = (term, other), (other, term)
    return term == other or any(
        a.endswith(PREFIX_WILDCARD) and b.startswith(a[:-1]) for a, b in pairs
    )


def _build_allowlist(statistics: DataFrame, terms: Sequence[str]) -> tuple[str, ...]:
    """Return the words that fuzzy-match a term but occur mostly in clean texts."""

    def filter_fuzzy_matches(batches: Batches) -> Iterator[list]:
        lexicon = FuzzyLexicon(terms)
        for batch in batches:
            term_ids, edit_distances = lexicon.match(batch["term"])
            yield batch.filter((term_ids >= 0) & (edit_distances > 0)).columns

    clean_words = statistics.filter(
        ~col("term").endswith(PREFIX_WILDCARD)
        & (col("clean_texts") > col("toxic_texts"))
    )
    fuzzy_matches = map_batches(
        clean_words.select("term"), filter_fuzzy_matches, "term string"
    )
    return tuple(sorted(row.term for row in fuzzy_matches.collect()))
