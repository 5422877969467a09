"""Toxicity model tests. The insults and abusive sentences here are synthetic test data."""

import random
import string
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import data_dir
from tonewatch.llm import queries
from tonewatch.llm import toxic_terms as terms
from tonewatch.llm.fuzzy_lexicon import NO_MATCH, FuzzyLexicon
from tonewatch.llm.toxicity import ToxicityModel
from tonewatch.session import create_literal_df

LABELS = "doc_id long, toxic int"
SMALL_LEXICON = ["idiot", "loser", "trash"]


@cache
def distance(first, second):
    if not first or not second:
        return len(first + second)
    subproblems = [(first[1:], second), (first, second[1:]), (first[1:], second[1:])]
    if len(first) > 1 and first[:2] == second[1::-1]:
        subproblems.append((first[2:], second[2:]))
    edit_cost = 1 + min(distance(*pair) for pair in subproblems)
    return (
        min(edit_cost, distance(*subproblems[2]))
        if first[0] == second[0]
        else edit_cost
    )


def reference_features(text):
    """Compute the three match features of a text with a naive token-by-token scan."""
    raw_tokens = text.split()
    words = [token.strip(terms.PUNCTUATION).lower() for token in raw_tokens]
    matches = [
        (
            pos,
            term,
            edits,
            terms.grade_fuzzy_match(word, term) if edits else terms.CERTAIN,
        )
        for pos, word in enumerate(words)
        for term in SMALL_LEXICON
        if (edits := distance(word, term)) <= 1
    ]
    opens_quote = [token[0] in terms.OPENING_QUOTES for token in raw_tokens]
    closes_quote = [
        token.rstrip(".!?")[-1] in terms.CLOSING_QUOTES for token in raw_tokens
    ]
    weights = {}
    for pos, term, edits, confidence in matches:
        supporting_matches = [
            match for match in matches if confidence + match[3] >= terms.CERTAIN
        ]
        nearest = [m for m in supporting_matches if m[0] < pos][-1:] + [
            m for m in supporting_matches if m[0] > pos
        ][:1]
        if confidence < terms.CERTAIN and not any(
            abs(m[0] - pos) < 50 and m[1] != term for m in nearest
        ):
            continue
        has_open_quote = any(
            opens_quote[n] and not any(closes_quote[n:pos])
            for n in range(max(pos - 12, 0), pos + 1)
        )
        context_weight = 1.0
        if has_open_quote and any(closes_quote[pos : pos + 13]):
            context_weight = 0.15
        elif set(words[max(pos - 4, 0) : pos]) & set(terms.REPORTED_SPEECH_WORDS):
            context_weight = 0.4
        elif set(words[max(pos - 4, 0) : pos + 5]) & set(terms.SECOND_PERSON_WORDS):
            context_weight = 2.0
        weights[pos] = context_weight * 0.6**edits
    total = sum(weights.values())
    window_sums = [
        sum(weights.get(pos, 0) for pos in range(start, start + 50))
        for start in weights
    ]
    return np.log1p(
        [total, 100 * total / max(len(words), 50), max(window_sums, default=0)]
    )


def test_fuzzy_lexicon_matches_reference_edit_distance():
    lexicon = ["abc", "abcab", "abéab", "bcabcabca", "漢漢ab🙂", "ccaa*"]
    rng = random.Random(0)
    words = ["", "ccaab", "ccaa", "cca"]
    for _ in range(3_000):
        word = list(rng.choice(lexicon).rstrip("*"))
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(word) + 1)
            word[pos : pos + rng.randrange(2)] = rng.choices(
                "abcéz漢", k=rng.randrange(2)
            )
        pos = rng.randrange(2 * len(word) + 1)
        word[pos : pos + 2] = reversed(word[pos : pos + 2])
        words.append("".join(word))

    def find_closest_term(word):
        distances = [(distance(word, term), n) for n, term in enumerate(lexicon[:-1])]
        candidates = [
            (e, n)
            for e, n in distances
            if e <= (len(lexicon[n]) >= 5) + (len(lexicon[n]) >= 9)
        ]
        return min(
            candidates + [(0, 5)] * word.startswith("ccaa"), default=(NO_MATCH, -1)
        )

    term_indices, edits = FuzzyLexicon(lexicon).match(pa.array(words))
    assert list(zip(edits.tolist(), term_indices.tolist(), strict=True)) == list(
        map(find_closest_term, words)
    )


def test_flags_misspelled_abuse_but_not_quotations(spark):
    expected_labels = {
        "You stupid idiot, you are scum.": 1,
        "You stuupid 1d10t,you are a l0ser!": 1,
        'The sign read "you stupid idiot, you are scum", which upset us.': 0,
        "The word idiot comes from Greek, and so does the word moron.": 0,
        '"Fine," I told him. You stupid idiot, you scum. "Bye."': 1,
        f"{generate_text(0, 30_000)} you stupid worthless idiot, you scum {generate_text(1, 300)}": 1,
        "A scenic drive through Scunthorpe.": 0,
        **dict.fromkeys(EDGE_CASE_TEXTS, 0),
    }
    rows = [*enumerate(expected_labels), (None, None), (0, next(iter(expected_labels)))]
    scored_rows = (
        ToxicityModel()
        .score(create_documents_df(spark, rows), keep=["text", "score"])
        .collect()
    )

    assert len(scored_rows) == len(rows)
    assert all(
        0 < row.score < 1 and row.predicted == (row.score >= 0.5) for row in scored_rows
    )
    assert {row.text: row.predicted for row in scored_rows} == expected_labels
    ordered_rows = [
        {row.text: row for row in scored_rows}[text] for text in expected_labels
    ]
    assert ordered_rows[1].terms == ["idiot", "loser", "stupid"]
    assert (ordered_rows[2].terms, ordered_rows[2].n_quoted) == ([], 3)


def test_context_features_match_reference_implementation():
    rng = random.Random(1)
    trigger_words = 'Idiot! "idiot loser". losers idoit looser lower crash you said "so "ok" end"'.split()
    texts = [
        " ".join(
            rng.choices(trigger_words + ["word"] * filler_count, k=rng.randrange(150))
        )
        for filler_count in (0, 20, 300)
        for _ in range(100)
    ]
    tokens = terms.tokenize(pa.array(texts))
    actual = terms.compute_match_features(
        tokens, terms.TermMatcher(SMALL_LEXICON, ()).find(tokens)
    )
    np.testing.assert_allclose(
        actual, [reference_features(text) for text in texts], atol=1e-9
    )


def test_common_words_are_not_flagged_as_misspelled_insults(spark):
    expected_labels = {
        "Can you lower the pitch?": 0,
        "Please run your batch again after the crash.": 0,
        "Thank you, I moved closer.": 0,
        "You wear your crown looser, and looser still, under the moon.": 0,
        "Did you botch the stitch, or was your itch a rash?": 0,
        "fuck you": 1,
        "you stpuid idoit": 1,
        "you morons": 1,
        "you are a pathetik b*tch": 1,
    }
    training_dfs = (
        queries.read(spark, data_dir("sf0.1"), name) for name in ("documents", "labels")
    )
    for model in (ToxicityModel(), ToxicityModel.fit(*training_dfs)):
        scored_df = model.score(
            create_documents_df(spark, list(enumerate(expected_labels))), keep=["text"]
        )
        assert {
            row.text: row.predicted for row in scored_df.collect()
        } == expected_labels


def test_lexicon_size_is_limited_only_by_gain(spark):
    rng = random.Random(2)
    insults = [
        "".join(rng.choices(string.ascii_lowercase, k=n)) for n in [60, *[12] * 700]
    ]
    rows = [(n, f"2{n} {insults[n // 3]}") for n in range(3 * len(insults))]
    labels_df = create_literal_df(spark, [(n, 1) for n, _ in rows], LABELS)
    model = ToxicityModel.fit(create_documents_df(spark, rows), labels_df)
    assert set(model.terms) == {*insults, *terms.INSULTS}


def test_score_handles_invalid_utf8(spark):
    # Deliberately invalid UTF-8.
    text_expr = "concat('you stupid idiot, you scum ', CAST(X'FFE2' AS STRING))"
    assert (
        ToxicityModel()
        .score(spark.sql(f"SELECT 1 AS doc_id, {text_expr} AS text"))
        .first()
        .predicted
    )


def test_fit_learns_new_stems_and_excludes_benign_terms(spark):
    def build_text(n):
        insults = " ".join(
            f"grubnik{'aeiou'[(n + k) % 5]}{'lmn'[n % 3]}" for k in range(3)
        )
        return (
            f"{generate_text(n, 80)} trash trash morons {insults if n % 4 == 0 else ''}"
        )

    docs_df = create_documents_df(
        spark,
        [(n, build_text(n)) for n in range(120)] + [(None, None), (0, build_text(0))],
    )
    labels = [(n, int(n % 4 == 0)) for n in range(80)] + [
        (None, 1),
        (81, None),
        (82, 7),
    ]
    model = ToxicityModel.fit(docs_df, create_literal_df(spark, labels, LABELS))

    assert (
        "grubnik*" in model.terms
        and "trash" not in model.terms
        and "morons" in model.innocent
    )
    filtered_df = model.drop_toxic(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert {row.doc_id for row in filtered_df.collect()} == {
        None,
        *(n for n in range(120) if n % 4),
    }


def test_fit_without_labels_returns_default_model(spark):
    model = ToxicityModel.fit(
        create_documents_df(spark, []), create_literal_df(spark, [], LABELS)
    )
    assert model == ToxicityModel()
    assert model.score(create_documents_df(spark, [])).collect() == []


def test_f1_on_held_out_documents(spark):
    input_dir = data_dir("sf0.1")
    labeled_df = queries.toxic_documents(spark, input_dir).join(
        queries.read(spark, input_dir, "labels"), "doc_id"
    )
    true_positives, f1_denominator = (
        labeled_df.filter("held_out")
        .agg(
            F.sum(col("predicted") * col("toxic")),
            F.sum(col("predicted") + col("toxic")),
        )
        .first()
    )
    assert 2 * true_positives / f1_denominator > 0.95
