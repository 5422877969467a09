"""Match lexicon terms in texts and weight each match by its context."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tonewatch.llm.batches import from_string_array, split_words, to_string_array
from tonewatch.llm.fuzzy_lexicon import FuzzyLexicon

# Seed lexicon of common English insults and profanity stems, which is then extended or pruned
# using labeled texts.
INSULTS = (
    "asshole bastard bitch bullshit* clown cretin cunt* dickhead disgusting dumbass fuck* idiot "
    "imbecile loser moron motherfuck* pathetic scum scumbag shithead stupid trash wanker worthless"
).split()
# Words that introduce reported speech or a mention, in English, German, French and Spanish.
REPORTED_SPEECH_WORDS = (
    "called calling calls insult quote quoted said says slur term word words wrote "
    "nannte sagte wort appelé dit mot dijo llamó palabra"
).split()
# Words that address the reader directly, in the same languages.
SECOND_PERSON_WORDS = (
    "u ur you you're your yourself du dich dir toi tu vous eres tú usted".split()
)
# Digits and symbols substituted for letters to evade filters.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
OPENING_QUOTES = "\"'“„«‘"
CLOSING_QUOTES = "\"'”“»’"
PUNCTUATION = ".!?*#%&-_…¡¿" + OPENING_QUOTES + CLOSING_QUOTES

QUOTE_WINDOW = 12
CUE_WINDOW = 4
PASSAGE_WORDS = 50
WEIGHT_PER_EDIT = 0.6
QUOTED_WEIGHT = 0.15
REPORTED_WEIGHT = 0.4
ADDRESSED_WEIGHT = 2.0
# Match confidence grades. Two nearby matches count if their grades sum to at least CERTAIN.
SIMILAR, GARBLED, CERTAIN = 0, 1, 2
# Terms at least this long have few ordinary words within one edit.
MIN_DISTINCTIVE_LENGTH = 7

# Map leetspeak characters to letters and word separators to spaces.
_CHAR_REPLACEMENTS = LEET_SUBSTITUTIONS | dict.fromkeys(",;:/|()[]{}<>", " ")
_BYTE_TRANSLATION_TABLE = np.array(
    [ord(_CHAR_REPLACEMENTS.get(chr(byte), chr(byte))) for byte in range(256)], np.uint8
)


class Tokens(NamedTuple):
    """Dictionary-encoded tokens, where text ``i`` is ``codes[offsets[i]:offsets[i + 1]]``.

    ``written`` holds each distinct token with its case and punctuation intact. ``words`` holds it
    lowercased, with leading and trailing punctuation stripped.
    """

    offsets: np.ndarray
    codes: np.ndarray
    written: pa.StringArray
    words: pa.StringArray


def tokenize(texts: pa.Array) -> Tokens:
    """Tokenize texts, treating nulls as empty and replacing invalid UTF-8 with U+FFFD."""
    offsets, data = from_string_array(texts.fill_null(""))
    offsets, codes, raw_tokens = split_words(
        to_string_array(offsets, _BYTE_TRANSLATION_TABLE[data])
    )
    try:
        raw_tokens.validate(full=True)
    except pa.ArrowInvalid:
        raw_tokens = pa.array(
            [
                token.decode(errors="replace")
                for token in raw_tokens.cast("binary").to_pylist()
            ]
        )
    return Tokens(
        offsets, codes, raw_tokens, pc.utf8_lower(pc.utf8_trim(raw_tokens, PUNCTUATION))
    )


class TermMatches(NamedTuple):
    """Lexicon matches as parallel arrays: row, token position, term, weight and quotation flag."""

    rows: np.ndarray
    positions: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    is_quoted: np.ndarray


class TermMatcher:
    """Fuzzy lexicon matcher. Words in ``allowlist`` are never treated as misspelled terms.

    Many ordinary words are one edit away from a term, so a fuzzy match never counts on its own. A
    ``GARBLED`` match counts near another ``GARBLED`` or ``CERTAIN`` match. A ``SIMILAR`` match,
    such as one that introduces a new letter, may be a real word and counts only near a ``CERTAIN``
    match.
    """

    def __init__(self, terms: Sequence[str], allowlist: Sequence[str]):
        self._terms = terms
        self._lexicon = FuzzyLexicon(terms)
        self._innocent = set(allowlist)

    def find(self, tokens: Tokens) -> TermMatches:
        term_ids, edit_distances = self._lexicon.match(tokens.words)
        grades = np.full(len(term_ids), CERTAIN)
        for code in np.flatnonzero((term_ids >= 0) & (edit_distances > 0)):
            word = tokens.words[code].as_py()
            grades[code] = grade_fuzzy_match(word, self._terms[term_ids[code]])
            if word in self._innocent:
                term_ids[code] = -1
        positions = np.flatnonzero((term_ids >= 0)[tokens.codes])
        rows = np.searchsorted(tokens.offsets, positions, "right") - 1
        codes = tokens.codes[positions]
        is_accepted = _is_corroborated(rows, positions, term_ids[codes], grades[codes])
        rows = rows[is_accepted]
        positions = positions[is_accepted]
        codes = codes[is_accepted]

        context = _ContextWindow(tokens, rows, positions)
        is_quoted = context.is_quoted()
        is_reported = context.has_cue(REPORTED_SPEECH_WORDS, after=0)
        is_addressed = context.has_cue(SECOND_PERSON_WORDS, after=CUE_WINDOW)
        context_weights = np.select(
            [is_quoted, is_reported, is_addressed],
            [QUOTED_WEIGHT, REPORTED_WEIGHT, ADDRESSED_WEIGHT],
            1.0,
        )
        weights = context_weights * WEIGHT_PER_EDIT ** edit_distances[codes]
        return TermMatches(
            rows, positions, term_ids[codes], weights, is_quoted | is_reported
        )


def grade_fuzzy_match(word: str, term: str) -> int:
    """Return the confidence grade for a word within a few edits of a term.

    A simple plural is ``CERTAIN``. A word with the term's first letter is ``GARBLED`` if it uses
    the same set of letters, contains a non-letter, or matches a distinctively long term. Anything
    else is ``SIMILAR``.
    """
    if word == f"{term}s":
        return CERTAIN
    is_garbled = (
        set(word) == set(term)
        or not word.isalpha()
        or len(term) >= MIN_DISTINCTIVE_LENGTH
    )
    return GARBLED if is_garbled and word[0] == term[0] else SIMILAR


def compute_match_features(tokens: Tokens, matches: TermMatches) -> np.ndarray:
    """Return three log-scaled features per text: total match weight, weight per 100 words, and
    maximum passage weight. The last keeps a burst of abuse from being diluted in a long text.
    """
    lengths = np.diff(tokens.offsets)
    total_weight = np.bincount(matches.rows, matches.weights, len(lengths))
    passage_ends = np.minimum(
        matches.positions + PASSAGE_WORDS, tokens.offsets[matches.rows + 1]
    )
    cumulative = np.concatenate([[0], np.cumsum(matches.weights)])
    max_passage_weight = np.zeros(len(lengths))
    np.maximum.at(
        max_passage_weight,
        matches.rows,
        cumulative[np.searchsorted(matches.positions, passage_ends)] - cumulative[:-1],
    )
    return np.log1p(
        np.column_stack(
            [
                total_weight,
                100 * total_weight / np.maximum(lengths, PASSAGE_WORDS),
                max_passage_weight,
            ]
        )
    )


class _ContextWindow:
    """The tokens surrounding each match, limited to the text that contains it."""

    def __init__(self, tokens: Tokens, rows: np.ndarray, positions: np.ndarray):
        self._tokens = tokens
        self._positions = positions[:, None]
        self._first = tokens.offsets[rows, None]
        self._last = tokens.offsets[rows + 1, None] - 1

    def has_cue(self, cues: Sequence[str], after: int) -> np.ndarray:
        is_cue = _to_numpy_mask(pc.is_in(self._tokens.words, pa.array(cues)))
        return self._around(is_cue, np.arange(-CUE_WINDOW, after + 1)).any(axis=1)

    def is_quoted(self) -> np.ndarray:
        """Return whether each match is in a quotation that opens and closes within the window."""
        raw_tokens = self._tokens.written
        shifts = np.arange(QUOTE_WINDOW + 1)
        opens_quote = _is_shortened(
            raw_tokens, pc.utf8_ltrim(raw_tokens, OPENING_QUOTES)
        )
        trimmed = pc.utf8_rtrim(raw_tokens, ".!?")
        closes_quote = _is_shortened(trimmed, pc.utf8_rtrim(trimmed, CLOSING_QUOTES))
        closed_before_match = np.logical_or.accumulate(
            self._around(closes_quote, -shifts) & (shifts > 0), axis=1
        )
        is_open = (self._around(opens_quote, -shifts) & ~closed_before_match).any(
            axis=1
        )
        return is_open & self._around(closes_quote, shifts).any(axis=1)

    def _around(self, flags: np.ndarray, shifts: np.ndarray) -> np.ndarray:
        positions = self._positions + shifts
        clipped = np.clip(positions, self._first, self._last)
        return flags[self._tokens.codes[clipped]] & (clipped == positions)


def _is_corroborated(
    rows: np.ndarray, positions: np.ndarray, term_ids: np.ndarray, grades: np.ndarray
) -> np.ndarray:
    """Return a mask of matches that are certain or corroborated. Only the nearest match of a high
    enough grade on each side is checked; it must be a different term in the same passage.
    """
    is_accepted = grades == CERTAIN
    for grade in (SIMILAR, GARBLED):
        uncertain = np.flatnonzero(grades == grade)
        supporting = np.flatnonzero(grade + grades >= CERTAIN)
        for side, shift in (("left", -1), ("right", 0)) if len(supporting) else ():
            nearest = supporting.take(
                np.searchsorted(supporting, uncertain, side) + shift, mode="clip"
            )
            is_close = np.abs(positions[nearest] - positions[uncertain]) < PASSAGE_WORDS
            is_other_term = (rows[nearest] == rows[uncertain]) & (
                term_ids[nearest] != term_ids[uncertain]
            )
            is_accepted[uncertain] |= is_close & is_other_term
    return is_accepted


def _is_shortened(before: pa.Array, after: pa.Array) -> np.ndarray:
    return pc.binary_length(after).to_numpy() < pc.binary_length(before).to_numpy()


def _to_numpy_mask(flags: pa.BooleanArray) -> np.ndarray:
    return flags.to_numpy(zero_copy_only=False)
