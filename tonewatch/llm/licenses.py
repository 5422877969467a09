"""Detect license notices by sentence matching, using only built-in Spark functions.

The method follows German et al., "A sentence-matching method for automatic license identification
of source code files" (2010).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_sort,
    coalesce,
    col,
    concat,
    flatten,
    get,
    lit,
    lower,
    nullif,
    regexp_like,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
)

from tonewatch.llm.batches import passthrough_columns, column, text_or_empty
from tonewatch.llm.license_rules import (
    CATEGORIES,
    CUE_WORDS,
    RULES,
    SENTENCE_PATTERNS,
    NORMALIZATION_RULES,
    LicenseRule,
)

# A sentence ends at terminal punctuation followed by whitespace, or at a line with no words.
SENTENCE_END = r"(?<!\bv)[.!?](?=[\s\"')*]|$)|\n[^\p{L}\p{N}\n]*+\n"
# Matches each license in an SPDX expression, such as "(MIT OR Apache-2.0) AND GPL-3.0-only".
SPDX_OPERAND = (
    r"(?:spdx-license-identifier:|\G(?!\A)[ )]+(?:and|or|with)\b)[ (]*([a-z0-9.+-]+)"
)
# Maximum number of unrecognized sentences allowed between two sentences of a notice.
MAX_GAP = 6
# Placeholder IDs for unrecognized sentences: UNKNOWN if they mention licensing, otherwise OTHER.
UNKNOWN, OTHER = "unknown", "_"
RIGHTS_RESERVED_ID = "rights_reserved"
OUTPUT_COLUMNS = ("licenses", "category", "sentence_ids", "n_unknown_sentences")


def scan_licenses(
    documents: DataFrame,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
    rules: Sequence[LicenseRule] = RULES,
) -> DataFrame:
    """Return the ``keep`` columns and the licenses each text declares, one row per input row.

    Each sentence is normalized and mapped to the IDs of the known license sentences it contains.
    The ``rules`` are applied to that sequence in order, and each consumes its matches, so a
    three-clause BSD notice is not also reported as two-clause. An SPDX expression declares every
    license it names, and a sentence that negates a license declares none. The added columns are:

    - ``licenses``: sorted, distinct SPDX identifiers.
    - ``category``: the most restrictive category among them; ``unknown`` if no license matched but
      a sentence mentions licensing; otherwise ``none``.
    - ``sentence_ids``: IDs of the recognized sentences in text order, as evidence.
    - ``n_unknown_sentences``: the number of unrecognized sentences that mention licensing.

    Null or empty texts have no license. Texts are never truncated, duplicate rows are preserved,
    and empty input returns an empty result. No shuffle is required.
    """
    keep_cols = passthrough_columns(keep, OUTPUT_COLUMNS)
    keep_aliases = [f"kept_{i}" for i in range(len(keep_cols))]
    lowercased_df = documents.select(
        *(
            column(name).alias(alias)
            for name, alias in zip(keep_cols, keep_aliases, strict=True)
        ),
        lower(text_or_empty(text_col)).alias("text"),
    )
    sentence_ids_df = lowercased_df.select(
        *keep_aliases, _extract_sentence_ids(col("text")).alias("ids")
    )
    known_ids = F.filter("ids", lambda sentence_id: ~sentence_id.isin(UNKNOWN, OTHER))
    matched_df = sentence_ids_df.select(
        *keep_aliases,
        _apply_rules(col("ids"), rules).alias("found"),
        known_ids.alias("sentence_ids"),
        size(F.filter("ids", lambda sentence_id: sentence_id == UNKNOWN)).alias(
            "n_unknown_sentences"
        ),
    )
    strictest_category = get(lit(list(CATEGORIES)), array_max("found.strictness"))
    mentions_licensing = (col("n_unknown_sentences") > 0) | (size("sentence_ids") > 0)
    return matched_df.select(
        *(
            col(alias).alias(name)
            for name, alias in zip(keep_cols, keep_aliases, strict=True)
        ),
        array_sort(array_distinct("found.license")).alias("licenses"),
        coalesce(
            strictest_category, when(mentions_licensing, UNKNOWN), lit("none")
        ).alias("category"),
        "sentence_ids",
        "n_unknown_sentences",
    )


def normalize_sentence(sentence: Column) -> Column:
    """Normalize a lowercase sentence to words separated and surrounded by single spaces. Comment
    markers, line breaks and punctuation are removed, except for dots in version numbers.
    """
    normalized = regexp_replace(sentence, r"[^a-z0-9.+]+|(?<![0-9])\.|\.(?![0-9])", " ")
    normalized = regexp_replace(concat(lit(" "), normalized, lit(" ")), " +", " ")
    for pattern, replacement in NORMALIZATION_RULES:
        normalized = regexp_replace(normalized, pattern, replacement)
    return normalized


def _extract_sentence_ids(text: Column) -> Column:
    """Split a text into sentences and return their IDs in order.

    Every known sentence contains a cue word, so texts without one skip the split.
    """

    def match_sentence(sentence: Column) -> Column:
        known_ids = array_compact(
            array(
                *(
                    when(sentence.rlike(f" (?:{p}) "), name)
                    for name, p in SENTENCE_PATTERNS.items()
                )
            )
        )
        fallback_id = when(sentence.contains("licens"), UNKNOWN).otherwise(OTHER)
        return coalesce(
            nullif(known_ids, array().cast("array<string>")), array(fallback_id)
        )

    def normalize_candidate(sentence: Column) -> Column:
        return when(_has_cue_word(sentence), normalize_sentence(sentence))

    spdx_expanded = regexp_replace(text, SPDX_OPERAND, ". spdx-license-identifier $1. ")
    prepared_text = when(text.contains("spdx-"), spdx_expanded).otherwise(text)
    sentences = transform(split(prepared_text, SENTENCE_END), normalize_candidate)
    ids_per_sentence = transform(
        sentences,
        lambda s: when(s.isNotNull(), match_sentence(s)).otherwise(array(lit(OTHER))),
    )
    return when(_has_cue_word(text), flatten(ids_per_sentence)).otherwise(
        array().cast("array<string>")
    )


def _has_cue_word(text: Column) -> Column:
    condition = lit(False)
    for cue_word in CUE_WORDS:
        condition = condition | text.contains(cue_word)
    return condition


def _apply_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    rule_structs = array(
        *(
            struct(
                lit(rule.license).alias("license"),
                lit(CATEGORIES.index(rule.category)).alias("strictness"),
                lit(_build_sequence_pattern(rule.sentences)).alias("pattern"),
            )
            for rule in rules
        )
    )
    empty_matches = array().cast(
        "array<struct<license string, strictness int, pattern string>>"
    )
    serialized_ids = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    sequence = regexp_replace(
        serialized_ids, f"(?:<{OTHER}>){{{MAX_GAP + 1},}}+", "..."
    )
    # Collapse a run of "all rights reserved" sentences, one per copyright holder, into the last.
    sequence = regexp_replace(
        sequence, f"<{RIGHTS_RESERVED_ID}>(?:<{OTHER}>)*+(?=<{RIGHTS_RESERVED_ID}>)", ""
    )

    def apply_rule(state: Column, rule: Column) -> Column:
        next_state = struct(
            regexp_replace(state["rest"], rule["pattern"], lit(f"<{OTHER}>")).alias(
                "rest"
            ),
            array_append(state["found"], rule).alias("found"),
        )
        return when(regexp_like(state["rest"], rule["pattern"]), next_state).otherwise(
            state
        )

    initial_state = struct(sequence.alias("rest"), empty_matches.alias("found"))
    matches = aggregate(
        rule_structs, initial_state, apply_rule, lambda state: state["found"]
    )
    return when(size(sentence_ids) > 0, matches).otherwise(empty_matches)


def _build_sequence_pattern(sentences: str) -> str:
    """Build a regex that matches a rule's sentence IDs in order, allowing short gaps.

    Open-source notices also tend to start with an "all rights reserved" copyright line, so the
    pattern consumes it as part of the notice.
    """
    gap_pattern = f"(?:<(?:{OTHER}|{UNKNOWN})>){{0,{MAX_GAP}}}+"
    first_id, *remaining_ids = sentences.split()
    subpatterns = (
        (
            f"(?:{gap_pattern}<{name[:-1]}>)?"
            if name.endswith("?")
            else f"{gap_pattern}<{name}>"
        )
        for name in remaining_ids
    )
    return f"(?:<{RIGHTS_RESERVED_ID}>{gap_pattern})?<{first_id}>{''.join(subpatterns)}"
