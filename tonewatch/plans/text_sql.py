"""DuckDB reference SQL for the queries in :mod:`tonewatch.plans.text`."""

from tonewatch.plans.shared_sql import (
    strip_punctuation,
    tokens,
    to_utc,
    with_stop_list,
    with_terms,
    remove_stop_words,
)

_RAW_TOKENS = tokens("coalesce(text, '')")

STRIPPED_PHRASES = f"SELECT item_id, {strip_punctuation()} AS stripped FROM phrases"

MESSAGE_TOKENS = f"SELECT message_id, {_RAW_TOKENS} AS tokens FROM messages"

TOKENS_WITHOUT_STOP_WORDS = f"""
SELECT message_id, {remove_stop_words(_RAW_TOKENS)} AS terms,
       (len({_RAW_TOKENS}) - len(terms))::INT AS removed
FROM {with_stop_list("messages")}"""

CLEANED_PHRASES = f"""
SELECT item_id, text, {tokens(strip_punctuation())} AS tokens, terms FROM {with_terms("phrases")}"""

# DuckDB lowercases one character at a time, so handle two Unicode special casing rules explicitly:
# a dotted capital I maps to two characters, and a word-final capital sigma maps to a final sigma.
_LOWER_CASE = rf"""lower(regexp_replace(
    replace({strip_punctuation()}, 'İ', 'i' || chr(775)),
    '([\p{{Lu}}\p{{Ll}}])Σ([^\p{{Lu}}\p{{Ll}}]|$)', '\1ς\2', 'g'))"""
_UNICODE_WORDS = rf"regexp_extract_all({_LOWER_CASE}, '[\p{{L}}\p{{M}}\p{{Nd}}_]+')"

UNICODE_TERMS = f"""
SELECT message_id, {remove_stop_words(_UNICODE_WORDS)} AS terms
FROM {with_stop_list("messages", "word NOT IN ('no', 'not', 'nor')")}"""

LOGGED_PIECES = rf"""
SELECT message_id, {to_utc("logged_at")} AS logged_at,
       (generate_subscripts(pieces, 1) - 1)::INT AS position, unnest(pieces) AS word
FROM (SELECT *, regexp_split_to_array(regexp_replace(text, '\W+$', ''), '\W+') AS pieces
      FROM logreg_log WHERE NOT regexp_full_match(text, '\W+'))"""
