"""Column expressions for tokenizing text and extracting words and hashtags."""

import re
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_prepend,
    call_function,
    coalesce,
    col,
    expr,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    rlike,
    split,
    transform,
    trim,
    when,
)

# Punctuation to strip and the token separator pattern. Saved embeddings depend on both.
PUNCTUATION = "'.,()!`"
ASCII_SEPARATORS = r"\W+"
# Split on anything except Unicode letters, marks, digits and the underscore.
UNICODE_SEPARATORS = r"[^\p{L}\p{M}\p{Nd}_]+"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def strip_punctuation(text: Column | str, characters: str = PUNCTUATION) -> Column:
    """Remove the given characters, so ``don't`` becomes ``dont``. Null is treated as empty."""
    if not characters:
        return null_to_empty(text)
    return regexp_replace(null_to_empty(text), f"[{re.escape(characters)}]", "")


def tokenize(text: Column | str, separators: str = ASCII_SEPARATORS) -> Column:
    """Trim spaces and split the text into tokens.

    A leading or trailing separator produces an empty token. Null is treated as empty.
    """
    return split(trim(null_to_empty(text)), separators)


def drop_stop_words(tokens: Column | str, stop_words: Collection[str]) -> Column:
    """Remove tokens whose lowercase form is a stop word, preserving order and case."""
    tokens = col(tokens) if isinstance(tokens, str) else tokens
    if not stop_words:
        return tokens
    # A SQL lambda takes a single Py4J call, whereas Column.isin makes several per word.
    in_list = ", ".join(_to_sql_literal(word) for word in sorted(stop_words))
    return call_function(
        "filter", tokens, expr(f"token -> lower(token) NOT IN ({in_list})")
    )


def words(text: Column | str) -> Column:
    """Extract non-empty sequences of ASCII letters, digits and underscores from raw text."""
    return regexp_extract_all(text, lit(r"\w+"), 0)


def pieces(text: Column | str) -> Column:
    """Return :func:`words` with Java ``String.split`` semantics: a separator before the first word
    adds a leading empty token, and empty text yields a single empty token."""
    has_leading_empty_token = rlike(text, lit(r"\A(?:\z|\W++\w)"))
    return when(has_leading_empty_token, array_prepend(words(text), "")).otherwise(
        words(text)
    )


def extract_hashtags(text: Column | str) -> Column:
    """Extract distinct lowercase hashtags, without the ``#`` prefix."""
    tags = regexp_extract_all(text, lit(r"#(\w+)"), 1)
    return array_distinct(transform(tags, lower))


def _to_sql_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
