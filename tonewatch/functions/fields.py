"""Strict field parsing for delimited lines. Malformed input yields null.

Spark's CSV reader pads short lines, skips blank ones and cannot distinguish an empty field from a
missing one. These expressions detect those cases so that malformed lines can be quarantined.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    substring,
    when,
)

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_UTC_TIMESTAMP_PATTERN = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z"
)


def split_fields(line: Column | str, separator: str, num_fields: int) -> Column:
    """Split a line into fields, preserving quotes.

    Returns null unless there are exactly ``num_fields`` well-formed fields. A double-quoted field
    may contain the separator and doubled quotes. Backslash is not an escape character.
    """
    line = col(line) if isinstance(line, str) else line
    escaped_sep = re.escape(separator)
    # Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
    pattern = rf'\G("(?:[^"]++|"")*+"|(?!")[^{escaped_sep}]*+){escaped_sep}'
    fields = regexp_extract_all(concat(line, lit(separator)), lit(pattern), 1)
    # Matching stops at malformed quoting, so the rejoined fields would differ from the line.
    return when(
        (size(fields) == num_fields) & (array_join(fields, separator) == line), fields
    )


def field(fields: Column | str, index: int) -> Column:
    """Return the unquoted field at a zero-based index in the output of :func:`split_fields`."""
    raw = get(fields, index)
    unquoted = replace(substring(raw, 2, length(raw) - 2), lit('""'), lit('"'))
    return when(raw.startswith('"'), unquoted).otherwise(raw)


def to_integer(value: Column | str) -> Column:
    """Parse a base-10 integer that fits in 64 bits."""
    return _cast_if_matches(value, _INTEGER_PATTERN, "bigint")


def to_decimal(value: Column | str) -> Column:
    """Parse a decimal number as a double, rejecting literals such as ``NaN`` that Spark accepts."""
    return _cast_if_matches(value, _DECIMAL_PATTERN, "double")


def to_utc_timestamp(value: Column | str) -> Column:
    """A real UTC time written like ``2025-02-21T00:15:02.414Z``."""
    return _cast_if_matches(value, _UTC_TIMESTAMP_PATTERN, "timestamp")


def _cast_if_matches(value: Column | str, pattern: str, data_type: str) -> Column:
    return regexp_extract(value, rf"\A{pattern}\z", 0).try_cast(data_type)
