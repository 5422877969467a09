import hashlib
import re
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    sort_rows,
    generate_text,
)
from tonewatch.llm.batches import from_string_array
from tonewatch.llm.infilling import FillInMiddle
from tonewatch.llm.unit_marks import UnitBoundaries

UNIT_PATTERNS = {
    "token": r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+",
    "character": r"(?s).",
    "line": r"[^\n]*\n|[^\n]+",
}
# Whitespace, adjacent byte values, and characters whose bytes match whitespace in the low seven bits.
EDGE_CASE_CHARS = "\x00\x08\t\n\x0b\x0c\r\x0e\x1f !a\x7f\x85\x89\x8a\xa0àĊ漢🙂"


def reference_transform(
    infilling: FillInMiddle, doc_id: int | None, text: str | None
) -> tuple:
    text, doc_key = text or "", "" if doc_id is None else doc_id
    units = re.findall(UNIT_PATTERNS[infilling.unit], text)
    digest = hashlib.sha256(f"{infilling.seed}:{doc_key}".encode()).hexdigest()
    random_values = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    contains_sentinel = any(sentinel in text for sentinel in infilling.sentinels)
    if not text or contains_sentinel or random_values[2] % 100 >= infilling.percent:
        return doc_id, len(units), "plain", None, None, text
    start, end = sorted(value % (len(units) + 1) for value in random_values[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    p, s, m = infilling.sentinels
    form = "psm"
    output = p + prefix + s + suffix + m + middle
    if random_values[3] % 100 < infilling.suffix_first_percent:
        form = "spm"
        output = s + suffix + p + prefix + m + middle
    return doc_id, len(units), form, len(prefix), len(middle), output


@given(
    st.lists(st.text(EDGE_CASE_CHARS, max_size=30), min_size=1),
    st.sampled_from(list(UNIT_PATTERNS)),
)
def test_unit_boundaries_match_regex(texts, unit):
    offsets, data = from_string_array(pa.array(texts))
    sizes = (
        len(match.encode())
        for text in texts
        for match in re.findall(UNIT_PATTERNS[unit], text)
    )
    end_offsets = list(accumulate(sizes))
    boundaries = UnitBoundaries(offsets, data, unit)
    assert boundaries.select(np.arange(1, len(end_offsets) + 1)).tolist() == end_offsets
    positions = np.arange(len(data) + 1)
    assert (
        boundaries.rank(positions).tolist()
        == np.searchsorted(end_offsets, positions, "right").tolist()
    )


@pytest.mark.parametrize(
    "infilling",
    [
        FillInMiddle(),
        FillInMiddle(100, 50, "character", seed=1),
        FillInMiddle(90, 0, "line", ("<|pre|>", "<|suf|>", "«mid»")),
    ],
    ids=lambda infilling: infilling.unit,
)
def test_transform_matches_reference_and_round_trips(spark, infilling):
    texts = [
        *EDGE_CASE_TEXTS,
        "a <M> b c",
        "<<P <S <M M> S> P>> <",
        "«mid» x",
        generate_text(0, 30),
        EDGE_CASE_CHARS,
    ]
    rows = [(n - 50, text) for n, text in enumerate(texts * 8)]
    rows += [(None, "no id at all"), rows[4], (2**62, "long line\n" * 300_000)]
    result_df = infilling.transform(create_documents_df(spark, rows))
    restored = infilling.restore(col("output"), col("form"))
    assert sort_rows(result_df.withColumn("restored", restored).collect()) == sort_rows(
        (*reference_transform(infilling, doc_id, text), text or "")
        for doc_id, text in rows
    )


def test_preserves_columns_and_handles_empty_input(spark):
    docs = create_documents_df(spark, [(1, "a b")]).withColumn("form", lit("mine"))
    row = FillInMiddle(percent=0).transform(docs, keep=docs.columns).first()
    assert tuple(row) == (
        1,
        "a b",
        "web",
        *CONFLICTING_COLUMNS,
        2,
        "plain",
        None,
        None,
        "a b",
    )
    assert FillInMiddle().transform(create_documents_df(spark, [])).collect() == []
    assert (
        FillInMiddle().transform(create_documents_df(spark, [(1, None)])).first().output
        == ""
    )


@pytest.mark.parametrize(
    "sentinels", [("<P>", "<P>", "<M>"), ("", "S", "M"), ("#P#", "S", "M")]
)
def test_rejects_ambiguous_sentinels(sentinels):
    with pytest.raises(ValueError, match="ambiguous"):
        FillInMiddle(sentinels=sentinels)
