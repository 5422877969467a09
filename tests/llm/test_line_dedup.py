from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    ascii_lower,
    sort_rows,
)
from tonewatch.llm import line_dedup
from tonewatch.llm.line_dedup import LineIndex, drop_repeated_lines
from tonewatch.llm.perfect_hash import CountTable

ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *((10 + n, f"own {n}\n  MENU\t\r\n\nab\nÉté\nshared {n % 4}\n") for n in range(10)),
    (20, "menu\nMenu\nété\n menu"),
    (21, "only here\n" * 50),
    (None, "menu"),
    *[(22, "a repeated row")] * 3,
]


def reference_line_dedup(rows, min_documents, min_length):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    lines_per_doc = [(text or "").split("\n") for _, text in rows]
    doc_counts = Counter(
        key for lines in lines_per_doc for key in set(map(normalize, lines))
    )
    for (doc_id, _), lines in zip(rows, lines_per_doc, strict=True):
        kept_lines = [
            x
            for x in lines
            if len(normalize(x)) < min_length
            or doc_counts[normalize(x)] < min_documents
        ]
        yield doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


@pytest.mark.parametrize("size", [0, 1, 2, 5_000])
def test_hash_is_minimal_perfect_and_returns_zero_for_unknown_keys(size):
    hashes, fingerprints = np.random.default_rng(size).integers(
        2**64, size=(2, size), dtype="u8"
    )
    hashes[size // 2 :] = hashes[: size - size // 2]
    table = CountTable(
        *CountTable.build(hashes, fingerprints, np.arange(size) + 1).parts
    )
    assert sorted(table.slots(hashes, fingerprints)) == list(range(size))
    assert table.counts(hashes, fingerprints).tolist() == list(range(1, size + 1))
    assert not table.counts(hashes, fingerprints + np.uint64(1)).any()
    assert 8 * len(table.parts[1]) <= 4 * size + 256


@pytest.mark.parametrize("max_broadcast_lines", [100, 0], ids=["in_place", "at_shards"])
@pytest.mark.parametrize(("min_documents", "min_length"), [(10, 1), (3, 3)])
def test_removes_repeated_lines_from_all_documents(
    spark, max_broadcast_lines, min_documents, min_length
):
    docs = create_documents_df(spark, ROWS)
    index = LineIndex.build(docs, min_documents, min_length, lines_per_shard=2)
    cleaned_df = index.drop_from(docs, max_broadcast_lines=max_broadcast_lines)
    assert index.shards > 1
    assert sort_rows(cleaned_df.collect()) == sort_rows(
        reference_line_dedup(ROWS, min_documents, min_length)
    )


def test_hot_shard_is_replicated_in_proportion_to_line_frequency(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_COPIES", 1)
    monkeypatch.setattr(line_dedup, "PROBES_PER_TASK", 100)
    rows = [(n, f"menu\nline {n // 2 if n < 20 else n}") for n in range(3_000)]
    docs = create_documents_df(spark, rows)
    index = LineIndex.build(docs, min_documents=2, lines_per_shard=2)
    *other_replicas, hot_replicas = sorted(
        row.copies for row in index.shard_copies().collect()
    )
    assert (set(other_replicas), hot_replicas) == ({1}, 31)
    cleaned_df = index.drop_from(docs, max_broadcast_lines=0)
    assert sort_rows(cleaned_df.collect()) == sort_rows(
        reference_line_dedup(rows, 2, 1)
    )


def test_preserves_columns_with_arbitrary_names(spark):
    cleaned_df = drop_repeated_lines(
        create_documents_df(spark, [(1, "a")]), keep=["a.b", "kept_0", "text"]
    )
    assert [row.asDict() for row in cleaned_df.collect()] == [
        {"a.b": "a.b", "kept_0": "kept_0", "text": "a", "n_lines": 1, "n_dropped": 0}
    ]


def test_handles_empty_input(spark):
    assert drop_repeated_lines(create_documents_df(spark, [])).collect() == []
