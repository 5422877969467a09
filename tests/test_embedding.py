import math
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import assert_matches_sql, assert_same_rows, data_dir, rows_of
from tonewatch.models import vector_buckets
from tonewatch.models.embedding import Embedding
from tonewatch.operators.neighbours import find_nearest_words
from tonewatch.plans import text, training, words, words_sql
from tonewatch.sources import tables

VECTORS = [("a", [1.0, 0.0]), ("b", [0.0, 4.0]), ("", [-2.0, 2.0])]
PARAMETRIZE_LOOKUP_STRATEGIES = pytest.mark.parametrize(
    "max_bytes", [1000, 300, 0], ids=["broadcast", "both", "join"]
)


def sentences(spark, term_lists):
    return spark.createDataFrame(
        [(terms,) for terms in term_lists], "terms array<string>"
    )


def collect_vectors_by_word(vectors_df):
    return {row.word: np.array(row.vector) for row in vectors_df.collect()}


def mean_cosine(left, right):
    normalized = [
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        for vectors in (left, right)
    ]
    cosines = normalized[0] @ normalized[1].T
    return (
        cosines[~np.eye(len(left), dtype=bool)].mean()
        if left is right
        else cosines.mean()
    )


@PARAMETRIZE_LOOKUP_STRATEGIES
def test_embed_divides_sum_of_known_vectors_by_total_term_count(spark, max_bytes):
    vectors_df = spark.createDataFrame(VECTORS, tables.SCHEMAS["word_vectors"])
    terms_df = sentences(
        spark, [[], [""], ["A"], ["a", "a", "b", "?"], ["a", "a", "b", "?"]]
    )
    assert rows_of(Embedding(vectors_df, max_bytes).embed(terms_df)) == [
        ([], 0, [0.0, 0.0]),
        ([""], 1, [-2.0, 2.0]),
        (["A"], 0, [0.0, 0.0]),
        (["a", "a", "b", "?"], 3, [0.5, 1.0]),
        (["a", "a", "b", "?"], 3, [0.5, 1.0]),
    ]


def test_embedding_long_texts_has_bounded_peak_memory(spark):
    local_embedding = Embedding(
        spark.createDataFrame(VECTORS, tables.SCHEMAS["word_vectors"])
    )._local
    batch = pa.array([["a", "a", "b", "?"] * 250, None, ["b"] * 1_000] * 1_500)
    tracemalloc.start()
    try:
        known_counts = local_embedding.known_terms.func(batch)
        vectors = local_embedding.mean_vector.func(batch)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert known_counts.to_pylist() == [750, 0, 1_000] * 1_500
    assert vectors.to_pylist() == [[0.5, 1.0], [0.0, 0.0], [0.0, 4.0]] * 1_500
    assert peak_bytes < 15 * 2**20


def test_embedding_above_broadcast_limit_returns_same_vectors(spark, any_dir, release):
    messages_df = tables.read(spark, any_dir, "messages")
    terms_df = messages_df.select("message_id", release.cleaner.terms().alias("terms"))
    large_embedding = Embedding(release.embedding.vectors, max_broadcast_bytes=26_000)
    expected = rows_of(release.embedding.embed(terms_df))
    assert_same_rows(rows_of(large_embedding.embed(terms_df)), expected)
    assert_same_rows(
        rows_of(large_embedding.for_micro_batches().embed(terms_df)), expected
    )


def test_micro_batch_reads_only_buckets_containing_its_rare_words(
    spark, tmp_path, monkeypatch, work_tables
):
    monkeypatch.setattr(vector_buckets, "WORDS_PER_BUCKET", 50)
    vectors_df = spark.range(1_000).selectExpr(
        "concat('w', id) AS word",
        "array(float(id), 1F) AS vector",
        "1000 - id AS count",
    )
    Embedding(vectors_df, max_broadcast_bytes=10_000).save(str(tmp_path))
    embedding = Embedding.load(spark, str(tmp_path), max_broadcast_bytes=10_000)
    assert rows_of(embedding.vectors) == rows_of(vectors_df.drop("count"))

    files = list(tmp_path.glob("word_vectors.parquet/buckets=20/bucket=*/part-*"))
    prunable_files = [
        f for f in files if not {"w700", "w900"} & set(pq.read_table(f)[0].to_pylist())
    ]
    assert len(files) == 20 and len(prunable_files) >= 18
    for file in prunable_files:
        # Corrupt the file so that any attempt to read it fails.
        file.write_bytes(b"?" * file.stat().st_size)
    common_words = [f"w{n}" for n in range(30)]
    unknown_words = [f"unknown{n}" for n in range(67)]
    batch_df = sentences(
        spark, [["w700", "w900", "w900", *common_words, *unknown_words]]
    )
    actual = embedding.for_micro_batches().embed(batch_df).first()
    assert (actual.known_terms, actual.vector) == (33, pytest.approx([29.35, 0.33]))
    assert work_tables() == []
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        embedding.embed(batch_df).collect()


def test_word2vec_returns_vector_and_count_for_each_frequent_term(spark, any_dir):
    cleaned_rows = text.preprocess_text(spark, any_dir).collect()
    counts = Counter(term for row in cleaned_rows for term in row.terms)
    vector_rows = training.word2vec_fit(spark, any_dir).collect()
    expected_counts = {word: count for word, count in counts.items() if count >= 5}
    assert {row.word: row["count"] for row in vector_rows} == expected_counts
    for row in vector_rows:
        assert (
            len(row.vector) == 50
            and any(row.vector)
            and all(map(math.isfinite, row.vector))
        )


@PARAMETRIZE_LOOKUP_STRATEGIES
def test_embed_rejects_streams_and_writes_no_work_tables(
    spark, work_tables, tmp_path, max_bytes
):
    embedding = Embedding(
        spark.createDataFrame(VECTORS, tables.SCHEMAS["word_vectors"]), max_bytes
    )
    with pytest.raises(ValueError, match="batch by batch"):
        embedding.embed(
            spark.readStream.schema("terms array<string>").parquet(str(tmp_path))
        )
    assert embedding.embed(sentences(spark, [["a"]])).first().vector == [1.0, 0.0]
    assert work_tables() == []


@pytest.mark.parametrize("words_per_block", [2, 100])
def test_nearest_words_break_ties_lexicographically(spark, words_per_block):
    rows = [*VECTORS, ("A", [2.0, 0.0]), ("c", [3.0, 0.0]), ("zero", [0.0, 0.0])]
    vectors_df = spark.createDataFrame(rows, tables.SCHEMAS["word_vectors"])
    nearest = rows_of(find_nearest_words(vectors_df, 2, words_per_block))
    expected = ["A,c,", ",A,", "b,A,", "a,c,", "A,a,", ""]
    assert [
        "".join(f"{row[2]}," for row in nearest if row[0] == word) for word, _ in rows
    ] == expected


def test_saved_embedding_nearest_words_match_reference_sql(spark):
    input_dir = data_dir("sf0.001")
    assert_matches_sql(
        words.similar_words(spark, input_dir), input_dir, words_sql.NEAREST_WORDS
    )
