import struct

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    sort_rows,
    generate_text,
    tokenize_words,
)
from tonewatch.llm.fingerprints import PROBES, MinHash, fingerprint_documents, to_hex
from tonewatch.session import create_literal_df


def spark_hash(*fields: tuple[str, int | str]) -> int:
    """Compute Spark's ``xxhash64`` of values tagged as int (``i``), long (``q``) or string (``s``)."""
    state = 42
    for type_code, value in fields:
        data = (
            value.encode() if type_code == "s" else struct.pack(f"<{type_code}", value)
        )
        state = xxhash.xxh64_intdigest(data, state)
    return state - (state >> 63 << 64)


def get_shingles(text: str | None, size: int = 5) -> set[tuple]:
    words = tokenize_words((text or "").lower())
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size, 0) + 1)}


def reference_fingerprint(text: str | None, minhash: MinHash) -> str:
    min_hashes = {}
    for shingle in get_shingles(text, minhash.shingle_words):
        value = spark_hash(
            *(("q", spark_hash(("i", minhash.seed), ("s", word))) for word in shingle)
        )
        bin_id = (value + 2**63) * minhash.bins >> 64
        min_hashes[bin_id] = min(value, min_hashes.get(bin_id, value))
    bit_string = ""
    for target_bin in range(minhash.bins):
        probes = [
            spark_hash(("i", target_bin), ("i", -n)) % minhash.bins
            for n in range(1, PROBES + 1)
        ]
        fallback_bins = sorted(
            min_hashes,
            key=lambda source_bin: spark_hash(("i", target_bin), ("i", source_bin)),
        )
        value = next(
            min_hashes[bin_id]
            for bin_id in [target_bin, *probes, *fallback_bins]
            if bin_id in min_hashes
        )
        bit_string += f"{spark_hash(('q', value), ('i', target_bin)) % 2**minhash.bits:0{minhash.bits}b}"
    return f"{int(bit_string, 2):0{len(bit_string) // 4}x}"


def estimate_similarities(spark, pairs, minhash=MinHash()):
    indexed_pairs = [(n, *pair) for n, pair in enumerate(pairs)]
    df = create_literal_df(spark, indexed_pairs, "n int, a string, b string")
    for name in "ab":
        df = fingerprint_documents(df, minhash, name, df.columns, output_col=name)
    rows = df.select("n", minhash.likeness(col("a"), col("b"))).collect()
    return np.array([similarity for _, similarity in sorted(rows)])


@pytest.mark.parametrize(
    "shape", [MinHash(), MinHash(64, 1, 2, 7), MinHash(2, 32, 1)], ids=repr
)
def test_fingerprints_match_reference(spark, shape):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            generate_text(num_words, num_words)
            for num_words in (4, 5, 6, 40, 300, 3_000)
        ),
    ]
    rows = [*enumerate(texts), (None, "no id"), *[(99, "twice the same row")] * 2]
    result_df = fingerprint_documents(create_documents_df(spark, rows), shape)
    assert sort_rows(
        result_df.select("doc_id", to_hex(col("fingerprint"))).collect()
    ) == sort_rows(
        (doc_id, reference_fingerprint(text, shape)) for doc_id, text in rows
    )


@pytest.mark.parametrize("words", [8, 30, 2_000])
@pytest.mark.parametrize("shape", [MinHash(), MinHash(512, 1)], ids=repr)
def test_jaccard_similarity_estimate_is_unbiased(spark, shape, words):
    num_shared = words - words // 4
    num_changed = words // 4
    pairs = [
        [
            f"{generate_text(n, num_shared)} {generate_text(seed_offset + n, num_changed)}"
            for seed_offset in (1_000, 2_000)
        ]
        for n in range(150)
    ]
    shingle_sets = [[get_shingles(text) for text in pair] for pair in pairs]
    errors = estimate_similarities(spark, pairs, shape) - [
        len(a & b) / len(a | b) for a, b in shingle_sets
    ]
    assert abs(errors.mean()) < 0.012 and errors.std() < 0.06


def test_short_unrelated_texts_have_low_similarity(spark):
    pairs = [
        (generate_text(n, 1 + n % 12), generate_text(-n - 500, n % 9))
        for n in range(400)
    ]
    similarities = estimate_similarities(spark, pairs)
    assert similarities.min() >= 0 and similarities.max() < 0.08


def test_similarity_normalizes_case_whitespace_and_null_text(spark):
    pairs = [
        (None, ""),
        ("", " \n"),
        ("Ünal  said\tso", " ünal SAID so\n"),
        ("a " * 9, "a " * 90),
    ]
    assert estimate_similarities(spark, pairs).tolist() == [1.0] * 4
    null_similarity = MinHash().likeness(
        lit(None).cast("array<long>"), lit([0]).cast("array<long>")
    )
    assert spark.range(1).select(null_similarity).first()[0] is None


def test_preserves_columns_without_python_udf_or_shuffle(spark):
    docs = spark.range(2).select(
        lit("a b").alias("text"), *(lit(1).alias(n) for n in CONFLICTING_COLUMNS)
    )
    result_df = fingerprint_documents(docs, keep=docs.columns, output_col="score")
    assert result_df.columns == [
        *(name for name in docs.columns if name != "score"),
        "score",
    ]
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
    assert fingerprint_documents(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("shape", [(100, 4), (256, 3), (8, 4), (4, 64), (256, 4, 0)])
def test_rejects_invalid_minhash_parameters(shape):
    with pytest.raises(ValueError):
        MinHash(*shape)
