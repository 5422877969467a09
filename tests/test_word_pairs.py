"""Tests for the vocabulary Bloom filter and the word pair counts used in skip-gram training."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import concat, lit, xxhash64
from tonewatch.models.word_filter import WordBloomFilter

KNOWN_WORDS = ["", *(f"known{i}" for i in range(40))]


def create_words_df(spark, start, stop):
    return spark.range(start, stop).select(concat(lit("w"), "id").alias("word"))


def hashes(words_df):
    return words_df.select(xxhash64("word")).toArrow()[0].to_numpy()


def iter_word_pairs(rows):
    for row in rows:
        yield from (
            (row, *pair) for pair in zip(row.ids, row.contexts, row.counts, strict=True)
        )


@pytest.mark.parametrize(
    ("max_bytes", "passing"), [(10**6, 0.0005), (26_000, 0.03), (0, 1)]
)
def test_bloom_filter_respects_size_limit_without_false_negatives(
    spark, max_bytes, passing
):
    known_df = create_words_df(spark, 0, 20_000)
    unknown_df = create_words_df(spark, 20_000, 120_000)
    bloom_filter = WordBloomFilter.build(known_df, 20_000, max_bytes)
    assert bloom_filter.blocks.nbytes <= max(max_bytes, 8)
    assert bloom_filter.may_hold(hashes(known_df)).all()
    assert bloom_filter.may_hold(hashes(unknown_df)).mean() <= passing
