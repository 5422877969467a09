"""Tests that salted joins match plain joins and distribute hot keys across tasks."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when, xxhash64

from tests.support import assert_matches_sql, rows_of
from tonewatch.operators import joins, key_filter
from tonewatch.operators.joins import lookup_join, lookup_join_wide, spread_join
from tonewatch.operators.key_filter import KeyBloomFilter
from tonewatch.plans import corpus, corpus_sql, words, words_sql


@pytest.fixture(autouse=True)
def no_help_from_the_optimizer(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")


def create_skewed_df(spark, hot_key, num_rows=6_000):
    """Create a DataFrame where half the rows are hot-key duplicates and a few have null keys."""
    key = when(col("id") % 2 == 0, lit(hot_key)).when(col("id") % 101 > 0, col("id"))
    value = col("id") * (col("id") % 2)
    return spark.range(0, num_rows, 1, 12).select(key.alias("key"), value.alias("down"))


def table(spark):
    """Create a lookup table of every seventh key, typed int rather than the left side's bigint."""
    return spark.range(0, 6_000, 7, 2).select(col("id").cast("int").alias("key"), "id")


def largest_partition_share(df):
    partition_sizes = [
        row[1] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(
    ("how", "hot_key"), [("inner", 14), ("left", 14), ("left", 2), ("left", None)]
)
def test_salted_join_reduces_skew_and_matches_plain_join(
    spark, configure, how, hot_key
):
    configure("spark.sql.shuffle.partitions", "32")
    skewed_df = create_skewed_df(spark, hot_key)
    plain_df = skewed_df.join(table(spark), "key", how)
    salted_df = spread_join(skewed_df, table(spark), "key", how, rows_per_task=250)
    assert salted_df.columns == plain_df.columns and rows_of(salted_df) == rows_of(
        plain_df
    )
    assert (
        largest_partition_share(salted_df) < 0.3
        and largest_partition_share(plain_df) > 0.5
    )


def test_salted_join_emits_each_pair_once_when_both_sides_are_skewed(spark, configure):
    configure("spark.sql.shuffle.partitions", "32")
    left_df = create_skewed_df(spark, 4, 240)
    right_df = create_skewed_df(spark, 4, 360).toDF("key", "a.b")
    salted_df = spread_join(left_df, right_df, "key", rows_per_task=30, both_sides=True)
    assert rows_of(salted_df) == rows_of(left_df.join(right_df, "key"))
    assert largest_partition_share(salted_df) < 0.25


def test_hot_keys_beyond_limit_are_still_joined(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 2)
    skewed_df = spark.range(0, 500, 1, 4).select((col("id") % 5 * 7).alias("key"))
    salted_df = spread_join(skewed_df, table(spark), "key", rows_per_task=10)
    assert rows_of(salted_df) == rows_of(skewed_df.join(table(spark), "key"))


@pytest.mark.parametrize("rows", [0, 100])
def test_falls_back_to_plain_join_without_hot_keys(spark, rows):
    left_df = create_skewed_df(spark, 14, rows)
    right_df = table(spark)
    assert spread_join(left_df, right_df, "key").sameSemantics(
        left_df.join(right_df, "key")
    )


@pytest.mark.parametrize(("how", "both_sides"), [("full", False), ("left", True)])
def test_rejects_join_types_that_would_duplicate_unmatched_rows(spark, how, both_sides):
    with pytest.raises(ValueError, match="can be spread"):
        spread_join(table(spark), table(spark), "key", how, both_sides=both_sides)


@pytest.mark.parametrize(
    ("limit", "method"), [(2**20, "BroadcastHash"), (1_000, "SortMerge")]
)
def test_lookup_join_broadcasts_only_small_tables(
    spark, monkeypatch, capsys, limit, method
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    lookup_join(create_skewed_df(spark, 14), table(spark), "key").explain()
    assert f"{method}Join" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("max_blocks", "most_others", "is_selective"),
    [(2**18, 0.001, True), (32, 0.4, True), (4, 1, False)],
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, monkeypatch, max_blocks, most_others, is_selective
):
    monkeypatch.setattr(key_filter, "MAX_BLOCKS", max_blocks)
    bloom_filter = KeyBloomFilter(spark.range(4_000), xxhash64("id"))
    split_dfs = bloom_filter.split(spark.range(24_000), xxhash64("id"))
    passed_ids, rejected_ids = ([row.id for row in df.collect()] for df in split_dfs)
    assert sorted(passed_ids + rejected_ids) == list(range(24_000))
    assert (
        set(passed_ids) >= set(range(4_000))
        and len(passed_ids) <= 4_000 + 20_000 * most_others
    )
    assert bloom_filter.is_selective == is_selective


@pytest.mark.parametrize(
    ("hot_key", "max_blocks", "wanted"),
    [(14, 2**18, "true"), (None, 16, "true"), (2, 1, "true"), (14, 2**18, "false")],
    ids=["light", "crowded", "full", "empty"],
)
def test_wide_lookup_join_matches_left_join(
    spark, monkeypatch, hot_key, max_blocks, wanted
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(key_filter, "MAX_BLOCKS", max_blocks)
    skewed_df = create_skewed_df(spark, hot_key).select(
        col("down").alias("a.b"), "key", lit(1).alias("hash")
    )
    edge_cases_df = spark.sql("VALUES (NULL, -1), (21, -2)")
    lookup_df = table(spark).union(edge_cases_df).filter(wanted)
    actual_df = lookup_join_wide(skewed_df, lookup_df, "key", (), 250)
    expected_df = skewed_df.join(lookup_df, "key", "left")
    assert actual_df.dtypes == expected_df.dtypes and rows_of(actual_df) == rows_of(
        expected_df
    )


def test_wide_lookup_join_does_not_shuffle_unmatched_rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    joined_df = lookup_join_wide(
        spark.range(0, 6_000, 1, 1).toDF("key"), table(spark), "key"
    )
    rows = joined_df.select("id", spark_partition_id().alias("task")).collect()
    unmatched_per_partition = Counter(row.task for row in rows if row.id is None)
    assert (
        max(unmatched_per_partition.values()) > 0.99 * unmatched_per_partition.total()
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (corpus.join_labels, corpus_sql.LABELLED_PHRASES),
        (corpus.train_test_split, corpus_sql.SPLIT_EXAMPLES),
        (words.embedding_coverage, words_sql.DAILY_COVERAGE),
    ],
    ids=["join_labels", "train_test_split", "embedding_coverage"],
)
def test_queries_match_reference_sql_when_all_duplicate_keys_are_hot(
    spark, monkeypatch, awkward_dir, query, statement
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 1)
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, statement)
