"""Exact and approximate word counts. Counts are partially aggregated on the map side, so even a
very frequent word reaches its reducer as one row per task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    desc,
    explode,
    explode_outer,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
)

from tonewatch.functions.text import words
from tonewatch.functions.times import utc_day
from tonewatch.operators.cleaning import Cleaner
from tonewatch.operators.ordering import top_rows

# 2^14 registers give a standard error of about 0.8%.
HLL_PRECISION = 14
# Number of tasks that merge the frequent-word sketches before the final merge.
SKETCH_MERGE_PARTITIONS = 64


def word_counts(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Return ``word`` and ``count`` for the raw text, case-sensitive and including stop words."""
    return df.select(explode(words(text_col)).alias("word")).groupBy("word").count()


def top_words(
    counts_df: DataFrame, limit: int = 10, by: tuple[str, ...] = ()
) -> DataFrame:
    """Return the top words by descending ``count``, breaking ties in code point order."""
    return top_rows(counts_df, limit, [desc("count"), "word"], by)


def top_words_by_class(
    predictions_df: DataFrame, cleaner: Cleaner, limit: int = 10
) -> DataFrame:
    """Return the most frequent content words per ``model`` and ``prediction``.

    ``class_share`` distinguishes class-specific words from words that are frequent in every class.
    """
    counts_df = (
        predictions_df.select(
            "model", "prediction", explode(cleaner.content_words()).alias("word")
        )
        .groupBy("model", "prediction", "word")
        .count()
    )
    word_total = F.sum("count").over(Window.partitionBy("model", "word"))
    shares_df = counts_df.withColumn("class_share", col("count") / word_total)
    return top_words(shares_df, limit, by=("model", "prediction")).select(
        "model", "prediction", "rank", "word", "count", "class_share"
    )


def estimate_frequent_words(
    df: DataFrame, min_share: float = 0.001, text_col: str = "text"
) -> DataFrame:
    """Find words that make up at least ``min_share`` of the text, without shuffling the vocabulary.

    Returns ``word``, its count ``estimate`` and the exact ``total`` of all words. Every word at or
    above ``min_share`` is returned, and none below half of it. The estimation error is less than
    ``min_share / 4`` of the total, because a frequent-items sketch that tracks ``n`` items has an
    error bound of ``3.5 / n``.
    """
    max_items_tracked = int(16 / min_share)
    partial_sketches_df = (
        df.select(explode(words(text_col)).alias("word"))
        .select(
            "word", (spark_partition_id() % SKETCH_MERGE_PARTITIONS).alias("merger")
        )
        .groupBy("merger")
        .agg(
            call_function(
                "approx_top_k_accumulate", col("word"), lit(max_items_tracked)
            ).alias("part"),
            count("*").alias("total"),
        )
    )
    # Group by a constant: a global aggregation would also combine in tasks with no sketch and fail.
    merged_sketch_df = partial_sketches_df.groupBy(lit("all")).agg(
        call_function(
            "approx_top_k_combine", col("part"), lit(max_items_tracked)
        ).alias("sketch"),
        F.sum("total").alias("total"),
    )
    top_items = call_function(
        "approx_top_k_estimate", col("sketch"), lit(int(2 / min_share))
    )
    return (
        merged_sketch_df.select(inline(top_items), "total")
        .filter(col("count") >= 0.75 * min_share * col("total"))
        .select(col("item").alias("word"), col("count").alias("estimate"), "total")
    )


def estimate_vocabulary_growth(messages_df: DataFrame) -> DataFrame:
    """Return the total ``words`` per ``received_at`` day, with approximate daily and cumulative
    distinct counts. Both estimates come from one HyperLogLog sketch per day."""
    daily_df = (
        messages_df.withColumn("day", utc_day("received_at"))
        .select("day", explode_outer(words("text")).alias("word"))
        .groupBy("day")
        .agg(
            count("word").alias("words"),
            hll_sketch_agg("word", HLL_PRECISION).alias("sketch"),
        )
    )
    running_window = Window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily_df.select(
        "day",
        "words",
        hll_sketch_estimate("sketch").alias("distinct_words"),
        hll_sketch_estimate(hll_union_agg("sketch").over(running_window)).alias(
            "distinct_so_far"
        ),
    )
