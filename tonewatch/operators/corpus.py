"""Build, split and validate the labelled corpus."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode_outer,
    size,
    when,
)

from tonewatch.functions.labels import (
    NUM_HASH_BUCKETS,
    SEED,
    SENTIMENTS,
    is_valid_class,
    hash_bucket,
)
from tonewatch.operators.cleaning import Cleaner
from tonewatch.operators.joins import spread_join

TRAIN_SHARE = 0.9


def join_labels(
    texts: DataFrame, labels: DataFrame, id_col: str = "item_id"
) -> DataFrame:
    """Inner join texts and labels on ``id_col``, dropping unmatched and null ids.

    Both sides grow with the corpus, so neither is broadcast. A skewed key on either side, such as a
    placeholder id in a faulty input batch, is distributed across many tasks.
    """
    return spread_join(texts, labels, id_col, both_sides=True)


def filter_valid_labels(
    labels: DataFrame, label_col: str = "label", classes: int = len(SENTIMENTS)
) -> DataFrame:
    """Keep rows with a valid class label, dropping null, negative, fractional and too-large values."""
    return labels.filter(col(label_col).isin(*range(classes)))


def build_examples(
    texts: DataFrame,
    labels: DataFrame,
    id_col: str = "item_id",
    classes: int = len(SENTIMENTS),
) -> DataFrame:
    """Join texts with their valid labels to produce training examples."""
    return join_labels(texts, filter_valid_labels(labels, classes=classes), id_col)


def join_message_labels(
    messages: DataFrame, labels: DataFrame, classes: int = len(SENTIMENTS)
) -> DataFrame:
    """Like :func:`build_examples`, but for deduplicated messages, which need no skew handling."""
    return messages.join(filter_valid_labels(labels, classes=classes), "message_id")


def build_counted_examples(
    texts: DataFrame,
    labels: DataFrame,
    id_col: str = "item_id",
    classes: int = len(SENTIMENTS),
) -> DataFrame:
    """Like :func:`build_examples`, but with an id's duplicate labels aggregated into ``copies``.

    Use this for statistics to avoid join fan-out: an id duplicated on both sides then costs the sum
    of its row counts rather than their product.
    """
    valid_df = filter_valid_labels(labels, classes=classes)
    label_counts = valid_df.groupBy(id_col, "label").agg(count("*").alias("copies"))
    return spread_join(texts, label_counts, id_col)


def is_held_out(
    id_col: str, train_share: float = TRAIN_SHARE, seed: int = SEED
) -> Column:
    """Return whether a row is in the test set. Rows with the same id always fall in the same split."""
    return hash_bucket(id_col, seed) >= round(train_share * NUM_HASH_BUCKETS)


def audit_labels(
    texts: DataFrame, labels: DataFrame, id_col: str = "item_id"
) -> DataFrame:
    """Report what the label join would drop, duplicate or keep, as nine ``finding``/``count`` rows.

    Both tables are reduced to one row per id in a single aggregation, without a join.
    """
    valid_label = when(is_valid_class("label"), col("label"))
    per_id = (
        texts.select(id_col, lit(True).alias("is_text"))
        .unionByName(
            labels.select(
                id_col, lit(False).alias("is_text"), valid_label.alias("valid_label")
            ),
            allowMissingColumns=True,
        )
        .groupBy(id_col)
        .agg(
            count_if("is_text").alias("texts"),
            count_if(~col("is_text")).alias("labels"),
            count("valid_label").alias("valid_labels"),
            (F.min("valid_label") < F.max("valid_label")).alias("conflict"),
        )
    )
    has_id = col(id_col).isNotNull()
    text_rows = col("texts")
    label_rows = col("labels")
    findings = {
        "phrase_null_id": when(~has_id, text_rows),
        "label_null_id": when(~has_id, label_rows),
        "phrase_unmatched": when(has_id & (label_rows == 0), text_rows),
        "label_unmatched": when(has_id & (text_rows == 0), label_rows),
        "phrase_repeated_id": when(has_id & (text_rows > 1), 1),
        "label_repeated_id": when(has_id & (label_rows > 1), 1),
        "label_invalid": label_rows - col("valid_labels"),
        "label_conflict": when(has_id & col("conflict"), 1),
        "joined_rows": when(has_id, text_rows * label_rows),
    }
    totals = (
        coalesce(F.sum(expr), lit(0)).alias(name) for name, expr in findings.items()
    )
    return per_id.agg(*totals).unpivot([], list(findings), "finding", "count")


def profile_classes(counted_examples: DataFrame, cleaner: Cleaner) -> DataFrame:
    """Compute the size, share and term statistics of each label in :func:`build_counted_examples`.

    Example-level metrics are counted only on an example's first term, so the same pass can also
    count distinct terms.
    """
    exploded = counted_examples.withColumn("terms", cleaner.terms()).select(
        "label",
        "copies",
        size("terms").alias("length"),
        (size(array_remove("terms", "")) == 0).alias("is_blank"),
        posexplode_outer("terms").alias("position", "term"),
    )
    weight = when(coalesce("position", lit(0)) == 0, col("copies")).otherwise(0)
    per_term = exploded.groupBy("label", "term").agg(
        F.sum(weight).alias("examples"),
        F.sum(weight * col("length")).alias("terms"),
        F.sum(weight * col("is_blank").cast("int")).alias("without_terms"),
        F.max("length").alias("max_terms"),
    )
    per_label = per_term.groupBy("label").agg(
        F.sum("examples").alias("examples"),
        (F.sum("terms") / F.sum("examples")).alias("mean_terms"),
        F.max("max_terms").alias("max_terms"),
        F.sum("without_terms").alias("without_terms"),
        count("term").alias("distinct_terms"),
    )
    # The unpartitioned window is safe: its input has only one row per class.
    share = col("examples") / F.sum("examples").over(Window.partitionBy())
    return per_label.select(
        "label",
        "examples",
        share.alias("share"),
        "mean_terms",
        "max_terms",
        "without_terms",
        "distinct_terms",
    )
