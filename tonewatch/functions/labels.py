"""Class label helpers and deterministic hash bucketing for dataset splits and folds."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    conv,
    count_if,
    format_string,
    lit,
    md5,
    raise_error,
    substring,
    when,
)

# Sentiment class names, indexed by label.
SENTIMENTS = ("negative", "neutral", "positive")
SEED = 42
NUM_HASH_BUCKETS = 10_000


def is_valid_class(label: Column | str, num_classes: int = len(SENTIMENTS)) -> Column:
    """Check whether the label is in ``0 .. num_classes - 1``. A null label returns false."""
    label = col(label) if isinstance(label, str) else label
    return coalesce(label.isin(*range(num_classes)), lit(False))


def class_names(num_classes: int) -> Sequence[str]:
    """Return the sentiment names for three classes, otherwise ``class_0``, ``class_1``, etc."""
    return (
        SENTIMENTS
        if num_classes == len(SENTIMENTS)
        else [f"class_{n}" for n in range(num_classes)]
    )


def class_counts(
    prediction_col: str, num_classes: int = len(SENTIMENTS)
) -> list[Column]:
    """Return one count aggregate per class, aliased to the class name. An invalid class fails the
    query instead of being silently dropped."""
    error_message = format_string(
        f"Class %s is not one of the {num_classes} to count", prediction_col
    )
    validated = when(is_valid_class(prediction_col, num_classes), col(prediction_col))
    validated = validated.otherwise(raise_error(error_message))
    return [
        count_if(validated == n).alias(name)
        for n, name in enumerate(class_names(num_classes))
    ]


def probability_columns(model: str, num_classes: int) -> list[Column]:
    """Expand a model's probability array into columns ``p0``, ``p1``, etc."""
    probabilities = col(f"{model}_probabilities")
    return [probabilities[label].alias(f"p{label}") for label in range(num_classes)]


def hash_bucket(row_id: Column | str, seed: int = SEED) -> Column:
    """Hash the id and seed to a deterministic bucket from 0 to ``NUM_HASH_BUCKETS - 1``.

    Unlike ``rand``, the result is stable across repartitioning and task retries. MD5 lets other
    SQL engines reproduce the same split.
    """
    digest = md5(concat_ws(":", lit(seed), row_id))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint") % NUM_HASH_BUCKETS
