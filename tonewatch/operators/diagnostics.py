"""Model diagnostics: confidence calibration, the terms that contribute most to each class, and
input drift relative to the training data."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    explode_outer,
    floor,
    get,
    lag,
    least,
    lit,
    posexplode,
    size,
    sqrt,
    var_pop,
    when,
    zip_with,
)

from tonewatch.operators.ordering import top_rows

# Variance below this is floating-point noise, so the dimension is treated as constant.
MIN_VARIANCE = 1e-20


def compute_calibration(
    df: DataFrame, by: Sequence[str] = (), num_bins: int = 10
) -> DataFrame:
    """Compute the row count, mean confidence and ``accuracy`` per ``confidence`` bin, keyed by
    ``band_start``. The model is well calibrated where mean confidence matches accuracy.
    """
    # Round first so that floating-point error does not decide the bin of a value on a boundary.
    bin_index = least(
        floor(F.round(col("confidence") * num_bins, 8)), lit(num_bins - 1)
    )
    return df.groupBy(*by, (bin_index / num_bins).alias("band_start")).agg(
        count("*").alias("messages"),
        avg("confidence").alias("mean_confidence"),
        avg((col("label") == col("prediction")).cast("double")).alias("accuracy"),
    )


def top_influential_terms(
    cleaned_df: DataFrame, vectors: DataFrame, weights: np.ndarray, limit: int = 20
) -> DataFrame:
    """Return the terms that contribute most to each logistic regression class score over all texts.

    The model is linear in the word vectors, so a score decomposes exactly into per-term
    contributions. ``pull`` is a term's contribution as a single-term text, relative to the mean over
    all classes. ``influence`` is ``pull`` times the term's share of each text, summed over texts.
    ``weights`` has one row per class.
    """
    term_stats = (
        cleaned_df.select(
            size("terms").alias("length"), explode_outer("terms").alias("word")
        )
        .filter(col("word").isNotNull())
        .groupBy("word")
        .agg(count("*").alias("occurrences"), F.sum(1 / col("length")).alias("share"))
    )
    class_scores = [
        _dot(col("vector"), lit(row)) for row in weights - weights.mean(axis=0)
    ]
    contributions = (
        term_stats.join(vectors, "word")
        .select(
            *term_stats.columns, posexplode(array(*class_scores)).alias("label", "pull")
        )
        .withColumn("influence", col("pull") * col("share"))
    )
    top_terms = top_rows(
        contributions, limit, [F.round("influence", 6).desc(), "word"], by=["label"]
    )
    return top_terms.select(
        col("label").cast("double"), "rank", "word", "occurrences", "pull", "influence"
    )


def compute_daily_drift(
    df: DataFrame, baseline: DataFrame, vector_size: int
) -> DataFrame:
    """Compute the distance of each ``day``'s mean ``vector`` from the baseline (``from_baseline``)
    and from the previous day with messages (``from_day_before``). No labels are needed, so drift can
    be detected before a drop in F1 is measurable.

    Distance is the root mean square difference in units of baseline standard deviations, over the
    dimensions that vary in the baseline. It is null if all dimensions are constant.
    """
    values = [get("vector", dimension) for dimension in range(vector_size)]
    means = array(*map(avg, values))
    moments = baseline.agg(means, array(*map(var_pop, values))).first()
    baseline_mean, variances = np.nan_to_num(np.array(moments, float))
    is_varying = variances > MIN_VARIANCE
    weights = np.divide(
        1, variances * is_varying.sum(), out=np.zeros(vector_size), where=is_varying
    )

    def distance_from(reference: Column) -> Column:
        squared_diffs = zip_with("mean", reference, lambda a, b: (a - b) ** 2)
        return when(
            lit(bool(is_varying.any())), sqrt(_dot(squared_diffs, lit(weights)))
        )

    per_day = df.groupBy("day").agg(count("*").alias("messages"), means.alias("mean"))
    return per_day.select(
        "day",
        "messages",
        distance_from(lit(baseline_mean)).alias("from_baseline"),
        distance_from(lag("mean").over(Window.orderBy("day"))).alias("from_day_before"),
    )


def _dot(left: Column, right: Column) -> Column:
    products = zip_with(left, right, lambda a, b: a * b)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)
