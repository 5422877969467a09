"""Classification metrics that compare predictions with labels.

Input rows have a ``label`` and a ``prediction``. For pre-aggregated input, ``weight`` names the
column that holds the number of examples each row represents.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    posexplode,
    sequence,
    try_divide,
    when,
)

from tonewatch.functions.labels import SEED, SENTIMENTS, is_valid_class
from tonewatch.operators.logs import unpivot_predictions
from tonewatch.operators.ordering import top_rows
from tonewatch.session import create_literal_df

BOOTSTRAP_RESAMPLES = 10_000


def confusion_counts(
    df: DataFrame, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Count the ``examples`` for each observed combination of label and prediction."""
    return df.groupBy(*by, "label", "prediction").agg(
        F.sum(_weight_column(weight)).alias("examples")
    )


def count_class_outcomes(
    df: DataFrame,
    label_col: str = "label",
    prediction_col: str = "prediction",
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Count the rows that have each class as their ``actual`` class, their ``predicted`` class,
    and both (``correct``). The class is returned in the ``label`` column."""
    exploded_df = df.select(
        "*", posexplode(array(label_col, prediction_col)).alias("_side", "_class")
    )
    is_actual = col("_side") == 0

    def weighted_count_if(condition: Column) -> Column:
        return F.sum(when(condition, _weight_column(weight)).otherwise(0))

    return (
        exploded_df.groupBy(*by, "_class")
        .agg(
            weighted_count_if(is_actual).alias("actual"),
            weighted_count_if(~is_actual).alias("predicted"),
            weighted_count_if(
                is_actual & (col(label_col) == col(prediction_col))
            ).alias("correct"),
        )
        .withColumnRenamed("_class", "label")
    )


def class_metrics(
    df: DataFrame, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Add ``precision``, ``recall`` and ``f1`` to :func:`count_class_outcomes`; 0 if undefined."""
    correct = col("correct")
    actual = col("actual")
    predicted = col("predicted")
    return count_class_outcomes(df, by=by, weight=weight).withColumns(
        {
            "precision": coalesce(try_divide(correct, predicted), lit(0.0)),
            "recall": coalesce(try_divide(correct, actual), lit(0.0)),
            "f1": 2 * correct / (actual + predicted),
        }
    )


def weighted_f1(
    df: DataFrame, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Return each group's ``examples`` and ``correct`` counts and its ``f1``, the per-class F1
    weighted by support. This is the metric that hyperparameter tuning maximises."""
    return (
        class_metrics(df, by, weight)
        .groupBy(*by)
        .agg(
            F.sum("actual").alias("examples"),
            F.sum("correct").alias("correct"),
            (F.sum(col("actual") * col("f1")) / F.sum("actual")).alias("f1"),
        )
    )


def f1_by_model(scored_df: DataFrame, models: Sequence[str]) -> dict[str, float]:
    """Return the weighted F1 of each ``<model>_class`` column, or an empty dict for empty input."""
    scores_df = weighted_f1(
        unpivot_predictions(scored_df, models, "label"), by=["model"]
    )
    return dict(scores_df.select("model", "f1").collect())


def top_confident_errors(
    counted_df: DataFrame, id_col: str, limit: int = 50
) -> DataFrame:
    """Return the misclassified rows with the highest ``confidence``, repeated ``copies`` times.

    Confidence is compared to nine decimals so that floating-point noise does not affect the order.
    """
    order = [F.round("confidence", 9).desc(), id_col, "label", "prediction"]
    top_errors_df = (
        counted_df.filter(col("label") != col("prediction"))
        .orderBy(*order)
        .limit(limit)
    )
    copy_numbers = sequence(lit(1), least("copies", lit(limit)))
    return top_rows(
        top_errors_df.withColumn("_copy", explode(copy_numbers)), limit, order
    ).select("rank", id_col, "label", "prediction", "confidence")


def f1_difference_interval(
    df: DataFrame,
    model_a: str,
    model_b: str,
    confidence: float = 0.95,
    resamples: int = BOOTSTRAP_RESAMPLES,
    seed: int = SEED,
    classes: int = len(SENTIMENTS),
) -> DataFrame:
    """Return both models' weighted F1 on the same rows and a paired bootstrap confidence interval
    (``low``, ``high``) for ``model_a`` minus ``model_b``. Empty input gives an empty result.

    F1 depends only on the row count for each combination of label and the two predictions. Spark
    computes those counts, and resampling them from a multinomial distribution is exactly
    equivalent to resampling the rows, at a cost that is independent of the number of rows.
    """
    class_cols = ["label", f"{model_a}_class", f"{model_b}_class"]
    valid_df = df.filter(
        reduce(and_, (is_valid_class(name, classes) for name in class_cols))
    )
    counts = np.zeros((classes,) * 3, dtype=np.int64)
    for *cell, count in valid_df.groupBy(*class_cols).count().collect():
        counts[tuple(map(int, cell))] = count

    schema = f"messages bigint, {model_a}_f1 double, {model_b}_f1 double, low double, high double"
    total = int(counts.sum())
    if total == 0:
        return create_literal_df(df.sparkSession, [], schema)
    samples = np.random.default_rng(seed).multinomial(
        total, counts.ravel() / total, resamples
    )
    samples = samples.reshape(resamples, *counts.shape)
    differences = _f1_from_confusion_matrices(
        samples.sum(-1)
    ) - _f1_from_confusion_matrices(samples.sum(-2))
    bounds = np.quantile(differences, [(1 - confidence) / 2, (1 + confidence) / 2])
    values = [
        total,
        _f1_from_confusion_matrices(counts.sum(-1)),
        _f1_from_confusion_matrices(counts.sum(-2)),
        *bounds,
    ]
    return create_literal_df(df.sparkSession, [values], schema)


def _f1_from_confusion_matrices(matrices: np.ndarray) -> np.ndarray:
    """Compute weighted F1 from confusion matrices whose last two axes are label and prediction."""
    actual = matrices.sum(-1)
    predicted = matrices.sum(-2)
    f1 = (
        2
        * np.diagonal(matrices, axis1=-2, axis2=-1)
        / np.maximum(actual + predicted, 1)
    )
    return (actual * f1).sum(-1) / actual.sum(-1)


def _weight_column(column: str | None) -> Column:
    return lit(1) if column is None else col(column)
