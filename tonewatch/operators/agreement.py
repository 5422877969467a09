"""Agreement metrics for two classifications of the same messages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, when

from tonewatch.functions.text import null_to_empty
from tonewatch.functions.times import utc_day
from tonewatch.operators.evaluation import count_class_outcomes
from tonewatch.operators.ordering import top_rows


def cross_tabulate(
    df: DataFrame, first_col: str, second_col: str, share_within: tuple[str, ...] = ()
) -> DataFrame:
    """Count the ``messages`` for each observed pair of classes and compute their ``share`` of all
    messages, or of their ``share_within`` group if given."""
    pair_counts = df.groupBy(first_col, second_col).agg(count("*").alias("messages"))
    # The window is cheap: its input has only one row per pair of classes.
    total = F.sum("messages").over(Window.partitionBy(*share_within))
    return pair_counts.withColumn("share", col("messages") / total)


def daily_agreement(
    comparison: DataFrame, first_col: str, second_col: str
) -> DataFrame:
    """Compute the agreement rate and Cohen's kappa per day of ``logged_at``. Kappa corrects for
    chance agreement and is null on days when both columns contain only the same single class.
    """
    per_class = count_class_outcomes(
        comparison.withColumn("day", utc_day("logged_at")),
        first_col,
        second_col,
        by=["day"],
    )
    messages = F.sum("actual")
    agreement = F.sum("correct") / messages
    # Cast to double because the product of two counts can overflow a 64-bit integer.
    expected = F.sum(col("actual").cast("double") * col("predicted")) / F.pow(
        messages, 2
    )
    kappa = when(count("*") > 1, (agreement - expected) / (1 - expected))
    return per_class.groupBy("day").agg(
        messages.alias("messages"), agreement.alias("agreement"), kappa.alias("kappa")
    )


def top_disputed_texts(
    df: DataFrame, first_col: str, second_col: str, limit: int = 20
) -> DataFrame:
    """Return the texts with the most messages on which the two class columns disagree."""
    per_text = (
        df.groupBy(null_to_empty("text").alias("text"))
        .agg(
            count_if(col(first_col) != col(second_col)).alias("disputed"),
            count("*").alias("messages"),
        )
        .filter(col("disputed") > 0)
    )
    return top_rows(per_text, limit, [desc("disputed"), "text"]).select(
        "rank", *per_text.columns
    )
