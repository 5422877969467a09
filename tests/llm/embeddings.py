"""Small embedding test tables and an exact pure-Python scoring function."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tonewatch.session import create_literal_df

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"
INVALID_VECTORS = [None, [], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id",
    "node",
    "vector",
    "group",
    "block",
    "length",
    "key",
    "score",
    "rank",
)


def create_embeddings_df(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    df = create_literal_df(spark, rows, EMBEDDINGS_SCHEMA).repartition(num_partitions)
    return df.withColumns({name: lit("x") for name in CONFLICTING_COLUMNS})


def score(left: list[float], right: list[float]) -> int:
    pairs = zip(left, right, strict=True)
    return sum(math.floor(256 * a) * math.floor(256 * b) for a, b in pairs)
