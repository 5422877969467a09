"""Deduplicate identical texts or vectors into *nodes*, each with a unique 64-bit id.

With ten billion values, a few 64-bit hash collisions are expected, so every row has a secondary
hash in ``check``. If rows with the same node id have different ``check`` values, those become their
node ids. Values are thus distinguished by 128 bits, while later steps shuffle and sort plain longs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, lit, when, xxhash64

from tonewatch.operators.joins import lookup_join
from tonewatch.storage import Scratch


def name_of(*values: Column) -> Column:
    return xxhash64(*values)


def secondary_hash(*values: Column) -> Column:
    """Hash with a different seed: the hash of the leading literal seeds the remaining values."""
    return xxhash64(lit("check"), *values)


class DistinctNodes:
    """The distinct values in a DataFrame with ``id``, ``node`` and ``check`` columns.

    ``table`` has one row per value, with its ``node``, row count (``copies``), ``first_id`` and the
    ``shared_cols``, which must be equal across duplicates. Rows with a null ``node`` are dropped.
    """

    def __init__(self, df: DataFrame, scratch: Scratch, *shared_cols: str):
        df = df.filter(col("node").isNotNull())
        table = scratch.store(_fold(df, *shared_cols), "nodes")
        collisions = table.filter("clashes").select("node", "clashes")
        self._clashes = None if collisions.count() == 0 else collisions
        if self._clashes is not None:
            table = scratch.store(_fold(self.rename(df), *shared_cols), "nodes")
        self.table = table.drop("clashes")

    def rename(self, df: DataFrame) -> DataFrame:
        """Replace colliding ``node`` ids with ``check`` so that they match the ids in ``table``."""
        if self._clashes is None:
            return df
        node = when(col("clashes"), col("check")).otherwise(col("node"))
        return (
            lookup_join(df, self._clashes, "node")
            .withColumn("node", node)
            .select(*df.columns)
        )


def _fold(df: DataFrame, *shared_cols: str) -> DataFrame:
    return df.groupBy("node").agg(
        count("*").alias("copies"),
        F.min("id").alias("first_id"),
        (F.min("check") != F.max("check")).alias("clashes"),
        *(first(name).alias(name) for name in shared_cols),
    )
