"""Column expressions for embeddings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, forall, lit, size


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-empty with no null, NaN or infinite values. Never returns null."""
    all_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return coalesce((size(vector) > 0) & all_finite, lit(False))
