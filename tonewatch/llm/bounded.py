"""Size-checked helpers for broadcasting data to tasks."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from tonewatch.operators.joins import fits_broadcast


def broadcast_if_small(df: DataFrame, *text_columns: str) -> DataFrame:
    """Add a broadcast hint to a materialized table if its measured size is small enough."""
    return broadcast(df) if fits_broadcast(df, *text_columns) else df


def collect_most_frequent(counts: DataFrame, count_col: str, max_rows: int) -> pa.Table:
    """Collect up to ``max_rows`` rows of a materialized table with the highest ``count_col``.

    Tied rows are all included or all excluded. The cutoff comes from a histogram of the counts,
    which has fewer rows than the square root of twice their sum, so no task has to rank the table.
    """
    total_rows, cutoff = 0, None
    for count, num_rows in sorted(
        counts.groupBy(count_col).count().collect(), reverse=True
    ):
        total_rows += num_rows
        if total_rows > max_rows:
            break
        cutoff = count
    return counts.filter(
        lit(False) if cutoff is None else col(count_col) >= cutoff
    ).toArrow()
