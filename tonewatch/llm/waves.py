"""Compare any number of query vectors with every row of a table without shuffling the table.

Queries are hash-partitioned into size-limited batches called *waves*. Each wave is broadcast in turn
to a few long-running tasks, which keep their running top results as they scan. Shuffle size thus
scales with the number of queries and the cluster size, not with the number of table rows.
"""

import math
from collections.abc import Callable

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, size, xxhash64

from tonewatch.operators.joins import BYTES_PER_ROW
from tonewatch.session import shared
from tonewatch.storage import Scratch, new_work_folder

WAVE_BYTES = 16 * 2**20
TASKS_PER_CORE = 2


def run_in_waves(
    queries: DataFrame,
    process_wave: Callable[[Broadcast, Scratch], DataFrame],
    label: str,
    wave_bytes: int = WAVE_BYTES,
) -> DataFrame:
    """Process the distinct rows of ``queries`` in waves and return the results as a work table.

    ``queries`` must have a ``vector`` column. ``process_wave`` receives each wave as a broadcast
    Arrow table, plus scratch space for intermediate tables. Results are written before the next wave
    starts, so losing an executor forces at most one wave to be recomputed.
    """
    spark = queries.sparkSession
    folder = new_work_folder(spark, label)
    with Scratch(spark, "waves") as scratch:
        queries = scratch.store(queries.distinct(), "queries")
        num_waves = _count_waves(queries, wave_bytes)
        for i in range(num_waves):
            table = (
                queries.filter(_hash_to_wave(queries, num_waves) == i)
                .toArrow()
                .combine_chunks()
            )
            with shared(spark, table) as wave, Scratch(spark, "wave") as wave_scratch:
                result_df = process_wave(wave, wave_scratch)
                result_df.write.mode("append").parquet(folder)
    return spark.read.schema(result_df.schema).parquet(folder)


def coalesce_to_cores(df: DataFrame) -> DataFrame:
    """Coalesce to at most ``TASKS_PER_CORE`` partitions per cluster core, without a shuffle."""
    return df.coalesce(TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism)


def _hash_to_wave(queries: DataFrame, num_waves: int) -> Column:
    return pmod(xxhash64(*queries.columns), lit(num_waves))


def _count_waves(queries: DataFrame, wave_bytes: int) -> int:
    """Return a wave count at which each wave, excluding its largest row, fits in ``wave_bytes``."""
    string_bytes = (
        octet_length(name) for name, dtype in queries.dtypes if dtype == "string"
    )
    row_bytes = sum(string_bytes, BYTES_PER_ROW + 8 * size("vector").cast("long"))
    num_waves = 1
    while True:
        grouped = queries.groupBy(_hash_to_wave(queries, num_waves))
        wave_sizes = grouped.agg((F.sum(row_bytes) - F.max(row_bytes)).alias("bytes"))
        largest_wave_bytes = wave_sizes.agg(F.max("bytes")).first()[0] or 0
        if largest_wave_bytes <= wave_bytes:
            return num_waves
        num_waves = math.ceil(1.1 * num_waves * largest_wave_bytes / wave_bytes)
