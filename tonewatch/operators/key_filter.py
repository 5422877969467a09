"""A bounded-memory filter of a table's join keys, used to prune rows before a join's shuffle.

This is a split-block Bloom filter (Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters",
2007), stored as a DataFrame with one row per block. An aggregation builds it and a broadcast join
probes it, so the probed rows are not shuffled and never leave the JVM.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# A key sets one bit in each 64-bit word of its block.
WORDS_PER_BLOCK = 8
# A block takes under 128 bytes in a broadcast hash table, so the filter stays below 32 MB.
MAX_BLOCKS = 2**18
# The false positive rate is about 1 in 100,000 at the target load and 1 in 3 at the maximum load.
KEYS_PER_BLOCK, MAX_KEYS_PER_BLOCK = 16, 128


class KeyBloomFilter:
    """A Bloom filter over the 64-bit ``key_hash`` values of a materialized table.

    It has no false negatives. The false positive rate grows with the number of keys per block.
    """

    def __init__(self, df: DataFrame, key_hash: Column):
        self._keys = df.count()
        self._size = min(self._keys // KEYS_PER_BLOCK + 1, MAX_BLOCKS)
        self._block = f"block_{uuid.uuid4().hex}"
        self._words = [f"{self._block}_{i}" for i in range(WORDS_PER_BLOCK)]
        word_aggs = (
            bit_or(_bit_mask(col("hash"), i)).alias(name)
            for i, name in enumerate(self._words)
        )
        self._blocks = (
            df.select(key_hash.alias("hash"))
            .groupBy(self._block_of(col("hash")).alias(self._block))
            .agg(*word_aggs)
        )

    @property
    def is_selective(self) -> bool:
        """Whether the filter rejects most absent keys, which holds up to about 33 million keys."""
        return self._keys <= self._size * MAX_KEYS_PER_BLOCK

    def split(self, df: DataFrame, key_hash: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows whose hash may be in the table and rows whose hash cannot be."""
        hash_col = f"{self._block}_hash"
        probed_df = df.withColumn(hash_col, key_hash).join(
            broadcast(self._blocks),
            self._block_of(col(hash_col)) == col(self._block),
            "left",
        )
        might_contain = col(self._block).isNotNull()
        for i, word_col in enumerate(self._words):
            might_contain &= col(word_col).bitwiseAND(_bit_mask(col(hash_col), i)) != 0
        temp_cols = hash_col, self._block, *self._words
        return probed_df.filter(might_contain).drop(*temp_cols), probed_df.filter(
            ~might_contain
        ).drop(*temp_cols)

    def _block_of(self, key_hash: Column) -> Column:
        """Return the block index, rehashing so that it is independent of the bit positions."""
        return pmod(xxhash64(key_hash), lit(self._size))


def _bit_mask(key_hash: Column, word: int) -> Column:
    bit_position = shiftright(key_hash, 6 * word).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_position)
