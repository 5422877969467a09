"""A bounded-memory Bloom filter for dropping out-of-vocabulary terms before a shuffle."""

import sys
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, shiftrightunsigned, xxhash64

# This module runs inside tasks. Pickle it by value so that workers need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_FILTER_BYTES = 32 * 2**20
# The low bits of a word's hash select six bits within a block; the remaining bits select the block.
_BIT_SHIFTS, _BLOCK_SHIFT = range(0, 36, 6), 36


@dataclass(frozen=True)
class WordBloomFilter:
    """A blocked Bloom filter over the ``xxhash64`` of words (Putze et al., "Cache-, Hash- and
    Space-Efficient Bloom Filters", 2007). It has no false negatives.

    With one block per word, the false positive rate is about 1 in 10,000. The rate rises once the
    size limit caps the number of blocks, reaching 1 in 60 at 25 million words.
    """

    blocks: np.ndarray

    @classmethod
    def build(
        cls, vocabulary: DataFrame, num_words: int, max_bytes: int = MAX_FILTER_BYTES
    ) -> Self:
        """Build a filter from a ``word`` column with about ``num_words`` rows. The bits are set on
        the executors, and only the blocks are collected to the driver."""
        blocks = np.zeros(max(1, min(num_words, max_bytes // 8)), np.int64)
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(id, {n}) & 63))" for n in _BIT_SHIFTS
        )
        block_masks = (
            vocabulary.select(xxhash64("word").alias("id"))
            .groupBy(
                (shiftrightunsigned("id", _BLOCK_SHIFT) % len(blocks)).alias("block")
            )
            .agg(bit_or(expr(mask_sql)).alias("bits"))
            .toArrow()
        )
        blocks[block_masks["block"].to_numpy()] = block_masks["bits"].to_numpy()
        return cls(blocks.view(np.uint64))

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        hashes = hashes.view(np.uint64)
        blocks = self.blocks[
            (hashes >> np.uint64(_BLOCK_SHIFT)) % np.uint64(len(self.blocks))
        ]
        all_bits_set = np.ones(len(hashes), np.uint64)
        for shift in _BIT_SHIFTS:
            all_bits_set &= blocks >> (hashes >> np.uint64(shift) & np.uint64(63))
        return all_bits_set.astype(bool)
