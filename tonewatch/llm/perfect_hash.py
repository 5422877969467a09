"""A minimal perfect hash table that maps 128-bit keys to a fingerprint and a count.

It uses a cascade of bit arrays (Limasset et al., "Fast and scalable minimal perfect hashing for
massive key sets", 2017). A key is placed at the first level where its bit has no collision, and
its slot is that bit's rank: the number of set bits before it. Full keys are not stored.
"""

from typing import Self

import numpy as np

from tonewatch.llm.batches import lengths_to_offsets, mix64

BITS_PER_KEY_AND_LEVEL = 2
# Schema of a serialized table, with one column per element of CountTable.parts.
SCHEMA = "level_bits binary, bits binary, fingerprints binary, counts binary"


class CountTable:
    """A read-only map from keys to counts. Each key is a (hash, fingerprint) pair of uint64s."""

    def __init__(
        self, level_bits: bytes, bits: bytes, fingerprints: bytes, counts: bytes
    ):
        self.parts = level_bits, bits, fingerprints, counts
        self._level_bits = np.frombuffer(level_bits, np.uint64)
        self._words = np.frombuffer(bits, "<u8")
        self._set_before = lengths_to_offsets(np.bitwise_count(self._words))
        self._fingerprints = np.frombuffer(fingerprints, np.uint64)
        self._counts = np.frombuffer(counts, np.int64)

    @classmethod
    def build(
        cls, hashes: np.ndarray, fingerprints: np.ndarray, counts: np.ndarray
    ) -> Self:
        """Build a table from the given keys, which must be unique."""
        pending = np.arange(len(hashes))
        levels = []
        keys_by_level = [np.zeros(0, np.int64)]
        while len(pending):
            size = -(-BITS_PER_KEY_AND_LEVEL * len(pending) // 64) * 64
            positions = _bit_position(
                hashes[pending], fingerprints[pending], len(levels), size
            ).astype(np.int64)
            levels.append(np.bincount(positions, minlength=size) == 1)
            is_placed = levels[-1][positions]
            keys_by_level.append(pending[is_placed][np.argsort(positions[is_placed])])
            pending = pending[~is_placed]
        slot_order = np.concatenate(keys_by_level)
        return cls(
            np.array([len(level) for level in levels], np.uint64).tobytes(),
            b"".join(
                np.packbits(level, bitorder="little").tobytes() for level in levels
            ),
            fingerprints[slot_order].tobytes(),
            counts[slot_order].astype(np.int64).tobytes(),
        )

    def slots(self, hashes: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        """Return each indexed key's unique slot. Unindexed keys get an arbitrary slot or -1."""
        slots = np.full(len(hashes), -1)
        pending = np.arange(len(hashes))
        level_offset = np.uint64(0)
        for level, size in enumerate(self._level_bits):
            positions = level_offset + _bit_position(
                hashes[pending], fingerprints[pending], level, size
            )
            word_indices = positions >> np.uint64(6)
            mask = np.uint64(1) << (positions & np.uint64(63))
            is_set = self._words[word_indices] & mask > 0
            rank_in_word = np.bitwise_count(
                self._words[word_indices] & (mask - np.uint64(1))
            )
            slots[pending[is_set]] = (self._set_before[word_indices] + rank_in_word)[
                is_set
            ]
            pending = pending[~is_set]
            level_offset = level_offset + size
        return slots

    def counts(self, hashes: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        """Return the count for each key, or 0 if the key is not indexed."""
        slots = self.slots(hashes, fingerprints)
        counts = np.zeros(len(hashes), np.int64)
        match_indices = np.flatnonzero(slots >= 0)
        match_indices = match_indices[
            self._fingerprints[slots[match_indices]] == fingerprints[match_indices]
        ]
        counts[match_indices] = self._counts[slots[match_indices]]
        return counts


def _bit_position(
    hashes: np.ndarray, fingerprints: np.ndarray, level: int, size: int
) -> np.ndarray:
    return mix64(hashes + mix64(fingerprints + np.uint64(level))) % np.uint64(size)
