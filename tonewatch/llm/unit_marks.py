"""Count and locate tokens, characters and lines in UTF-8 text, eight bytes at a time.

Bytes are viewed as little-endian 64-bit words and processed with SWAR (SIMD within a register)
arithmetic. A byte is *marked* by setting its high bit. Prefix sums of the per-word popcounts give
the number of units before a byte (rank), and a binary search over them gives the position where a
unit ends (select). See Vigna, "Broadword Implementation of Rank/Select Queries", 2008.
"""

from collections.abc import Callable, Mapping

import numpy as np

_ONES = np.uint64(0x0101010101010101)
_HIGH, _LOW = 0x80 * _ONES, 0x7F * _ONES


class UnitBoundaries:
    """Rank/select index over the last byte of each unit in the texts concatenated in ``data``.

    A ``token`` is a run of non-whitespace bytes with its leading ASCII whitespace, or the trailing
    whitespace of a text. A ``character`` is a code point, and a ``line`` includes its line feed.
    The end of a text is always a unit boundary.
    """

    def __init__(self, offsets: np.ndarray, data: np.ndarray, unit: str):
        words = np.zeros(len(data) // 8 + 1, "<u8")
        words.view(np.uint8)[: len(data)] = data
        self._marks = UNIT_END_MARKERS[unit](words).astype("<u8", copy=False)
        self._marks.view(np.uint8)[offsets[offsets > 0] - 1] = 0x80
        counts = np.bitwise_count(self._marks)
        self._before = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of units that end before each byte position."""
        word_idx, byte_idx = np.divmod(positions.astype(np.uint64), 8)
        prefix_mask = (np.uint64(1) << 8 * byte_idx) - 1
        return self._before[word_idx] + np.bitwise_count(
            self._marks[word_idx] & prefix_mask
        )

    def select(self, counts: np.ndarray) -> np.ndarray:
        """Return the byte position just past the nth unit for each n in ``counts`` (n >= 1)."""
        word_idx = np.searchsorted(self._before, counts) - 1
        rank_in_word = (counts - self._before[word_idx]).astype(np.uint64)
        # Multiplying by 0x0101...01 computes a per-byte prefix sum of the marks.
        prefix_sums = (self._marks[word_idx] >> 7) * _ONES
        reached_mask = ((prefix_sums | _HIGH) - rank_in_word * _ONES) & _HIGH
        return 8 * word_idx + 9 - np.bitwise_count(reached_mask)


def _mark_bytes_in_range(words: np.ndarray, first: int, last: int) -> np.ndarray:
    """Mark the bytes in an inclusive ASCII range. Seven-bit sums never carry into the next byte."""
    low_bits = words & _LOW
    return (
        (low_bits + (0x80 - first) * _ONES)
        & ~(low_bits + (0x7F - last) * _ONES)
        & ~words
        & _HIGH
    )


def _mark_preceding_bytes(marks: np.ndarray) -> np.ndarray:
    """Mark the byte that precedes each marked byte."""
    shifted = marks >> 8
    shifted[:-1] |= marks[1:] << 56
    return shifted


def _mark_token_ends(words: np.ndarray) -> np.ndarray:
    is_space = _mark_bytes_in_range(words, 0x09, 0x0D) | _mark_bytes_in_range(
        words, 0x20, 0x20
    )
    return _mark_preceding_bytes(is_space) & ~is_space


def _mark_character_ends(words: np.ndarray) -> np.ndarray:
    is_continuation = words & ~(words << 1)
    return _mark_preceding_bytes(~is_continuation & _HIGH)


def _mark_line_ends(words: np.ndarray) -> np.ndarray:
    return _mark_bytes_in_range(words, 0x0A, 0x0A)


UNIT_END_MARKERS: Mapping[str, Callable[[np.ndarray], np.ndarray]] = {
    "token": _mark_token_ends,
    "character": _mark_character_ends,
    "line": _mark_line_ends,
}
