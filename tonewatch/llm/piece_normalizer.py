"""SentencePiece normalisation that tracks the source offset of every output byte."""

from typing import NamedTuple

import numpy as np

from tonewatch.llm.batches import lengths_to_offsets, concat_ranges
from tonewatch.llm.piece_model import SPACE_MARK, PieceModel

SPACE = ord(" ")


class AlignedTexts(NamedTuple):
    """Concatenated normalised texts, with text ``i`` at ``data[offsets[i]:offsets[i + 1]]``.

    ``origin`` maps each byte to the source offset of the character or rule match that produced it.
    ``ends`` holds the source end offset of each text's last token.
    """

    offsets: np.ndarray
    data: np.ndarray
    origin: np.ndarray
    ends: np.ndarray


class CharacterMap:
    """A precompiled normalisation table: a double-array trie that maps source strings to
    null-terminated replacements."""

    def __init__(self, precompiled_map: bytes):
        trie_bytes = int.from_bytes(precompiled_map[:4], "little")
        units = np.frombuffer(precompiled_map, "<u4", trie_bytes // 4, 4).astype(
            np.int64
        )
        self._label = units & 0x800000FF
        self._step = (units >> 10) << ((units & 0x200) >> 6)
        self._ends_rule = units & 0x100 > 0
        self._value = units & 0x7FFFFFFF
        self._targets = np.frombuffer(precompiled_map, np.uint8, offset=4 + trie_bytes)
        self._terminators = np.flatnonzero(self._targets == 0)

    def apply(self, offsets: np.ndarray, data: np.ndarray, origin: np.ndarray):
        """Apply the replacement rules using leftmost-longest matching.

        Return the new bytes, their source offsets, and the offsets of matches that were deleted.
        """
        starts, lengths, targets = self._longest_matches(offsets, data)
        is_selected = np.ones(len(starts), bool)
        last_covered_idx = -1
        ends = starts + lengths
        # Only a match that overlaps the next one can suppress later matches.
        for match_idx in np.flatnonzero(ends[:-1] > starts[1:]):
            if match_idx > last_covered_idx:
                last_covered_idx = np.searchsorted(starts, ends[match_idx]) - 1
                is_selected[match_idx + 1 : last_covered_idx + 1] = False
        starts = starts[is_selected]
        lengths = lengths[is_selected]
        targets = targets[is_selected]

        target_lengths = (
            self._terminators[np.searchsorted(self._terminators, targets)] - targets
        )
        keep_mask = np.ones(len(data), bool)
        keep_mask[concat_ranges(starts, lengths)] = False
        target_origins = np.repeat(starts, target_lengths)
        insert_indices = np.repeat(
            starts - (np.cumsum(lengths) - lengths), target_lengths
        )
        data = np.insert(
            data[keep_mask],
            insert_indices,
            self._targets[concat_ranges(targets, target_lengths)],
        )
        return (
            data,
            np.insert(origin[keep_mask], insert_indices, target_origins),
            starts[target_lengths == 0],
        )

    def _longest_matches(self, offsets: np.ndarray, data: np.ndarray):
        """Find the longest match at each character with a vectorised, byte-wise trie traversal."""
        lengths = np.zeros(len(data), np.int32)
        targets = np.zeros(len(data), np.int32)
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        text_ends = offsets[np.searchsorted(offsets, starts, "right")]
        nodes = np.full(len(starts), self._step[0])
        depth = 0
        while len(starts):
            byte = data[starts + depth]
            nodes = np.minimum(nodes ^ byte, len(self._label) - 1)
            has_edge = self._label[nodes] == byte
            starts = starts[has_edge]
            text_ends = text_ends[has_edge]
            nodes = nodes[has_edge]
            depth = depth + 1
            is_match = self._ends_rule[nodes]
            nodes = nodes ^ self._step[nodes]
            lengths[starts[is_match]], targets[starts[is_match]] = (
                depth,
                self._value[nodes[is_match]],
            )
            in_bounds = starts + depth < text_ends
            starts = starts[in_bounds]
            text_ends = text_ends[in_bounds]
            nodes = nodes[in_bounds]
        match_starts = np.flatnonzero(lengths)
        return match_starts, lengths[match_starts], targets[match_starts]


class Normalizer:
    """Applies a model's character map, whitespace rules and dummy prefix."""

    def __init__(self, model: PieceModel):
        self._map = CharacterMap(model.character_map) if model.character_map else None
        self._adds_prefix = model.adds_prefix
        self._squeezes = model.squeezes_spaces

    def normalize(self, source_offsets: np.ndarray, data: np.ndarray) -> AlignedTexts:
        """Normalise valid UTF-8 texts. The whitespace marker is output as a plain space."""
        origin = np.arange(len(data), dtype=np.int32)
        origin[data & 0xC0 == 0x80] = 0
        origin, deleted_offsets = np.maximum.accumulate(origin), origin[:0]
        if self._map:
            data, origin, deleted_offsets = self._map.apply(
                source_offsets, data, origin
            )
        if self._squeezes:
            data, origin = _collapse_repeated_spaces(source_offsets, data, origin)
        data, origin = _replace_space_marks(data, origin)

        starts = source_offsets[:-1]
        ends = source_offsets[1:]
        if self._squeezes:
            data, origin, ends = _strip_trailing_spaces(source_offsets, data, origin)
        offsets = np.searchsorted(origin, source_offsets)
        has_text = np.diff(offsets if self._squeezes else source_offsets) > 0
        if self._squeezes:
            # The dummy prefix starts after the leading spaces, so its span includes any
            # characters deleted there.
            first_deleted = np.append(deleted_offsets, source_offsets[-1])[
                np.searchsorted(deleted_offsets, starts)
            ]
            starts = np.minimum(np.append(origin, 0)[offsets[:-1]], first_deleted)
        if self._adds_prefix:
            insert_indices = offsets[:-1][has_text]
            data = np.insert(data, insert_indices, SPACE)
            origin = np.insert(origin, insert_indices, starts[has_text])
            offsets = offsets + lengths_to_offsets(has_text)
        return AlignedTexts(offsets, data, origin, ends)


def _collapse_repeated_spaces(
    source_offsets: np.ndarray, data: np.ndarray, origin: np.ndarray
):
    is_space = data == SPACE
    follows_space = np.concatenate([[True], is_space])
    follows_space[np.searchsorted(origin, source_offsets)] = True
    keep_mask = ~(is_space & follows_space[:-1])
    return data[keep_mask], origin[keep_mask]


def _replace_space_marks(data: np.ndarray, origin: np.ndarray):
    mark_starts = np.flatnonzero(data == SPACE_MARK[0])
    mark_starts = mark_starts[
        (data[mark_starts + 1] == SPACE_MARK[1])
        & (data[mark_starts + 2] == SPACE_MARK[2])
    ]
    if not len(mark_starts):
        return data, origin
    data = data.copy()
    continuation_indices = np.concatenate([mark_starts + 1, mark_starts + 2])
    data[mark_starts] = SPACE
    return np.delete(data, continuation_indices), np.delete(
        origin, continuation_indices
    )


def _strip_trailing_spaces(
    source_offsets: np.ndarray, data: np.ndarray, origin: np.ndarray
):
    offsets = np.searchsorted(origin, source_offsets)
    non_space_ends = np.concatenate([[0], np.flatnonzero(data != SPACE) + 1])
    last_non_space_ends = non_space_ends[
        np.searchsorted(non_space_ends, offsets[1:], "right") - 1
    ]
    trimmed_ends = np.maximum(last_non_space_ends, offsets[:-1])
    ends = np.where(
        trimmed_ends < offsets[1:],
        np.append(origin, 0)[trimmed_ends],
        source_offsets[1:],
    )
    trailing_indices = concat_ranges(trimmed_ends, offsets[1:] - trimmed_ends)
    return np.delete(data, trailing_indices), np.delete(origin, trailing_indices), ends
