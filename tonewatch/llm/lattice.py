"""Subword segmentation lattices, with the forward-backward algorithm in log space."""

from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tonewatch.llm.batches import from_string_array, parent_indices, run_boundaries
from tonewatch.llm.piece_model import BYTE, NORMAL, PieceModel


class PieceTrie(NamedTuple):
    """Array-backed trie in which edge ``i`` has key ``256 * parent + byte`` and leads to node
    ``i + 1``. Byte pieces are stored separately because they can share a surface form with a
    normal piece."""

    keys: np.ndarray
    piece_at: np.ndarray
    byte_pieces: np.ndarray

    @classmethod
    def of(cls, model: PieceModel) -> Self:
        piece_ids = {
            model.surfaces[i]: i for i in np.flatnonzero(model.kinds == NORMAL)
        }
        prefixes = {piece[:n] for piece in piece_ids for n in range(1, len(piece) + 1)}
        # Numbering nodes by depth, then lexicographically, leaves the edge keys sorted.
        nodes = [b"", *sorted(prefixes, key=lambda prefix: (len(prefix), prefix))]
        node_ids = {prefix: i for i, prefix in enumerate(nodes)}
        byte_piece_ids = sorted(
            np.flatnonzero(model.kinds == BYTE), key=model.surfaces.__getitem__
        )
        return cls(
            np.array(
                [256 * node_ids[prefix[:-1]] + prefix[-1] for prefix in nodes[1:]],
                np.int32,
            ),
            np.array([piece_ids.get(prefix, -1) for prefix in nodes], np.int32),
            np.array(byte_piece_ids, np.int32),
        )


class Lattice:
    """Segmentation lattices for a batch of words, each prefixed with a space.

    A word of n bytes has n + 1 nodes, with an arc for each piece that matches the bytes between two
    nodes. Byte fallback pieces guarantee that every word has at least one path.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie):
        # The trailing padding byte reserves an index for each word's final node.
        offsets, data = from_string_array(
            pc.binary_join_element_wise(" ", words.cast(pa.string()), " ", "")
        )
        self._word_of = parent_indices(offsets)
        self._firsts = offsets[:-1]
        self._lasts = offsets[1:] - 1
        word_ends = self._lasts[self._word_of]

        starts = np.flatnonzero(np.arange(len(data)) < word_ends).astype(np.int32)
        arcs = [(starts, starts + 1, trie.byte_pieces[data[starts]])]
        nodes = 0
        length = 0
        while len(starts):
            keys = 256 * nodes + data[starts + length].astype(np.int32)
            edges = np.minimum(np.searchsorted(trie.keys, keys), len(trie.keys) - 1)
            matched = trie.keys[edges] == keys
            length = length + 1
            starts = starts[matched]
            nodes = edges[matched].astype(np.int32) + 1
            pieces = trie.piece_at[nodes]
            arcs.append(
                (starts[pieces >= 0], starts[pieces >= 0] + length, pieces[pieces >= 0])
            )
            can_extend = starts + length < word_ends[starts]
            starts = starts[can_extend]
            nodes = nodes[can_extend]

        starts, ends, pieces = map(np.concatenate, zip(*arcs, strict=True))
        depths = (np.arange(len(data)) - self._firsts[self._word_of])[ends]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        self._begins = starts[order]
        self._ends = ends[order]
        self._pieces = pieces[order]
        # Arcs that end at the same offset within their words can be processed in one step.
        self._steps = [
            slice(*bounds)
            for bounds in pairwise(run_boundaries(depths[order]).tolist())
        ]

    def log_marginals(self, log_weights: np.ndarray) -> np.ndarray:
        """Return the log of each word's total weight over all segmentations."""
        return self._forward(log_weights[self._pieces])[self._lasts]

    def expected_counts(
        self, log_weights: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count under the posterior over segmentations."""
        weights = log_weights[self._pieces]
        forward = self._forward(weights)
        backward = self._sweep(
            weights, self._lasts, self._ends, self._begins, self._steps[::-1]
        )
        log_scale = (np.log(word_counts) - forward[self._lasts])[
            self._word_of[self._begins]
        ]
        arc_counts = np.exp(
            forward[self._begins] + weights + backward[self._ends] + log_scale
        )
        return np.bincount(self._pieces, arc_counts, len(log_weights))

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        return self._sweep(weights, self._firsts, self._begins, self._ends, self._steps)

    def _sweep(
        self, weights, initial_nodes, sources, targets, steps: list[slice]
    ) -> np.ndarray:
        log_totals = np.full(len(self._word_of), -np.inf)
        log_totals[initial_nodes] = 0.0
        for step in steps:
            np.logaddexp.at(
                log_totals, targets[step], log_totals[sources[step]] + weights[step]
            )
        return log_totals
