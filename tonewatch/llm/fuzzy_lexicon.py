"""Fuzzy matching of words against a lexicon by edit distance."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from tonewatch.llm.batches import from_string_array

# A term ending in this wildcard is a prefix term: it matches any word with that prefix.
PREFIX_WILDCARD = "*"
NO_MATCH = 255
# Minimum term lengths for allowing one and two edits. Shorter terms would cause false positives.
EDIT_LENGTH_THRESHOLDS = (5, 9)

_DEAD, _START, _NOT_BUILT = 0, 1, -1
# Byte width and matching bit mask of a UTF-8 character, indexed by its leading byte.
_UTF8_WIDTHS = np.repeat([1, 2, 3, 4], [0xC0, 0x20, 0x10, 0x10])
_UTF8_MASKS = (1 << 8 * _UTF8_WIDTHS) - 1

State = dict[int | tuple[int, int], int]


class FuzzyLexicon:
    """Fuzzy matcher that intersects the terms' Levenshtein automata with their trie.

    A state maps trie nodes to the minimum number of edits needed to reach them. States are built
    lazily, after which a transition is one table lookup, vectorised over all words in a batch.
    An edit is an insertion, deletion, substitution or transposition of adjacent characters. A
    partial transposition is stored as a (node, expected symbol) pair. Prefix terms allow no edits.
    """

    def __init__(self, terms: Sequence[str]):
        alphabet = sorted(
            {letter for term in terms for letter in term}, key=_encode_char
        )
        # Symbol 0 represents any character that does not appear in a term.
        self._letter_keys = np.array([-1, *map(_encode_char, alphabet)])
        symbols = {letter: symbol for symbol, letter in enumerate(alphabet, 1)}
        self._children: list[dict[int, int]] = [{}]
        self._allowed_below = [0]
        self._terms = {}
        self._stems = {}
        prefixes = tuple(
            term.removesuffix(PREFIX_WILDCARD)
            for term in terms
            if term.endswith(PREFIX_WILDCARD)
        )
        for term_index, term in enumerate(terms):
            # Prefix terms are trie leaves, so skip longer terms that a prefix already matches.
            if term.removesuffix(PREFIX_WILDCARD)[:-1].startswith(prefixes):
                continue
            is_prefix = term.endswith(PREFIX_WILDCARD)
            max_edits = (
                0
                if is_prefix
                else sum(len(term) >= length for length in EDIT_LENGTH_THRESHOLDS)
            )
            node = self._insert(
                [symbols[letter] for letter in term.removesuffix(PREFIX_WILDCARD)],
                max_edits,
            )
            (self._stems if is_prefix else self._terms)[node] = term_index, max_edits

        self._states = []
        self._numbers = {}
        self._matches = []
        self._table = np.full((64, len(self._letter_keys)), _NOT_BUILT, np.int32)
        self._state({})
        self._reach(start_state := {}, 0, 0)
        self._state(start_state)

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's closest term index (or -1) and edit distance (or ``NO_MATCH``)."""
        offsets, data = from_string_array(words)
        padded = np.concatenate([data, np.zeros(4, np.uint8)])
        uint32_view = np.ndarray(len(data) + 1, "<u4", padded, strides=(1,))
        states = np.full(len(words), _START)
        active = np.flatnonzero(np.diff(offsets) > 0)
        positions = offsets[active]
        while len(active):
            keys = uint32_view[positions] & _UTF8_MASKS[data[positions]]
            symbols = np.searchsorted(self._letter_keys, keys, "right") - 1
            symbols[self._letter_keys[symbols] != keys] = 0
            states[active] = self._advance(states[active], symbols)
            positions = positions + _UTF8_WIDTHS[data[positions]]
            still_active = (states[active] != _DEAD) & (positions < offsets[active + 1])
            active = active[still_active]
            positions = positions[still_active]
        edits, term_indices = np.array(self._matches)[states].T
        return term_indices, edits

    def _insert(self, symbols: list[int], max_edits: int) -> int:
        node = 0
        self._allowed_below[0] = max(self._allowed_below[0], max_edits)
        for symbol in symbols:
            node = self._children[node].setdefault(symbol, len(self._children))
            if node == len(self._children):
                self._children.append({})
                self._allowed_below.append(0)
            self._allowed_below[node] = max(self._allowed_below[node], max_edits)
        return node

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        num_symbols = len(self._letter_keys)
        missing = self._table[states, symbols] == _NOT_BUILT
        for flat_index in np.unique(
            states[missing] * num_symbols + symbols[missing]
        ).tolist():
            state, symbol = divmod(flat_index, num_symbols)
            next_state = self._state(self._step(self._states[state], symbol))
            self._table[state, symbol] = next_state
        return self._table[states, symbols]

    def _step(self, nodes: State, symbol: int) -> State:
        next_nodes: State = {}
        for node, edits in nodes.items():
            if isinstance(node, tuple):
                if node[1] == symbol:
                    self._reach(next_nodes, node[0], edits)
                continue
            is_prefix_match = node in self._stems and edits == 0
            self._reach(next_nodes, node, edits + (not is_prefix_match))
            for edge_symbol, child in self._children[node].items():
                self._reach(next_nodes, child, edits + (edge_symbol != symbol))
                transposed = self._children[child].get(symbol)
                if transposed is not None and edits < self._allowed_below[transposed]:
                    next_nodes[transposed, edge_symbol] = edits + 1
        return next_nodes

    def _reach(self, nodes: State, node: int, edits: int) -> None:
        """Add a node to the state, along with the descendants reachable through deletions."""
        if edits <= self._allowed_below[node] and edits < nodes.get(node, NO_MATCH):
            nodes[node] = edits
            for child in (
                self._children[node].values()
                if edits < self._allowed_below[node]
                else ()
            ):
                self._reach(nodes, child, edits + 1)

    def _state(self, nodes: State) -> int:
        key = frozenset(nodes.items())
        if key not in self._numbers:
            self._numbers[key] = len(self._states)
            self._states.append(nodes)
            self._matches.append(min(self._accepted(nodes), default=(NO_MATCH, -1)))
            if len(self._states) > len(self._table):
                self._table = np.vstack(
                    [self._table, np.full_like(self._table, _NOT_BUILT)]
                )
        return self._numbers[key]

    def _accepted(self, nodes: State):
        for node, edits in nodes.items():
            for terminals in (self._terms, self._stems):
                if node in terminals and edits <= terminals[node][1]:
                    yield edits, terminals[node][0]


def _encode_char(letter: str) -> int:
    return int.from_bytes(letter.encode(), "little")
