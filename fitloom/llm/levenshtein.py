"""Vectorized fuzzy matching with Levenshtein automata intersected with a trie of terms (Schulz and Mihov, 2002)."""

from __future__ import annotations

from array import array
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from fitloom.llm.words import get_code_points

STEM_WILDCARD = "*"
MAX_EDITS = 2
# Maximum size of the transition table that is cached between batches.
_TABLE_CELLS = 1 << 23
_DEAD, _START, _NOT_BUILT = 0, 1, -1


class FuzzyTrie:
    """Matches each word to the closest term within that term's allowed edit distance. Ties go to the earliest term.

    A term ending in ``STEM_WILDCARD`` is a stem and matches any suffix. Each automaton state is the set of trie
    nodes reachable from the input so far, with the minimum edit count for each. States are built lazily and
    cached, so nearly every character costs a single table lookup.
    """

    def __init__(self, terms: Sequence[str], allowed_edits: Sequence[int]) -> None:
        self.letters = np.array(
            sorted({ord(letter) for term in terms for letter in term}), np.uint32
        )
        self.allowed = list(allowed_edits)
        self.children: list[dict[int, int]] = [{}]
        self.budget = [max(self.allowed, default=0)]
        self.term_at: dict[int, int] = {}
        # Maps a stem's last node to its wildcard node, a leaf with a self-loop on every character.
        self.ending_of: dict[int, int] = {}
        for term_id, term in enumerate(terms):
            node = 0
            for symbol in np.searchsorted(
                self.letters, [*map(ord, term.removesuffix(STEM_WILDCARD))]
            ).tolist():
                node = self._branch(self.children[node], symbol, self.allowed[term_id])
            if term.endswith(STEM_WILDCARD):
                node = self._branch(self.ending_of, node, self.allowed[term_id])
            self.term_at.setdefault(node, term_id)
        self.endings = set(self.ending_of.values())
        self._forget_states()

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each word's matching term (-1 if there is none) and the edit distance to it."""
        if self.moves.size > _TABLE_CELLS:
            self._forget_states()
        code_points, offsets = get_code_points(words)
        symbols = np.where(
            np.isin(code_points, self.letters),
            np.searchsorted(self.letters, code_points),
            len(self.letters),
        )
        states = np.full(len(words), _START)
        positions = offsets[:-1].copy()
        active = np.flatnonzero(positions < offsets[1:])
        while len(active):
            states[active] = self._advance(states[active], symbols[positions[active]])
            positions[active] += 1
            active = active[
                (states[active] != _DEAD) & (positions[active] < offsets[active + 1])
            ]
        edits, term_ids = self.accepts[states].T
        return term_ids, edits

    def _branch(self, edges: dict[int, int], key: int, allowed_edits: int) -> int:
        """Get or create the node under ``key``, and raise its edit budget to at least ``allowed_edits``."""
        node = edges.setdefault(key, len(self.children))
        if node == len(self.children):
            self.children.append({})
            self.budget.append(0)
        self.budget[node] = max(self.budget[node], allowed_edits)
        return node

    def _forget_states(self) -> None:
        self.states: list[bytes] = []
        self.numbers: dict[bytes, int] = {}
        self.moves = np.full((2, len(self.letters) + 1), _NOT_BUILT, np.int32)
        self.accepts = np.zeros((2, 2), np.int32)
        self._state({})
        self._state(self._reach({}, 0, 0))

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        is_uncached = self.moves[states, symbols] == _NOT_BUILT
        num_symbols = self.moves.shape[1]
        for flat_index in np.unique(
            states[is_uncached] * num_symbols + symbols[is_uncached]
        ).tolist():
            next_state = self._step(*divmod(flat_index, num_symbols))
            self.moves.flat[flat_index] = next_state
        return self.moves[states, symbols]

    def _step(self, state: int, symbol: int) -> int:
        edits_by_node: dict[int, int] = {}
        for entry in array("I", self.states[state]):
            node, edits = divmod(entry, MAX_EDITS + 1)
            children = self.children[node]
            if node in self.endings:
                self._reach(edits_by_node, node, edits)
            if symbol in children:
                self._reach(edits_by_node, children[symbol], edits)
            if edits < self.budget[node]:
                for inserted_or_substituted in (node, *children.values()):
                    self._reach(edits_by_node, inserted_or_substituted, edits + 1)
        return self._state(edits_by_node)

    def _reach(
        self, edits_by_node: dict[int, int], node: int, edits: int
    ) -> dict[int, int]:
        """Add a node and its epsilon closure: the wildcard nodes and descendants reachable through deletions."""
        if edits <= self.budget[node] and edits < edits_by_node.get(
            node, MAX_EDITS + 1
        ):
            edits_by_node[node] = edits
            if node in self.ending_of:
                self._reach(edits_by_node, self.ending_of[node], edits)
            for child in (
                self.children[node].values() if edits < self.budget[node] else ()
            ):
                self._reach(edits_by_node, child, edits + 1)
        return edits_by_node

    def _state(self, edits_by_node: dict[int, int]) -> int:
        key = array(
            "I",
            sorted(
                node * (MAX_EDITS + 1) + edits for node, edits in edits_by_node.items()
            ),
        ).tobytes()
        if key not in self.numbers:
            self.numbers[key] = state_id = len(self.states)
            self.states.append(key)
            if state_id == len(self.moves):
                self.moves = np.vstack(
                    [self.moves, np.full_like(self.moves, _NOT_BUILT)]
                )
                self.accepts = np.vstack([self.accepts, self.accepts])
            candidates = [
                (edits, self.term_at[node])
                for node, edits in edits_by_node.items()
                if node in self.term_at
            ]
            self.accepts[state_id] = min(
                (
                    candidate
                    for candidate in candidates
                    if candidate[0] <= self.allowed[candidate[1]]
                ),
                default=(0, -1),
            )
        return self.numbers[key]
