"""A generalised suffix automaton (Blumer et al., 1987) that accepts every substring of a set of sequences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator


class SuffixAutomaton:
    """A suffix automaton over integer sequences, where state 0 represents the empty string.

    ``link`` holds each state's suffix link, which points to its longest suffix that occurs at more positions.
    """

    def __init__(self, sequences: Iterable[Iterable[int]]) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        for sequence in sequences:
            state = 0
            for symbol in sequence:
                state = self._extend(state, symbol)

    def stream(
        self, symbols: Iterable[int], max_length: int | None = None
    ) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each symbol, capped at ``max_length``."""
        transitions = self.moves
        link = self.link
        length = self.length
        state = match_length = 0
        for symbol in symbols:
            while state and symbol not in transitions[state]:
                state = link[state]
                match_length = length[state]
            if symbol in transitions[state]:
                state = transitions[state][symbol]
                if match_length != max_length:
                    match_length += 1
                elif length[link[state]] >= max_length:
                    state = link[state]
            yield state, match_length

    def _extend(self, last: int, symbol: int) -> int:
        if symbol in self.moves[last]:
            return self._solid_target(last, symbol)
        new_state = self._add_state(self.length[last] + 1, 0, {})
        while last >= 0 and symbol not in self.moves[last]:
            self.moves[last][symbol] = new_state
            last = self.link[last]
        if last >= 0:
            self.link[new_state] = self._solid_target(last, symbol)
        return new_state

    def _solid_target(self, state: int, symbol: int) -> int:
        """Return the state whose longest string is that of ``state`` plus ``symbol``, cloning the target if needed."""
        target = self.moves[state][symbol]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add_state(
            self.length[state] + 1, self.link[target], dict(self.moves[target])
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(symbol) == target:
            self.moves[state][symbol] = clone
            state = self.link[state]
        return clone

    def _add_state(self, length: int, link: int, transitions: dict[int, int]) -> int:
        self.moves.append(transitions)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1
