"""Generalised suffix automaton (Blumer et al., 1987) indexing all substrings of several sequences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

ROOT = 0


class SuffixAutomaton:
    """Automaton with at most two states per token, each a set of substrings with equal end positions.

    :ivar longest: the length of each state's longest substring.
    :ivar link: each state's suffix link, to the state of its longest suffix with more end positions.
    """

    def __init__(self, sequences: Iterable[Iterable[int]]) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.longest = [0]
        self.link = [-1]
        for sequence in sequences:
            state = ROOT
            for token in sequence:
                state = self._extend(state, token)

    def stream(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring ending at each token."""
        state, length = ROOT, 0
        for token in tokens:
            while state != ROOT and token not in self.moves[state]:
                state = self.link[state]
                length = self.longest[state]
            if token in self.moves[state]:
                state = self.moves[state][token]
                length = length + 1
            yield state, length

    def shortest_first(self) -> list[int]:
        """Return the non-root states in topological order, each after its suffix link target."""
        return sorted(range(1, len(self.longest)), key=self.longest.__getitem__)

    def _extend(self, last: int, token: int) -> int:
        if token in self.moves[last]:
            return self._exact_target(last, token)
        new_state = self._add_state({}, self.longest[last] + 1, ROOT)
        while last >= ROOT and token not in self.moves[last]:
            self.moves[last][token] = new_state
            last = self.link[last]
        if last >= ROOT:
            self.link[new_state] = self._exact_target(last, token)
        return new_state

    def _exact_target(self, state: int, token: int) -> int:
        """Return the state whose longest substring is ``state``'s plus ``token``; clone if needed."""
        target = self.moves[state][token]
        length = self.longest[state] + 1
        if self.longest[target] == length:
            return target
        clone = self._add_state(dict(self.moves[target]), length, self.link[target])
        self.link[target] = clone
        while state >= ROOT and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], max_length: int, suffix_link: int
    ) -> int:
        self.moves.append(transitions)
        self.longest.append(max_length)
        self.link.append(suffix_link)
        return len(self.link) - 1
