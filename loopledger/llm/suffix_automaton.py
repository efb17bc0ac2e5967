"""A generalised suffix automaton that accepts every substring of a set of token sequences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """A suffix automaton built online (Blumer et al., 1985), with at most two states per token.

    Each state represents the substrings with the same set of end positions. ``longest`` holds their maximum
    length, and ``links`` holds the suffix link: the state of the longest suffix that also ends elsewhere.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.links = [-1]
        self.longest = [0]
        self._own_ends: dict[int, list[tuple[int, int]]] = {}
        for sequence_idx, sequence in enumerate(sequences):
            state = 0
            for end, token in enumerate(sequence, start=1):
                state = self._extend(state, token)
                self._own_ends.setdefault(state, []).append((sequence_idx, end))
        self._linked_from: dict[int, list[int]] = {}
        for state, link in enumerate(self.links):
            self._linked_from.setdefault(link, []).append(state)

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each token."""
        state = length = 0
        for token in tokens:
            while state and token not in self.moves[state]:
                state = self.links[state]
                length = self.longest[state]
            if token in self.moves[state]:
                state = self.moves[state][token]
                length = length + 1
            yield state, length

    def extensions(self, state: int) -> list[int]:
        """Return ``state`` and all its descendants in the suffix link tree."""
        states = [state]
        for node in states:
            states.extend(self._linked_from.get(node, ()))
        return states

    def ends(self, state: int) -> list[tuple[int, int]]:
        """Return the (sequence index, exclusive end position) of each occurrence of a state's substrings."""
        return [
            position
            for node in self.extensions(state)
            for position in self._own_ends.get(node, ())
        ]

    def _extend(self, last: int, token: int) -> int:
        if token in self.moves[last]:
            return self._exact_move(last, token)
        new_state = self._add_state({}, 0, self.longest[last] + 1)
        while last >= 0 and token not in self.moves[last]:
            self.moves[last][token] = new_state
            last = self.links[last]
        if last >= 0:
            self.links[new_state] = self._exact_move(last, token)
        return new_state

    def _exact_move(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``token``, cloning if necessary."""
        target = self.moves[state][token]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self.moves[target]), self.links[target], self.longest[state] + 1
        )
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.links[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1
