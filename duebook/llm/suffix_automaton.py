"""A generalised suffix automaton over token sequences (Blumer et al., 1987)."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple, Self


class SuffixAutomaton(NamedTuple):
    """Recognises every substring of a set of token sequences, with under two states per token.

    Each state represents the substrings that share a set of end positions. State 0 represents the
    empty string.

    Attributes:
        moves: each state's transitions, mapping a token to the next state.
        links: each state's suffix link, to the state of its longest suffix not in the same state.
        lengths: the length of each state's longest substring.
    """

    moves: list[dict[int, int]]
    links: list[int]
    lengths: list[int]

    @classmethod
    def of(cls, sequences: Iterable[Sequence[int]]) -> Self:
        """Build the automaton in linear time. Substrings never cross sequence boundaries."""
        automaton = cls([{}], [-1], [0])
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = automaton._extend(state, token)
        return automaton

    def matches(
        self, tokens: Iterable[int], max_length: int | None = None
    ) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each token.

        If ``max_length`` is given, matches are capped at that many tokens.
        """
        transitions, links, lengths = self
        state = length = 0
        for token in tokens:
            while state and token not in transitions[state]:
                state = links[state]
                length = lengths[state]
            if token in transitions[state]:
                state = transitions[state][token]
                if length != max_length:
                    length += 1
                elif lengths[links[state]] == max_length:
                    state = links[state]
            yield state, length

    def _extend(self, state: int, token: int) -> int:
        if token in self.moves[state]:
            return self._exact_target(state, token)
        new_state = self._add({}, 0, self.lengths[state] + 1)
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._exact_target(state, token)
        return new_state

    def _exact_target(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of ``state`` followed by ``token``.

        Clones the transition's current target if that state also represents longer substrings.
        """
        target = self.moves[state][token]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._add(
            dict(self.moves[target]), self.links[target], self.lengths[state] + 1
        )
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.links[state]
        return clone

    def _add(self, transitions: dict[int, int], link: int, length: int) -> int:
        self.moves.append(transitions)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.lengths) - 1
