"""Generalised suffix automaton (Blumer et al., 1987) indexing all substrings of token sequences."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

_ROOT = 0


class Match(NamedTuple):
    """A maximal exact match between a text and a sequence: it cannot be extended on either side."""

    start: int
    length: int
    sequence: int
    sequence_start: int


class SuffixAutomaton:
    """Matches a text against any number of sequences in a single pass.

    ``min_lengths`` gives the minimum match length for each sequence, which must be at least 1.
    """

    def __init__(
        self, sequences: Sequence[Sequence[int]], min_lengths: Sequence[int]
    ) -> None:
        self._moves: list[dict[int, int]] = [{}]
        self._links = [-1]
        self._lengths = [0]
        self._shortest = min_lengths
        for sequence in sequences:
            state = _ROOT
            for token in sequence:
                state = self._extend(state, token)

        # End positions of each state's substrings, in sequences whose minimum length they meet.
        self._ends: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for seq_id, sequence in enumerate(sequences):
            for position, state, _ in self.matching_statistics(enumerate(sequence)):
                while self._lengths[state] >= min_lengths[seq_id]:
                    self._ends[state].append((seq_id, position + 1))
                    state = self._links[state]

    def matching_statistics(
        self, tokens: Iterable[tuple[int, int]]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (position, state, length) of the longest match ending at each (position, token).

        The match may be a substring of any indexed sequence. A gap in positions resets it.
        """
        transitions = self._moves
        suffix_links = self._links
        lengths = self._lengths
        state, length, expected_position = _ROOT, 0, 0
        for position, token in tokens:
            if position != expected_position:
                state, length = _ROOT, 0
            while state != _ROOT and token not in transitions[state]:
                state = suffix_links[state]
                length = lengths[state]
            if token in transitions[state]:
                state = transitions[state][token]
                length = length + 1
            expected_position = position + 1
            yield position, state, length

    def matches(self, tokens: Iterable[tuple[int, int]]) -> list[Match]:
        """Return all maximal matches meeting the minimum length, sorted by start in the text."""
        max_lengths: dict[tuple[int, int, int], int] = {}
        for position, state, length in self.matching_statistics(tokens):
            seen = set()
            # Follow suffix links to find occurrences that match progressively shorter suffixes.
            while length:
                for seq_id, end in self._ends[state]:
                    if length >= self._shortest[seq_id] and (seq_id, end) not in seen:
                        seen.add((seq_id, end))
                        max_lengths[position + 1 - length, seq_id, end - length] = (
                            length
                        )
                state = self._links[state]
                length = self._lengths[state]
        return sorted(
            Match(start, length, *loc) for (start, *loc), length in max_lengths.items()
        )

    def _extend(self, last: int, token: int) -> int:
        """Return the state for ``last`` extended by ``token``, creating it if necessary."""
        if token in self._moves[last]:
            return self._exact_state(last, token)
        new_state = self._add_state({}, _ROOT, self._lengths[last] + 1)
        while last >= 0 and token not in self._moves[last]:
            self._moves[last][token] = new_state
            last = self._links[last]
        if last >= 0:
            self._links[new_state] = self._exact_state(last, token)
        return new_state

    def _exact_state(self, state: int, token: int) -> int:
        """Return a transition's target state, cloning it if it also holds longer substrings."""
        target = self._moves[state][token]
        length = self._lengths[state] + 1
        if self._lengths[target] == length:
            return target
        clone = self._add_state(dict(self._moves[target]), self._links[target], length)
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._links[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, length: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._lengths.append(length)
        return len(self._moves) - 1
