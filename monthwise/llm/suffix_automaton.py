"""Generalized suffix automaton: the minimal automaton for matching any substring of several token sequences."""

from collections.abc import Sequence


class SuffixAutomaton:
    """Suffix automaton over non-negative integer tokens. A state represents substrings with the same end positions.

    ``ends[state]`` lists those positions as (sequence index, exclusive end offset), for states whose longest
    substring has at least ``min_match`` tokens. ``wholes[state]`` lists the sequences that are suffixes of it.
    """

    def __init__(self, sequences: Sequence[Sequence[int]], min_match: int) -> None:
        self._moves: list[dict[int, int]] = [{}]
        self._links = [-1]
        self._longest = [0]
        last, prefixes = 0, []
        for seq_index, tokens in enumerate(sequences):
            for position, token in enumerate(tokens, 1):
                last = self._extend(last, token)
                prefixes.append((last, (seq_index, position)))
            # The negative separator never occurs in a text, so matches cannot cross sequence boundaries.
            last = self._extend(last, -1 - seq_index)

        self.ends: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for state, end_position in prefixes:
            while state and self._longest[state] >= min_match:
                self.ends[state].append(end_position)
                state = self._links[state]

        self.wholes: list[list[int]] = [[] for _ in self._moves]
        for seq_index, tokens in enumerate(sequences):
            state = 0
            for token in tokens:
                state = self._moves[state][token]
            self.wholes[state].append(seq_index)
        for state in sorted(range(1, len(self._moves)), key=self._longest.__getitem__):
            self.wholes[state] += self.wholes[self._links[state]]

    def step(self, state: int, length: int, token: int) -> tuple[int, int]:
        """Consume one token and return the matching statistic: the state and length of the longest matching suffix."""
        while state and token not in self._moves[state]:
            state = self._links[state]
            length = self._longest[state]
        next_state = self._moves[state].get(token)
        return (0, 0) if next_state is None else (next_state, length + 1)

    def _extend(self, last: int, token: int) -> int:
        new_state = self._new_state({}, 0, self._longest[last] + 1)
        state = last
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._links[state]
        if state < 0:
            return new_state
        target = self._links[new_state] = self._moves[state][token]
        if self._longest[target] > self._longest[state] + 1:
            # Only the shorter substrings of ``target`` also end at this position, so split them into a cloned state.
            clone = self._new_state(
                dict(self._moves[target]), self._links[target], self._longest[state] + 1
            )
            self._links[target] = self._links[new_state] = clone
            while state >= 0 and self._moves[state][token] == target:
                self._moves[state][token] = clone
                state = self._links[state]
        return new_state

    def _new_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1
