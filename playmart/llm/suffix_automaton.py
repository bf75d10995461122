"""A generalized suffix automaton over word sequences (Blumer et al., 1987)."""

from collections.abc import Hashable, Iterable, Iterator, Sequence

START_STATE = 0


class SuffixAutomaton:
    """Accepts every word-level substring of the input sequences, using at most two states per word.

    Each state represents the substrings that share a set of end positions. ``length`` holds the length of its
    longest substring, and ``link`` holds its suffix link: the state of the longest suffix with more end positions.
    """

    def __init__(self, sequences: Iterable[Sequence[Hashable]]):
        self._moves: list[dict[Hashable, int]] = [{}]
        self.length, self.link = [0], [-1]
        for sequence in sequences:
            state = START_STATE
            for word in sequence:
                state = self._extend(state, word)

    def _add_state(
        self, length: int, link: int, transitions: dict[Hashable, int]
    ) -> int:
        self._moves.append(transitions)
        self.length.append(length)
        self.link.append(link)
        return len(self._moves) - 1

    def _exact_successor(self, state: int, word: Hashable) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``word``, cloning a state if needed."""
        target = self._moves[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add_state(
            self.length[state] + 1, self.link[target], dict(self._moves[target])
        )
        self.link[target] = clone
        while state >= 0 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self.link[state]
        return clone

    def _extend(self, state: int, word: Hashable) -> int:
        if word in self._moves[state]:
            return self._exact_successor(state, word)
        new_state = self._add_state(self.length[state] + 1, START_STATE, {})
        while state >= 0 and word not in self._moves[state]:
            self._moves[state][word] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_successor(state, word)
        return new_state

    def longest_matches(
        self, words: Iterable[Hashable], min_length: int = 1
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (exclusive end, state, length) for the longest match ending at each word, if ``min_length`` or more."""
        transitions = self._moves
        link = self.link
        length = self.length
        known_words = transitions[START_STATE]
        state = START_STATE
        match_len = 0
        for end, word in enumerate(words, 1):
            if word not in known_words:
                state = match_len = 0
                continue
            while word not in transitions[state]:
                state = link[state]
                match_len = length[state]
            state = transitions[state][word]
            match_len += 1
            if match_len >= min_length:
                yield end, state, match_len
