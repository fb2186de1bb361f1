"""Suffix automaton over a list of words (Blumer et al., Journal of the ACM, 1987).

Each state represents the substrings that share the same end positions, all of which are suffixes of the longest one.
The state's depth is the length of that longest substring, and its suffix link points to the state of the next
shorter suffix. A complete word is always the longest substring of its state, so the words that are suffixes of a
text are found by following suffix links from the state that the text reaches.
"""

from array import array
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import accumulate

import numpy as np

NO_WORD = -1

_ROOT, _NO_STATE = 0, -1
_CODE_POINT_BITS = 21


class _AutomatonBuilder:
    """Mutable representation of the automaton, used during construction."""

    def __init__(self):
        self.edges: list[dict[str, int]] = [{}]
        self.links, self.depths = [_NO_STATE], [0]

    def extend(self, state: int, char: str) -> int:
        """Append a character to the word prefix ending at ``state`` and return the resulting state."""
        if char in self.edges[state]:
            return self._split_off(state, char)
        new_state = self._add_state({}, _ROOT, self.depths[state] + 1)
        while state != _NO_STATE and char not in self.edges[state]:
            self.edges[state][char] = new_state
            state = self.links[state]
        if state != _NO_STATE:
            self.links[new_state] = self._split_off(state, char)
        return new_state

    def _split_off(self, state: int, char: str) -> int:
        """Return the target of the ``char`` transition, cloning it if it is more than one level deeper than ``state``."""
        target = self.edges[state][char]
        if self.depths[target] == self.depths[state] + 1:
            return target
        clone = self._add_state(
            dict(self.edges[target]), self.links[target], self.depths[state] + 1
        )
        self.links[target] = clone
        while state != _NO_STATE and self.edges[state][char] == target:
            self.edges[state][char] = clone
            state = self.links[state]
        return clone

    def _add_state(self, edges: dict[str, int], link: int, depth: int) -> int:
        self.edges.append(edges)
        self.links.append(link)
        self.depths.append(depth)
        return len(self.edges) - 1


class SuffixAutomaton:
    """Finds the words that end at each position of a text. Words are identified by index; empty words never match.

    ``shorter`` maps each word to the longest word that is a proper suffix of it, or ``NO_WORD``.
    """

    def __init__(self, words: Sequence[str]):
        builder = _AutomatonBuilder()
        word_by_state = {
            reduce(builder.extend, word, _ROOT): index
            for index, word in enumerate(words)
            if word
        }
        self.shorter = array("i", [NO_WORD]) * len(words)
        self._longest = array("i", [NO_WORD]) * len(builder.edges)
        for state in sorted(
            range(_ROOT + 1, len(builder.edges)), key=builder.depths.__getitem__
        ):
            suffix_word = self._longest[builder.links[state]]
            self._longest[state] = word_by_state.get(state, suffix_word)
            if state in word_by_state:
                self.shorter[word_by_state[state]] = suffix_word

        # Store the edges in flat arrays sorted by state and character, which use far less memory than dicts.
        def iter_edges() -> Iterator[tuple[int, str]]:
            return (
                (state, char)
                for state, outgoing in enumerate(builder.edges)
                for char in sorted(outgoing)
            )

        self._letters = "".join(char for _, char in iter_edges())
        self._targets = array(
            "i", (builder.edges[state][char] for state, char in iter_edges())
        )
        self._keys = array(
            "q", (state << _CODE_POINT_BITS | ord(char) for state, char in iter_edges())
        )
        self._keys.append(len(builder.edges) << _CODE_POINT_BITS)
        self._bounds = array("i", accumulate(map(len, builder.edges), initial=0))
        self._links = array("i", builder.links)
        self._depths = array("i", builder.depths)

    def longest_words(self, text: str) -> Iterator[int]:
        """Yield the index of the longest word ending at each position of the text, or ``NO_WORD``."""
        find = self._letters.find
        bounds = self._bounds
        links = self._links
        depths = self._depths
        state, match_length = _ROOT, 0
        for char in text:
            while (
                edge := find(char, bounds[state], bounds[state + 1])
            ) < 0 and state != _ROOT:
                state = links[state]
                match_length = depths[state]
            if edge >= 0:
                state = self._targets[edge]
                match_length = match_length + 1
            yield self._longest[
                state if match_length == depths[state] else links[state]
            ]

    def longest_words_in_step(
        self, n_texts: int, steps: Iterable[np.ndarray]
    ) -> Iterator[np.ndarray]:
        """Run a vectorized ``longest_words`` over multiple texts, which must be sorted by descending length.

        Each element of ``steps`` holds the next code point of every text that has not yet ended.
        """
        tables = self._keys, self._targets, self._links, self._depths, self._longest
        keys, targets, links, depths, longest = map(np.asarray, tables)
        states = np.full(n_texts, _ROOT, np.int64)
        match_lengths = np.zeros(n_texts, np.int64)
        for chars in steps:
            states = states[: len(chars)]
            match_lengths = match_lengths[: len(chars)]
            pending = np.arange(len(chars))
            while len(pending):
                lookup_keys = states[pending] << _CODE_POINT_BITS | chars[pending]
                edges = keys.searchsorted(lookup_keys)
                has_edge = keys[edges] == lookup_keys
                advanced = pending[has_edge]
                pending = pending[~has_edge & (states[pending] != _ROOT)]
                states[advanced], states[pending] = (
                    targets[edges[has_edge]],
                    links[states[pending]],
                )
                match_lengths[advanced], match_lengths[pending] = (
                    match_lengths[advanced] + 1,
                    depths[states[pending]],
                )
            yield longest[
                np.where(match_lengths == depths[states], states, links[states])
            ]
