"""Tests for the suffix automaton against a brute-force check of every word at every position."""

from hypothesis import given, settings
from hypothesis import strategies as st

from firmfold.llm.suffix_automaton import NO_WORD, SuffixAutomaton


def matches(words: list[str], text: str) -> list[list[str]]:
    automaton = SuffixAutomaton(words)
    matches_by_position = []
    for index in automaton.longest_words(text):
        matches_by_position.append([])
        while index != NO_WORD:
            matches_by_position[-1].append(words[index])
            index = automaton.shorter[index]
    return matches_by_position


def test_partial_word_does_not_match():
    assert matches(["she", "he", "hers", "e", ""], "ers she") == [
        ["e"],
        [],
        [],
        [],
        [],
        [],
        ["she", "he", "e"],
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.text("abé", max_size=6), max_size=15, unique=True),
    st.text("abéx", max_size=40),
)
def test_finds_all_words_ending_at_each_position_longest_first(words, text):
    longest_first = sorted(filter(None, words), key=len, reverse=True)
    expected = [
        [word for word in longest_first if text[: end + 1].endswith(word)]
        for end in range(len(text))
    ]
    assert matches(words, text) == expected
