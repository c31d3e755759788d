"""A word-level suffix automaton for computing matching statistics against a reference text."""

from __future__ import annotations

from collections.abc import Hashable, Sequence

import numpy as np


class SuffixAutomaton:
    """Accepts every substring of a ``reference``; built in linear time (Blumer et al., 1985).

    Each state represents the substrings that share a set of end positions. It stores the length of
    the longest one, their first end position, and a suffix link to the state of the next shorter
    suffix.
    """

    def __init__(self, reference: Sequence[Hashable]) -> None:
        transitions = [{}]
        suffix_links = [-1]
        max_lengths = [0]
        first_ends = [-1]
        last_state = 0
        for position, word in enumerate(reference):
            state, last_state = last_state, len(transitions)
            transitions.append({})
            suffix_links.append(0)
            max_lengths.append(position + 1)
            first_ends.append(position)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last_state
                state = suffix_links[state]
            if state < 0:
                continue
            next_state = transitions[state][word]
            if max_lengths[next_state] == max_lengths[state] + 1:
                suffix_links[last_state] = next_state
                continue
            clone = len(transitions)
            transitions.append(transitions[next_state].copy())
            suffix_links.append(suffix_links[next_state])
            max_lengths.append(max_lengths[state] + 1)
            first_ends.append(first_ends[next_state])
            suffix_links[next_state] = suffix_links[last_state] = clone
            while state >= 0 and transitions[state].get(word) == next_state:
                transitions[state][word] = clone
                state = suffix_links[state]
        self._states = transitions, suffix_links, max_lengths, first_ends

    def first_ends(self, words: Sequence[Hashable], window: int) -> np.ndarray:
        """Return each sliding window's first end position in the reference, or -1 if not found.

        The traversal tracks the matching statistic: the length of the longest match ending at the
        current word. That length is capped at ``window``, because the window may occur earlier in
        the reference than a longer match does.
        """
        transitions, suffix_links, max_lengths, first_ends = self._states
        match_ends = [-1] * len(words)
        state = match_length = 0
        for position, word in enumerate(words):
            while (next_state := transitions[state].get(word)) is None and state:
                state = suffix_links[state]
                match_length = max_lengths[state]
            if next_state is None:
                continue
            state, match_length = next_state, match_length + 1
            if match_length >= window:
                while max_lengths[suffix_links[state]] >= window:
                    state = suffix_links[state]
                match_length, match_ends[position] = window, first_ends[state]
        return np.array(match_ends[window - 1 :], np.int64)
