"""Word-level suffix automaton over a collection of passages (Blumer et al., 1985)."""

from collections.abc import Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple


class SuffixAutomaton(NamedTuple):
    """Automaton that accepts exactly the word sequences occurring in a passage, with at most two states per word.

    Fields are indexed by state and hold its transitions, suffix link and longest sequence length.
    """

    moves: list[dict]
    links: list[int]
    lengths: list[int]

    @classmethod
    def of(cls, passages: Iterable[Sequence[Hashable]]) -> "SuffixAutomaton":
        """Build the automaton in linear time. None is reserved as the passage separator."""
        transitions = [{}]
        suffix_links = [-1]
        lengths = [0]
        last_state = 0
        for passage in passages:
            for word in (*passage, None):
                state, last_state = last_state, len(transitions)
                transitions.append({})
                suffix_links.append(0)
                lengths.append(lengths[state] + 1)
                while state >= 0 and word not in transitions[state]:
                    transitions[state][word] = last_state
                    state = suffix_links[state]
                if state < 0:
                    continue
                target = transitions[state][word]
                if lengths[target] == lengths[state] + 1:
                    suffix_links[last_state] = target
                    continue
                clone = len(transitions)
                transitions.append(transitions[target].copy())
                suffix_links.append(suffix_links[target])
                lengths.append(lengths[state] + 1)
                suffix_links[target] = suffix_links[last_state] = clone
                while state >= 0 and transitions[state][word] == target:
                    transitions[state][word] = clone
                    state = suffix_links[state]
        return cls(transitions, suffix_links, lengths)

    def matching_statistics(self, words: Iterable[Hashable]) -> Iterator[int]:
        """Yield, for each word, the length of the longest sequence that ends there and occurs in a passage."""
        transitions, suffix_links, lengths = self
        state = match_length = 0
        for word in words:
            while state and word not in transitions[state]:
                state = suffix_links[state]
                match_length = lengths[state]
            if state := transitions[state].get(word, 0):
                match_length += 1
            yield match_length

    def maximal_spans(
        self, words: Iterable[Hashable], min_words: int
    ) -> list[list[int]]:
        """Return the merged [start, end) spans of `words` covered by matches of at least `min_words` words."""
        spans: list[list[int]] = []
        for end, match_length in enumerate(self.matching_statistics(words), 1):
            if match_length >= min_words:
                if spans and end - match_length <= spans[-1][1]:
                    spans[-1][1] = end
                else:
                    spans.append([end - match_length, end])
        return spans
