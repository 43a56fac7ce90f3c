"""Word-level suffix automaton over a shard of passages (Blumer et al., 1985)."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple


class SuffixAutomaton(NamedTuple):
    """Per-state transitions, suffix links, and lengths of the longest string and longest repeated suffix."""

    moves: list[dict]
    links: list[int]
    longest: list[int]
    repeated: list[int]

    @classmethod
    def of(cls, passages: Iterable[tuple[Sequence[Hashable], int]]) -> SuffixAutomaton:
        """Build an automaton from (words, occurrence count) pairs.

        Each passage ends with a unique separator, so matches never cross passage boundaries.
        """
        moves = [{}]
        links = [-1]
        longest = [0]
        counts = [0]
        last = 0
        for separator, (words, occurrences) in enumerate(passages):
            for word in (*words, separator):
                state, last = last, len(moves)
                moves.append({})
                links.append(0)
                longest.append(longest[state] + 1)
                counts.append(occurrences)
                while state >= 0 and word not in moves[state]:
                    moves[state][word] = last
                    state = links[state]
                if state < 0:
                    continue
                target = links[last] = moves[state][word]
                if longest[target] > longest[state] + 1:
                    clone = len(moves)
                    moves.append(moves[target].copy())
                    links.append(links[target])
                    longest.append(longest[state] + 1)
                    counts.append(0)
                    links[target] = links[last] = clone
                    while state >= 0 and moves[state][word] == target:
                        moves[state][word] = clone
                        state = links[state]

        states_by_length = sorted(range(1, len(moves)), key=longest.__getitem__)
        for state in reversed(states_by_length):
            counts[links[state]] += counts[state]
        repeated = [0] * len(moves)
        for state in states_by_length:
            repeated[state] = (
                longest[state] if counts[state] > 1 else repeated[links[state]]
            )
        return cls(moves, links, longest, repeated)

    def matching_statistics(self, words: Iterable[Hashable]) -> Iterator[int]:
        """Yield the length of the longest match ending at each word that occurs at least twice in the shard."""
        moves, links, longest, repeated = self
        state = length = 0
        for word in words:
            while state and word not in moves[state]:
                state = links[state]
                length = longest[state]
            if word in moves[state]:
                state = moves[state][word]
                length += 1
            yield min(length, repeated[state])

    def repeated_spans(
        self, words: Iterable[Hashable], min_words: int
    ) -> list[list[int]]:
        """Return the maximal [start, end) spans covered by matches of at least ``min_words`` words."""
        matches = enumerate(self.matching_statistics(words), start=1)
        return merge_spans(
            (end - length, end) for end, length in matches if length >= min_words
        )


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping or adjacent spans. The input must be sorted by start position."""
    merged: list[list[int]] = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
