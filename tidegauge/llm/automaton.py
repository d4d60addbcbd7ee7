"""A word-level suffix automaton (Blumer et al., 1985) that tracks each phrase's first document."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Sequence


class SuffixAutomaton:
    """Accepts every phrase in the given passages, which must be sorted by ascending document id.

    All phrases in a state share the same end positions, so storing the minimum document id per
    state is enough to restrict matches to documents before a given one.
    """

    def __init__(self, passages: Iterable[tuple[int, Sequence[Hashable]]]) -> None:
        self._moves: list[dict[Hashable, int]] = [{}]
        self._links = [-1]
        self._lengths = [0]
        self._first_docs = [0]
        last = 0
        for doc_id, words in passages:
            # Append None as a sentinel so that matches cannot cross passage boundaries.
            last = self._extend(last, doc_id, [*words, None])

    def _extend(self, last: int, doc_id: int, words: Iterable[Hashable]) -> int:
        moves = self._moves
        links = self._links
        lengths = self._lengths
        for word in words:
            state = last
            last = self._add_state({}, 0, lengths[last] + 1, doc_id)
            while state >= 0 and word not in moves[state]:
                moves[state][word] = last
                state = links[state]
            if state < 0:
                continue
            target = moves[state][word]
            if lengths[target] == lengths[state] + 1:
                links[last] = target
                continue
            clone = self._add_state(
                moves[target].copy(),
                links[target],
                lengths[state] + 1,
                self._first_docs[target],
            )
            while state >= 0 and moves[state][word] == target:
                moves[state][word] = clone
                state = links[state]
            links[target] = links[last] = clone
        return last

    def _add_state(
        self, moves: dict[Hashable, int], link: int, length: int, first_doc: int
    ) -> int:
        self._moves.append(moves)
        self._links.append(link)
        self._lengths.append(length)
        self._first_docs.append(first_doc)
        return len(self._moves) - 1

    def matching_statistics(
        self, words: Iterable[Hashable], before_doc_id: int
    ) -> list[int]:
        """Return the longest match length ending at each word, in docs before ``before_doc_id``."""
        moves, first_docs = self._moves, self._first_docs
        match_lengths = []
        state = length = 0
        for word in words:
            while True:
                target = moves[state].get(word)
                if target is not None and first_docs[target] < before_doc_id:
                    state, length = target, length + 1
                    break
                if state == 0:
                    break
                state = self._links[state]
                length = self._lengths[state]
            match_lengths.append(length)
        return match_lengths

    def maximal_matches(
        self, words: Iterable[Hashable], before_doc_id: int, min_words: int
    ) -> list[tuple[int, int]]:
        """Return the start and exclusive end of each maximal match of at least ``min_words``."""
        match_lengths = [*self.matching_statistics(words, before_doc_id), 0]
        return [
            (end - length, end)
            for end, length in enumerate(match_lengths, start=1)
            if length >= min_words and match_lengths[end] <= length
        ]
