"""A word-level generalised suffix automaton: the minimal automaton that accepts every substring of every item."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd

from gaugeloom.llm.words import Words

ROOT = 0


class SuffixAutomaton:
    """A suffix automaton in which each state represents the substrings with the same end positions in the items.

    `longest` holds the length of each state's longest substring, and `link` holds its suffix link.
    """

    def __init__(self, items: Words):
        tokens, vocabulary = pd.factorize(items.hashes)
        builder = _Builder()
        for start, end in pairwise(items.bounds.tolist()):
            state = ROOT
            for token in tokens[start:end].tolist():
                state = builder.extend(state, token)
        self.longest = np.array(builder.longest, np.int64)
        self.link = np.maximum(builder.link, ROOT)
        self._vocabulary = pd.Index(vocabulary)
        edge_keys = (
            state * len(vocabulary) + token
            for state, transitions in enumerate(builder.moves)
            for token in transitions
        )
        self._edges = pd.Index(np.fromiter(edge_keys, np.int64))
        # A failed lookup returns -1, which indexes the sentinel at the end of each of these two arrays.
        self._targets = np.array(
            [
                *(
                    target
                    for transitions in builder.moves
                    for target in transitions.values()
                ),
                -1,
            ]
        )
        self._from_root = np.array(
            [*(builder.moves[ROOT][token] for token in range(len(vocabulary))), ROOT]
        )

    def _step(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        return self._targets[
            self._edges.get_indexer(states * len(self._vocabulary) + tokens)
        ]

    def longest_matches(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest item substring that ends at each word.

        A match cannot span a bigram that occurs in no item. The input is therefore split into independent segments
        at those bigrams, and all segments are scanned together in one vectorised loop.
        """
        tokens = self._vocabulary.get_indexer(words.hashes)
        in_vocabulary = tokens >= 0
        states = self._from_root[tokens]
        lengths = in_vocabulary.astype(np.int64)
        continues_segment = np.zeros(len(tokens) + 1, bool)
        bigram_ends = np.flatnonzero(in_vocabulary[:-1] & in_vocabulary[1:]) + 1
        continues_segment[bigram_ends] = (
            self._step(states[bigram_ends - 1], tokens[bigram_ends]) >= 0
        )
        continues_segment[words.bounds] = False
        positions = np.flatnonzero(continues_segment[1:] > continues_segment[:-1]) + 1
        state = states[positions - 1]
        length = lengths[positions - 1]
        while len(positions):
            target = self._step(state, tokens[positions])
            has_transition = target >= 0
            state = np.where(has_transition, target, self.link[state])
            length = np.where(has_transition, length + 1, self.longest[state])
            states[positions], lengths[positions] = state, length
            positions = positions + has_transition
            is_active = continues_segment[positions]
            positions = positions[is_active]
            state = state[is_active]
            length = length[is_active]
        return states, lengths

    def nearest_on_links(self, is_marked: np.ndarray) -> np.ndarray:
        """Return the first marked state on each state's suffix link chain (itself included), or the root if none."""
        nearest = np.where(is_marked, np.arange(len(is_marked)), self.link)
        while not np.array_equal(next_nearest := nearest[nearest], nearest):
            nearest = next_nearest
        return nearest


class _Builder:
    """Online suffix automaton construction (Blumer et al.), restarted at the root for each item."""

    def __init__(self):
        self.moves: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.longest = [0]

    def extend(self, last_state: int, token: int) -> int:
        if token in self.moves[last_state]:
            return self._exact_target(last_state, token)
        new_state = self._add({}, ROOT, self.longest[last_state] + 1)
        state = last_state
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_target(state, token)
        return new_state

    def _exact_target(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of `state` plus `token`, cloning the target if needed."""
        target = self.moves[state][token]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add(
            dict(self.moves[target]), self.link[target], self.longest[state] + 1
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone

    def _add(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.link) - 1
