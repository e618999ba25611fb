"""A word-level Aho-Corasick automaton stored in flat arrays.

Each state takes 16 bytes, and matching on words instead of characters needs a sixth as many states.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from sponsorlens.llm.arrays import search_sorted_keys

ROOT = 0
UNKNOWN = -1

_LANE_WORDS = 128


@dataclass
class WordAutomaton:
    """A pattern trie with failure and output links.

    States are numbered in breadth-first order. `edges[s - 1]` encodes the edge into state `s`, with
    the parent state in the high 32 bits and the word ID in the low 32 bits, so `edges` is sorted.
    `output[s]` is the terminal state of the longest pattern ending at `s`, or the root if there is none.
    """

    edges: np.ndarray
    failure: np.ndarray
    output: np.ndarray
    level_ends: list[int]

    @classmethod
    def build(
        cls, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple["WordAutomaton", np.ndarray]:
        """Return the automaton for the patterns `words[start:start + length]` and their terminal states."""
        automaton = cls(
            np.zeros(0, np.int64), np.zeros(1, np.int32), np.zeros(1, np.int32), [1]
        )
        states = np.full(len(starts), ROOT)
        for depth in range(lengths.max(initial=0)):
            active = np.flatnonzero(lengths > depth)
            edges, edge_ids = np.unique(
                states[active] << 32 | words[starts[active] + depth],
                return_inverse=True,
            )
            failure = automaton.step(
                automaton.failure[edges >> 32], edges & (2**32 - 1)
            )
            output = automaton.output[failure]
            states[active] = len(automaton.failure) + edge_ids
            is_terminal = lengths[active] == depth + 1
            output[edge_ids[is_terminal]] = states[active[is_terminal]]
            automaton.edges = np.concatenate([automaton.edges, edges])
            automaton.failure = np.concatenate([automaton.failure, failure])
            automaton.output = np.concatenate([automaton.output, output])
            automaton.level_ends.append(len(automaton.failure))
        return automaton, states

    def depths(self, states: np.ndarray) -> np.ndarray:
        """Return the trie depth of each state, in words."""
        return np.searchsorted(self.level_ends, states, side="right")

    def step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Advance each state by one word, following failure links until an edge matches or none remain."""
        next_states = np.full(len(states), ROOT, np.int32)
        pending = np.flatnonzero(words != UNKNOWN)
        states = states[pending]
        while len(pending):
            edge_ids, found = search_sorted_keys(
                self.edges, states.astype(np.int64) << 32 | words[pending]
            )
            next_states[pending[found]] = edge_ids[found] + 1
            retry = ~found & (states != ROOT)
            pending = pending[retry]
            states = self.failure[states[retry]]
        return next_states

    def scan(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the exclusive end offset and terminal state of every pattern match.

        The input is split into chunks that are scanned in lockstep. Each chunk overlaps the previous
        one by the maximum pattern length, since a state cannot depend on any earlier words.
        """
        overlap = len(self.level_ends) - 1
        padded = np.pad(
            words,
            (overlap, _LANE_WORDS - len(words) % _LANE_WORDS),
            constant_values=UNKNOWN,
        )
        columns = np.ascontiguousarray(
            sliding_window_view(padded, overlap + _LANE_WORDS)[::_LANE_WORDS].T
        )
        states = np.full((len(columns) + 1, columns.shape[1]), ROOT, np.int32)
        for index, column in enumerate(columns):
            states[index + 1] = self.step(states[index], column)

        ends = np.arange(1, len(words) + 1)
        patterns = self.output[states[overlap + 1 :].T.ravel()[: len(words)]]
        all_ends = [ends[:0]]
        all_patterns = [patterns[:0]]
        while (matched := patterns != ROOT).any():
            all_ends.append(ends := ends[matched])
            all_patterns.append(patterns[matched])
            patterns = self.output[self.failure[patterns[matched]]]
        return np.concatenate(all_ends), np.concatenate(all_patterns)
