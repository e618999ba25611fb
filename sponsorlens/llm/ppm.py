"""Byte-level prediction by partial matching (PPM), using escape method C, exclusion and a static model.

An n-gram is a byte plus its preceding context, packed at nine bits per byte with the most recent
in the lowest bits. Byte values are offset by one, reserving zero as padding before a text's start.
"""

from typing import NamedTuple

import numpy as np

from sponsorlens.llm.arrays import search_sorted_keys, find_runs

MAX_ORDER = 6

_BITS = 9


def grams(data: np.ndarray, bounds: np.ndarray, order: int) -> np.ndarray:
    """Pack each byte of the texts and its `order` preceding bytes into an n-gram."""
    symbols = np.pad(data.astype(np.int16) + 1, (order, 0))
    ngrams = np.zeros(len(data), np.int64)
    for offset in range(order + 1):
        ngrams <<= _BITS
        ngrams |= symbols[offset : offset + len(data)]
    for position in range(order):
        prefix_indices = (bounds[:-1] + position)[np.diff(bounds) > position]
        ngrams[prefix_indices] = _truncate_to_order(ngrams[prefix_indices], position)
    return ngrams


def _truncate_to_order(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & (1 << _BITS * (order + 1)) - 1


class _TreeLevel(NamedTuple):
    """The contexts at one depth of the tree, with counts of the bytes observed after each.

    `shadows` holds the exclusion counts: how often a node's bytes occurred after its parent
    context, which is one byte shorter.
    """

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    varieties: np.ndarray
    shadows: np.ndarray


class ContextTree:
    """Next-byte frequency counts for each context of up to `order` bytes."""

    def __init__(self, seen: np.ndarray, counts: np.ndarray, order: int):
        self.levels: list[_TreeLevel] = []
        for depth in range(order + 1):
            ngrams, inverse = np.unique(
                _truncate_to_order(seen, depth), return_inverse=True
            )
            ngram_counts = np.bincount(inverse, counts).astype(np.int64)
            context_starts, distinct_counts = find_runs(ngrams >> _BITS)
            parent_counts = np.zeros_like(ngram_counts)
            if depth:
                parent_level = self.levels[-1]
                parent_counts = parent_level.counts[
                    np.searchsorted(
                        parent_level.grams, _truncate_to_order(ngrams, depth - 1)
                    )
                ]
            totals = np.add.reduceat(ngram_counts, context_starts)
            exclusion_counts = np.add.reduceat(parent_counts, context_starts)
            self.levels.append(
                _TreeLevel(
                    ngrams,
                    ngram_counts,
                    ngrams[context_starts] >> _BITS,
                    totals,
                    distinct_counts,
                    exclusion_counts,
                )
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the arithmetic code length, in bits, of the last byte of each n-gram.

        The longest known context encodes the byte if it was observed there. Otherwise it escapes to
        its parent, which excludes the symbols already considered. The escape count is the number of
        distinct, non-excluded symbols in the context. Escaping from the root falls back to a uniform
        distribution over the remaining symbols.
        """
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        excluded_total = excluded_distinct = np.zeros(len(ngrams), np.int64)
        for depth, level in reversed(list(enumerate(self.levels))):
            suffixes = _truncate_to_order(ngrams[pending], depth)
            context_indices, context_found = search_sorted_keys(
                level.contexts, suffixes >> _BITS
            )
            ngram_indices, ngram_found = search_sorted_keys(level.grams, suffixes)
            escape_count = level.varieties[context_indices] - excluded_distinct
            total = level.totals[context_indices] - excluded_total + escape_count
            emits_code = context_found & (escape_count > 0)
            bits[pending[emits_code]] += np.log2(
                total[emits_code]
                / np.where(ngram_found, level.counts[ngram_indices], escape_count)[
                    emits_code
                ]
            )
            pending = pending[~ngram_found]
            context_indices = context_indices[~ngram_found]
            context_found = context_found[~ngram_found]
            excluded_total = level.shadows[context_indices] * context_found
            excluded_distinct = level.varieties[context_indices] * context_found
        bits[pending] += np.log2(256 - excluded_distinct)
        return bits
