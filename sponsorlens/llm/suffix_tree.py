"""A prefix-partitioned suffix tree, built and read one subtree at a time and never fully materialised.

Each prefix is extended until the suffixes that share it fit in memory. Their subtree is then built
by reading a range of symbols per unresolved suffix, widening the range as fewer suffixes remain
(Mansour, Allam, Skiadopoulos and Kalnis, "ERa", 2011).

A text is an array of symbols in which every string ends with a unique terminator.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from sponsorlens.llm.arrays import sizes_to_bounds, find_runs

# Symbols read per suffix in a group's first pass. No later pass reads more symbols in total.
_INITIAL_RANGE = 32
_MAX_RANGE = 128


class Subtree(NamedTuple):
    """Leaves in left-to-right order, and the string depth of each adjacent pair's lowest common ancestor.

    `node_depths[i]` precedes leaf `i`. The first and last entries represent the tree above this subtree.
    """

    leaves: np.ndarray
    node_depths: np.ndarray

    def parent_depths(self) -> np.ndarray:
        """Return the depth of each leaf's parent, which is the length of the longest repeat starting there."""
        return np.maximum(self.node_depths[:-1], self.node_depths[1:])


class SuffixGroup(NamedTuple):
    """The suffixes for a set of equal-length prefixes, all below a node of depth at least `depth_above`."""

    suffixes: np.ndarray
    depth_above: int


def prefix_groups(
    text: np.ndarray, suffixes: np.ndarray, group_size: int
) -> Iterator[SuffixGroup]:
    """Partition suffixes by prefix into groups of at most `group_size`.

    A prefix with too many suffixes is extended by one symbol, and rare prefixes share a group.
    """
    prefixes = np.zeros(len(suffixes), np.int64)
    prefix_length = 0
    while len(suffixes):
        prefixes = prefixes << 32 | text[suffixes + prefix_length]
        order = np.argsort(prefixes)
        suffixes, (_, sizes) = suffixes[order], find_runs(prefixes[order])
        within_limit = sizes <= group_size
        assigned_suffixes = suffixes[np.repeat(within_limit, sizes)]
        bounds = sizes_to_bounds(sizes[within_limit])
        start = 0
        while start < len(assigned_suffixes):
            end = bounds[np.searchsorted(bounds, start + group_size, side="right") - 1]
            yield SuffixGroup(assigned_suffixes[start:end], prefix_length)
            start = end
        suffixes = suffixes[np.repeat(~within_limit, sizes)]
        prefixes = np.repeat(np.flatnonzero(~within_limit), sizes[~within_limit])
        prefix_length = prefix_length + 1


def build_subtree(lookahead: np.ndarray, group: SuffixGroup) -> Subtree:
    """Build the subtree for a suffix group. `lookahead[i]` holds the symbols starting at position `i`."""
    leaves = group.suffixes.copy()
    node_depths = np.full(len(leaves) + 1, -1)
    node_depths[[0, -1]] = depth = 0
    while len(
        unresolved := np.flatnonzero((node_depths[:-1] < 0) | (node_depths[1:] < 0))
    ):
        width = min(_INITIAL_RANGE * len(leaves) // len(unresolved), _MAX_RANGE)
        # Big-endian keys can be sorted as raw bytes. The first column groups the leaves by unresolved branch.
        sort_keys = np.empty((len(unresolved), 1 + width), ">u4")
        sort_keys[:, 0] = np.cumsum(node_depths[unresolved] >= 0)
        sort_keys[:, 1:] = lookahead[leaves[unresolved] + depth, :width]
        order = np.argsort(
            sort_keys.view(f"V{sort_keys.strides[0]}").ravel(), kind="stable"
        )
        leaves[unresolved], sort_keys = (
            leaves[unresolved[order]],
            sort_keys.view(np.uint32)[order],
        )
        first_mismatch = (sort_keys[1:] != sort_keys[:-1]).argmax(axis=1)
        diverges = first_mismatch > 0
        node_depths[unresolved[1:][diverges]] = depth + first_mismatch[diverges] - 1
        depth += width
    return Subtree(leaves, np.maximum(node_depths, group.depth_above))


def maximal_repeats(
    symbols: np.ndarray, bounds: np.ndarray, min_length: int, group_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of repeats of at least `min_length` that are not contained in a longer repeat.

    `symbols` holds several concatenated strings; no repeat crosses their `bounds`.
    """
    string_ids = np.arange(len(bounds) - 1)
    text = np.insert(
        symbols.astype(np.uint32) + len(string_ids), bounds[1:], string_ids
    )
    lookahead = sliding_window_view(np.pad(text, (0, _MAX_RANGE)), _MAX_RANGE)
    position_to_string = np.repeat(string_ids, np.diff(bounds))
    positions = np.flatnonzero(
        np.arange(len(symbols)) + min_length <= bounds[1:][position_to_string]
    )

    repeat_lengths = np.zeros(len(text), np.int32)
    for group in prefix_groups(
        text, positions + position_to_string[positions], group_size
    ):
        subtree = build_subtree(lookahead, group)
        repeat_lengths[subtree.leaves] = subtree.parent_depths()
    repeat_lengths = np.delete(repeat_lengths, bounds[1:] + string_ids)
    # A repeat that can be extended to the left is one symbol shorter than the repeat at the previous position.
    starts = np.flatnonzero(
        (repeat_lengths >= min_length) & (np.diff(repeat_lengths, prepend=0) >= 0)
    )
    return starts, starts + repeat_lengths[starts]
