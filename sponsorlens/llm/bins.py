"""Bin packing: best-fit decreasing, followed by a local search that empties the least-filled bins.

The search objective is the sum of squared bin fills. Unlike the bin count, it improves with
every move that shifts load from an emptier bin to a fuller one, so incremental moves can
eventually eliminate bins (Fleszar and Hindi, 2002).
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict, deque
from collections.abc import Iterable
from itertools import combinations

import numpy as np

# The receiver's (outgoing, incoming) item counts for each type of swap.
_SWAP_SIZES = ((0, 1), (1, 1), (2, 1), (1, 2))


class Bin:
    """A bin's item sizes, with a cache of swappable item combinations keyed by total size."""

    def __init__(self, sizes: list[int]):
        self.sizes, self.fill = sizes, sum(sizes)
        self._offers: dict[int, tuple[list[int], dict[int, tuple]]] = {}

    def offers(self, count: int) -> tuple[list[int], dict[int, tuple]]:
        """Return the sorted totals of all combinations of `count` items (0 to 2), and one combination per total."""
        if count not in self._offers:
            candidates = [
                size
                for size, freq in Counter(self.sizes).items()
                for _ in range(min(freq, count))
            ]
            items_by_total = {
                sum(items): items for items in combinations(candidates, count)
            }
            self._offers[count] = sorted(items_by_total), items_by_total
        return self._offers[count]

    def trade(self, outgoing: tuple, incoming: tuple) -> None:
        for size in outgoing:
            self.sizes.remove(size)
        self.sizes += incoming
        self.fill += sum(incoming) - sum(outgoing)
        self._offers.clear()


class _SwapCandidates:
    """Index of each bin's possible swaps, for vectorized matching of a donor against all bins."""

    def __init__(self, bins: list[Bin], capacity: int):
        self._bins, self._capacity = bins, capacity
        self._offers = {
            count: np.hstack(
                [self._offers_of(bin_idx, count) for bin_idx in range(len(bins))]
            )
            for count in (0, 1, 2)
        }

    def after(self, bin_idx: int, donor: Bin) -> list[int]:
        """Return the sorted indices of bins after `bin_idx` whose fill a swap with `donor` could increase."""
        matches = []
        for out_count, in_count in _SWAP_SIZES:
            offers = self._offers[out_count]
            bin_indices, out_totals, max_in_totals = offers[
                :, offers[0].searchsorted(bin_idx, "right") :
            ]
            in_totals = np.array([0, *donor.offers(in_count)[0]])
            matches.append(
                bin_indices[
                    in_totals[in_totals.searchsorted(max_in_totals, "right") - 1]
                    > out_totals
                ]
            )
        return np.unique(np.concatenate(matches)).tolist()

    def refresh(self, bin_idx: int) -> None:
        for count, offers in self._offers.items():
            start, end = offers[0].searchsorted([bin_idx, bin_idx + 1])
            self._offers[count] = np.hstack(
                [offers[:, :start], self._offers_of(bin_idx, count), offers[:, end:]]
            )

    def _offers_of(self, bin_idx: int, count: int) -> np.ndarray:
        """Return one (bin index, outgoing total, max incoming total) column per distinct total of `count` items."""
        totals = np.array(self._bins[bin_idx].offers(count)[0], np.int64)
        return np.array(
            [
                np.full_like(totals, bin_idx),
                totals,
                totals + self._capacity - self._bins[bin_idx].fill,
            ]
        )


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[list[int]]:
    """Assign each item, largest first, to the fullest bin that has room for it."""
    bins: list[list[int]] = []
    gaps: list[int] = []
    bins_by_gap: dict[int, list[list[int]]] = defaultdict(list)
    for size in sorted(sizes, reverse=True):
        if (idx := bisect_left(gaps, size)) < len(gaps):
            gap = gaps[idx]
            target_bin = bins_by_gap[gaps[idx]].pop()
            if not bins_by_gap[gap]:
                del gaps[idx]
        else:
            gap, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(size)
        if not bins_by_gap[gap - size]:
            insort(gaps, gap - size)
        bins_by_gap[gap - size].append(target_bin)
    return bins


def improve_packing(packing: list[list[int]], capacity: int) -> list[list[int]]:
    """Swap items between underfull bins until no swap improves the packing or the bin count hits its lower bound."""
    bins = [Bin(list(sizes)) for sizes in packing]
    min_bins = -(-sum(b.fill for b in bins) // capacity)
    improved = True
    while improved and len(bins) > min_bins:
        improved = False
        underfull = sorted((b for b in bins if b.fill < capacity), key=lambda b: b.fill)
        receivers = _SwapCandidates(underfull, capacity)
        for donor_idx, donor in enumerate(underfull):
            queue = deque(
                receivers.after(donor_idx, donor) if donor.fill < capacity else []
            )
            while queue:
                receiver_idx = queue.popleft()
                previous_fill = donor.fill
                while donor.fill and _apply_best_swap(
                    underfull[receiver_idx], donor, capacity
                ):
                    improved = True
                if donor.fill < previous_fill:
                    receivers.refresh(receiver_idx)
                    queue = deque(receivers.after(receiver_idx, donor))
        bins = [b for b in bins if b.fill]
    return [b.sizes for b in bins]


def _apply_best_swap(receiver: Bin, donor: Bin, capacity: int) -> bool:
    """Apply the improving move, 1-for-1 or 2-for-1 swap that fills the receiver most. Return False if none exists."""
    gap = capacity - receiver.fill
    # Transferring d changes the sum of squared fills by 2d(receiver - donor + d), which must be positive.
    best_delta = max(donor.fill - receiver.fill, 0)
    best_swap = None
    for out_count, in_count in _SWAP_SIZES:
        if best_delta >= gap:
            break
        in_totals, items_by_total = donor.offers(in_count)
        for out_total, outgoing in receiver.offers(out_count)[1].items():
            idx = bisect_right(in_totals, out_total + gap)
            if idx and in_totals[idx - 1] - out_total > best_delta:
                best_delta = in_totals[idx - 1] - out_total
                best_swap = (outgoing, items_by_total[in_totals[idx - 1]])
    if best_swap:
        receiver.trade(*best_swap)
        donor.trade(*reversed(best_swap))
    return best_swap is not None
