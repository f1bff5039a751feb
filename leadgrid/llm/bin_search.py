"""Bin packing within one task: best-fit decreasing, then a local search that exchanges items between underfull bins.

A bin is represented as a list of item lengths, since items of equal length are interchangeable.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable
from heapq import heappop, heappush
from itertools import combinations

Bin = list[int]
Items = tuple[int, ...]


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Assign each item, longest first, to the fullest bin that has room for it."""
    bins, open_bins = [], []
    for length in sorted(lengths, reverse=True):
        position = bisect_left(open_bins, (length, 0))
        if position < len(open_bins):
            free_space, bin_id = open_bins.pop(position)
        else:
            free_space, bin_id = capacity, len(bins)
            bins.append([])
        bins[bin_id].append(length)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return bins


def consolidate_bins(bins: list[Bin], capacity: int) -> list[Bin]:
    """Exchange items until no bin can be filled further from an emptier one, then drop the empty bins.

    A bin receives one or two items in exchange for up to two with a smaller total length. Load only moves to the
    fuller bin, so every exchange increases the sum of squared loads, which guarantees termination.
    """
    bins = [list(items) for items in bins]
    while _run_exchange_pass(
        [items for items in bins if 0 < sum(items) < capacity], capacity
    ):
        pass
    return [items for items in bins if items]


def _run_exchange_pass(bins: list[Bin], capacity: int) -> bool:
    """Fill each bin, fullest first, from the pending bins. Return whether any item moved."""
    pending, moved = _PendingBinIndex(bins), False
    while (receiver := pending.pop_fullest()) is not None:
        while exchange := pending.best_exchange(receiver, capacity - sum(receiver)):
            outgoing, donor_id, incoming = exchange
            _move_items(outgoing, receiver, bins[donor_id])
            _move_items(incoming, bins[donor_id], receiver)
            pending.update(donor_id)
            moved = True
    return moved


def _move_items(items: Items, source: Bin, target: Bin) -> None:
    for length in items:
        source.remove(length)
        target.append(length)


def _subset_sums(items: Bin) -> dict[int, Items]:
    """Map each possible sum of one or two items to a subset with that sum."""
    lengths = sorted(set(items))
    equal_pairs = [(length, length) for length in lengths if items.count(length) > 1]
    return {
        sum(subset): subset
        for subset in (
            *equal_pairs,
            *combinations(lengths, 2),
            *combinations(lengths, 1),
        )
    }


class _PendingBinIndex:
    """Index of pending bins by load and by subset sum. A heap entry is stale once its bin's load has changed."""

    def __init__(self, bins: list[Bin]) -> None:
        self._bins = bins
        self._loads: dict[int, int] = {}
        self._fullest_first: list[tuple[int, int]] = []
        self._emptiest_first: dict[int, list[tuple[int, int, Items]]] = defaultdict(
            list
        )
        self._offered_bits = 0
        for bin_id in range(len(bins)):
            self.update(bin_id)

    def update(self, bin_id: int) -> None:
        """Index a bin's current load and subset sums."""
        load = self._loads[bin_id] = sum(self._bins[bin_id])
        heappush(self._fullest_first, (-load, bin_id))
        for total, items in _subset_sums(self._bins[bin_id]).items():
            heappush(self._emptiest_first[total], (load, bin_id, items))
            self._offered_bits |= 1 << total

    def pop_fullest(self) -> Bin | None:
        """Remove and return the fullest bin, which can then no longer be a donor."""
        while self._fullest_first:
            negative_load, bin_id = heappop(self._fullest_first)
            if self._loads.get(bin_id) == -negative_load:
                del self._loads[bin_id]
                return self._bins[bin_id]
        return None

    def best_exchange(
        self, receiver: Bin, free_space: int
    ) -> tuple[Items, int, Items] | None:
        """Find the exchange that most increases the sum of squared loads without exceeding ``free_space``.

        Return the outgoing items, the donor bin's id and the incoming items, or ``None`` if no exchange helps.
        """
        best = None
        best_gain = 0
        receiver_load = sum(receiver)
        for outgoing in [(), *_subset_sums(receiver).values()] if free_space else []:
            if candidate := self._longest_offer(sum(outgoing) + 1, free_space):
                donor_load, donor_id, incoming = candidate
                delta = sum(incoming) - sum(outgoing)
                if (gain := delta * (delta + receiver_load - donor_load)) > best_gain:
                    best = (outgoing, donor_id, incoming)
                    best_gain = gain
        return best

    def _longest_offer(
        self, min_total: int, range_size: int
    ) -> tuple[int, int, Items] | None:
        while bits_in_range := (self._offered_bits >> min_total) & (
            (1 << range_size) - 1
        ):
            total = min_total + bits_in_range.bit_length() - 1
            candidates = self._emptiest_first[total]
            while candidates and self._loads.get(candidates[0][1]) != candidates[0][0]:
                heappop(candidates)
            if candidates:
                return candidates[0]
            self._offered_bits ^= 1 << total
        return None
