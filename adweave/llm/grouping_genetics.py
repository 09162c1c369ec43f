"""One island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

Each bin is a gene. Crossover injects some well-filled bins from one parent into the other and
removes the existing bins that contain duplicate items. The displaced items are swapped with placed
items where that improves a bin's fill, and the remainder are reinserted using best fit.
"""

from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np

_UNPLACED = -1
_MAX_INJECTED = 16
_MAX_DISSOLVED = 8
_MAX_PAIRED = 24


@dataclass(frozen=True, order=True)
class Packing:
    """A candidate solution. Sorts best first: fewest ``bins``, then most concentrated free space."""

    bins: int
    evenness: float
    bin_of: np.ndarray = field(compare=False)
    fills: np.ndarray = field(compare=False)


class Island:
    """Evolves packings for items of the given ``sizes``. Deterministic for a given seed."""

    def __init__(self, sizes: np.ndarray, capacity: int, seed: Iterable[int]):
        self.sizes = np.asarray(sizes, np.int64)
        self.capacity = capacity
        self._random = np.random.default_rng(list(seed))

    def packing(self, bin_of: np.ndarray) -> Packing:
        """Build a packing from an item-to-bin assignment, renumbering the bins consecutively."""
        is_used = np.bincount(bin_of) > 0
        bin_of = (np.cumsum(is_used) - 1)[bin_of]
        fills = np.bincount(bin_of, self.sizes)
        return Packing(
            len(fills), -float(fills @ fills), bin_of, fills.astype(np.int64)
        )

    def founder(self, noise: float) -> Packing:
        """Build an initial packing by best-fit decreasing, with relative ``noise`` in the sort key."""
        bin_of = np.full(len(self.sizes), _UNPLACED)
        self._best_fit(bin_of, np.zeros(0, np.int64), self._displaced(bin_of, noise))
        return self.packing(bin_of)

    def child(self, parent: Packing, donor: Packing) -> Packing:
        """Inject donor bins into the parent, then mutate by removing some underfilled bins."""
        well_filled = np.flatnonzero(donor.fills * donor.bins >= donor.fills.sum())
        injected_bins = self._some(well_filled, _MAX_INJECTED)
        is_injected = np.isin(donor.bin_of, injected_bins)
        is_removed = np.zeros(parent.bins, bool)
        is_removed[parent.bin_of[is_injected]] = is_removed[parent.fills.argmin()] = (
            True
        )
        is_removed[
            self._some(np.flatnonzero(parent.fills < self.capacity), _MAX_DISSOLVED)
        ] = True

        bin_of = np.where(is_removed[parent.bin_of], _UNPLACED, parent.bin_of)
        bin_of[is_injected] = parent.bins + injected_bins.searchsorted(
            donor.bin_of[is_injected]
        )
        free_space = self.capacity - np.append(parent.fills, donor.fills[injected_bins])
        free_space[: parent.bins][is_removed] = 0
        self._pair_up(bin_of, free_space)
        self._trade_up(bin_of, free_space)
        self._best_fit(
            bin_of, free_space, self._displaced(bin_of, self._random.random() ** 2)
        )
        return self.packing(bin_of)

    def evolve(
        self, population: Iterable[Packing], size: int, num_children: int
    ) -> list[Packing]:
        """Evolve and return the best ``size`` distinct packings.

        Stops early once the best packing has at most one bin that is not full.
        """
        ranked = sorted(set(population))[:size]
        for _ in range(num_children):
            if (ranked[0].fills < self.capacity).sum() <= 1:
                break
            first, second, donor = self._random.integers(len(ranked), size=3)
            child = self.child(ranked[min(first, second)], ranked[donor])
            if child not in ranked:
                insort(ranked, child)
                del ranked[size:]
        return ranked

    def _some(self, bins: np.ndarray, max_count: int) -> np.ndarray:
        count = min(len(bins), self._random.integers(max_count) + 1)
        return np.sort(self._random.choice(bins, count, replace=False))

    def _displaced(self, bin_of: np.ndarray, noise: float = 0.0) -> np.ndarray:
        items = np.flatnonzero(bin_of == _UNPLACED)
        noisy_sizes = self.sizes[items] * (
            1 + noise * self._random.uniform(-1, 1, len(items))
        )
        return items[np.argsort(-noisy_sizes, kind="stable")]

    def _pair_up(self, bin_of: np.ndarray, free_space: np.ndarray) -> None:
        """Swap two of the largest unplaced items for a placed one if that fills its bin exactly."""
        placed = np.flatnonzero((bin_of != _UNPLACED) & (free_space[bin_of] > 0))
        unplaced = self._displaced(bin_of)[:_MAX_PAIRED]
        while True:
            pairs = np.array(np.triu_indices(len(unplaced), 1))
            sums = self.sizes[unplaced[pairs]].sum(axis=0)
            gaps = free_space[bin_of[placed]]
            _, pair_idx, item_idx = np.intersect1d(
                sums, self.sizes[placed] + gaps, False, True
            )
            if not len(pair_idx):
                return
            pair = pairs[:, pair_idx[-1]]
            item = placed[item_idx[-1]]
            bin_id = bin_of[item]
            placed = placed[bin_of[placed] != bin_id]
            bin_of[unplaced[pair]], bin_of[item], free_space[bin_id] = (
                bin_id,
                _UNPLACED,
                0,
            )
            unplaced = np.append(np.delete(unplaced, pair), item)

    def _trade_up(self, bin_of: np.ndarray, free_space: np.ndarray) -> None:
        """Swap each unplaced item for the smaller placed item that gives the tightest fit.

        Evicted items are queued for the same step, so the items left to place keep getting smaller.
        """
        placed = np.flatnonzero((bin_of != _UNPLACED) & (free_space[bin_of] > 0))
        bins, sizes = bin_of[placed], self.sizes[placed]
        queue = deque(self._displaced(bin_of).tolist())
        while queue:
            item = queue.popleft()
            size_delta = self.sizes[item] - sizes
            slack = free_space[bins] - size_delta
            if len(candidates := np.flatnonzero((size_delta > 0) & (slack >= 0))):
                i = candidates[slack[candidates].argmin()]
                queue.append(placed[i])
                bin_of[item], bin_of[placed[i]], free_space[bins[i]] = (
                    bins[i],
                    _UNPLACED,
                    slack[i],
                )
                placed[i], sizes[i] = item, self.sizes[item]

    def _best_fit(
        self, bin_of: np.ndarray, free_space: np.ndarray, items: np.ndarray
    ) -> None:
        """Assign each item in order to the tightest bin that fits it, opening a new bin if needed."""
        open_bins = np.flatnonzero(free_space)
        num_bins = len(free_space)
        assignments = []
        bins_by_space = sorted(zip(free_space[open_bins].tolist(), open_bins.tolist()))
        for size in self.sizes[items].tolist():
            i = bisect_left(bins_by_space, (size, 0))
            if i < len(bins_by_space):
                space, bin_id = bins_by_space.pop(i)
            else:
                space = self.capacity
                bin_id = num_bins
                num_bins = num_bins + 1
            assignments.append(bin_id)
            if space > size:
                insort(bins_by_space, (space - size, bin_id))
        bin_of[items] = assignments
