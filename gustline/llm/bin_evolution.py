"""One island of a grouping genetic algorithm for bin packing (Falkenauer, "A Hybrid Grouping
Genetic Algorithm for Bin Packing", 1996).

A packing maps each item to a bin index, numbered consecutively from 0. Each gene is a whole bin.
Items are sorted by decreasing length.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

_UNPLACED = -1
_BINS_PER_CROSSOVER = 4
_BINS_PER_MUTATION = 8
_MEAN_ORDER_NOISE = 0.7


@dataclass(frozen=True)
class Island:
    """Genetic operators for one island, given its item lengths, bin capacity and own RNG."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def loads(self, packing: np.ndarray) -> np.ndarray:
        """Return the total item length in each bin."""
        return np.bincount(packing + 1, self.lengths)[1:].astype(np.int64)

    def cost(self, packing: np.ndarray) -> float:
        """Return the bin count minus a fraction that rewards concentrating free space in few bins."""
        fill_ratios = self.loads(packing) / self.capacity
        return len(fill_ratios) - float(np.mean(fill_ratios**2))

    def founder(self, disorder: float) -> np.ndarray:
        """Create an initial packing with randomised best-fit decreasing.

        For sorting, each length is perturbed by a relative amount of up to ``disorder``.
        """
        return self._best_fit(np.full(len(self.lengths), _UNPLACED), disorder)

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Create a child by injecting some of the donor's well-filled bins into the receiver.

        Donor bins are favoured when they are fuller than the bins their items currently occupy.
        Receiver bins holding duplicates of those items are removed, as are a few of the emptiest
        bins as a mutation. Displaced items are reinserted by best fit.
        """
        receiver_loads = self.loads(receiver)
        donor_loads = self.loads(donor)
        gain = np.bincount(
            donor, (donor_loads[donor] - receiver_loads[receiver]) * self.lengths
        )
        injected_items = self._draw(
            np.maximum(gain, 0) + 1, donor_loads, _BINS_PER_CROSSOVER
        )[donor]
        removed_bins = self._draw(
            self.capacity - receiver_loads + 1,
            self.capacity - receiver_loads,
            _BINS_PER_MUTATION,
        )
        removed_bins[receiver[injected_items]] = True
        child = np.where(removed_bins[receiver], _UNPLACED, receiver)
        child[injected_items] = len(receiver_loads) + donor[injected_items]
        return self._best_fit(
            child, disorder=self.random.exponential(_MEAN_ORDER_NOISE)
        )

    def evolve(
        self, population: list[np.ndarray], size: int, n_children: int
    ) -> list[np.ndarray]:
        """Breed ``n_children`` and return the best ``size`` packings, best first (elitist selection)."""
        ranked = sorted(
            ((self.cost(packing), packing) for packing in population),
            key=lambda entry: entry[0],
        )
        for _ in range(n_children):
            # Sample two parents at random and use the fitter one as the receiver.
            receiver_idx, donor_idx = sorted(self.random.integers(len(ranked), size=2))
            child = self.crossover(ranked[receiver_idx][1], ranked[donor_idx][1])
            cost = self.cost(child)
            if all(cost != existing_cost for existing_cost, _ in ranked):
                insort(ranked, (cost, child), key=lambda entry: entry[0])
                del ranked[size:]
        return [packing for _, packing in ranked[:size]]

    def _draw(self, weights: np.ndarray, sizes: np.ndarray, count: int) -> np.ndarray:
        """Return a mask of ``count`` random bins, strongly biased towards large weights and sizes."""
        scores = (
            weights
            * ((sizes + 1) / self.capacity) ** 2
            * self.random.random(len(weights))
        )
        mask = np.zeros(len(weights), bool)
        mask[np.argpartition(-scores, min(count, len(weights)) - 1)[:count]] = True
        return mask

    def _best_fit(self, packing: np.ndarray, disorder: float) -> np.ndarray:
        """Assign each unplaced item to the fullest bin it fits in, opening a new bin if needed."""
        items = np.flatnonzero(packing == _UNPLACED)
        noisy_lengths = self.lengths[items] * (
            1 + disorder * self.random.random(len(items))
        )
        items = items[np.argsort(-noisy_lengths, kind="stable")]
        loads = self.loads(packing)
        # Encode each open bin as free space * radix + bin index, so the list sorts by free space.
        n_bins = len(loads)
        radix = len(loads) + len(items)
        partial_bins = np.flatnonzero((loads > 0) & (loads < self.capacity))
        open_bins = np.sort(
            (self.capacity - loads[partial_bins]) * radix + partial_bins
        ).tolist()
        assignments = []
        for scaled_length in (self.lengths[items] * radix).tolist():
            index = bisect_left(open_bins, scaled_length)
            if index < len(open_bins):
                entry = open_bins.pop(index) - scaled_length
            else:
                entry = self.capacity * radix + n_bins - scaled_length
                n_bins = n_bins + 1
            assignments.append(entry % radix)
            if entry >= radix:
                insort(open_bins, entry)
        packing[items] = assignments
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]
