"""A hierarchy of outcome classes, deep enough to give every outcome its own leaf.

Outcomes are numbered from 0 and their masses are run-length encoded. Only the runs are stored, so
the tree stays small no matter how many words occur just once or twice.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from gustline.llm.words import sizes_to_bounds

_MAX_LOOKUP_TABLE_SIZE = 2**16


class RunIndex:
    """Maps each position below ``bounds[-1]`` to its run, using two bits per position.

    A bit vector marks the start of each run, so a rank query (popcount) replaces a search.
    Small ranges use a direct lookup table instead.
    """

    def __init__(self, bounds: np.ndarray):
        starts = bounds[1:-1].astype(np.uint64)
        self._marks = np.zeros(bounds[-1] // 64 + 1, np.uint64)
        np.bitwise_or.at(self._marks, starts >> 6, 1 << (starts & 63))
        self._before = sizes_to_bounds(np.bitwise_count(self._marks))
        self._listed = None
        if bounds[-1] <= _MAX_LOOKUP_TABLE_SIZE:
            self._listed = self.of(np.arange(bounds[-1]))

    def of(self, positions: np.ndarray) -> np.ndarray:
        """Return the run index of each position. Runs must be non-empty."""
        if self._listed is not None:
            return self._listed.take(positions, mode="clip")
        word_indices = positions >> 6
        bits = self._marks.take(word_indices, mode="clip") << (~positions & 63).astype(
            np.uint64
        )
        return self._before.take(word_indices, mode="clip") + np.bitwise_count(bits)


class _Level(NamedTuple):
    """One tree level. Its classes contain its own outcomes, followed by the next level's classes."""

    depth: int
    n_outcomes: int
    n_deeper_classes: int
    # Runs of classes that share a prior, and the prior of each run.
    runs: RunIndex
    priors: np.ndarray


class LevelTargets(NamedTuple):
    """The outcomes that reach a level, with each one's class, ``priors`` row and member index."""

    passing: np.ndarray
    classes: np.ndarray
    prior_rows: np.ndarray
    members: np.ndarray
    priors: np.ndarray


def find_run_indices(starts: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the run index of each position, given the start offsets of the runs."""
    return np.searchsorted(starts, positions, "right") - 1


def _depths(masses: np.ndarray, sizes: np.ndarray, width: int) -> np.ndarray:
    """Return base-``width`` Shannon code lengths, shortened as far as Kraft's inequality allows."""
    ideal_depths = np.log((masses * sizes).sum() / masses) / np.log(width)
    for slack in np.linspace(-1, 1, 129):
        depths = np.maximum(np.ceil(ideal_depths + slack), 1).astype(np.int64)
        if (sizes * width ** (depths.max() - depths)).sum() <= width ** depths.max():
            break
    return depths


class ClassTree:
    """A tree with one leaf per outcome; ``sizes[i]`` consecutive outcomes have mass ``masses[i]``.

    Each class has at most ``width`` members, and outcomes with more mass are closer to the root.
    """

    def __init__(self, masses: np.ndarray, sizes: np.ndarray, width: int):
        self._width = width
        run_bounds = sizes_to_bounds(sizes)
        self._runs = RunIndex(run_bounds)
        self._depths = _depths(masses, sizes, width).astype(np.int8)
        self.depth = int(self._depths.max())
        # Per-run offset that converts an outcome id to its position within its level.
        self._shifts = np.zeros(len(masses), np.int64)
        self._levels: list[_Level] = []
        starts, class_masses = np.zeros((2, 0), np.int64)
        n_classes = n_deeper = 0
        for depth in range(self.depth, 0, -1):
            at_depth = self._depths == depth
            bounds = sizes_to_bounds(sizes[at_depth])
            self._shifts[at_depth] = bounds[:-1] - run_bounds[:-1][at_depth]
            edges = np.concatenate(
                [bounds[:-1], bounds[-1] + np.append(starts, n_classes)]
            )
            member_masses = np.concatenate([masses[at_depth], class_masses, [0]])
            class_edges = np.union1d(edges // width, -(-edges // width))
            starts = class_edges[:-1]
            n_classes = class_edges[-1]
            mass_matrix = member_masses[
                find_run_indices(edges, starts[:, None] * width + np.arange(width))
            ]
            class_masses = mass_matrix.sum(axis=1)
            priors = (mass_matrix / class_masses[:, None]).astype(np.float32)
            self._levels.append(
                _Level(depth, bounds[-1], n_deeper, RunIndex(class_edges), priors)
            )
            n_deeper += n_classes

    def choices(self, outcomes: np.ndarray) -> Iterator[LevelTargets]:
        """Yield the targets along each outcome's path, from the deepest level up to the root."""
        runs = self._runs.of(outcomes)
        depths = self._depths.take(runs, mode="clip")
        positions = outcomes + self._shifts.take(runs, mode="clip")
        for level, parent_level in zip(self._levels, [*self._levels[1:], None]):
            active = np.flatnonzero(depths >= level.depth)
            level_positions = positions.take(active, mode="clip")
            classes = level_positions // self._width
            members = level_positions - classes * self._width
            if parent_level:
                positions[active] = classes + parent_level.n_outcomes
            class_ids = level.n_deeper_classes + classes
            yield LevelTargets(
                active, class_ids, level.runs.of(classes), members, level.priors
            )
