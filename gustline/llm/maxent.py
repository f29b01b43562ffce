"""Maximum-entropy next-token model with hashed features and a class-factored softmax.

An outcome is predicted level by level, from the root of a class tree down to a leaf, so each token
costs a few small softmaxes instead of one large one (Goodman, "Classes for Fast Maximum Entropy
Training", 2001). Each context feature is hashed together with a class to select a weight row,
which holds one weight per class member (Mikolov et al., "Strategies for Training Large Scale
Neural Network Language Models", 2011).
"""

from collections.abc import Iterator, Sequence
from copy import copy
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, pairwise
from math import isqrt, prod
from typing import NamedTuple, Self

import numpy as np

from gustline.llm.class_tree import LevelTargets, ClassTree
from gustline.llm.words import mix_in_place, premix

# Keeps the product of a token's factors well within the float32 range.
_MAX_LOG_ODDS = 36.0

_MIN_ROWS = 2**17
_ROWS_PER_ROOT_OF_MASS = 32

# Approximate chunk sizes for hashing and scoring, chosen to fit in the CPU cache.
_HASHED_TOKENS = 2**15
_SCORED_TOKENS = 2**10
# Small enough for BLAS to sum the odds directly; it copies larger matrices first.
_DRAWN_TOKENS = 960
# Update usage counts for this many steps at once, before the factors evict them from the cache.
_COUNTED_STEPS = 64
_CACHE_LINE_PAIR_BYTES = 128
# Roughly how many scattered rows stay in the TLB between their first and second update.
_MOVED_ROWS = 1536
_WIDENED_ROWS = 2**10

with np.errstate(invalid="ignore"):
    _ALL_HALVES = np.arange(2**16, dtype=np.uint16).view(np.float16).astype(np.float32)


@dataclass(frozen=True)
class MaxentSettings:
    """Model dimensions and training hyperparameters."""

    # Maximum number of members (outcomes or subclasses) per class.
    width: int = 32
    # Lookback distances for each feature: a bigram, a trigram and a skip bigram.
    features: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,))
    # By default, scales with the square root of the number of training tokens.
    rows_per_feature: int | None = None
    learning_rate: float = 1.5
    # Pseudo-count added to each row's usage count, to limit the influence of rare contexts.
    prior_uses: float = 50.0
    step_tokens: int = 2048

    @property
    def n_features(self) -> int:
        """Number of ``features``, plus the previous token's suffix as a backoff for rare tokens."""
        return len(self.features) + 1


class Tokens(NamedTuple):
    """Concatenated texts: each token's id, suffix id and position within its text."""

    outcomes: np.ndarray
    endings: np.ndarray
    places: np.ndarray


def half_to_float32(values: np.ndarray) -> np.ndarray:
    """Convert float16 to float32 with a lookup table, which is several times faster than a cast."""
    return _ALL_HALVES.take(values.view(np.uint16), mode="clip")


def _allocate_aligned(*shape: int) -> np.ndarray:
    """Allocate a float32 array, aligned so that each row spans as few cache lines as possible."""
    n_bytes = prod(shape) * np.dtype(np.float32).itemsize
    buffer = np.empty(n_bytes + _CACHE_LINE_PAIR_BYTES, np.uint8)
    start = -buffer.ctypes.data % _CACHE_LINE_PAIR_BYTES
    return buffer[start : start + n_bytes].view(np.float32).reshape(shape)


class Maxent:
    """Model weights and per-row training usage counts.

    ``weights`` are serialized as float16. Prediction and training use their exponentials,
    ``factors``, so a softmax needs only products. The weights are only read in slices, so a task
    does not have to hold them in memory alongside the factors.
    With all weights at zero, predicted probabilities are proportional to ``masses``.
    If ``sizes`` is given, each mass applies to that many consecutive outcomes.
    """

    def __init__(
        self,
        masses: np.ndarray,
        settings: MaxentSettings,
        sizes: np.ndarray | None = None,
    ):
        sizes = np.ones(len(masses), np.int64) if sizes is None else sizes
        scaled_rows = _ROWS_PER_ROOT_OF_MASS * isqrt(int((masses * sizes).sum()))
        self.settings = settings
        self.rows_per_feature = settings.rows_per_feature or max(_MIN_ROWS, scaled_rows)
        self._tree = ClassTree(masses, sizes, settings.width)
        self._running_sum = np.triu(
            np.ones((settings.width, settings.width), np.float32)
        )
        n_rows = settings.n_features * self.rows_per_feature
        self.weights = np.zeros((n_rows, settings.width), np.float16)
        self.uses = np.zeros(n_rows, np.int64)

    @cached_property
    def factors(self) -> np.ndarray:
        """Exponentiated weights, computed on first access and updated in place by training."""
        limit = _MAX_LOG_ODDS / self.settings.n_features
        factors = _allocate_aligned(*self.weights.shape)
        for start in range(0, len(factors), _WIDENED_ROWS):
            chunk = slice(start, start + _WIDENED_ROWS)
            np.exp(
                half_to_float32(self.weights[chunk]).clip(-limit, limit),
                out=factors[chunk],
            )
        return factors

    def trainable_copy(self) -> Self:
        """Return a copy with its own factors, initialized from ``weights``."""
        clone = copy(self)
        vars(clone).pop("factors", None)
        # An unpickled array has its own dtype instance, which misses the ``ufunc.at`` fast path.
        clone.uses = self.uses[:].astype(np.int64)
        return clone

    def log10_probabilities(self, tokens: Tokens) -> np.ndarray:
        """Return the log10 probability of each outcome given the preceding tokens."""
        probs = np.ones(len(tokens.outcomes))
        width = self.settings.width
        ones = np.ones(width, np.float32)
        row_starts = np.arange(_SCORED_TOKENS) * width
        buffer = _allocate_aligned(2, _SCORED_TOKENS, width)
        for start in range(0, len(probs), _HASHED_TOKENS):
            span = slice(start, start + _HASHED_TOKENS)
            for level, rows in self._decisions(tokens, span):
                target_odds, totals = np.empty((2, len(level.passing)), np.float32)
                for offset in range(0, len(target_odds), _SCORED_TOKENS):
                    chunk = slice(offset, offset + _SCORED_TOKENS)
                    odds = self._odds(level, rows, chunk, buffer)
                    target_odds[chunk] = odds.take(
                        row_starts[: len(odds)] + level.members[chunk]
                    )
                    totals[chunk] = odds @ ones
                probs[span][level.passing] = (
                    probs[span].take(level.passing) * target_odds / totals
                )
        return np.log10(probs)

    def learn(self, tokens: Tokens, rng: np.random.Generator) -> None:
        """Run stochastic gradient ascent on the log-likelihood, with per-row learning rate decay.

        The gradient is the observed target minus its expectation. One sample from the model is an
        unbiased estimate of the latter, so each token updates two weights per row instead of all.
        """
        width = self.settings.width
        factors = self.factors.reshape(-1)
        buffer = _allocate_aligned(2, _DRAWN_TOKENS, width)
        max_uses = int(self.uses.max()) + len(tokens.outcomes) * self._tree.depth
        self.uses = self.uses.astype(
            np.int32 if max_uses < 2**31 else np.int64, copy=False
        )
        for steps in batched(self._steps(tokens), _COUNTED_STEPS):
            gains = [self._count_uses(rows[:, step].ravel()) for _, rows, step in steps]
            for (level, rows, step), gain in zip(steps, gains):
                sampled = self._draw(level, rows, step, rng, buffer)
                row_starts = rows[:, step] * width
                target_indices = (row_starts + level.members[step]).ravel()
                sampled_indices = np.add(row_starts, sampled, out=row_starts).ravel()
                for start in range(0, len(gain), _MOVED_ROWS):
                    chunk = slice(start, start + _MOVED_ROWS)
                    np.multiply.at(factors, target_indices[chunk], gain[chunk])
                    np.divide.at(factors, sampled_indices[chunk], gain[chunk])
        limit = np.exp(_MAX_LOG_ODDS / self.settings.n_features, dtype=np.float32)
        np.clip(self.factors, 1 / limit, limit, out=self.factors)

    def _draw(
        self,
        level: LevelTargets,
        rows: np.ndarray,
        step: slice,
        rng: np.random.Generator,
        buffer: np.ndarray,
    ) -> np.ndarray:
        """Sample one class member from the model's distribution for each target in a step."""
        uniforms = rng.random(step.stop - step.start, np.float32)
        sampled = np.empty(len(uniforms), np.int64)
        for start in range(0, len(sampled), _DRAWN_TOKENS):
            end = min(start + _DRAWN_TOKENS, len(sampled))
            odds = self._odds(
                level, rows, slice(step.start + start, step.start + end), buffer
            )
            cumulative = np.matmul(odds, self._running_sum, out=buffer[1, : len(odds)])
            below_threshold = (
                cumulative <= (cumulative[:, -1] * uniforms[start:end])[:, None]
            )
            below_threshold[:, -1] = False
            below_threshold.argmin(1, sampled[start:end])
        return sampled

    def _count_uses(self, rows: np.ndarray) -> np.ndarray:
        """Increment usage counts for one step's rows and return each use's update multiplier."""
        old_counts = self.uses.take(rows, mode="clip")
        np.add.at(self.uses, rows, self.uses.dtype.type(1))
        new_counts = self.uses.take(rows, mode="clip")
        # A row shared by many tokens in one step is updated by roughly their mean gradient.
        divisor = new_counts.astype(np.float64)
        divisor += self.settings.prior_uses
        np.sqrt(divisor, out=divisor)
        divisor += np.subtract(new_counts, old_counts, out=new_counts)
        gain = np.divide(self.settings.learning_rate, divisor, out=divisor).astype(
            np.float32
        )
        return np.exp(gain, out=gain)

    def _steps(
        self, tokens: Tokens
    ) -> Iterator[tuple[LevelTargets, np.ndarray, slice]]:
        """Yield :meth:`_decisions` output with the slice for each training step and tree level."""
        step_tokens = self.settings.step_tokens
        edges = step_tokens * np.arange(max(_HASHED_TOKENS // step_tokens, 1) + 1)
        for start in range(0, len(tokens.outcomes), edges[-1]):
            decisions = list(self._decisions(tokens, slice(start, start + edges[-1])))
            bounds = [
                level.passing.searchsorted(edges).tolist() for level, _ in decisions
            ]
            for step_bounds in zip(*map(pairwise, bounds)):
                for (level, rows), (step_start, step_end) in zip(
                    decisions, step_bounds
                ):
                    if step_start < step_end:
                        yield level, rows, slice(step_start, step_end)

    def _decisions(
        self, tokens: Tokens, span: slice
    ) -> Iterator[tuple[LevelTargets, np.ndarray]]:
        """Yield the targets in ``span`` and each feature's active weight rows, per tree level."""
        context_hashes = self._histories(tokens, span)
        n_buckets = self.rows_per_feature
        feature_offsets = n_buckets * np.arange(len(context_hashes))[:, None]
        for level in self._tree.choices(tokens.outcomes[span]):
            hashes = context_hashes.take(level.passing, axis=1, mode="clip")
            mix_in_place(hashes, level.classes.view(np.uint64))
            # In NumPy, division by a constant is several times faster than modulo.
            multiples = hashes // n_buckets
            multiples *= n_buckets
            hashes -= multiples
            rows = hashes.view(np.int64)
            rows += feature_offsets
            yield level, rows

    def _histories(self, tokens: Tokens, span: slice) -> np.ndarray:
        """Return a premixed context hash for each feature and each token in ``span``."""
        positions = tokens.places[span]

        def lag(values: np.ndarray, distance: int) -> np.ndarray:
            lagged = np.zeros(len(positions), np.int64)
            start = span.start - distance
            window = values[max(start, 0) : max(start + len(positions), 0)]
            np.add(window, 1, out=lagged[len(positions) - len(window) :])
            lagged[positions < distance] = 0
            return lagged.view(np.uint64)

        def hash_features(
            values: np.ndarray, features: Sequence[Sequence[int]]
        ) -> Iterator[np.ndarray]:
            # Reuse intermediate hashes for features whose distances share a prefix.
            cache = {(): premix(np.ones(1, np.uint64))}
            for distances in map(tuple, features):
                for i, distance in enumerate(distances):
                    if (prefix := distances[: i + 1]) not in cache:
                        cache[prefix] = premix(
                            mix_in_place(lag(values, distance), cache[prefix[:-1]])
                        )
                yield np.broadcast_to(cache[distances], len(positions))

        word_hashes = hash_features(tokens.outcomes, self.settings.features)
        return np.stack([*word_hashes, *hash_features(tokens.endings, [(1,)])])

    def _odds(
        self, level: LevelTargets, rows: np.ndarray, chunk: slice, buffer: np.ndarray
    ) -> np.ndarray:
        """Compute the odds of every class member for a chunk of targets, into ``buffer[0]``."""
        first_feature, *other_features = rows[:, chunk]
        odds, factor = buffer[:, : len(first_feature)]
        # Indices are always in range; "clip" avoids the output buffering that "raise" mode needs.
        self.factors.take(first_feature, 0, odds, "clip")
        for feature_rows in other_features:
            odds *= self.factors.take(feature_rows, 0, factor, "clip")
        odds *= level.priors.take(level.prior_rows[chunk], 0, factor, "clip")
        return odds
