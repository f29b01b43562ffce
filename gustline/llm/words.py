"""Tokenize batches of texts into flat word arrays, and hash sliding windows of words.

Texts are processed as UTF-8 bytes, and null texts are treated as empty.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Odd multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + sizes[i])``."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def window_coverage_mask(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by windows at ``starts``."""
    window_ends = np.zeros(size, np.int64)
    window_ends[starts] = starts + width
    return np.maximum.accumulate(window_ends) > np.arange(size)


def flatten(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and the value offsets."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return bytes(memoryview(data)[bounds[0] : bounds[-1]]), bounds - bounds[0]


def to_binary_array(data: bytes | np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a data buffer and value offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def isin_bytes(data: bytes, byte_set: bytes) -> np.ndarray:
    """Return a mask marking the bytes of ``data`` that are in ``byte_set``."""
    return np.frombuffer(
        data.translate(bytes(code in byte_set for code in range(256))), bool
    )


def find_word_spans(
    data: bytes, text_bounds: np.ndarray, separators: bytes = WHITESPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end byte offsets of each word in flattened texts."""
    is_sep = isin_bytes(data, separators)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = is_sep[:-1] | is_sep[1:]
    is_boundary[text_bounds] = True
    return (
        np.flatnonzero(is_boundary[:-1] & ~is_sep),
        np.flatnonzero(is_boundary[1:] & ~is_sep) + 1,
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words, where text ``i`` is ``distinct[codes[bounds[i]:bounds[i + 1]]]``.

    Expensive per-word values are computed once over ``distinct`` and gathered using ``codes``.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
    ) -> TokenizedTexts:
        """Split texts on separator bytes. ``lower`` lowercases ASCII letters only."""
        data, text_bounds = flatten(texts)
        starts, ends = find_word_spans(data, text_bounds, separators)
        word_bytes = (data.lower() if lower else data).translate(None, separators)
        return cls._of(
            to_binary_array(word_bytes, sizes_to_bounds(ends - starts)),
            starts,
            text_bounds,
        )

    @classmethod
    def cut(
        cls, data: bytes, text_bounds: np.ndarray, split_after: np.ndarray
    ) -> TokenizedTexts:
        """Split flattened texts after each byte marked in ``split_after``, preserving all bytes."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1 : len(split_after) + 1] = split_after
        is_boundary[text_bounds] = True
        offsets = np.flatnonzero(is_boundary)
        return cls._of(to_binary_array(data, offsets), offsets[:-1], text_bounds)

    @classmethod
    def _of(
        cls, words: pa.Array, starts: np.ndarray, text_bounds: np.ndarray
    ) -> TokenizedTexts:
        encoded = words.dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.int64)
        return cls(encoded.dictionary, codes, np.searchsorted(starts, text_bounds))

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def places(self) -> np.ndarray:
        """The zero-based position of each word in its text."""
        return np.arange(len(self.codes)) - self.bounds[self.owners]

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word. Unlike dictionary codes, hashes are stable across batches."""
        return hash_values(self.distinct)[self.codes]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum integer or boolean per-word values for each text."""
        return np.diff(sizes_to_bounds(word_values)[self.bounds])

    def of_texts(self, mask: np.ndarray) -> TokenizedTexts:
        """Return the texts selected by a boolean mask."""
        codes = self.codes[np.repeat(mask, self.counts)]
        return TokenizedTexts(self.distinct, codes, sizes_to_bounds(self.counts[mask]))


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each binary value."""
    byte_strings = values.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, byte_strings), np.uint64, len(values))


def premix(left: np.ndarray) -> np.ndarray:
    """Compute the first stage of :func:`mix`, which depends only on ``left``."""
    state = left * _GOLDEN_GAMMA
    state ^= state >> 29
    return state


def mix_in_place(state: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Apply the second stage of :func:`mix` to a premixed ``state``, in place."""
    state += right
    state *= _MIX_MULTIPLIER
    state ^= state >> 32
    return state


def mix(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Combine two unsigned 64-bit integers into an order-dependent hash."""
    return mix_in_place(premix(left), right)


def reduce_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray] = mix,
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values in O(log width) steps.

    The two halves of a window may overlap, so this works for hashes and minima but not sums.
    """
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values
