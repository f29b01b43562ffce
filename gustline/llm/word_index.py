"""A reusable hash index for vocabulary lookups directly on the text buffers of many batches.

Arrow rebuilds its hash table for every lookup, which takes longer than the lookup itself.
"""

from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gustline.llm.words import flatten, mix, to_binary_array

# Words shorter than this are stored inline in the key, with their length in the last byte.
_KEY_BYTES = 16
_KEY_MASKS = (np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8) * 255).view(np.uint64)
_SLOTS_PER_WORD = 4
# Lookup batch size, chosen to fit in the CPU cache.
_WORDS_PER_BATCH = 2**14


class Spans(NamedTuple):
    """Words as start and end byte offsets into ``data``, in order of appearance."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray

    def take(self, indices: np.ndarray) -> pa.Array:
        """Return copies of the words at ``indices``, which must be ascending."""
        offsets = np.stack([self.starts[indices], self.ends[indices]], axis=1)
        with_gaps = to_binary_array(self.data, np.append(offsets, len(self.data)))
        return with_gaps.take(np.arange(0, offsets.size, 2))


def _sliding_byte_windows(data: bytes) -> np.ndarray:
    """Return a zero-padded, key-sized window at every byte offset, including the end offset."""
    return np.ndarray(
        len(data) + 1, f"V{_KEY_BYTES}", data + bytes(_KEY_BYTES), strides=1
    )


def _build_keys(
    windows: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Build a key of two uint64 values per word. Keys of short words are collision-free."""
    keys = windows[starts].view(np.uint64).reshape(-1, 2)
    keys &= _KEY_MASKS.take(sizes, 0, mode="clip")
    keys.view(np.uint8)[:, -1] = np.minimum(sizes, _KEY_BYTES)
    return keys


def _hash_to_slots(keys: np.ndarray, n_slots: int) -> np.ndarray:
    return mix(keys[:, 1], keys[:, 0] ^ (keys[:, 0] >> 32)).view(np.int64) & (
        n_slots - 1
    )


class WordIndex:
    """An exact-match index over a vocabulary of distinct words. The hash table is built lazily."""

    def __init__(self, vocabulary: pa.Array):
        self.known = vocabulary.cast(pa.large_binary())
        self.absent = len(vocabulary)
        self._long = np.flatnonzero(
            pc.binary_length(vocabulary).to_numpy() >= _KEY_BYTES
        )

    @cached_property
    def _table(self) -> tuple[np.ndarray, np.ndarray]:
        """The vocabulary keys and a linear-probing hash table of the short words."""
        data, bounds = flatten(self.known)
        keys = _build_keys(_sliding_byte_windows(data), bounds[:-1], np.diff(bounds))
        n_slots = 1 << (_SLOTS_PER_WORD * len(keys)).bit_length()
        slots = np.full(n_slots, self.absent, np.min_scalar_type(self.absent))
        pending = np.flatnonzero(np.diff(bounds) < _KEY_BYTES)
        slot_idx = _hash_to_slots(keys[pending], n_slots)
        while len(pending):
            is_free = slots[slot_idx] == self.absent
            slots[slot_idx[is_free]] = pending[is_free]
            collided = slots[slot_idx] != pending
            pending = pending[collided]
            slot_idx = (slot_idx[collided] + 1) % n_slots
        return keys, slots

    def find(self, words: Spans) -> np.ndarray:
        """Return each word's vocabulary index, or ``absent`` (the vocabulary size) if unknown."""
        word_ids = np.full(len(words.starts), self.absent)
        if not len(self.known):
            return word_ids
        windows = _sliding_byte_windows(words.data)
        sizes = words.ends - words.starts
        for start in range(0, len(word_ids), _WORDS_PER_BATCH):
            batch = slice(start, start + _WORDS_PER_BATCH)
            word_ids[batch] = self._find_short(
                _build_keys(windows, words.starts[batch], sizes[batch])
            )
        long_idx = np.flatnonzero(sizes >= _KEY_BYTES)
        matches = pc.index_in(words.take(long_idx), self.known.take(self._long))
        word_ids[long_idx] = np.append(self._long, self.absent)[
            matches.fill_null(-1).to_numpy()
        ]
        return word_ids

    def _find_short(self, keys: np.ndarray) -> np.ndarray:
        vocabulary_keys, slots = self._table

        def is_collision(candidates: np.ndarray, query_keys: np.ndarray) -> np.ndarray:
            differences = vocabulary_keys.take(candidates, 0, mode="clip") != query_keys
            return (differences.view(np.uint16).ravel() != 0) & (
                candidates != self.absent
            )

        slot_idx = _hash_to_slots(keys, len(slots))
        word_ids = slots.take(slot_idx)
        pending = np.flatnonzero(is_collision(word_ids, keys))
        while len(pending):
            slot_idx[pending] += 1
            word_ids[pending] = candidates = slots.take(slot_idx[pending], mode="wrap")
            pending = pending[is_collision(candidates, keys.take(pending, 0))]
        return word_ids
