"""Text encoding with a per-chunk token id cache, since most chunks have been seen before."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gustline.llm.words import TokenizedTexts, flatten

TOKEN_ID_DTYPE = np.dtype("<i4")

# Every batch is compared with the whole cache, so batches should not be much smaller than this.
CACHED_BATCH_BYTES = 3 * 2**20

_BYTES_PER_ENTRY = 16


class ChunkCache:
    """Cache of token ids by chunk. Above ``max_bytes``, evicts entries with little recent use."""

    def __init__(self, max_bytes: int = 32 * 2**20):
        self._max_bytes = max_bytes
        self._chunks = self._ids = pa.array([], pa.large_binary())
        self._uses = np.zeros(0, np.float32)

    def encode(
        self, chunks: TokenizedTexts, encode_misses: Callable[[pa.Array], pa.Array]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets between the texts.

        ``encode_misses`` returns each uncached chunk's ids as the bytes of a ``TOKEN_ID_DTYPE`` array.
        """
        batch_indices = (
            pc.index_in(self._chunks, chunks.distinct).fill_null(-1).to_numpy()
        )
        hit_slots = np.flatnonzero(batch_indices >= 0)
        slots = np.full(len(chunks.distinct), -1)
        slots[batch_indices[hit_slots]] = hit_slots

        misses = chunks.distinct.filter(slots < 0)
        slots[slots < 0] = len(self._chunks) + np.arange(len(misses))
        self._ids = pa.concat_arrays([self._ids, encode_misses(misses)])
        self._chunks = pa.concat_arrays([self._chunks, misses])
        self._uses = np.pad(self._uses, (0, len(misses)))
        self._uses[slots] += 1

        data, bounds = flatten(self._ids.take(slots).take(chunks.codes))
        if self._chunks.nbytes + self._ids.nbytes > self._max_bytes:
            self._forget()
        return (
            np.frombuffer(data, TOKEN_ID_DTYPE),
            bounds[chunks.bounds] // TOKEN_ID_DTYPE.itemsize,
        )

    def _forget(self) -> None:
        sizes = pc.add(
            pc.binary_length(self._chunks), pc.binary_length(self._ids)
        ).to_numpy()
        sizes = sizes + _BYTES_PER_ENTRY
        order = np.argsort(-self._uses / sizes)
        retained_slots = np.sort(
            order[np.cumsum(sizes[order]) <= 0.75 * self._max_bytes]
        )
        self._chunks, self._ids = self._chunks.take(retained_slots), self._ids.take(
            retained_slots
        )
        self._uses = 0.75 * self._uses[retained_slots]
