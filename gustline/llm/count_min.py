"""A count-min sketch, stored as a DataFrame, for finding candidate duplicate keys.

Each key hashes to one counter in each of two rows. Its estimated count is the minimum of the two,
which never underestimates the true count (Cormode and Muthukrishnan, 2005). Both counters are in
the same 64-counter block, so a lookup takes a single join. Counters saturate at 2, which is enough
to detect duplicates.

The sketch width scales with the input. Each partition builds sparse partial sketches of its keys,
and these are merged per shard, so no process holds the full sketch in memory.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.columns import all_of
from gustline.llm.batches import Columns, coalesce_batches, map_stream
from gustline.llm.words import to_binary_array

_DEPTH = 2
_COLUMN_BITS = 5
_ROW_WIDTH = 2**_COLUMN_BITS
_BLOCK_COUNTERS = _DEPTH * _ROW_WIDTH

_MAX_BLOCKS_PER_SHARD = 2**19
_KEYS_PER_PARTIAL_SKETCH = 2**19


@dataclass(frozen=True)
class CountMinSketch:
    """``blocks`` maps each ``block`` id to ``bits``, a bitmask of its counters that reached 2."""

    blocks: DataFrame
    n_blocks: int

    def maybe_repeated(self, df: DataFrame, key: str) -> DataFrame:
        """Return rows with an estimated key count of 2: all duplicates, plus false positives."""
        block, col_hash = _hash_to_block(df[key], self.n_blocks)
        counters = (
            row * _ROW_WIDTH
            + F.shiftright(col_hash, row * _COLUMN_BITS).bitwiseAND(_ROW_WIDTH - 1)
            for row in range(_DEPTH)
        )
        is_saturated = all_of(
            F.getbit(self.blocks["bits"], counter) == 1 for counter in counters
        )
        return df.join(
            self.blocks, (block == self.blocks["block"]) & is_saturated, "semi"
        )


def _hash_to_block(key: Column, n_blocks: int) -> tuple[Column, Column]:
    """Return a key's block id and a hash whose low bits select its column in each sketch row."""
    return F.pmod(F.xxhash64(key), F.lit(n_blocks)), F.hash(key)


def build_sketch(df: DataFrame, key: str, keys_per_block: int = 2) -> CountMinSketch:
    """Build a sketch of the ``key`` column. The default false positive rate is about 1 in 150."""
    n_blocks = df.count() // keys_per_block + 1
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = max(4 * n_partitions, n_blocks // _MAX_BLOCKS_PER_SHARD + 1)
    shard_size = (n_blocks // n_shards + 1) * _BLOCK_COUNTERS

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield each shard's nonzero counter indices, listing saturated counters twice."""
        for table in coalesce_batches(batches, _KEYS_PER_PARTIAL_SKETCH):
            local_block, shard = np.divmod(table["block"].to_numpy(), n_shards)
            row = np.arange(_DEPTH)[:, None]
            column = (table["columns"].to_numpy() >> row * _COLUMN_BITS) % _ROW_WIDTH
            indices = (
                shard * shard_size
                + local_block * _BLOCK_COUNTERS
                + row * _ROW_WIDTH
                + column
            )
            distinct, counts = np.unique(indices, return_counts=True)
            shard, counters = np.divmod(
                np.repeat(distinct, np.minimum(counts, 2)), shard_size
            )
            shards, starts = np.unique(shard, return_index=True)
            bounds = 4 * np.append(starts, len(counters))
            yield {
                "shard": shards,
                "counters": to_binary_array(counters.astype(np.uint32), bounds),
            }

    def merge_sketches(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shard_size, np.uint8)
        for batch in batches:
            for sketch in batch["counters"]:
                counters = np.frombuffer(sketch.as_buffer(), np.uint32)
                np.add.at(counts, counters, np.uint8(1))
                counts[counters] = np.minimum(counts[counters], 2)
        bits = np.packbits(counts == 2, bitorder="little").view("<i8")
        nonzero = np.flatnonzero(bits)
        yield pa.record_batch(
            {"block": nonzero * n_shards + key[0].as_py(), "bits": bits[nonzero]}
        )

    block, col_hash = _hash_to_block(F.col(key), n_blocks)
    hashed = df.select(block.alias("block"), col_hash.alias("columns"))
    partials = map_stream(
        hashed, sketch_partition, "shard long, counters binary", sized_by=None
    )
    merged = partials.groupBy("shard").applyInArrow(
        merge_sketches, "block long, bits long"
    )
    return CountMinSketch(merged, n_blocks)
