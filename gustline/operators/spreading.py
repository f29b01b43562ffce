"""Partitioning, salting and join helpers for data skew that Spark does not handle on its own."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.clock import DAY_S, bucket_index
from gustline.functions.columns import ColumnOrName, bit_mask, sum_of
from gustline.sources.task_sizes import get_shuffle_partition_count

# Per-station lookup tables grow with the fleet, so they are only broadcast up to this size.
BROADCAST_LIMIT_BYTES = 32 * 2**20
_ROW_OVERHEAD_BYTES = 64
_NUMERIC_FIELD_BYTES = 8

_NUM_SALT_BUCKETS = 256
_CHUNK_SIZE = 1024

# Maximum number of 64-bit words in the ``likely_in`` Bloom filter, regardless of key count.
_BLOOM_FILTER_WORDS = 2**20


def salt(column: ColumnOrName) -> Column:
    """Return a hash-based salt bucket that is deterministic across task retries."""
    return F.pmod(F.xxhash64(column), F.lit(_NUM_SALT_BUCKETS))


def hour_bucket() -> Column:
    """Return the 32-day bucket index used to split a station's hourly rows."""
    return bucket_index(F.unix_seconds("hour"), 32 * DAY_S)


def deal(rows: DataFrame, *keys: ColumnOrName, n_rows: int = 0) -> DataFrame:
    """Repartition by ``keys`` to the configured partition count, or more if ``n_rows`` requires.

    Adaptive query execution coalesces small partitions. Use this for rows that are far more
    expensive to process than their size suggests.
    """
    return rows.repartition(
        get_shuffle_partition_count(rows.sparkSession, n_rows), *keys
    )


def join_for_window(
    rows: DataFrame, summaries: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Shuffle hash join rows to one summary per key, ahead of a window on the same keys.

    The window shuffles and sorts anyway, so a broadcast or sort-merge join would gain nothing.
    """
    return rows.join(summaries.hint("shuffle_hash"), list(on))


def _apply_bloom_filter(
    rows: DataFrame, wanted: DataFrame, key: Sequence[ColumnOrName], how: str
) -> DataFrame:
    key_hash = F.xxhash64(*key)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_BLOOM_FILTER_WORDS))
    mask = bit_mask(key_hash)
    bloom_filter = wanted.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    is_set = (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(mask) != 0)
    return rows.join(F.broadcast(bloom_filter), is_set, how)


def likely_in(rows: DataFrame, wanted: DataFrame, *key: ColumnOrName) -> DataFrame:
    """Return rows whose key is in ``wanted``, plus false positives, without shuffling ``rows``.

    Each key sets one bit in a broadcast Bloom filter of bounded size. With a million keys, the
    false positive rate is about 1 in 70; more keys raise it but never cause false negatives.
    """
    return _apply_bloom_filter(rows, wanted, key, "semi")


def bloom_anti_join(
    rows: DataFrame, wanted: DataFrame, *key: ColumnOrName
) -> DataFrame:
    """Return the exact complement of :func:`likely_in`, also without shuffling ``rows``."""
    return _apply_bloom_filter(rows, wanted, key, "anti")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    salt_col: Column,
    how: str = "inner",
    keys: Sequence[str] = ("station_id",),
) -> DataFrame:
    """Join rows to a lookup table with a few rows per key, salting the join key to avoid skew.

    ``salt_col``, such as the day, splits each key's rows into buckets. The lookup is replicated for
    each existing bucket and joined on key and salt, so a key's parallelism scales with its rows.
    """
    salted = rows.withColumn("_part", salt_col)
    replicated = salted.select(*keys, "_part").distinct().join(lookup, list(keys))
    return salted.join(replicated, [*keys, "_part"], how).drop("_part")


def join_station_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    salt_col: Column,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Left-join rows to a lookup table with one row per station.

    The lookup's size is estimated first. If it is too large to broadcast, the join is salted with
    ``salt_col``, such as the day. Either way, a high-volume station is spread across many tasks.
    """
    field_sizes = (
        (
            F.coalesce(F.octet_length(name), F.lit(0))
            if dtype == "string"
            else F.lit(_NUMERIC_FIELD_BYTES)
        )
        for name, dtype in lookup.dtypes
    )
    size_bytes = (
        lookup.agg(F.sum(sum_of(field_sizes) + _ROW_OVERHEAD_BYTES)).first()[0] or 0
    )
    if size_bytes <= broadcast_limit:
        return rows.join(F.broadcast(lookup), "station_id", "left")
    return salted_join(rows, lookup, salt_col, "left")


def explode_range(
    rows: DataFrame, output_col: str, first: Column, last: Column
) -> DataFrame:
    """Explode each station row into one row per integer from ``first`` to ``last``, inclusive.

    One bad timestamp can make a range span decades, so ranges are split into chunks and
    repartitioned before they are fully exploded.
    """
    chunks = rows.filter(first <= last).withColumn(
        "_chunk", F.explode(F.sequence(first, last, F.lit(_CHUNK_SIZE)))
    )
    chunk_values = F.sequence(
        "_chunk", F.least(F.col("_chunk") + _CHUNK_SIZE - 1, last)
    )
    return (
        deal(chunks, "station_id", "_chunk")
        .withColumn(output_col, F.explode(chunk_values))
        .drop("_chunk")
    )
