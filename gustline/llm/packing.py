"""Bin packing of pieces into training sequences, using an island-model genetic algorithm.

The search minimizes the number of sequences. Full-length pieces need no packing. The rest are hash
partitioned into shards of bounded size, each a representative sample of the whole problem. Several
islands evolve packings for each shard in parallel. After every epoch, each island's best packing
migrates to the next island in the ring, and the best overall is selected at the end. Only lengths
are shuffled between islands, never tokens.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.llm.batches import Columns, map_stream, ship_package
from gustline.llm.bin_evolution import Island
from gustline.llm.words import sizes_to_bounds
from gustline.operators.spreading import deal
from gustline.sources.scratch import stored

_POPULATION_SCHEMA = (
    "shard long, island int, lengths array<int>, packing array<int>, cost double"
)


@dataclass(frozen=True)
class EvolutionSettings:
    """Shard size and per-shard search budget for the genetic algorithm."""

    pieces_per_shard: int = 8192
    n_islands: int = 3
    n_epochs: int = 3
    population: int = 4
    children_per_epoch: int = 40
    seed: int = 0


def _make_epoch_function(
    capacity: int, settings: EvolutionSettings, epoch: int
) -> Callable[[pa.Table], pa.Table]:
    """Build a UDF that evolves an island for one epoch and copies its best packing to the next island."""
    population_size = settings.population
    int_list_type = pa.list_(pa.int32())

    def run_epoch(group: pa.Table) -> pa.Table:
        shard = group["shard"][0].as_py()
        island_id = group["island"][0].as_py()
        lengths = group["lengths"].drop_null()[0].values.to_numpy()
        rng = np.random.default_rng([settings.seed, shard, island_id, epoch])
        island = Island(lengths.astype(np.int64), capacity, rng)
        if epoch == 0:
            # Island 0 is seeded with plain best-fit decreasing, so the result is never worse.
            noise_levels = [
                0.01 * island_id,
                *np.geomspace(0.05, 2, population_size - 1),
            ]
            population = [island.founder(noise) for noise in noise_levels]
        else:
            population = sorted(
                (packing.values.to_numpy() for packing in group["packing"]), key=bytes
            )
        population = island.evolve(
            population, population_size, settings.children_per_epoch
        )
        packings = [*population, population[0]]
        target_islands = [island_id] * len(population) + [
            (island_id + 1) % settings.n_islands
        ]
        return pa.table(
            {
                "shard": [shard] * len(packings),
                "island": pa.array(target_islands, pa.int32()),
                "lengths": pa.array(
                    [lengths] + [None] * len(population), int_list_type
                ),
                "packing": pa.array(
                    [packing.astype(np.int32) for packing in packings], int_list_type
                ),
                "cost": [island.cost(packing) for packing in packings],
            }
        )

    return run_epoch


def _find_best_packings(
    shards: DataFrame, capacity: int, settings: EvolutionSettings
) -> DataFrame:
    """Return the lowest-cost ``packing`` found by any island for each shard's ``lengths``."""
    ship_package(shards.sparkSession)
    islands = F.explode(F.sequence(F.lit(0), F.lit(settings.n_islands - 1)))
    individuals = shards.select("shard", islands.alias("island"), "lengths")
    for epoch in range(settings.n_epochs):
        grouped = deal(individuals, "shard", "island").groupBy("shard", "island")
        individuals = grouped.applyInArrow(
            _make_epoch_function(capacity, settings, epoch), _POPULATION_SCHEMA
        )
    best_packing = F.min(F.struct("cost", "packing"))["packing"]
    return individuals.groupBy("shard").agg(best_packing.alias("packing"))


def _assign_placements(
    short_pieces: DataFrame, capacity: int, settings: EvolutionSettings
) -> DataFrame:
    """Assign each ``row_id`` an ``offset`` and a ``sequence_id`` (its sequence's first row id)."""
    n_shards = short_pieces.count() // settings.pieces_per_shard + 1
    pieces = F.sort_array(F.collect_list(F.struct("length", "row_id")), asc=False)
    shards = stored(
        short_pieces.groupBy(
            F.pmod(F.xxhash64("row_id"), F.lit(n_shards)).alias("shard")
        )
        .agg(pieces.alias("pieces"))
        .select("shard", F.col("pieces.length").alias("lengths"), "pieces.row_id"),
        "packing-shards",
    )

    def compute_placements(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for shard in zip(batch["row_id"], batch["lengths"], batch["packing"]):
                row_ids, lengths, bins = (values.values.to_numpy() for values in shard)
                order = np.argsort(bins, kind="stable")
                bin_starts = np.searchsorted(bins[order], bins[order])
                offsets = sizes_to_bounds(lengths[order])
                yield {
                    "row_id": row_ids[order],
                    "sequence_id": row_ids[order][bin_starts],
                    "offset": offsets[:-1] - offsets[bin_starts],
                }

    packed_shards = shards.join(
        _find_best_packings(shards, capacity, settings), "shard"
    )
    return map_stream(
        packed_shards,
        compute_placements,
        "row_id long, sequence_id long, offset long",
        "packing",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, settings: EvolutionSettings = EvolutionSettings()
) -> DataFrame:
    """Pack rows into sequences by ``length``, adding ``sequence_id`` and ``offset`` columns.

    A sequence holds at most ``capacity`` tokens, contiguous from offset 0. Each row is placed
    exactly once, and duplicates are placed independently. Existing columns with the two output names
    are overwritten. Rows whose length is null, below 1 or above the capacity get nulls in both.
    """
    length = F.col("length").try_cast("int")
    indexed = stored(
        pieces.drop("sequence_id", "offset").select(
            F.monotonically_increasing_id().alias("row_id"),
            F.when(length.between(1, capacity), length).otherwise(0).alias("length"),
            F.struct("*").alias("piece"),
        ),
        "pieces",
    )
    is_short = F.col("length").between(1, capacity - 1)
    is_full = F.col("length") == capacity
    short_pieces = indexed.filter(is_short)
    packed = short_pieces.join(
        _assign_placements(short_pieces, capacity, settings), "row_id"
    )
    full_or_invalid = indexed.filter(~is_short).withColumns(
        {"sequence_id": F.when(is_full, F.col("row_id")), "offset": F.when(is_full, 0)}
    )
    return packed.unionByName(full_or_invalid).select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per sequence, with concatenated ``ids`` and their ``segments``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "doc_id", "ids")))
    segments = F.transform("pieces", lambda piece: piece.dropFields("ids"))
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        packed_pieces.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select("sequence_id", ids.alias("ids"), segments.alias("segments"))
    )
