"""Approximate nearest neighbour search by inner product, using randomly rotated one-bit codes
(Gao and Long, "RaBitQ", 2024).

Each vector's residual from the global centroid is randomly rotated and quantized to its sign bits.
A scalar correction factor gives an unbiased estimate of any inner product, and a second scalar
bounds the error. A vector is scored exactly only if its estimate plus that bound reaches the
current k-th best exact score. Estimates are computed on the packed bits: a query is quantized to
four bits per component, and each bit plane is compared with a code using XOR and popcount.

The queries and the index are split into blocks of bounded size, and a task searches one block of
each. The index is searched in rounds of increasing size, each starting from the k-th best scores of
the previous rounds. The rows reranked and shuffled per query therefore grow only with the number of
rounds. Only the quantizer is broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gustline.llm.batches import Columns, map_rows, share
from gustline.llm.words import flatten, to_binary_array
from gustline.operators.ranking import top_k
from gustline.operators.spreading import deal
from gustline.sources.dated_table import empty_dataframe
from gustline.sources.scratch import stored

_QUERY_BITS = 4
# Step size in standard deviations. The components of a rotated query are approximately normal.
_QUANTIZATION_STEP = 0.4

_FIRST_ROUND_BLOCKS = 2
_ROUND_GROWTH_FACTOR = 8

_ESTIMATES_PER_STEP = 2**17
_COMPONENTS_PER_STEP = 2**17
_EPSILON = 1e-12
_NEIGHBOURS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class Quantizer:
    """A centroid and a rotation matrix with orthonormal rows and one column per code bit."""

    centre: np.ndarray
    rotation: np.ndarray

    def encode(self, vectors: np.ndarray) -> Columns:
        """Encode each vector as packed sign bits plus the ``scale`` and ``spread`` scalars.

        A unit query's inner product with the residual is approximately ``scale`` times that of the
        rotated query with the signs. The error has a standard deviation of at most ``spread``.
        """
        n_bits = self.rotation.shape[1]
        rotated = (vectors - self.centre) @ self.rotation
        norms = np.linalg.norm(rotated, axis=1)
        scale = norms**2 / np.maximum(np.abs(rotated).sum(axis=1), np.finfo(float).tiny)
        code_variance = np.maximum(n_bits * scale**2 - norms**2, 0) / (n_bits - 1)
        query_variance = (scale * _QUANTIZATION_STEP) ** 2 / 12
        bits = np.packbits(rotated > 0).tobytes()
        codes = to_binary_array(bits, np.arange(len(vectors) + 1) * (n_bits // 8))
        return {
            "code": codes,
            "scale": scale,
            "spread": np.sqrt(code_variance + query_variance),
        }

    def products_with_signs(
        self, unit_queries: np.ndarray, code_words: np.ndarray
    ) -> np.ndarray:
        """Compute the inner product of each rotated, quantized unit query with each code's signs.

        Row ``i`` of ``code_words`` holds the ``i``-th 64-bit word of every code.
        """
        n_bits = self.rotation.shape[1]
        max_level = 2**_QUERY_BITS - 1
        step = _QUANTIZATION_STEP / np.sqrt(n_bits)
        levels = np.clip(
            np.rint(unit_queries @ self.rotation / step + max_level / 2), 0, max_level
        ).astype(np.uint8)
        weighted_hamming = np.zeros(
            (len(unit_queries), code_words.shape[1]),
            np.min_scalar_type(max_level * n_bits),
        )
        for plane in reversed(range(_QUERY_BITS)):
            weighted_hamming *= 2
            query_words = np.packbits(levels >> plane & 1, axis=1).view(np.uint64).T
            for query_word, code_word in zip(query_words, code_words):
                weighted_hamming += np.bitwise_count(query_word[:, None] ^ code_word)
        return step * (max_level / 2 * n_bits - weighted_hamming)


@dataclass(frozen=True)
class VectorIndex:
    """Index rows of ``vec_id``, ``code``, ``scale``, ``spread`` and, for reranking, ``vector``."""

    rows: DataFrame
    n_rows: int
    quantizer: Quantizer


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return vectors.filter(
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    ).select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))


def _deduplicate_vectors(valid_vectors: DataFrame, n_dimensions: int) -> DataFrame:
    matching_vectors = valid_vectors.filter(F.size("vector") == n_dimensions)
    return matching_vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def build_index(vectors: DataFrame, min_bits: int = 256, seed: int = 0) -> VectorIndex:
    """Index each ``embedding`` by ``vec_id``, with one bit per dimension and at least ``min_bits``.

    A row is dropped if its id is null, or if its vector is null, is all zeros, has a null or
    non-finite component, or does not have the most common dimension. For duplicate ids, the
    lexicographically largest vector is kept. Other columns are ignored, and empty input produces
    an empty index.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    size_counts = valid_vectors.groupBy(F.size("vector").alias("size")).count()
    n_dimensions, _ = size_counts.orderBy(F.desc("count"), "size").first() or (1, 0)
    rows = stored(_deduplicate_vectors(valid_vectors, n_dimensions), "vectors")

    centroid = np.zeros(n_dimensions)
    for dim, mean in (
        rows.select(F.posexplode("vector")).groupBy("pos").avg("col").collect()
    ):
        centroid[dim] = mean
    n_bits = -(-max(n_dimensions, min_bits) // 64) * 64
    gaussian = np.random.default_rng(seed).standard_normal((n_bits, n_dimensions))
    quantizer = Quantizer(centroid, np.linalg.qr(gaussian).Q.T)
    quantizer_bc = share(vectors.sparkSession, quantizer)

    def encode(batch: pa.Array) -> Columns:
        return {**quantizer_bc.value.encode(_to_matrix(batch)), "vector": batch}

    schema = f"code binary, scale double, spread double, vector {dict(rows.dtypes)['vector']}"
    encoded = map_rows(rows, encode, schema, "vector", max_bytes=2**18)
    return VectorIndex(stored(encoded, "vector-index"), rows.count(), quantizer)


class IndexBlock:
    """An in-memory block of index rows, laid out for searching."""

    def __init__(self, rows: pa.Table, quantizer: Quantizer):
        self.ids = rows["vec_id"].to_numpy()
        self._quantizer = quantizer
        self._scale = rows["scale"].to_numpy()
        self._spread = rows["spread"].to_numpy()
        self._vectors = _to_matrix(rows["vector"].combine_chunks())
        codes = np.frombuffer(flatten(rows["code"].combine_chunks())[0], np.uint64)
        self._code_words = codes.reshape(len(rows), -1).T.copy()

    def scores(
        self, queries: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray
    ) -> np.ndarray:
        """Score the given (query, row) pairs exactly. Equal vectors get bit-identical scores."""
        step = max(_COMPONENTS_PER_STEP // queries.shape[1], 1)
        scores = np.empty(len(query_idx))
        for start in range(0, len(query_idx), step):
            pairs = slice(start, start + step)
            scores[pairs] = (
                queries[query_idx[pairs]] * self._vectors[row_idx[pairs]]
            ).sum(axis=1)
        return scores

    def candidates(
        self,
        queries: np.ndarray,
        k: int,
        confidence: float,
        min_scores: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return a (query, row) mask of rows that could be in the top ``k`` given the error bound.

        ``min_scores`` holds each query's k-th best score from other blocks, or NaN if it has none.
        """
        norms = np.linalg.norm(queries, axis=1)
        unit_queries = queries / norms[:, None]
        upper_bounds = (
            self._quantizer.products_with_signs(unit_queries, self._code_words)
            * self._scale
        )
        upper_bounds += confidence * self._spread
        kth_best = (
            np.full(len(unit_queries), np.nan)
            if min_scores is None
            else min_scores / norms
        )

        # Seed any missing minimum score from the rows with the highest upper bounds.
        unseeded = np.flatnonzero(np.isnan(kth_best))
        n_seeds = min(2 * k, len(self.ids))
        seeds = np.argpartition(upper_bounds[unseeded], -n_seeds)[:, -n_seeds:]
        seed_scores = self.scores(
            unit_queries, np.repeat(unseeded, n_seeds), seeds.ravel()
        ).reshape(seeds.shape)
        kth_best[unseeded] = np.sort(seed_scores)[:, -min(k, n_seeds)]

        thresholds = (
            kth_best
            - unit_queries @ self._quantizer.centre
            - _EPSILON * np.abs(kth_best)
        )
        is_candidate = upper_bounds >= thresholds[:, None]
        is_candidate[unseeded[:, None], seeds] = True
        return is_candidate

    def search(
        self, queries: pa.RecordBatch, k: int, exclude_own: bool, confidence: float
    ) -> pa.RecordBatch:
        """Return each query's top ``k`` rows in this block that score at least its ``floor``."""
        query_ids = queries["vec_id"].to_numpy()
        vectors = _to_matrix(queries["vector"])
        min_scores = queries["floor"].fill_null(np.nan).to_numpy()
        query_idx, row_idx = np.nonzero(
            self.candidates(vectors, k + exclude_own, confidence, min_scores)
        )
        scores = self.scores(vectors, query_idx, row_idx)
        ids = self.ids[row_idx]
        mask = ~(scores < min_scores[query_idx]) & ~(
            exclude_own & (ids == query_ids[query_idx])
        )
        query_idx = query_idx[mask]
        scores = scores[mask]
        ids = ids[mask]
        order = np.lexsort((ids, -scores, query_idx))
        top_idx = order[
            np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k
        ]
        columns = [query_ids[query_idx[top_idx]], ids[top_idx], scores[top_idx]]
        return pa.record_batch(columns, schema=_NEIGHBOURS_SCHEMA)


def _block(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks))


def _explode_block_ids(blocks: range) -> Column:
    return F.explode(F.sequence(F.lit(blocks[0]), F.lit(blocks[-1]).cast("long")))


def _group_by_tile(
    df: DataFrame, query_block: Column, index_block: Column
) -> GroupedData:
    tile = {"query_block": query_block, "index_block": index_block}
    return deal(df.withColumns(tile), *tile).groupBy(*tile)


def _iter_search_rounds(n_blocks: int) -> Iterator[range]:
    start, stop = 0, _FIRST_ROUND_BLOCKS
    while start < n_blocks:
        yield range(start, min(stop, n_blocks))
        start, stop = stop, stop * _ROUND_GROWTH_FACTOR


def find_nearest_vectors(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    exclude_own: bool = True,
    confidence: float = 2.5,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and exact ``score`` of the top ``k`` hits per query.

    Queries are validated and deduplicated as in :func:`build_index`, and must match the index's
    dimension. Ties go to the smaller id. A query returns fewer than ``k`` rows only if there are
    fewer candidates, so an empty index returns none. ``exclude_own`` excludes the query's own id.
    The error bound is ``confidence`` standard deviations wide.
    """
    spark = queries.sparkSession
    valid_queries = stored(
        _deduplicate_vectors(
            _filter_valid_vectors(queries), len(index.quantizer.centre)
        ),
        "queries",
    )
    n_queries = valid_queries.count()
    n_index_blocks = index.n_rows // block_rows + 1
    quantizer_bc = share(spark, index.quantizer)
    n_cores = spark.sparkContext.defaultParallelism

    def search_tile(query_rows: pa.Table, index_rows: pa.Table) -> pa.Table:
        if not len(query_rows) or not len(index_rows):
            return _NEIGHBOURS_SCHEMA.empty_table()
        block = IndexBlock(index_rows, quantizer_bc.value)
        batches = query_rows.combine_chunks().to_batches(
            _ESTIMATES_PER_STEP // len(index_rows) + 1
        )
        return pa.Table.from_batches(
            block.search(batch, k, exclude_own, confidence) for batch in batches
        )

    def search_round(block_ids: range, neighbours: DataFrame) -> DataFrame:
        # Query blocks may be made smaller to use all cores: results do not depend on the split.
        n_query_blocks = max(n_queries // block_rows, n_cores // len(block_ids)) + 1
        min_scores = (
            neighbours.filter(F.col("rank") == k)
            .select("query_id", "score")
            .toDF("vec_id", "floor")
        )
        round_queries = valid_queries.join(min_scores, "vec_id", "left")
        rows = index.rows.filter(
            _block(n_index_blocks).between(block_ids[0], block_ids[-1])
        )
        candidates = (
            _group_by_tile(
                round_queries, _block(n_query_blocks), _explode_block_ids(block_ids)
            )
            .cogroup(
                _group_by_tile(
                    rows,
                    _explode_block_ids(range(n_query_blocks)),
                    _block(n_index_blocks),
                )
            )
            .applyInArrow(search_tile, from_arrow_schema(_NEIGHBOURS_SCHEMA))
        )
        return stored(
            _rank_top_k(candidates.unionByName(neighbours.drop("rank")), k),
            "neighbours",
        )

    neighbours = _rank_top_k(
        empty_dataframe(spark, from_arrow_schema(_NEIGHBOURS_SCHEMA)), k
    )
    for block_ids in _iter_search_rounds(n_index_blocks):
        neighbours = search_round(block_ids, neighbours)
    return neighbours


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    ranked = top_k(candidates, [F.desc("score"), "vec_id"], k, ["query_id"])
    return ranked.withColumnRenamed("position", "rank")
