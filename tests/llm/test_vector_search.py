import numpy as np
import pyarrow as pa
import pytest

from gustline.llm import queries
from gustline.llm.vector_search import IndexBlock, build_index, find_nearest_vectors
from tests.llm.support import sorted_rows, with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def table(spark, matrix):
    vectors = pa.array(list(matrix.astype(np.float32)))
    return spark.createDataFrame(
        pa.table({"vec_id": range(len(matrix)), "embedding": vectors})
    )


def recall_at_k(results, matrix, query_ids, k):
    """Return recall@k against exact search, also asserting that scores and ranks are correct."""
    matrix = matrix.astype(np.float32).astype(float)
    hits = 0
    for query_id in query_ids:
        scores = matrix @ matrix[query_id]
        scores[query_id] = -np.inf
        neighbours = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: row.rank,
        )
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        assert [row.score for row in neighbours] == pytest.approx(
            scores[[row.vec_id for row in neighbours]]
        )
        hits += len({row.vec_id for row in neighbours} & set(np.argsort(-scores)[:k]))
    return hits / k / len(query_ids)


def test_recall_on_sample_data(spark, samples):
    rows = (
        spark.read.parquet(f"{samples}/sf0.1/embeddings.parquet")
        .orderBy("vec_id")
        .collect()
    )
    results = queries.nearest_embeddings(spark, f"{samples}/sf0.1").collect()
    matrix = np.array([row.embedding for row in rows])
    assert len(results) == 20 * len(rows[::20])
    assert recall_at_k(results, matrix, range(0, len(rows), 20), 20) >= 0.99


def test_recall_across_blocks_with_varying_norms_and_nonzero_mean(spark):
    rng = np.random.default_rng(0)
    matrix = rng.standard_normal((3000, 40)) * rng.lognormal(0, 0.5, (3000, 1)) + 2
    vectors_df = table(spark, matrix)
    neighbours_df = find_nearest_vectors(
        build_index(vectors_df), vectors_df.filter("vec_id < 500"), 5, block_rows=400
    )
    assert recall_at_k(neighbours_df.collect(), matrix, range(500), 5) >= 0.99


def test_error_bound_prunes_most_vectors_before_exact_scoring(spark):
    matrix = np.random.default_rng(1).standard_normal((5000, 64))
    index = build_index(table(spark, matrix))
    rows = index.rows.toArrow()
    assert {len(code) for code in rows["code"].to_pylist()} == {32}
    assert (
        IndexBlock(rows, index.quantizer).candidates(matrix[:50], 10, 2.5).mean() < 0.05
    )


def test_quantized_estimates_are_unbiased_and_within_error_bounds(spark):
    rng = np.random.default_rng(3)
    index = build_index(table(spark, rng.standard_normal((500, 300)) + 1))
    rows = index.rows.toArrow()
    quantizer = index.quantizer
    unit_vectors = np.linalg.qr(rng.standard_normal((300, 40))).Q.T
    codes = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint64).reshape(
        500, -1
    )
    estimates = (
        quantizer.products_with_signs(unit_vectors, codes.T) * rows["scale"].to_numpy()
    )
    exact_products = (
        unit_vectors @ (np.array(rows["vector"].to_pylist()) - quantizer.centre).T
    )
    z_scores = (estimates - exact_products) / rows["spread"].to_numpy()
    assert abs(z_scores.mean()) < 0.03 and 0.9 < z_scores.std() < 1.05


def test_ties_between_duplicate_vectors_break_by_lowest_id(spark):
    matrix = np.random.default_rng(2).standard_normal((900, 16))
    matrix[::3] = 3 * matrix[0]
    vectors_df = table(spark, matrix)
    neighbours_df = find_nearest_vectors(
        build_index(vectors_df), vectors_df.filter("vec_id = 3"), 4, block_rows=300
    )
    assert [row.vec_id for row in neighbours_df.orderBy("rank").collect()] == [
        0,
        6,
        9,
        12,
    ]


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [np.nan, 1.0],
        [-np.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 2.0]),
        (2, [2.0, 2.0]),
        (3, [-1.0, 0.5]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = spark.createDataFrame(
        [*rows, *enumerate(invalid_vectors, 10)], VECTORS_SCHEMA
    )
    vectors_df = with_conflicting_columns(vectors_df, "vector", "code", "score", "rank")
    assert sorted_rows(find_nearest_vectors(build_index(vectors_df), vectors_df)) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, -1.0),
        (2, 1, 1, 2.0),
        (2, 2, 3, -1.0),
        (3, 1, 1, -1.0),
        (3, 2, 2, -1.0),
    ]


def test_empty_and_single_row_inputs(spark):
    empty_df, single_row_df = (
        spark.createDataFrame(rows, VECTORS_SCHEMA) for rows in ([], [(1, [2.0])])
    )
    assert find_nearest_vectors(build_index(empty_df), single_row_df).count() == 0
    index = build_index(single_row_df)
    assert (
        find_nearest_vectors(index, empty_df).count()
        == find_nearest_vectors(index, single_row_df).count()
        == 0
    )
    assert sorted_rows(
        find_nearest_vectors(index, single_row_df, exclude_own=False)
    ) == [(1, 1, 1, 4.0)]
