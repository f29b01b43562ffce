import numpy as np
import pytest
from xxhash import xxh64_intdigest

from gustline.llm import queries
from gustline.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    sorted_rows,
    write_corpus,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def fingerprint(text):
    words = split_words(text, lower=True)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_components(rows, max_distance=3):
    """Return each row's ID, fingerprint and connected component using all-pairs comparison."""
    fingerprints = np.array([fingerprint(text) for _, text in rows], np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    labels = np.array([np.inf if doc_id is None else doc_id for doc_id, _ in rows])
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, np.inf).min(axis=1), labels
    ):
        labels = new_labels
    components = [None if label == np.inf else int(label) for label in labels]
    return list(zip((doc_id for doc_id, _ in rows), fingerprints.tolist(), components))


def generate_near_duplicates(seed, count):
    words = generate_text(seed, 160).split()
    return [
        " ".join([*words[: n % 160], f"edit{n}", *words[n % 160 + 1 :]])
        for n in range(count)
    ]


ROWS = [
    *enumerate(
        [
            *generate_near_duplicates(1, 250),
            *generate_near_duplicates(2, 30),
            *EDGE_CASE_TEXTS,
            generate_text(3, 20_000),
        ]
    ),
    *[(500, "Same  WORDS here")] * 3,
    (499, "same words\nhere"),
    (None, "same words here"),
    (None, "no id at all"),
]


@pytest.mark.parametrize(
    "max_distance, n_blocks, max_bucket", [(3, 4, 40), (0, 1, 9), (5, 7, 999)]
)
def test_blocking_matches_brute_force_with_oversized_buckets(
    spark, max_distance, n_blocks, max_bucket
):
    docs = with_conflicting_columns(
        documents(spark, ROWS), "fingerprint", "root", "component_id"
    )
    groups = find_near_duplicate_groups(
        docs, 3, max_distance, n_blocks, max_bucket
    ).collect()
    actual = [
        (doc_id, simhash % 2**64, component_id)
        for doc_id, simhash, component_id in groups
    ]
    assert sorted_rows(actual) == sorted_rows(
        brute_force_components(ROWS, max_distance)
    )


def test_near_duplicates_query_matches_brute_force(spark, tmp_path):
    expected = [
        (doc_id, f"{simhash:016x}", component_id)
        for doc_id, simhash, component_id in brute_force_components(ROWS)
    ]
    data_dir = write_corpus(tmp_path, documents=documents(spark, ROWS))
    assert sorted_rows(queries.near_duplicates(spark, data_dir)) == sorted_rows(
        expected
    )
    assert (
        len({simhash for _, simhash, component_id in expected if component_id == 0})
        > 20
    )


def test_dedup_keeps_one_unmodified_row_per_group(spark):
    docs = with_conflicting_columns(documents(spark, ROWS), "identity", "row", "copy")
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.schema.simpleString() == docs.schema.simpleString()
    rows = deduped_df.collect()
    assert set(rows) <= set(docs.collect())
    assert sorted_rows((row.doc_id,) for row in rows) == sorted_rows(
        {row[2:] for row in brute_force_components(ROWS)}
    )


def test_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
    assert drop_near_duplicates(documents(spark, [])).count() == 0
