import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from gustline.llm import queries
from gustline.llm.count_min import build_sketch
from gustline.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    sorted_rows,
    write_corpus,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def brute_force_dedup(rows, width):
    """Yield each row's ID, its original words and the words left after deduplication."""

    def sliding_windows(words):
        return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]

    min_doc_ids = {}
    for doc_id, text in rows:
        for window in sliding_windows(split_words(text)) if doc_id is not None else []:
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        for i, window in enumerate(
            sliding_windows(words) if doc_id is not None else []
        ):
            if min_doc_ids[window] < doc_id:
                removed_positions.update(range(i, i + width))
        yield doc_id, words, [
            word for i, word in enumerate(words) if i not in removed_positions
        ]


@pytest.mark.parametrize("width, keys_per_block", [(1, 4), (7, 4), (9, 10_000)])
def test_matches_brute_force_regardless_of_sketch_load(spark, width, keys_per_block):
    rng = random.Random(width)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(90))) for _ in range(80)]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS], -5),
        (3, texts[8]),
        (3, texts[1]),
        (None, texts[2]),
    ]
    docs = documents(spark, rows, 5)
    deduped_rows = remove_repeated_passages(
        docs, width, keys_per_block=keys_per_block
    ).collect()
    assert sorted_rows(
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in deduped_rows
    ) == sorted_rows(
        (doc_id, len(words), len(words) - len(remaining_words), remaining_words)
        for doc_id, words, remaining_words in brute_force_dedup(rows, width)
    )


def test_removed_spans_and_whitespace_handling(spark):
    texts = [
        "a b c",
        " x\ta  b\nc\n\ny ",
        "v\n a b c\n",
        " a b c w",
        "\na b c ",
        "a b\nC ",
        None,
    ]
    docs = with_conflicting_columns(
        documents(spark, enumerate(texts)), "marks", "variant", "_0", "n_words"
    )
    deduped_rows = remove_repeated_passages(docs, 3).orderBy("doc_id").collect()
    assert [row.text for row in deduped_rows] == [
        "a b c",
        " x\ty ",
        "v",
        " w",
        "",
        "a b\nC ",
        None,
    ]
    assert [sorted_rows(row.removed_spans) for row in deduped_rows] == [
        [],
        *[[(1, 3)]] * 2,
        *[[(0, 3)]] * 2,
        [],
        [],
    ]
    assert {
        (row.marks, row.variant, row["_0"], row["odd.name"]) for row in deduped_rows
    } == {("extra",) * 4}


def test_minimum_duplicate_passage_length_is_fifty_words(spark, tmp_path):
    long_text = generate_text(0, 120_000)
    passage = split_words(long_text)[-50:]
    rows = [
        (1, long_text),
        (2, " ".join(["<", *passage[1:], ">"])),
        (3, " ".join(["(", *passage, ")"])),
        (4, long_text),
        (5, generate_text(5, 80) + " " + generate_text(5, 80)),
        *enumerate(EDGE_CASE_TEXTS, 10),
        *(
            (n, f"{generate_text(n, 20)} {generate_text(6, 70)} {generate_text(-n, 9)}")
            for n in range(100, 400)
        ),
    ]
    data_dir = write_corpus(tmp_path, documents=documents(spark, rows, 4))
    expected = sorted_rows(
        (
            doc_id,
            len(words),
            len(words) - len(remaining_words),
            sha256(" ".join(remaining_words).encode()).hexdigest(),
        )
        for doc_id, words, remaining_words in brute_force_dedup(rows, 50)
    )
    result_df = queries.repeated_passages(spark, data_dir)
    assert sorted_rows(result_df) == expected
    assert [row[2] for row in sorted(expected)[:5]] == [0, 0, 50, 120_000, 0]


def test_sketch_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(20_000, numPartitions=3).union(
        spark.range(500, numPartitions=2)
    )
    candidates_df = build_sketch(keys_df, "id").maybe_repeated(keys_df, "id")
    true_positives, false_positives = candidates_df.agg(
        F.count_if(F.col("id") < 500), F.count_if(F.col("id") >= 500)
    ).first()
    assert true_positives == 1000 and false_positives < 400


def test_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
