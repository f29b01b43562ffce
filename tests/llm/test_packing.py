import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gustline.llm import queries
from gustline.llm.bin_evolution import Island
from gustline.llm.corpus import resolve_tokenizer_path
from gustline.llm.packing import EvolutionSettings, assemble_sequences, pack_pieces
from gustline.llm.token_pieces import ByteLevelTokenizer, tokenize_into_pieces
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    sorted_rows,
    documents,
    generate_text,
    with_conflicting_columns,
)

VOCABULARY_FILE = "byte_bpe_50k.json"
TEXT_FRAGMENTS = [*"  \n\t\r\x1c  \u0085᠎'.sé1🙂", "'ll", "the", "<|endoftext|>"]
EDGE_CASE_TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map(
    "".join
)


@pytest.fixture(scope="module")
def tokenizer():
    return ByteLevelTokenizer(resolve_tokenizer_path(VOCABULARY_FILE))


@pytest.fixture(scope="module")
def ids_of():
    reference_tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(VOCABULARY_FILE))
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


def count_sequences(packed_rows, capacity):
    """Count the sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def generate_triplet_lengths(n_bins):
    """Generate lengths in triplets that sum to 1000, a hard case for best-fit decreasing."""
    rng = np.random.default_rng(0)
    large = rng.integers(380, 490, n_bins)
    small = rng.integers(250, (1000 - large) // 2)
    return np.sort(np.concatenate([large, small, 1000 - large - small]))[::-1]


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        EDGE_CASE_TEXT_STRATEGY | st.text(max_size=30) | st.none(),
        min_size=1,
        max_size=5,
    )
)
def test_token_ids_match_tokenizers_library(tokenizer, ids_of, texts):
    ids, bounds = tokenizer.encode(pa.array(texts, pa.string()))
    assert [row_ids.tolist() for row_ids in np.split(ids, bounds[1:-1])] == list(
        map(ids_of, texts)
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelTokenizer(resolve_tokenizer_path("word_bpe_49k.json"))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=80))
def test_crossover_assigns_every_item_once_within_bin_capacity(lengths):
    island = Island(np.array(lengths), 20, np.random.default_rng(0))
    loads = island.loads(island.crossover(island.founder(0), island.founder(1)))
    assert loads.sum() == sum(lengths) and 0 < loads.min() <= loads.max() <= 20


def test_evolution_outperforms_best_fit_decreasing(spark):
    lengths = generate_triplet_lengths(60)
    n_greedy_bins = Island(lengths, 1000, np.random.default_rng(0)).founder(0).max() + 1
    pieces_df = spark.createDataFrame(
        [(int(length),) for length in lengths], "length long"
    )
    assert (
        count_sequences(pack_pieces(pieces_df, 1000).collect(), 1000)
        <= n_greedy_bins - 3
    )


def test_packs_repeated_lengths_across_many_shards(spark):
    pieces_df = spark.range(3000).selectExpr("IF(id % 3 = 0, 6, 2) AS length")
    packed_rows = pack_pieces(
        pieces_df, 10, EvolutionSettings(pieces_per_shard=500, n_epochs=2)
    ).collect()
    assert len(packed_rows) == 3000 and count_sequences(packed_rows, 10) <= 1030


def test_packing_handles_edge_case_pieces(spark):
    rows = [(1, None), (2, 0), (3, 11), (4, 10), (4, 10), (5, 5), (5, 5)]
    pieces_df = spark.createDataFrame(rows, "doc_id long, length long")
    packed_rows = pack_pieces(
        with_conflicting_columns(pieces_df, "row_id", "offset", "piece", "shard"), 10
    ).collect()
    assert sorted_rows((row.doc_id, row.length) for row in packed_rows) == sorted_rows(
        rows
    )
    assert {(row.sequence_id, row.offset) for row in packed_rows if row.doc_id < 4} == {
        (None, None)
    }
    assert count_sequences([row for row in packed_rows if row.doc_id >= 4], 10) == 3
    assert {(row.row_id, row.piece) for row in packed_rows} == {("extra", "extra")}
    assert queries.packing_plan(documents(spark, [])).count() == 0


def test_packing_plan_covers_every_token_with_little_padding(spark, samples, ids_of):
    boundary_texts = [" a" * size for size in (1022, 1023, 1024, 2047, 2048)]
    edge_case_rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *boundary_texts, generate_text(1, 50_000)], 10_000
        ),
        (None, "a"),
        (None, "a"),
    ]
    docs_df = spark.read.parquet(f"{samples}/sf0.01/documents.parquet").union(
        documents(spark, edge_case_rows)
    )
    expected = []
    for row in docs_df.collect():
        ids = np.array([*ids_of(row.text), 2], "<u4")
        ends = list(range(len(ids), 0, -1024))[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (row.doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    packed_rows = queries.packing_plan(
        with_conflicting_columns(docs_df, "length", "ids")
    ).collect()
    assert sorted_rows(row[:5] for row in packed_rows) == sorted_rows(expected)
    assert (
        count_sequences(packed_rows, 1024)
        <= 1.005 * sum(row.length for row in packed_rows) / 1024
    )


def test_assembled_sequences_round_trip_document_tokens(spark, tokenizer, ids_of):
    texts = {doc_id: generate_text(doc_id, 3 + doc_id) for doc_id in range(12)}
    pieces_df = tokenize_into_pieces(
        documents(spark, texts.items()), tokenizer, 64, end_id=50256
    )
    recovered = {
        segment.doc_id: np.frombuffer(sequence.ids, "<u4")[segment.offset :][
            : segment.length
        ].tolist()
        for sequence in assemble_sequences(pack_pieces(pieces_df, 64)).collect()
        for segment in sequence.segments
    }
    assert recovered == {
        doc_id: [*ids_of(text), 50256] for doc_id, text in texts.items()
    }
