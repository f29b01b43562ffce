import random
from hashlib import sha256
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from gustline.llm import queries
from gustline.llm.corpus import resolve_tokenizer_path
from gustline.llm.prefix_table import PrefixTableEncoder
from gustline.llm.sentence_pieces import (
    SentencePieceModel,
    decode_documents,
    encode_documents,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    sorted_rows,
    write_corpus,
    documents,
    generate_text,
    with_conflicting_columns,
)

MODEL_FILE = "piece_bpe_32k.model"
EDGE_CASE_TEXT_STRATEGY = st.text(
    st.sampled_from(list("   ▁\n\t=-.aaeinthsé数🙂΁")), max_size=60
)


@pytest.fixture(scope="module")
def model():
    return SentencePieceModel.load(resolve_tokenizer_path(MODEL_FILE))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(resolve_tokenizer_path(MODEL_FILE)))


def reference_bpe_merge(text, scores):
    """Apply naive BPE: repeatedly merge the highest-scoring pair, taking the leftmost on ties."""
    symbols = list(text)
    while pairs := [
        (-scores[a + b], i)
        for i, (a, b) in enumerate(zip(symbols, symbols[1:]))
        if a + b in scores
    ]:
        i = min(pairs)[1]
        symbols[i : i + 2] = ["".join(symbols[i : i + 2])]
    return symbols


@pytest.mark.parametrize("seed", range(20))
def test_prefix_table_matches_reference_bpe_with_tied_and_unordered_scores(seed):
    rng = random.Random(seed)
    multichar_pieces = [
        "".join(letters)
        for size in range(2, 6)
        for letters in product("ab", repeat=size)
    ]
    pieces = ["a", "b", *rng.sample(multichar_pieces, 35)]
    scores = {piece: -float(rng.randrange(6)) for piece in pieces}
    encoder = PrefixTableEncoder({piece: i for i, piece in enumerate(pieces)}, scores)
    for _ in range(200):
        text = "".join(rng.choices("ab", k=rng.randrange(25)))
        assert [pieces[token] for token in encoder.encode(text)] == reference_bpe_merge(
            text, scores
        )


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(max_size=40), min_size=1, max_size=4),
    st.booleans(),
)
def test_encode_matches_sentencepiece(model, library, texts, add_special_tokens):
    ids = model.encode(
        pa.array(texts), add_bos=add_special_tokens, add_eos=add_special_tokens
    )
    assert ids.to_pylist() == library.encode(
        texts, add_bos=add_special_tokens, add_eos=add_special_tokens, num_threads=1
    )


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.lists(st.integers(0, 2) | st.integers(0, 300), max_size=8), min_size=1)
)
def test_decode_matches_sentencepiece_for_arbitrary_ids(model, library, id_lists):
    decoded = model.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids) for ids in id_lists]


def test_encodes_long_runs_without_split_points(model, library):
    texts = [" " * size + "x" for size in range(70)] + [
        "=" * 30_001,
        "ab" * 50_000,
        "数据" * 20_000,
    ]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(
        texts, num_threads=1
    )


def test_round_trip_digests_match_for_sample_and_edge_case_documents(
    spark, samples, library, tmp_path
):
    edge_case_docs = documents(
        spark, enumerate([*EDGE_CASE_TEXTS, generate_text(1, 200_000)], 10_000)
    )
    docs = spark.read.parquet(f"{samples}/sf0.001/documents.parquet").unionByName(
        edge_case_docs
    )
    expected = []
    for row in docs.collect():
        ids = library.encode(row.text or "", add_eos=True)
        digest_inputs = (" ".join(map(str, ids)), library.decode(ids))
        expected.append(
            (
                row.doc_id,
                len(ids),
                *(sha256(value.encode()).hexdigest() for value in digest_inputs),
            )
        )
    data_dir = write_corpus(tmp_path, documents=docs)
    assert sorted_rows(
        queries.sentence_piece_round_trip(spark, data_dir)
    ) == sorted_rows(expected)


def test_dataframe_round_trip_with_duplicate_rows_and_conflicting_columns(spark, model):
    rows = [(1, " two\n lines "), (1, " two\n lines "), (None, "🙂"), (2, "")]
    encoded_df = encode_documents(
        with_conflicting_columns(documents(spark, rows), "ids"), model
    )
    assert sorted_rows(
        decode_documents(with_conflicting_columns(encoded_df, "text"), model)
    ) == sorted_rows(rows)
    assert (
        decode_documents(encode_documents(documents(spark, []), model), model).count()
        == 0
    )


def test_out_of_vocabulary_ids_decode_as_unknown(spark, model, library):
    rows = [(1, None), (2, [None]), (3, [-1]), (4, [2**40])]
    decoded_df = decode_documents(
        spark.createDataFrame(rows, "doc_id long, ids array<long>"), model
    )
    assert sorted_rows(decoded_df) == [
        (1, ""),
        *((n, library.decode([0])) for n in (2, 3, 4)),
    ]


def test_rejects_non_bpe_models():
    unigram = ModelProto.FromString(resolve_tokenizer_path(MODEL_FILE).read_bytes())
    unigram.trainer_spec.model_type = TrainerSpec.UNIGRAM
    with pytest.raises(ValueError, match="merge type"):
        SentencePieceModel(unigram)
