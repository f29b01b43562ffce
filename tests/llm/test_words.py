import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gustline.llm.batches import map_rows
from gustline.llm.chunk_cache import TOKEN_ID_DTYPE, ChunkCache
from gustline.llm.words import TokenizedTexts, reduce_windows
from tests.llm.support import documents, split_words

texts = st.lists(st.none() | st.text(" \t\n\rabAÉ 🙂", max_size=12), max_size=6)


@settings(deadline=None, database=None)
@given(texts, st.booleans())
def test_tokenization_matches_reference_regex(batch, lower):
    tokenized = TokenizedTexts.split(
        pa.array(["sliced off", *batch], pa.string())[1:], lower=lower
    )
    flat_words = [
        word.decode() for word in tokenized.distinct.take(tokenized.codes).to_pylist()
    ]
    actual = [
        flat_words[start:end]
        for start, end in zip(tokenized.bounds, tokenized.bounds[1:])
    ]
    assert actual == [split_words(text, lower) for text in batch]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 9))
def test_window_hashes_match_iff_windows_are_equal(values, width):
    windows = [tuple(values[i : i + width]) for i in range(len(values) - width + 1)]
    value_array = np.array(values, np.uint64)
    assert reduce_windows(value_array, width, np.minimum).tolist() == list(
        map(min, windows)
    )
    hashes = reduce_windows(value_array, width).tolist()
    assert len(set(windows)) == len(set(hashes)) == len(set(zip(windows, hashes)))


def test_cache_encodes_correctly_under_eviction_and_retains_hot_entries():
    cache, cache_misses = ChunkCache(max_bytes=70), []

    def encode_lengths(chunks):
        cache_misses.extend(chunks.to_pylist())
        return pa.array(
            [
                bytes(np.array([len(chunk)], TOKEN_ID_DTYPE))
                for chunk in chunks.to_pylist()
            ],
            chunks.type,
        )

    for text in [
        "a bb a ccc",
        "dddd a bb",
        "ccc eeeee",
        "a " + "f" * 99,
        "",
        "bb dddd a",
    ]:
        ids, _ = cache.encode(TokenizedTexts.split(pa.array([text])), encode_lengths)
        assert ids.tolist() == [len(word) for word in text.split()]
    assert (cache_misses.count(b"a"), cache_misses.count(b"dddd")) == (1, 2)


def test_batches_are_size_limited_without_splitting_documents(spark):
    docs = documents(
        spark, [(0, "x" * 5000), *((n, "y" * 100) for n in range(1, 51))], 1
    )
    batch_sizes_df = map_rows(
        docs, lambda batch: {"n": [len(batch)] * len(batch)}, "n int", max_bytes=1000
    )
    assert [row.n for row in batch_sizes_df.collect()] == [1] + [10] * 50
