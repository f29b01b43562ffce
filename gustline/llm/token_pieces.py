"""Tokenize documents and split them into pieces no longer than a training sequence."""

import os
from collections.abc import Iterator
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from gustline.llm.batches import Columns, map_stream, share, select_doc_texts
from gustline.llm.chunk_cache import CACHED_BATCH_BYTES, TOKEN_ID_DTYPE, ChunkCache
from gustline.llm.words import (
    WHITESPACE,
    TokenizedTexts,
    sizes_to_bounds,
    flatten,
    isin_bytes,
    concat_ranges,
    to_binary_array,
)

# The possible final bytes of a UTF-8 encoded whitespace character.
_WHITESPACE_LAST_BYTES = bytes(
    {chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()}
)
_CHUNKS_PER_TEXT = 100
_TEXTS_PER_CALL = 50


class ByteLevelTokenizer:
    """A caching wrapper for a byte-level BPE from ``tokenizers`` that encodes only unseen chunks.

    Such a tokenizer never merges whitespace with the preceding word, so texts can be split there.
    With ``plain_special_tokens``, special token strings in the input are encoded as ordinary text.
    """

    def __init__(self, path: str | Path, plain_special_tokens: bool = False):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._plain_special_tokens = plain_special_tokens
        self._cache = ChunkCache()
        tokenizer = Tokenizer.from_str(self._definition)
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        if (
            tokenizer.normalizer is not None
            or not (isinstance(pre_tokenizer, ByteLevel) and pre_tokenizer.use_regex)
            or pre_tokenizer.add_prefix_space
            or any(
                token.lstrip or token.rstrip or token.content.split() != [token.content]
                for token in added_tokens
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level tokenizer")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, bounds = flatten(texts)
        split_mask = (
            ~isin_bytes(data, _WHITESPACE_LAST_BYTES)[:-1]
            & isin_bytes(data, WHITESPACE)[1:]
        )
        return self._cache.encode(
            TokenizedTexts.cut(data, bounds, split_mask), self._encode_chunks
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = self._plain_special_tokens
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The byte length of each token, by id. The vocabulary uses one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            sizes[token_id] = len(added_token.content.encode())
        return sizes

    def _ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts without the cache, returning concatenated token ids and text offsets."""
        # Disable tokenizer parallelism by default, since Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoded = [
            np.array(encoding.ids, TOKEN_ID_DTYPE)
            for batch in batched(texts.to_pylist(), _TEXTS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                [text.decode() for text in batch], add_special_tokens=False
            )
        ]
        return np.concatenate([np.empty(0, TOKEN_ID_DTYPE), *encoded]), sizes_to_bounds(
            list(map(len, encoded))
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Return the packed token ids of each chunk.

        Chunks that start with whitespace and end with a word tokenize the same when concatenated,
        so they are encoded together.
        """
        data, bounds = flatten(chunks)
        is_inner = isin_bytes(data, WHITESPACE)[bounds[:-1]]
        is_inner &= ~isin_bytes(data, _WHITESPACE_LAST_BYTES)[bounds[1:] - 1]
        data, bounds = flatten(chunks.filter(is_inner))
        ids, _ = self._ids(
            to_binary_array(data, np.append(bounds[:-1:_CHUNKS_PER_TEXT], bounds[-1]))
        )
        id_bounds = np.searchsorted(sizes_to_bounds(self._token_bytes[ids]), bounds)
        other_ids, other_bounds = self._ids(chunks.filter(~is_inner))
        inner_first = pa.concat_arrays(
            [
                to_binary_array(ids, id_bounds * TOKEN_ID_DTYPE.itemsize),
                to_binary_array(other_ids, other_bounds * TOKEN_ID_DTYPE.itemsize),
            ]
        )
        return inner_first.take(
            np.argsort(np.argsort(~is_inner, kind="stable"), kind="stable")
        )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer: ByteLevelTokenizer, max_tokens: int, end_id: int
) -> DataFrame:
    """Return ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (32-bit little-endian).

    Each document is encoded as its token ids followed by ``end_id``. Only documents longer than
    ``max_tokens`` are split, into pieces of that length of which the first may be shorter. A null
    text is treated as empty and yields one piece containing just the end id. Rows with null or
    duplicate ids each produce their own pieces, and other columns are ignored.
    """
    shared_tokenizer = share(docs.sparkSession, tokenizer)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            ids, bounds = shared_tokenizer.value.encode(batch["text"])
            ids = np.insert(ids, bounds[1:], end_id)
            n_tokens = np.diff(bounds) + 1
            n_pieces = -(-n_tokens // max_tokens)
            text_indices = np.repeat(np.arange(len(batch)), n_pieces)
            piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
            end = n_tokens[text_indices] - max_tokens * (
                n_pieces[text_indices] - 1 - piece_indices
            )
            length = np.minimum(end, max_tokens)
            yield {
                "doc_id": batch["doc_id"].take(text_indices),
                "piece": piece_indices,
                "start": end - length,
                "length": length,
                "ids": to_binary_array(
                    ids, sizes_to_bounds(length) * TOKEN_ID_DTYPE.itemsize
                ),
            }

    texts = select_doc_texts(docs).withColumn("text", F.make_valid_utf8("text"))
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_stream(texts, tokenize_batches, schema, max_bytes=CACHED_BATCH_BYTES)
