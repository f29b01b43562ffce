"""Encoding and decoding with a SentencePiece BPE model.

The output matches the sentencepiece library, which is used only to parse the model file.
"""

from __future__ import annotations

import re
from array import array
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from gustline.llm.batches import (
    Columns,
    to_list_array,
    map_rows,
    share,
    select_doc_texts,
)
from gustline.llm.chunk_cache import CACHED_BATCH_BYTES, ChunkCache
from gustline.llm.prefix_table import PrefixTableEncoder
from gustline.llm.words import TokenizedTexts, flatten

# The symbol that SentencePiece uses to represent a space.
_SPACE_MARK = "▁"
_PieceType = ModelProto.SentencePiece
_UNDECODABLE = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def _check_supported(model: ModelProto) -> None:
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    pieces = {entry.piece for entry in model.pieces if entry.type == _PieceType.NORMAL}
    piece_types = {entry.type for entry in model.pieces}
    checks = {
        "is not of the merge type": trainer.model_type != TrainerSpec.BPE,
        "has no byte fallback": not trainer.byte_fallback,
        "rewrites characters": normalizer.precompiled_charsmap,
        "rewrites white space": normalizer.remove_extra_whitespaces,
        "has user-defined or unused pieces": piece_types
        & {_PieceType.USER_DEFINED, _PieceType.UNUSED},
        "has pieces across words": any(
            _SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces
        ),
        "lacks a character of its pieces": not set("".join(pieces)) <= pieces,
    }
    if reasons := [reason for reason, failed in checks.items() if failed]:
        raise ValueError(f"unsupported model: it {' and '.join(reasons)}")


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8, emitting one replacement character per invalid byte."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(_UNDECODABLE)


class SentencePieceModel:
    """A SentencePiece BPE model with byte fallback and no input normalization."""

    def __init__(self, model: ModelProto):
        _check_supported(model)
        self.bos_id = model.trainer_spec.bos_id
        self.eos_id = model.trainer_spec.eos_id
        self._unknown_id = model.trainer_spec.unk_id
        self._adds_space = model.normalizer_spec.add_dummy_prefix
        self._ids = {}
        self._scores = {}
        self._byte_ids = {}
        surfaces = []
        for token, entry in enumerate(model.pieces):
            if entry.type == _PieceType.NORMAL:
                piece = entry.piece.replace(_SPACE_MARK, " ")
                self._ids[piece], self._scores[piece] = token, entry.score
                surfaces.append(piece.encode())
            elif entry.type == _PieceType.BYTE:
                self._byte_ids[byte := int(entry.piece.strip("<>"), 16)] = token
                surfaces.append(bytes([byte]))
            else:
                is_unknown = entry.type == _PieceType.UNKNOWN
                surfaces.append(
                    model.trainer_spec.unk_surface.encode() if is_unknown else b""
                )
        self._kinds = np.array([entry.type for entry in model.pieces], np.uint8)
        self._first_bytes = np.array(
            [ord(surface[:1] or "\0") for surface in surfaces], np.uint8
        )
        self._surfaces = pa.array([*surfaces, "�".encode()], pa.large_binary())
        self._cache = ChunkCache()

    @classmethod
    def load(cls, path: str | Path) -> SentencePieceModel:
        """Load a model from a local file. Executors do not need access to the file."""
        return cls(ModelProto.FromString(Path(path).read_bytes()))

    def encode(
        self, texts: pa.Array, add_bos: bool = False, add_eos: bool = False
    ) -> pa.Array:
        """Encode each text as a list of token ids."""
        data, bounds = flatten(texts)
        text_bytes = np.frombuffer(data, np.uint8)
        if self._adds_space:
            non_empty = np.diff(bounds) > 0
            text_bytes = np.insert(text_bytes, bounds[:-1][non_empty], ord(" "))
            bounds = bounds + np.append(0, np.cumsum(non_empty))
        # No piece contains a space after a non-space character, so it is safe to split there.
        may_end_space = (text_bytes == ord(" ")) | (
            text_bytes == _SPACE_MARK.encode()[-1]
        )
        words = TokenizedTexts.cut(
            text_bytes.tobytes(),
            bounds,
            ~may_end_space[:-1] & (text_bytes[1:] == ord(" ")),
        )
        ids, bounds = self._cache.encode(words, self._encode_words)
        if add_bos:
            ids = np.insert(ids, bounds[:-1], self.bos_id)
            bounds = bounds + np.arange(len(bounds))
        if add_eos:
            ids = np.insert(ids, bounds[1:], self.eos_id)
            bounds = bounds + np.arange(len(bounds))
        return to_list_array(ids, bounds)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(self._unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._kinds)), ids, self._unknown_id)
        bounds = np.append(
            0, np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        )
        is_control = self._kinds[ids] == _PieceType.CONTROL

        # Strip the dummy prefix space added during encoding from each text's first piece.
        non_control = np.append(np.flatnonzero(~is_control), len(ids))
        first_ids = np.append(ids, self._unknown_id)[
            non_control[np.searchsorted(non_control, bounds[:-1])]
        ]
        has_leading_space = (self._kinds[first_ids] == _PieceType.NORMAL) & (
            self._first_bytes[first_ids] == ord(" ")
        )
        # Bytes separated by a control token must not combine into one character.
        after_control = np.flatnonzero(is_control[:-1]) + 1
        ids[after_control[self._first_bytes[ids[after_control]] >> 6 == 2]] = len(
            self._kinds
        )

        data, offsets = flatten(self._surfaces.take(ids))
        spans = zip(
            offsets[bounds[:-1]] + (has_leading_space & self._adds_space),
            offsets[bounds[1:]],
        )
        return pa.array(
            [_decode_utf8(data[start:end]) for start, end in spans], pa.string()
        )

    @cached_property
    def _encoder(self) -> PrefixTableEncoder:
        return PrefixTableEncoder(self._ids, self._scores)

    @cached_property
    def _unknown_characters(self) -> re.Pattern:
        known_chars = "".join(piece for piece in self._ids if len(piece) == 1)
        return re.compile(f"([^{re.escape(known_chars)}]+)")

    def _encode_words(self, words: pa.Array) -> pa.Array:
        encode = self._encoder.encode
        split = self._unknown_characters.split
        encoded = []
        for word in words.to_numpy(zero_copy_only=False):
            parts = split(_decode_utf8(word).replace(_SPACE_MARK, " "))
            ids = encode(parts[0])
            for i in range(1, len(parts), 2):
                ids += [self._byte_ids[byte] for byte in parts[i].encode()]
                ids += encode(parts[i + 1])
            encoded.append(array("i", ids).tobytes())
        return pa.array(encoded, pa.large_binary())


def encode_documents(
    docs: DataFrame,
    model: SentencePieceModel,
    add_bos: bool = False,
    add_eos: bool = True,
    with_decoded: bool = False,
) -> DataFrame:
    """Encode each full text, returning ``doc_id``, ``ids`` and optionally the ``decoded`` text.

    Each input row produces one output row, even with a null or duplicate id. Other columns are
    ignored. A null text is treated as empty and yields only the requested BOS and EOS ids.
    """
    shared_model = share(docs.sparkSession, model)

    def encode_batch(texts: pa.Array) -> Columns:
        ids = shared_model.value.encode(texts, add_bos, add_eos)
        return (
            {"ids": ids, "decoded": shared_model.value.decode(ids)}
            if with_decoded
            else {"ids": ids}
        )

    schema = "ids array<int>, decoded string" if with_decoded else "ids array<int>"
    return map_rows(
        select_doc_texts(docs), encode_batch, schema, max_bytes=CACHED_BATCH_BYTES
    )


def decode_documents(encoded: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Decode ``ids``, returning ``doc_id`` and ``text`` for each input row.

    A null list is treated as empty. Null and out-of-vocabulary token ids are decoded as the
    unknown piece.
    """
    shared_model = share(encoded.sparkSession, model)
    ids_df = encoded.select("doc_id", F.col("ids").try_cast("array<int>").alias("ids"))
    return map_rows(
        ids_df,
        lambda ids: {"text": shared_model.value.decode(ids)},
        "text string",
        "ids",
    )
