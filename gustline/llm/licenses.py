"""Detect license notices in documents using an exact set-similarity join against templates.

Words are ASCII-lowercased sequences of digits, letters and non-ASCII characters, and tokens are
word bigrams. Texts are split into blocks that overlap by more than the longest template, so every
notice fits within one block regardless of line breaks. A block matches a template if it contains at
least a given fraction of the template's distinct tokens.

The join follows Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
Tokens are sorted by ascending corpus frequency. A block is compared with a template only if it
contains one of the template's first few tokens (prefix filter), has enough tokens in total (length
filter), and has enough tokens remaining after the shared one (positional filter).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.llm.batches import (
    Columns,
    to_list_array,
    map_rows,
    share,
    to_struct_array,
    select_doc_texts,
)
from gustline.llm.license_templates import PHRASES, TEMPLATES, LicenseTemplate
from gustline.llm.words import NOT_ALPHANUMERIC, TokenizedTexts
from gustline.sources.scratch import stored

MAX_TEMPLATE_WORDS = 200_000

_MIN_BLOCK_STRIDE = 32


def _split_words(texts: pa.Array | Sequence[str]) -> TokenizedTexts:
    return TokenizedTexts.split(
        pa.array(texts, pa.string()), NOT_ALPHANUMERIC, lower=True
    )


class _LicenseTokenizer:
    """Extracts phrase positions and per-block template tokens from texts."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], phrases: Mapping[str, str]
    ):
        words = _split_words([*(template.text for template in templates), *phrases])
        if len(words.codes) > MAX_TEMPLATE_WORDS:
            raise ValueError(f"templates may have {MAX_TEMPLATE_WORDS} words in all")
        if (words.counts < 2).any():
            raise ValueError("every template and phrase needs two words or more")
        self._words = words.distinct
        encoded = [
            words.codes[start:end] for start, end in zip(words.bounds, words.bounds[1:])
        ]
        self._phrases = encoded[len(templates) :]
        self._phrase_labels = pa.array(list(phrases.values()), pa.string())
        bigrams = [
            self._pair(codes[:-1], codes[1:]) for codes in encoded[: len(templates)]
        ]
        self._pairs = np.unique(np.concatenate([np.empty(0, np.int64), *bigrams]))
        self.n_tokens = len(self._pairs)
        self.template_tokens = [
            np.unique(np.searchsorted(self._pairs, keys)) for keys in bigrams
        ]
        self.stride = max(_MIN_BLOCK_STRIDE, int(1.25 * words.counts.max(initial=0)))

    def read(self, texts: pa.Array) -> Columns:
        words = _split_words(texts)
        codes = (
            pc.index_in(words.distinct, self._words)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        # Every phrase and token starts with two consecutive known words from the same text.
        starts = np.flatnonzero(
            (codes[:-1] >= 0) & (codes[1:] >= 0) & (words.places[1:] > 0)
        )
        return {
            "n_words": words.counts,
            "phrases": self._phrases_in(words, codes, starts),
            "blocks": self._blocks_in(words, codes.astype(np.int64), starts),
        }

    def _pair(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return first * len(self._words) + second

    def _phrases_in(
        self, words: TokenizedTexts, codes: np.ndarray, starts: np.ndarray
    ) -> pa.Array:
        is_match = np.zeros((len(starts), len(self._phrases)), bool)
        n_remaining = words.bounds[words.owners[starts] + 1] - starts
        for phrase_idx, phrase in enumerate(self._phrases):
            windows = codes.take(starts[:, None] + np.arange(len(phrase)), mode="clip")
            is_match[:, phrase_idx] = (n_remaining >= len(phrase)) & (
                windows == phrase
            ).all(axis=1)
        start_idx, phrase_idx = np.nonzero(is_match)
        matches = to_struct_array(
            first_word=words.places[starts[start_idx]],
            label=self._phrase_labels.take(phrase_idx),
        )
        return to_list_array(matches, np.searchsorted(starts[start_idx], words.bounds))

    def _blocks_in(
        self, words: TokenizedTexts, codes: np.ndarray, starts: np.ndarray
    ) -> pa.Array:
        bigrams = self._pair(codes[starts], codes[starts + 1])
        is_token = np.isin(bigrams, self._pairs)
        starts = starts[is_token]
        tokens = np.searchsorted(self._pairs, bigrams[is_token])
        # Blocks span two strides, so a token belongs to its stride's block and the previous one.
        curr_block = starts - words.places[starts] % self.stride
        prev_block = np.maximum(curr_block - self.stride, starts - words.places[starts])
        radix = self.n_tokens + 1
        block_starts, tokens = np.divmod(
            np.unique([curr_block * radix + tokens, prev_block * radix + tokens]), radix
        )
        block_starts, offsets = np.unique(block_starts, return_index=True)
        blocks = to_struct_array(
            first_word=words.places[block_starts],
            tokens=to_list_array(tokens, np.append(offsets, len(tokens))),
        )
        return to_list_array(blocks, np.searchsorted(block_starts, words.bounds))


def _rank_tokens_by_frequency(blocks: DataFrame, n_tokens: int) -> np.ndarray:
    """Rank tokens by the number of blocks that contain them, rarest first."""
    frequency = np.zeros(n_tokens, np.int64)
    for token, count in (
        blocks.select(F.explode("tokens")).groupBy("col").count().collect()
    ):
        frequency[token] = count
    return np.argsort(np.argsort(frequency, kind="stable"))


def _join_templates(
    blocks: DataFrame,
    tokenizer: _LicenseTokenizer,
    templates: Sequence[LicenseTemplate],
    threshold: float,
) -> DataFrame:
    """Return one row per (block, template) pair with a containment of at least ``threshold``."""
    ranks = _rank_tokens_by_frequency(blocks, tokenizer.n_tokens)
    prefixes, template_rows = [], []
    for i, (template, tokens) in enumerate(zip(templates, tokenizer.template_tokens)):
        ranked = np.sort(ranks[tokens]).tolist()
        min_overlap = ceil(Fraction(str(threshold)) * len(ranked))
        prefixes += [
            (token, i, min_overlap) for token in ranked[: len(ranked) - min_overlap + 1]
        ]
        template_rows.append((i, template.label, template.family, ranked))
    create_df = blocks.sparkSession.createDataFrame
    prefix_index = create_df(prefixes, "token int, template int, need int")
    templates_df = create_df(
        template_rows, "template int, label string, family string, wanted array<int>"
    )

    rank_lookup = F.from_json(F.lit(str(ranks.tolist())), "array<int>")
    sorted_ranks = F.array_sort(
        F.transform("tokens", lambda token: F.get(rank_lookup, token))
    )
    overlap = F.array_intersect("tokens", "wanted")
    return (
        blocks.filter(
            F.size("tokens") >= min((required for *_, required in prefixes), default=1)
        )
        .withColumn("tokens", sorted_ranks)
        .select("*", F.posexplode("tokens").alias("place", "token"))
        .join(F.broadcast(prefix_index), "token")
        .filter(F.size("tokens") >= F.col("need"))
        .filter(F.size("tokens") - F.col("place") >= F.col("need"))
        .join(F.broadcast(templates_df), "template")
        # Deduplicate pairs that share several prefix tokens by keeping only the first token's row.
        .filter(
            (F.size(overlap) >= F.col("need")) & (F.get(overlap, 0) == F.col("token"))
        )
        .withColumn("containment", F.size(overlap) / F.size("wanted"))
        .drop("tokens", "token", "place", "need", "wanted")
    )


def _concat_distinct_labels(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


@dataclass(frozen=True)
class LicenseScan:
    """Scan results: one ``texts`` row per input row, one ``matches`` row per block-template match.

    The two join on ``row_id``. Each match holds the block's ``first_word``, the ``template`` index,
    its ``label`` and the ``containment``. A block contains the tokens that start within its first
    ``block_words`` words.
    """

    texts: DataFrame
    matches: DataFrame
    block_words: int

    def summary(self) -> DataFrame:
        """Return one row per input row, summarizing its phrase matches and detected licenses.

        ``n_phrases`` counts phrase matches, whose start positions range from ``first_word`` to
        ``last_word``. ``labels`` combines ``phrase_labels`` with each family's best matches.
        ``score`` is 1 if a phrase matched, otherwise the highest containment, or 0 with no match.
        """
        match_struct = F.struct("family", "label", "containment")
        row_matches = self.matches.groupBy("row_id").agg(
            F.collect_set(match_struct).alias("found")
        )

        def is_best_in_family(match: Column) -> Column:
            family_matches = F.filter(
                "found", lambda other: other["family"] == match["family"]
            )
            return match["containment"] == F.array_max(family_matches["containment"])

        best_labels = F.coalesce(
            F.filter("found", is_best_in_family)["label"], F.array()
        )
        best_containment = F.coalesce(F.array_max("found.containment"), F.lit(0.0))
        return self.texts.join(row_matches, "row_id", "left").select(
            "doc_id",
            "n_words",
            F.size("phrases").cast("long").alias("n_phrases"),
            F.array_min("phrases.first_word").alias("first_word"),
            F.array_max("phrases.first_word").alias("last_word"),
            _concat_distinct_labels(F.col("phrases.label")).alias("phrase_labels"),
            _concat_distinct_labels(F.concat("phrases.label", best_labels)).alias(
                "labels"
            ),
            F.when(F.size("phrases") > 0, 1.0)
            .otherwise(best_containment)
            .alias("score"),
        )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = 0.8,
    phrases: Mapping[str, str] = PHRASES,
) -> LicenseScan:
    """Find all phrases and all template matches meeting ``threshold`` in one pass over the texts.

    Null texts are treated as empty. Rows with null or duplicate ids are scanned independently, and
    extra columns are ignored. Templates are broadcast and limited to ``MAX_TEMPLATE_WORDS`` words.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    tokenizer = _LicenseTokenizer(templates, phrases)
    broadcast = share(docs.sparkSession, tokenizer)
    schema = """n_words long, phrases array<struct<first_word: long, label: string>>,
        blocks array<struct<first_word: long, tokens: array<int>>>"""
    tokenized = map_rows(
        select_doc_texts(docs), lambda texts: broadcast.value.read(texts), schema
    )
    texts = stored(
        tokenized.withColumn("row_id", F.monotonically_increasing_id()),
        "license-blocks",
    )
    blocks = texts.select("row_id", "doc_id", F.inline("blocks"))
    matches = _join_templates(blocks, tokenizer, templates, threshold)
    return LicenseScan(texts.drop("blocks"), matches, 2 * tokenizer.stride)
