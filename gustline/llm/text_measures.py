"""Lazily computed metrics for a batch of texts."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gustline.llm.words import (
    WHITESPACE,
    TokenizedTexts,
    window_coverage_mask,
    flatten,
    isin_bytes,
)

SYMBOLS = b"#*$%&|<>"

_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))


def _factorize(keys: np.ndarray) -> np.ndarray:
    """Encode keys as dense integer codes, assigned in order of first appearance."""
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)


def _matches_regex(values: pa.Array, pattern: str) -> np.ndarray:
    strings = values.cast(pa.large_string(), safe=False)
    return pc.match_substring_regex(strings, pattern).fill_null(False).to_numpy(False)


class TextMetrics:
    """Batch metrics, each an array with one entry per text. Null texts are treated as empty."""

    def __init__(self, texts: pa.Array):
        self.texts = texts

    def of_texts(self, mask: np.ndarray) -> TextMetrics:
        """Filter the texts by a boolean mask, preserving any cached metrics."""
        subset = TextMetrics(self.texts.filter(mask))
        for name, cached in vars(self).items():
            if isinstance(cached, TokenizedTexts):
                setattr(subset, name, cached.of_texts(mask))
            elif isinstance(cached, np.ndarray):
                setattr(subset, name, cached[mask])
        return subset

    def count_bytes(self, byte_values: bytes) -> np.ndarray:
        """Count the bytes of each text that are in ``byte_values``."""
        data, bounds = flatten(self.texts)
        return np.diff(
            np.searchsorted(np.flatnonzero(isin_bytes(data, byte_values)), bounds)
        )

    def count_words(self, pattern: str) -> np.ndarray:
        """Count the words of each text that contain a match for an RE2 pattern."""
        return self.words.total(
            _matches_regex(self.words.distinct, pattern)[self.words.codes]
        )

    def count_lines(self, pattern: str) -> np.ndarray:
        """Count the non-blank lines of each text that contain a match for an RE2 pattern."""
        return self.lines.total(
            _matches_regex(self.lines.distinct, pattern)[self.lines.codes]
        )

    def holds(self, pattern: str) -> np.ndarray:
        """Return whether each text contains a match for an RE2 pattern."""
        return _matches_regex(self.texts, pattern)

    @cached_property
    def words(self) -> TokenizedTexts:
        """The words of each text, split on ASCII whitespace."""
        return TokenizedTexts.split(self.texts)

    @cached_property
    def lines(self) -> TokenizedTexts:
        """The non-blank lines of each text."""
        lines = TokenizedTexts.split(self.texts, b"\n")
        has_word = _matches_regex(lines.distinct, r"[^ \t-\r]")[lines.codes]
        bounds = np.searchsorted(np.flatnonzero(has_word), lines.bounds)
        return TokenizedTexts(lines.distinct, lines.codes[has_word], bounds)

    @cached_property
    def n_words(self) -> np.ndarray:
        """The number of words."""
        return self.words.counts

    @cached_property
    def n_lines(self) -> np.ndarray:
        """The number of non-blank lines."""
        return self.lines.counts

    @cached_property
    def word_chars(self) -> np.ndarray:
        """The number of code points in words."""
        n_bytes = pc.binary_length(self.texts).fill_null(0).to_numpy()
        return n_bytes - self.count_bytes(WHITESPACE + _UTF8_CONTINUATIONS)

    @cached_property
    def n_symbols(self) -> np.ndarray:
        """The number of ``SYMBOLS``."""
        return self.count_bytes(SYMBOLS)

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """The number of non-blank lines that duplicate an earlier line in the same text."""
        n_distinct = max(len(self.lines.distinct), 1)
        text_indices = (
            np.unique(self.lines.owners * n_distinct + self.lines.codes) // n_distinct
        )
        return self.n_lines - np.bincount(text_indices, minlength=len(self.texts))

    @cached_property
    def n_commonest_word(self) -> np.ndarray:
        """The number of occurrences of the text's most frequent word."""
        terms = _factorize(
            self.words.owners * len(self.words.distinct) + self.words.codes
        )
        max_counts = np.zeros(len(self.texts), np.int64)
        np.maximum.at(max_counts, self.words.owners, np.bincount(terms)[terms])
        return max_counts

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """The number of words covered by trigrams that occur more than once in the text."""
        words = self.words
        n_distinct = len(self.words.distinct)
        starts = words.window_starts(3)
        trigram_keys = words.owners[starts]
        for offset in range(3):
            if (int(trigram_keys.max(initial=0)) + 1) * n_distinct >= 2**63:
                trigram_keys = _factorize(trigram_keys)
            trigram_keys = trigram_keys * n_distinct + words.codes[starts + offset]
        trigram_keys = _factorize(trigram_keys)
        repeated_starts = starts[np.bincount(trigram_keys)[trigram_keys] > 1]
        return words.total(window_coverage_mask(repeated_starts, 3, len(words.codes)))
