"""Linear-time byte-pair encoding (BPE), using a table of each prefix's last token.

BPE repeatedly merges the adjacent pair that forms the highest-scoring piece, leftmost first. A token
sequence is a valid BPE output if and only if every adjacent pair is compatible: encoding the pair's
characters in isolation yields the same two tokens. So among the pieces that end a prefix, exactly
one is compatible with the last token of the text before it. An Aho-Corasick automaton finds those
pieces, a single pass fills the table, and backtracking through it recovers the encoding.
"""

from collections.abc import Mapping
from math import inf

import ahocorasick

_MAX_CACHED_PAIRS = 500_000

# A token's merges in order, as (score, first symbol, last symbol) just before each merge.
MergeHistory = list[tuple[float, str, str]]


class PrefixTableEncoder:
    """BPE encoder built from piece ids and scores. Every input character must itself be a piece."""

    def __init__(self, ids: Mapping[str, int], scores: Mapping[str, float]):
        self._scores = scores
        self._histories: dict[int, MergeHistory] = {}
        self._automaton = ahocorasick.Automaton()
        self._verdicts: dict[int, bool] = {}
        for piece, token in ids.items():
            if history := self._history(piece):
                self._histories[token] = history
                self._automaton.add_word(piece, (token, len(piece)))
        self._automaton.make_automaton()

    def encode(self, text: str) -> list[int]:
        """Return the token ids that standard BPE merging would produce."""
        pair_cache = self._verdicts
        last_tokens: list[tuple[int, int] | None] = [None] * len(text)
        for end, match in self._automaton.iter(text):
            if last_tokens[end] is None:
                token, length = match
                if length > end:
                    last_tokens[end] = match
                    continue
                prev_token = last_tokens[end - length][0]
                is_compatible = pair_cache.get(pair_key := prev_token << 32 | token)
                if is_compatible is None:
                    is_compatible = pair_cache[pair_key] = self.compatible(
                        prev_token, token
                    )
                if is_compatible:
                    last_tokens[end] = match
        if len(pair_cache) > _MAX_CACHED_PAIRS:
            pair_cache.clear()

        tokens, end = [], len(text) - 1
        while end >= 0:
            token, length = last_tokens[end]
            tokens.append(token)
            end -= length
        return tokens[::-1]

    def compatible(self, left: int, right: int) -> bool:
        """Return whether both tokens' internal merges precede any merge across their boundary."""
        left_merges = iter(self._histories[left])
        right_merges = iter(self._histories[right])
        left_score, _, left_edge = next(left_merges)
        right_score, right_edge, _ = next(right_merges)
        while True:
            boundary_score = self._scores.get(left_edge + right_edge)
            if (
                boundary_score is not None
                and left_score < boundary_score >= right_score
            ):
                return False
            if left_score == right_score == -inf:
                return True
            if left_score >= right_score:
                left_score, _, left_edge = next(left_merges)
            else:
                right_score, right_edge, _ = next(right_merges)

    def _history(self, piece: str) -> MergeHistory | None:
        """Return the merges that build a piece from its characters, or None if it is unreachable."""
        symbols, history = list(piece), []
        while len(symbols) > 1:
            scores = [
                self._scores.get(a + b, -inf) for a, b in zip(symbols, symbols[1:])
            ]
            if (best_score := max(scores)) == -inf:
                return None
            history.append((best_score, symbols[0], symbols[-1]))
            i = scores.index(best_score)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return [*history, (-inf, piece, piece)]
