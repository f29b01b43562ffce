"""A hidden Markov model of the lines of a chat transcript.

A line's hidden state combines the speaker role and the line type: it opens a turn, continues one,
or is a blank gap in or after one. Its observed features are its speaker marker, if any, its length,
and its first and last characters. Markers are not conclusive: a turn can lack one or quote one.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

ROLES = ("system", "user", "assistant")
OPENS, CONTINUES, GAP = range(3)
N_STATES = 3 * len(ROLES)
# The initial state, before a transcript's first line. It is not an emitting state.
START_STATE = N_STATES
_STATES = np.arange(N_STATES + 1)

# Speaker labels that transcripts use for each role.
_ROLE_ALIASES = {
    "system": "system sys developer instruction instructions context",
    "user": "user human customer client visitor question prompt q me",
    "assistant": "assistant ai bot chatbot model agent answer response a",
}
_ROLE_INDEX_BY_ALIAS = {
    alias: i for i, role in enumerate(ROLES) for alias in _ROLE_ALIASES[role].split()
}
_STRANGER, _UNMARKED = len(ROLES), len(ROLES) + 1

_NAME = r"([^\W\d_]{1,20})"
_MARKER = re.compile(
    r"(?:\[\d\d?:\d\d(?::\d\d)?\] )?"
    rf"(?:<\|{_NAME}\|>|<{_NAME}>|\[{_NAME}\]:?|(?:#+ )?(?:\*\*)?{_NAME}(?::\*\*|\*\*:|:))(?: |$)"
)
_LINE_END = re.compile(r"\r?\n")
_LENGTH_BINS = (0, 20, 50, 100, 200, 400)
_LAST_CHAR_CLASSES = {".": 1, "!": 1, "?": 2, ":": 3}
_FIRST_CHAR_CLASSES = {
    " ": 2,
    "\t": 2,
    ">": 2,
    "`": 2,
    "-": 3,
    "*": 3,
    **dict.fromkeys("0123456789", 3),
}

# Feature cardinalities: marker (last value means blank), length, last and first character class.
_FEATURE_SIZES = (len(ROLES) + 3, len(_LENGTH_BINS) + 1, 4, 4)
_BLANK = _FEATURE_SIZES[0] - 1
_FEATURE_OFFSETS = np.cumsum((0, *_FEATURE_SIZES[:-1]))
N_FEATURE_VALUES = sum(_FEATURE_SIZES)


@dataclass(frozen=True)
class ParsedLines:
    """A text's raw lines, the lines with markers stripped, and four observed features per line."""

    whole: list[str]
    unmarked: list[str]
    signs: np.ndarray

    @classmethod
    def of(cls, text: str) -> ParsedLines:
        """Split the text on LF or CRLF and extract each line's features."""
        raw_lines = _LINE_END.split(text)
        unmarked = []
        features = []
        for line in raw_lines:
            marker = _UNMARKED if line.strip() else _BLANK
            content = line
            if match := _MARKER.match(line):
                marker = _ROLE_INDEX_BY_ALIAS.get(
                    match[match.lastindex].lower(), _STRANGER
                )
                content = line[match.end() :]
            unmarked.append(content)
            last_char_class = _LAST_CHAR_CLASSES.get(content.rstrip()[-1:], 0)
            first_char_class = _FIRST_CHAR_CLASSES.get(
                content[:1], int(content[:1].isupper())
            )
            features.append(
                (
                    marker,
                    bisect_left(_LENGTH_BINS, len(content)),
                    last_char_class,
                    first_char_class,
                )
            )
        return cls(raw_lines, unmarked, np.array(features) + _FEATURE_OFFSETS)

    def states_as_turn(self, role: str) -> np.ndarray:
        """Return each line's state, given that the lines form a single turn by ``role``."""
        line_types = np.where(self.signs[:, 0] == _BLANK, GAP, CONTINUES)
        line_types[np.flatnonzero(line_types == CONTINUES)[:1]] = OPENS
        return 3 * ROLES.index(role) + line_types


class PathSummary(NamedTuple):
    """The best path's score and new turn count for each (entry, exit) state pair of a segment."""

    scores: np.ndarray
    turns: np.ndarray


def is_turn_start(states: np.ndarray) -> np.ndarray:
    """Return a mask of the states that begin a turn."""
    return (states % 3 == OPENS) & (states != START_STATE)


def merge_path_summaries(summaries: Iterable[PathSummary]) -> PathSummary:
    """Merge the path summaries of consecutive line segments into one."""
    scores = np.where(_STATES[:, None] == _STATES, 0.0, -np.inf)
    turns = np.zeros(scores.shape, np.int64)
    for summary in summaries:
        path_scores = scores[:, :, None] + summary.scores
        scores = path_scores.max(axis=1)
        best_midpoints = path_scores.argmax(axis=1)
        turns = (
            turns[_STATES[:, None], best_midpoints]
            + summary.turns[best_midpoints, _STATES]
        )
    return PathSummary(scores, turns)


def _build_prior_counts() -> tuple[np.ndarray, np.ndarray]:
    """Return prior pseudocounts for transitions and emissions. Zero means impossible."""
    # Rows are the previous speaker (last row: none); columns are the next speaker.
    next_speaker = np.array(
        [[0.1, 4, 0.3], [0.05, 0.3, 4], [0.05, 4, 0.3], [1, 3, 0.2]]
    )
    transitions = np.zeros((N_STATES + 1, N_STATES))
    emissions = np.ones((N_STATES, N_FEATURE_VALUES))
    transitions[START_STATE, OPENS::3] = next_speaker[-1]
    for role in range(len(ROLES)):
        opens, continues, gap = role_states = 3 * role + np.arange(3)
        transitions[role_states, OPENS::3] = next_speaker[role]
        transitions[role_states, continues], transitions[role_states, gap] = 5, 2
        emissions[opens, : _BLANK + 1] = [0.01] * len(ROLES) + [1, 0.3, 0]
        emissions[opens, role] = 10
        emissions[continues, : _BLANK + 1] = [0.02] * len(ROLES) + [0.5, 10, 0]
        emissions[gap, :_BLANK] = 0
    return transitions, emissions


class SpeakerModel:
    """The HMM's transition (``moves``) and emission (``signs``) log probabilities."""

    def __init__(
        self, transitions: np.ndarray | int = 0, emissions: np.ndarray | int = 0
    ):
        """Build a model from observed counts plus priors suited to text with reliable markers."""
        prior_transitions, prior_emissions = _build_prior_counts()
        transitions = prior_transitions + transitions * (prior_transitions > 0)
        emissions = prior_emissions + emissions
        feature_totals = np.add.reduceat(emissions, _FEATURE_OFFSETS, axis=1)
        with np.errstate(divide="ignore"):
            self.moves = np.log(transitions / transitions.sum(axis=1, keepdims=True))
            self.signs = np.log(
                emissions / np.repeat(feature_totals, _FEATURE_SIZES, axis=1)
            )

    def steps(self, lines: ParsedLines) -> Iterator[np.ndarray]:
        """Yield each line's transition plus emission log probabilities, by (previous, new) state.

        Blank lines before the first turn leave the transcript in ``START_STATE``.
        """
        for is_blank, emission_scores in zip(
            lines.signs[:, 0] == _BLANK, self.signs.T[lines.signs].sum(1)
        ):
            step = np.full((N_STATES + 1, N_STATES + 1), -np.inf)
            step[:, :START_STATE] = self.moves + emission_scores
            step[START_STATE, START_STATE] = 0.0 if is_blank else -np.inf
            yield step

    def crossings(self, lines: ParsedLines) -> PathSummary:
        """Summarize the best paths through these lines, for decoding the rest of the transcript."""
        turn_starts = np.tile(is_turn_start(_STATES), (len(_STATES), 1))
        return merge_path_summaries(
            PathSummary(step, turn_starts) for step in self.steps(lines)
        )

    def viterbi(
        self,
        lines: ParsedLines,
        initial_state: int = START_STATE,
        final_state: int | None = None,
    ) -> list[int]:
        """Return the most likely state sequence, given the initial and optional final state."""
        return viterbi_decode(self.steps(lines), initial_state, final_state)


def viterbi_decode(
    steps: Iterable[np.ndarray],
    initial_state: int = START_STATE,
    final_state: int | None = None,
) -> list[int]:
    """Return the state after each step on the highest-scoring path. Ties go to the lower state."""
    scores = np.where(_STATES == initial_state, 0.0, -np.inf)
    backpointers = []
    for step in steps:
        path_scores = scores[:, None] + step
        scores = path_scores.max(axis=0)
        backpointers.append(path_scores.argmax(axis=0).astype(np.uint8).tobytes())
    path = [int(scores.argmax()) if final_state is None else final_state]
    for predecessors in reversed(backpointers[1:]):
        path.append(predecessors[path[-1]])
    return path[::-1]
