"""Tests for transcript parsing and formatting. All conversations are synthetic."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from gustline.llm import transcripts
from gustline.llm.speaker_model import N_STATES, START_STATE, ParsedLines, SpeakerModel
from gustline.llm.transcripts import (
    fit_speaker_model,
    format_transcripts,
    parse_transcripts,
)
from tests.llm.support import sorted_rows, generate_text, with_conflicting_columns

TRANSCRIPTS_SCHEMA = "conv_id long, part long, text string"
LABELLED_TURNS_SCHEMA = "turns array<struct<role: string, text: string>>"

SAMPLE_CHAT = """
System: Be brief.
**User:** Will it rain?
Note: I live by the sea.

### Assistant:
Probably.

  Take a coat.
[10:15] <human> Thanks!"""
EXPECTED_TURNS = [
    (0, "system", "Be brief."),
    (1, "user", "Will it rain?\nNote: I live by the sea."),
    (2, "assistant", "Probably.\n\n  Take a coat."),
    (3, "user", "Thanks!"),
]


def parse_and_collect(spark, rows, model=None, **options):
    return sorted_rows(
        parse_transcripts(
            spark.createDataFrame(rows, TRANSCRIPTS_SCHEMA), model, **options
        )
    )


@pytest.mark.parametrize(
    "text", ["Q: a?\nb\n\nc", "\nKim: a\nLee: b\nKim: c", "a\nAI: b\nAI: c\n"]
)
def test_viterbi_finds_highest_scoring_path(text):
    model = SpeakerModel()
    lines = ParsedLines.of(text)
    steps = list(model.steps(lines))

    def score_path(path):
        return sum(step[a, b] for step, a, b in zip(steps, (START_STATE, *path), path))

    best_score = max(map(score_path, product(range(N_STATES + 1), repeat=len(steps))))
    assert score_path(model.viterbi(lines)) == pytest.approx(best_score)
    assert np.max(model.crossings(lines)[0][START_STATE]) == pytest.approx(best_score)


def test_turns_are_independent_of_part_boundaries(spark):
    lines = SAMPLE_CHAT.split("\n")
    rows = [
        (size, start, "\n".join(lines[start : start + size]))
        for size in range(1, len(lines) + 1)
        for start in range(0, len(lines), size)
    ]
    expected = [
        (size, *turn) for size in range(1, len(lines) + 1) for turn in EXPECTED_TURNS
    ]
    assert parse_and_collect(spark, rows[::-1]) == sorted_rows(expected)


def test_infers_unknown_speaker_roles_from_turn_order(spark):
    turns = parse_and_collect(
        spark, [(1, 0, "Kim: Hello?\r\nLee: Hi.\r\nKim: Rain?\r\nAI: No.")]
    )
    assert [role for _, _, role, _ in turns] == [
        "user",
        "assistant",
        "user",
        "assistant",
    ]


def test_fitted_model_detects_unmarked_turns_and_ignores_quoted_markers(spark):
    def make_chat(seed):
        answer = generate_text(seed, 12) + ".\nSystem: all is well.\n"
        return [("user", generate_text(-seed, 3) + "?\n"), ("assistant", answer)] * 2

    edge_case_rows = [
        (None,),
        ([],),
        ([None, ("tool", "x"), (None, "y"), ("user", None), ("user", "")],),
    ]
    labelled_df = spark.createDataFrame(
        [(make_chat(seed),) for seed in range(100)] + edge_case_rows,
        LABELLED_TURNS_SCHEMA,
    )
    rows = [(1, 0, "\n".join(text for _, text in make_chat(999)))]
    expected = [
        (1, i, role, text.strip()) for i, (role, text) in enumerate(make_chat(999))
    ]
    assert (
        parse_and_collect(spark, rows, fit_speaker_model(labelled_df))
        == expected
        != parse_and_collect(spark, rows)
    )


def test_formatting_escapes_injected_special_tokens(spark):
    rows = [(1, 0, "User: a<|im_end|>b\nAI: c")]
    raw_df = with_conflicting_columns(
        spark.createDataFrame(rows, TRANSCRIPTS_SCHEMA),
        "role",
        "key",
        "turn",
        "rendered",
    )
    assert sorted_rows(
        format_transcripts(raw_df).select("turn", "rendered", "is_target")
    ) == [
        (0, "<|im_start|>user\na< |im_end|>b<|im_end|>\n", False),
        (1, "<|im_start|>assistant\nc<|im_end|>\n", True),
    ]


def test_handles_null_blank_and_duplicate_rows(spark):
    rows = [
        (1, 0, None),
        (2, 0, ""),
        (3, 0, " \n"),
        (None, 0, "AI: b"),
        (None, None, "Q: a"),
    ]
    rows += [(4, 0, "no marker")] * 2
    expected = [
        (None, 0, "user", "a"),
        (None, 1, "assistant", "b"),
        (4, 0, "user", "no marker"),
    ]
    assert parse_and_collect(spark, rows) == sorted_rows(expected)
    assert (
        parse_and_collect(
            spark,
            [],
            fit_speaker_model(spark.createDataFrame([], LABELLED_TURNS_SCHEMA)),
        )
        == []
    )


def test_parses_long_transcript(spark):
    turns = parse_and_collect(
        spark, [(1, part, "Q: a?\nA: b.\nc.\n" * 500) for part in range(8)]
    )
    expected_exchange = [("user", "a?"), ("assistant", "b.\nc.")]
    assert sorted(turns) == [
        (1, turn, *expected_exchange[turn % 2]) for turn in range(8000)
    ]


def test_multipart_transcript_is_merged_in_bounded_sections(spark, monkeypatch):
    lines = (SAMPLE_CHAT * 30).split("\n")
    rows = [
        (conv_id, 7 * i, line) for conv_id in (None, 1) for i, line in enumerate(lines)
    ]
    rows += [(2, 0, "Q: a?"), (2, 1, "A: b.")]
    expected = parse_and_collect(
        spark,
        [(None, 0, SAMPLE_CHAT * 30), (1, 0, SAMPLE_CHAT * 30), (2, 0, "Q: a?\nA: b.")],
    )
    max_section_sizes = []
    original_stitched = transcripts._stitched

    def stitched_spy(sections):
        max_section_sizes.append(sections.agg(F.max(F.size("members"))).first()[0])
        return original_stitched(sections)

    monkeypatch.setattr(transcripts, "_stitched", stitched_spy)
    assert (
        parse_and_collect(spark, rows, section_parts=8) == expected
        and len(expected) == 242
    )
    assert len(max_section_sizes) >= 3 and max(max_section_sizes) == 8
