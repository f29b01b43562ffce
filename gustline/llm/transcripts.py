"""Parse raw chat transcripts into turns with roles, and render them in a canonical format.

A long transcript may be split into any number of parts, which are never collected in one place.
Each part is summarised by its best path between every pair of states. A second Viterbi pass over
these summaries resolves the states at the part boundaries, and each part is then decoded
independently. The result is the most likely state sequence for the whole transcript.

If a transcript has too many summaries for one task, they are merged into sections of bounded
size, whose boundary states are resolved recursively.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.llm.batches import Columns, map_rows, map_stream
from gustline.llm.speaker_model import (
    N_FEATURE_VALUES,
    N_STATES,
    ROLES,
    START_STATE,
    PathSummary,
    ParsedLines,
    SpeakerModel,
    viterbi_decode,
    merge_path_summaries,
    is_turn_start,
)
from gustline.operators.spreading import likely_in, salt, salted_join
from gustline.sources.scratch import stored

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_KEY = "struct<conv_id: long, part: long, variant: long>"
_SQUARE = (N_STATES + 1, N_STATES + 1)
_SUMMARIES_PER_BATCH = 4096
# With smaller sections, merging is not guaranteed to reduce the number of summaries.
_MIN_SECTION_PARTS = 8


def fit_speaker_model(labelled: DataFrame) -> SpeakerModel:
    """Fit transition and emission counts from ``turns``, arrays of ``role`` and raw ``text``.

    Each text is the verbatim turn, including its speaker marker and trailing blank lines.
    Null arrays, null texts and turns with unknown roles are skipped.
    """

    def accumulate_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros((N_STATES + 1, N_STATES + N_FEATURE_VALUES), np.int64)
        for batch in batches:
            for turns in batch["turns"].drop_null().to_pylist():
                prev_state = START_STATE
                for turn in turns:
                    if turn and turn["role"] in ROLES and turn["text"] is not None:
                        lines = ParsedLines.of(turn["text"])
                        states = lines.states_as_turn(turn["role"])
                        np.add.at(
                            counts, (np.append(prev_state, states[:-1]), states), 1
                        )
                        np.add.at(counts, (states[:, None], N_STATES + lines.signs), 1)
                        prev_state = states[-1]
        yield {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}

    partial_counts = map_stream(
        labelled.select("turns"),
        accumulate_counts,
        "cell long, count long",
        "turns",
        2000,
    )
    total_counts = np.zeros((N_STATES + 1, N_STATES + N_FEATURE_VALUES))
    for cell, count in partial_counts.groupBy("cell").sum("count").collect():
        total_counts.flat[cell] = count
    return SpeakerModel(total_counts[:, :N_STATES], total_counts[:N_STATES, N_STATES:])


def _serialize_summaries(summaries: Iterable[PathSummary]) -> Columns:
    scores, turns = zip(*summaries)
    return {"scores": list(map(bytes, scores)), "turns": list(map(bytes, turns))}


def _deserialize_summary(summary: dict) -> PathSummary:
    scores = np.frombuffer(summary["scores"])
    turns = np.frombuffer(summary["turns"], np.int64)
    return PathSummary(scores.reshape(_SQUARE), turns.reshape(_SQUARE))


def _summarize_parts(parts: DataFrame, model: SpeakerModel) -> DataFrame:
    """Return each part's ``key`` with the ``scores`` and ``turns`` of its path summary."""

    def summarize(texts: pa.Array) -> Columns:
        return _serialize_summaries(
            model.crossings(ParsedLines.of(text)) for text in texts.to_pylist()
        )

    return stored(
        map_rows(parts, summarize, "scores binary, turns binary"), "part-summaries"
    )


def _collect_sorted_summaries(summaries: DataFrame, *keys: str) -> DataFrame:
    """Collect each group's summaries into a ``members`` array sorted by ``key``."""
    members = F.sort_array(F.collect_list(F.struct("key", "scores", "turns")))
    return summaries.groupBy(*keys).agg(members.alias("members")).select("members")


def _merge_into_sections(
    summaries: DataFrame, n_summaries: int, section_parts: int
) -> DataFrame:
    """Merge consecutive summaries per transcript into sections of at most ``section_parts``."""

    def merge(members: pa.Array) -> Columns:
        merged = (
            merge_path_summaries(map(_deserialize_summary, group))
            for group in members.to_pylist()
        )
        return {**_serialize_summaries(merged), "members": members}

    n_partitions = int(summaries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = (
        summaries.repartitionByRange(
            min(n_partitions, n_summaries // section_parts), "key"
        )
        .sortWithinPartitions("key")
        .withColumn("number", F.monotonically_increasing_id())
        .withColumn("section", F.col("number") - F.col("number") % section_parts)
    )
    sections = _collect_sorted_summaries(numbered, "transcript", "section")
    schema = f"scores binary, turns binary, members {dict(sections.dtypes)['members']}"
    keyed = sections.withColumn("key", F.col("members")[0]["key"])
    return stored(
        map_rows(keyed, merge, schema, "members", _SUMMARIES_PER_BATCH), "sections"
    )


def _stitched(sections: DataFrame) -> DataFrame:
    """Decode the boundary states of each section's ``members``, given those of the section."""

    def iter_boundaries(section: dict) -> Iterator[tuple[dict, int, int, int]]:
        members = section["members"]
        prev_state = section["before"]
        turn_offset = section["n_begun"]
        path = viterbi_decode(
            (_deserialize_summary(member).scores for member in members),
            prev_state,
            section["last"],
        )
        for member, end_state in zip(members, path):
            yield member["key"], prev_state, end_state, turn_offset
            prev_state, turn_offset = end_state, turn_offset + int(
                _deserialize_summary(member).turns[prev_state, end_state]
            )

    def decode_boundaries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            boundaries = (
                row for section in batch.to_pylist() for row in iter_boundaries(section)
            )
            yield dict(zip(("key", "before", "last", "n_begun"), zip(*boundaries)))

    schema = f"key {_KEY}, before int, last int, n_begun long"
    return map_stream(
        sections, decode_boundaries, schema, "members", _SUMMARIES_PER_BATCH
    )


def _resolve_boundary_states(summaries: DataFrame, section_parts: int) -> DataFrame:
    """Return the boundary states (``before``, ``last``) and turn offset per summary ``key``."""
    # Wrap the id in a struct to make the join null-safe.
    summaries = summaries.withColumn("transcript", F.struct("key.conv_id"))
    sizes = summaries.groupBy("transcript").agg(F.count("*").alias("size"))
    oversized = stored(sizes.filter(F.col("size") > section_parts), "long-transcripts")
    n_to_merge = oversized.agg(F.sum("size")).first()[0]
    defaults = {
        "before": F.lit(START_STATE),
        "last": F.lit(None).cast("int"),
        "n_begun": F.lit(0),
    }
    if not n_to_merge:
        return _stitched(
            _collect_sorted_summaries(summaries, "transcript").withColumns(defaults)
        )

    joined = salted_join(summaries, oversized, salt("key"), "left", ["transcript"])
    unsplit = _collect_sorted_summaries(
        joined.filter(F.col("size").isNull()), "transcript"
    ).withColumns(defaults)
    sections = _merge_into_sections(
        joined.filter(F.col("size").isNotNull()), n_to_merge, section_parts
    )
    resolved = sections.join(
        _resolve_boundary_states(sections.drop("members"), section_parts), "key"
    )
    return _stitched(unsplit.union(resolved[unsplit.columns]))


def _extract_turn_fragments(
    part: dict, model: SpeakerModel
) -> Iterator[tuple[dict, int, str, str]]:
    """Yield the key, turn index, role and text of each turn fragment in a part."""
    lines = ParsedLines.of(part["text"])
    states = np.array(model.viterbi(lines, part["before"], part["last"]))
    starts_turn = is_turn_start(states)
    turns = (part["n_begun"] - 1 + np.cumsum(starts_turn)).tolist()
    for turn, indices in groupby(
        np.flatnonzero(states != START_STATE).tolist(), turns.__getitem__
    ):
        first, *rest = indices
        turn_lines = [
            lines.unmarked[first] if starts_turn[first] else lines.whole[first]
        ]
        turn_lines += [lines.whole[idx] for idx in rest]
        yield part["key"], turn, ROLES[states[first] // 3], "\n".join(turn_lines)


def parse_transcripts(
    transcripts: DataFrame, model: SpeakerModel | None = None, section_parts: int = 4096
) -> DataFrame:
    """Parse transcripts into rows of ``conv_id``, zero-based ``turn``, ``role`` and ``text``.

    The input has ``conv_id``, ``part`` and ``text``; a transcript consists of the lines of its
    parts in order. Speaker markers and surrounding newlines are stripped from each turn. The
    default model relies on the standard markers. Groups hold at most ``section_parts`` summaries.

    Null texts are skipped, blank texts produce no turns, and duplicate rows are dropped. A null
    id is a valid key and a null part sorts first. Different texts with the same part number are
    ordered arbitrarily but deterministically. Other columns are ignored.
    """
    if section_parts < _MIN_SECTION_PARTS:
        raise ValueError(f"a section must hold at least {_MIN_SECTION_PARTS} parts")
    model = model or SpeakerModel()
    text = F.col("text").cast("string")
    id_cols = (F.col(name).cast("long").alias(name) for name in ("conv_id", "part"))
    key = F.struct(*id_cols, F.xxhash64(text).alias("variant")).cast(_KEY)
    keyed = transcripts.select(key.alias("key"), text.alias("text"))
    parts = keyed.dropna().dropDuplicates(["key"])
    # Most transcripts have a single part. With no boundaries to resolve, they need no summary.
    multipart = keyed.groupBy("key.conv_id").count().filter(F.col("count") > 1)
    candidates = likely_in(
        parts, multipart.select(F.struct("conv_id").alias("key")), "key.conv_id"
    )
    boundaries = _resolve_boundary_states(
        _summarize_parts(candidates, model), section_parts
    )
    resolved = parts.join(boundaries, "key", "left").fillna(
        {"before": START_STATE, "n_begun": 0}
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            if rows := [
                row
                for part in batch.to_pylist()
                for row in _extract_turn_fragments(part, model)
            ]:
                yield dict(zip(("key", "turn", "role", "text"), zip(*rows)))

    schema = f"key {_KEY}, turn long, role string, text string"
    fragments = map_stream(resolved, decode, schema)
    turn_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("key", "text")))["text"], "\n"
    )
    return fragments.groupBy(F.col("key.conv_id").alias("conv_id"), "turn", "role").agg(
        F.btrim(turn_text, F.lit("\n")).alias("text")
    )


def render_turn(role: Column, text: Column) -> Column:
    """Wrap a turn in ChatML delimiters, escaping any inside the text by inserting a space."""
    escaped = F.regexp_replace(
        F.coalesce(text, F.lit("")), r"<(?=\|im_(start|end)\|>)", "< "
    )
    return F.concat(
        F.lit(TURN_START), role, F.lit("\n"), escaped, F.lit(f"{TURN_END}\n")
    )


def format_transcripts(
    transcripts: DataFrame, model: SpeakerModel | None = None
) -> DataFrame:
    """Return the turns from :func:`parse_transcripts` with ``rendered`` and ``is_target`` added.

    Concatenating a conversation's rendered turns in order gives its canonical text. Targets are
    the assistant turns, on which a chat model's loss is computed.
    """
    return parse_transcripts(transcripts, model).withColumns(
        {
            "rendered": render_turn(F.col("role"), F.col("text")),
            "is_target": F.col("role") == "assistant",
        }
    )
