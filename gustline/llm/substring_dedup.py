"""Substring deduplication: remove passages that already appear in an earlier document.

A window is a fixed number of consecutive words. Most windows occur once, so they are not all
grouped. The first pass counts them in a count-min sketch, which can only overestimate. The second
groups just the windows that are estimated to repeat, by a 128-bit fingerprint of their words.

A window is counted under its anchor, the minimum hash of the shorter n-grams inside it (Schleimer
et al., "Winnowing", 2003). Equal windows have equal anchors, so no duplicate is missed. Adjacent
windows mostly share their anchor too, and each such span is counted once: the sketch and its
lookups handle about one row for every sixteen words.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.columns import bit_mask
from gustline.llm.batches import (
    Columns,
    coalesce_batches,
    to_list_array,
    map_stream,
    to_struct_array,
    make_text_udf,
)
from gustline.llm.count_min import build_sketch
from gustline.llm.words import (
    TokenizedTexts,
    sizes_to_bounds,
    window_coverage_mask,
    flatten,
    mix,
    reduce_windows,
    concat_ranges,
    to_binary_array,
    find_word_spans,
)
from gustline.sources.scratch import stored

WINDOW_WORDS = 50

_WINDOWS_PER_LOCAL_GROUPING = 2**19
_KEY = ["doc_id", "variant"]


def _add_document_key(docs: DataFrame) -> DataFrame:
    """Add the document key, renaming non-text input columns by position to avoid collisions.

    ``variant`` distinguishes different texts that share an id.
    """
    names = [name.lower() for name in docs.columns]
    renamed = docs.toDF(*(f"_{i}" for i in range(len(names))))
    id_col, text_col = (f"_{names.index(name)}" for name in ("doc_id", "text"))
    return renamed.withColumns(
        {
            "doc_id": F.col(id_col).cast("long"),
            "variant": F.hash(F.col(text_col).cast("string")),
            "text": F.col(text_col).cast("string"),
        }
    ).drop(text_col)


def _find_anchor_spans(texts: DataFrame, width: int) -> DataFrame:
    """Return one row per span of consecutive windows with the same ``anchor``.

    ``counts`` flags a text's first span for each anchor. ``shared`` flags spans whose anchor also
    occurs in another text of the same batch.
    """
    ngram_size = max(2 * width // 5, 1)

    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            words = TokenizedTexts.split(batch["text"])
            starts = words.window_starts(width)
            ngram_hashes = reduce_windows(words.hashes, ngram_size)
            anchors = reduce_windows(ngram_hashes, width - ngram_size + 1, np.minimum)[
                starts
            ]
            positions = words.places[starts]
            span_starts = np.flatnonzero(
                (positions == 0) | (anchors != np.roll(anchors, 1))
            )
            text_indices = words.owners[starts[span_starts]]
            anchor_codes = np.unique(anchors[span_starts], return_inverse=True)[1]
            is_first = np.zeros(len(span_starts), bool)
            is_first[
                np.unique(anchor_codes * len(batch) + text_indices, return_index=True)[
                    1
                ]
            ] = True
            yield {
                **{name: batch[name].take(text_indices) for name in _KEY},
                "anchor": anchors[span_starts].view(np.int64),
                "first": positions[span_starts],
                "n_windows": np.diff(span_starts, append=len(starts)),
                "counts": is_first,
                "shared": np.bincount(anchor_codes[is_first])[anchor_codes] > 1,
            }

    schema = """doc_id long, variant int, anchor long, first int, n_windows int, counts boolean,
        shared boolean"""
    return stored(
        map_stream(texts.select(*_KEY, "text"), extract_spans, schema), "stretches"
    )


def _find_candidate_spans(spans: DataFrame, keys_per_block: int) -> DataFrame:
    """Collect each text's spans that are estimated to repeat.

    Anchors already known to be shared skip the sketch lookup, which keeps hot keys out of the
    join.
    """
    sketch = build_sketch(spans.filter("counts"), "anchor", keys_per_block)
    sketch_matches = sketch.maybe_repeated(spans.filter(~F.col("shared")), "anchor")
    return (
        spans.filter("shared")
        .union(sketch_matches)
        .groupBy(*_KEY)
        .agg(F.collect_list(F.struct("first", "n_windows")).alias("suspects"))
    )


def _fingerprint_windows(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Return one row per candidate window in the batch, with its 128-bit fingerprint."""
    words = TokenizedTexts.split(batch["text"])
    span_starts, n_windows = (
        column.to_numpy() for column in batch["suspects"].flatten().flatten()
    )
    text_starts = np.repeat(words.bounds[:-1], batch["suspects"].value_lengths())
    starts = concat_ranges(text_starts + span_starts, n_windows)
    high, low = (
        reduce_windows(mix(words.hashes, seed), width)[starts] for seed in (1, 2)
    )
    return pa.record_batch(
        {
            **{name: batch[name].take(words.owners[starts]) for name in _KEY},
            "place": words.places[starts],
            "high": high.view(np.int64),
            "low": low.view(np.int64),
        }
    )


def _preaggregate_windows(windows: pa.Table) -> Columns:
    """Aggregate windows locally before the shuffle.

    Emit one row per fingerprint and text with the smallest id for that fingerprint in this table,
    plus one row per text for all its windows already known to be duplicates (``lost``).
    """
    doc_id, variant, position, high, low = (
        column.to_numpy() for column in windows.columns
    )

    def is_group_start(order: np.ndarray, *keys: np.ndarray) -> np.ndarray:
        return np.append(
            True, np.any([np.diff(key[order]) != 0 for key in keys], axis=0)
        )

    order = np.argsort(high, kind="stable")
    is_new_fingerprint = is_group_start(order, high, low)
    min_doc_id = np.minimum.reduceat(doc_id[order], np.flatnonzero(is_new_fingerprint))
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = doc_id[order] > min_doc_id[np.cumsum(is_new_fingerprint) - 1]

    # Known duplicates need no further comparison, so shuffle them by document id instead.
    high = np.where(is_duplicate, doc_id, high)
    low = np.where(is_duplicate, 0, low)
    order = np.concatenate([order[~is_duplicate[order]], np.flatnonzero(is_duplicate)])
    group_starts = np.flatnonzero(is_group_start(order, high, low, doc_id, variant))
    n_others = np.diff(group_starts, append=len(order)) - 1
    # Restore text order so that adjacent rows are similar and compress well.
    text_order = np.argsort(order[group_starts])
    group_starts, n_others = group_starts[text_order], n_others[text_order]
    columns = dict(
        doc_id=doc_id,
        variant=variant,
        lost=is_duplicate,
        high=high,
        low=low,
        place=position,
    )
    other_positions = position[order[concat_ranges(group_starts + 1, n_others)]]
    return {
        **{name: values[order[group_starts]] for name, values in columns.items()},
        "others": pc.if_else(
            n_others > 0,
            to_list_array(other_positions, sizes_to_bounds(n_others)),
            None,
        ),
    }


def _find_duplicate_windows(candidates: DataFrame, width: int) -> DataFrame:
    """Return the position (``place``) of each candidate window also found under a smaller id.

    Each task pre-aggregates its windows to limit skew, so even the most frequent passage adds only
    about one row per task to its group.
    """

    def preaggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        fingerprints = (_fingerprint_windows(batch, width) for batch in batches)
        return map(
            _preaggregate_windows,
            coalesce_batches(fingerprints, _WINDOWS_PER_LOCAL_GROUPING),
        )

    schema = """doc_id long, variant int, lost boolean, others array<int>, high long, low long,
        place int"""
    min_doc_id = F.min("doc_id").over(Window.partitionBy("high", "low"))
    positions = F.array_append(F.coalesce("others", F.array()), F.col("place"))
    return (
        map_stream(candidates, preaggregate, schema)
        .withColumn("earliest", min_doc_id)
        .filter(F.col("lost") | (F.col("doc_id") > F.col("earliest")))
        .select(*_KEY, F.explode(positions).alias("place"))
    )


def _marks(windows: DataFrame) -> DataFrame:
    """Encode each text's duplicate window positions as a list of 64-bit bitmaps."""
    return (
        windows.groupBy(*_KEY, F.shiftright("place", 6).alias("page"))
        .agg(F.bit_or(bit_mask(F.col("place"))).alias("bits"))
        .groupBy(*_KEY)
        .agg(F.collect_list(F.struct("page", "bits")).alias("marks"))
    )


def _remove_marked_windows(texts: pa.Array, marks: pa.Array, width: int) -> pa.Array:
    """Remove the words covered by marked windows and return the texts with removal statistics."""
    data, text_bounds = flatten(texts)
    starts, ends = find_word_spans(data, text_bounds)
    word_bounds = np.searchsorted(starts, text_bounds)
    pages, bits = (column.to_numpy() for column in marks.flatten().flatten())
    page_starts = (
        np.repeat(word_bounds[:-1], marks.value_lengths().fill_null(0)) + 64 * pages
    )
    page, bit = np.divmod(
        np.flatnonzero(np.unpackbits(bits.view(np.uint8), bitorder="little")), 64
    )
    removed = window_coverage_mask(page_starts[page] + bit, width, len(starts))

    is_boundary = np.append(True, np.append(removed[1:] != removed[:-1], True))[
        : len(removed) + 1
    ]
    is_boundary[word_bounds] = True
    span_starts = np.flatnonzero(removed & is_boundary[:-1])
    span_ends = np.flatnonzero(removed & is_boundary[1:]) + 1
    text_indices = np.searchsorted(word_bounds, span_starts, "right") - 1
    # Remove each span's trailing whitespace too, or its leading whitespace if it ends the text.
    ends_text = span_ends == word_bounds[text_indices + 1]
    begins_text = span_starts == word_bounds[text_indices]
    prev_ends = np.where(begins_text, text_bounds[text_indices], ends[span_starts - 1])
    from_byte = np.where(ends_text, prev_ends, starts[span_starts])
    to_byte = np.where(
        ends_text, text_bounds[text_indices + 1], starts.take(span_ends, mode="clip")
    )

    span_bounds = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    output_data = b"".join(
        data[a:b] for a, b in zip([0, *to_byte], [*from_byte, len(data)])
    )
    output_bounds = text_bounds - sizes_to_bounds(to_byte - from_byte)[span_bounds]
    spans = to_struct_array(
        first_word=span_starts - word_bounds[text_indices],
        n_words=span_ends - span_starts,
    )
    return to_struct_array(
        text=to_binary_array(output_data, output_bounds),
        n_words=np.diff(word_bounds),
        n_removed=np.diff(sizes_to_bounds(span_ends - span_starts)[span_bounds]),
        removed_spans=to_list_array(spans, span_bounds),
    )


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    report: bool = True,
    keys_per_block: int = 2,
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller id.

    Windows are matched on the original input, and words are compared exactly. Whitespace away from
    removed spans is preserved, so a text without duplicates is unchanged. With ``report``, the
    output includes ``n_words`` (input word count), ``n_removed`` (removed word count) and
    ``removed_spans`` (their positions), replacing any existing columns with those names. A larger
    ``keys_per_block`` shrinks the sketch and slows the second pass without changing the result.

    Each input row produces one output row. Null texts stay null, and texts shorter than a window
    are unchanged. Repeats within a text or between rows with the same id do not count as
    duplicates. Rows with a null id pass through unchanged and do not affect other rows.
    """
    keyed = _add_document_key(docs)
    # Both joins use identical rows and columns so that Spark shuffles the texts only once.
    docs_with_id = keyed.filter(F.col("doc_id").isNotNull())
    candidates = _find_candidate_spans(
        _find_anchor_spans(docs_with_id, window_words), keys_per_block
    )
    windows = _find_duplicate_windows(docs_with_id.join(candidates, _KEY), window_words)
    marked = docs_with_id.join(_marks(windows), _KEY, "left").unionByName(
        keyed.filter(F.col("doc_id").isNull()), allowMissingColumns=True
    )

    return_type = """struct<text: string, n_words: long, n_removed: long,
        removed_spans: array<struct<first_word: long, n_words: long>>>"""
    remove_windows_udf = make_text_udf(
        docs.sparkSession,
        partial(_remove_marked_windows, width=window_words),
        return_type,
    )
    result = remove_windows_udf("text", "marks")
    report_cols = ("n_words", "n_removed", "removed_spans") if report else ()

    def restore_column(index: int, name: str) -> Column:
        if name.lower() == "text":
            return F.when(F.col("text").isNotNull(), result["text"]).alias(name)
        return F.col(f"_{index}").alias(name)

    doc_cols = [
        restore_column(i, name)
        for i, name in enumerate(docs.columns)
        if name.lower() not in report_cols
    ]
    return marked.select(*doc_cols, *(result[name].alias(name) for name in report_cols))
