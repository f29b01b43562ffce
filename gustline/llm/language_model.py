"""Score documents with a language model trained on the corpus itself.

Each text is tokenized into ASCII-lowercased words followed by an end-of-text token. Every token
seen in training gets a unique id, which the maximum-entropy model uses both as a prediction target
and as context. All out-of-vocabulary tokens share one extra id. The vocabulary is kept in a
DataFrame: the most frequent words are broadcast for speed, and the rest are resolved with a join.
"""

from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from copy import copy
from dataclasses import dataclass
from functools import cached_property, partial
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.batches import (
    Columns,
    ChunkedBroadcastArray,
    to_list_array,
    map_stream,
    share,
    select_doc_texts,
)
from gustline.llm.class_tree import RunIndex
from gustline.llm.maxent import Maxent, MaxentSettings, Tokens, half_to_float32
from gustline.llm.word_index import Spans, WordIndex
from gustline.llm.words import (
    sizes_to_bounds,
    flatten,
    concat_ranges,
    to_binary_array,
    find_word_spans,
)
from gustline.sources.scratch import set_aside, stored

# Suffix lengths used for word class assignment and for the suffix feature, respectively.
_ENDING_BYTES = 3
_ENDING_FEATURE_BYTES = 2
_MAX_COMMON_WORD_BYTES = 64
_BATCH_BYTES = 2**21
_ROWS_PER_BLOCK = 1024
_TOKENS_PER_COPY = 20_000_000
_COPIES_PER_MEAN = 500
# The driver fetches deltas for roughly this many bytes of weights at a time.
_FETCH_BYTES = 2**21
_ROUNDS_TO_ZERO = float(np.finfo(np.float16).smallest_subnormal) / 2
# monotonically_increasing_id puts the row number in these low bits and the partition id above them.
_ROW_BITS = 33
# A packed rare word has its index among the text's rare words in these low bits and its id above.
_TURN_BITS = 30
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class IdRuns:
    """Runs of ids sharing a suffix and add-one count. The last run holds only the unknown id."""

    sizes: np.ndarray
    endings: np.ndarray
    masses: np.ndarray

    @property
    def unknown(self) -> int:
        """The id for out-of-vocabulary words, one past the last known id."""
        return int(self.sizes.sum()) - 1

    @cached_property
    def _runs(self) -> RunIndex:
        return RunIndex(sizes_to_bounds(self.sizes))

    def of(self, ids: np.ndarray) -> np.ndarray:
        """Return the index of the run containing each id."""
        return self._runs.of(ids)

    def tokens(self, encoded: pa.RecordBatch) -> Tokens:
        """Convert encoded texts to model input, replacing placeholders with rare word ids."""
        data, byte_bounds = flatten(encoded["ids"])
        packed = np.frombuffer(data, np.min_scalar_type(self.unknown))
        ids = packed.astype(np.int64)
        bounds = byte_bounds // packed.itemsize
        n_rare = pc.list_value_length(encoded["rare"]).fill_null(0).to_numpy()
        rare = encoded["rare"].flatten().to_numpy()
        oov_pos = np.flatnonzero(packed == self.unknown)
        idx = np.repeat(oov_pos.searchsorted(bounds[:-1]), n_rare) + (
            rare & (2**_TURN_BITS - 1)
        )
        ids[oov_pos[idx]] = rare.view(np.uint64) >> _TURN_BITS
        positions = concat_ranges(np.zeros(len(encoded), np.int64), np.diff(bounds))
        return Tokens(ids, self.endings[self.of(ids)], positions)


@dataclass(frozen=True)
class Vocabulary:
    """``words`` holds the ``id`` and ``count`` of every training ``word`` (UTF-8 bytes)."""

    words: DataFrame
    # The most frequent words and their ids, broadcast to every task.
    common: pa.Table
    runs: IdRuns


@dataclass(frozen=True)
class LanguageModel:
    """A vocabulary and maximum-entropy model trained on ``n_tokens`` tokens."""

    n_tokens: int
    vocabulary: Vocabulary
    maxent: Maxent


def _release_freed_memory() -> None:
    """Return unused pool memory to the OS, as it is too fragmented to fit the model's arrays."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


class _BroadcastModel:
    """A model broadcast to tasks, which read its large arrays in chunks."""

    def __init__(self, spark: SparkSession, runs: IdRuns, maxent: Maxent):
        self._tables = ChunkedBroadcastArray(
            spark, maxent.weights
        ), ChunkedBroadcastArray(spark, maxent.uses)
        stripped_model = copy(maxent)
        for attr in ("weights", "uses", "factors"):
            vars(stripped_model).pop(attr, None)
        self._rest = share(spark, (runs, stripped_model))

    def open(self) -> tuple[IdRuns, Maxent]:
        """Load the model inside a task. Each worker caches the model's factors across tasks."""
        _release_freed_memory()
        runs, maxent = self._rest.value
        maxent.weights, maxent.uses = self._tables
        return runs, maxent

    def destroy(self) -> None:
        """Destroy all of the model's broadcast variables."""
        for broadcast in (self._rest, *self._tables):
            broadcast.destroy()


def _tokenize(texts: pa.Array) -> tuple[Spans, np.ndarray]:
    """Return the lowercased words and end-of-text tokens, along with each text's token offsets."""
    data, text_bounds = flatten(texts)
    spans = find_word_spans(data, text_bounds)
    bounds = spans[0].searchsorted(text_bounds)
    # Words are never empty, so the empty string is safe to use as the end-of-text token.
    starts, ends = (
        np.insert(offsets, bounds[1:], text_bounds[1:]) for offsets in spans
    )
    return Spans(data.lower(), starts, ends), bounds + np.arange(len(bounds))


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``word`` in the documents, including the end-of-text token."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        # The first batch's words cover most later tokens, so pre-aggregate and emit them once.
        index = None
        for batch in batches:
            tokens, _ = _tokenize(batch["text"])
            if index is None:
                words, counts = (
                    tokens.take(np.arange(len(tokens.starts))).value_counts().flatten()
                )
                index = WordIndex(words)
                totals = np.append(counts, 0)
                continue
            word_indices = index.find(tokens)
            totals += np.bincount(word_indices, minlength=len(totals))
            unmatched = tokens.take(
                np.flatnonzero(word_indices == index.absent)
            ).value_counts()
            yield {
                "word": unmatched.field("values"),
                "count": unmatched.field("counts"),
            }
        if index is not None:
            yield {"word": index.known, "count": totals[:-1]}

    partial_counts = map_stream(
        select_doc_texts(docs),
        count_partition,
        "word binary, count long",
        max_bytes=_BATCH_BYTES,
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _get_most_frequent_words(words: DataFrame, n_words: int) -> pa.Table:
    """Return up to ``n_words`` top words with their ids. Ties are all included or all excluded.

    The count cutoff comes from a histogram, so no task has to merge every partition's top words.
    """
    short_words = words.filter(F.length("word") <= _MAX_COMMON_WORD_BYTES)
    histogram = short_words.groupBy("count").agg(F.count("*").alias("n_words"))
    top = histogram.orderBy(F.desc("count")).limit(n_words).toArrow()
    included_counts = top["count"].to_numpy()[
        np.cumsum(top["n_words"].to_numpy()) <= n_words
    ]
    min_count = int(included_counts.min(initial=np.iinfo(np.int64).max))
    return (
        short_words.filter(F.col("count") >= min_count).select("word", "id").toArrow()
    )


def _build_vocabulary(counts: DataFrame, n_common: int) -> Vocabulary:
    """Assign consecutive ids in suffix order, so that words with the same suffix share classes."""
    rev_suffix = F.concat(
        *(F.substring("word", -1 - i, 1) for i in range(_ENDING_BYTES))
    )
    ordered = counts.withColumn("ending", rev_suffix).orderBy(
        "ending", F.desc("count"), "word"
    )
    indexed = ordered.withColumn("place", F.monotonically_increasing_id())
    materialized = stored(indexed, "vocabulary", lightly=True)
    partition = F.shiftright("place", _ROW_BITS).alias("partition")
    runs = (
        materialized.groupBy(partition, "ending", "count")
        .agg(F.min("place").alias("place"), F.count("*").alias("size"))
        .toArrow()
        .sort_by("place")
    )
    smoothed_counts = np.append(runs["count"].to_numpy() + 1, 1)
    suffixes = pc.binary_slice(
        runs["ending"].combine_chunks(), 0, _ENDING_FEATURE_BYTES
    )
    suffix_ids = np.append(suffixes.dictionary_encode().indices.to_numpy() + 1, 0)
    sizes = np.append(runs["size"].to_numpy(), 1)
    partitions, first_runs = np.unique(runs["partition"].to_numpy(), return_index=True)
    offsets = sizes_to_bounds(sizes)[first_runs] - runs["place"].to_numpy()[first_runs]
    offsets_df = materialized.sparkSession.createDataFrame(
        pa.table({"partition": partitions, "by": offsets})
    )
    words = (
        materialized.select("*", partition)
        .join(F.broadcast(offsets_df), "partition")
        .select("word", (F.col("place") + F.col("by")).alias("id"), "count")
    )
    return Vocabulary(
        words,
        _get_most_frequent_words(words, n_common),
        IdRuns(sizes, suffix_ids, smoothed_counts),
    )


def _encode_common_words(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode texts as packed ``ids``, listing words encoded as unknown in ``rare_words`` in order."""
    common = vocabulary.common
    unknown = vocabulary.runs.unknown
    common_ids = np.append(common["id"].to_numpy(), unknown).astype(
        np.min_scalar_type(unknown)
    )
    broadcast = share(
        texts.sparkSession, (WordIndex(common["word"].combine_chunks()), common_ids)
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        index, id_lookup = broadcast.value
        for batch in batches:
            tokens, bounds = _tokenize(batch["text"])
            ids = id_lookup.take(index.find(tokens))
            rare_pos = np.flatnonzero(ids == unknown)
            yield {
                "row_id": batch["row_id"],
                "doc_id": batch["doc_id"],
                "ids": to_binary_array(ids, bounds * ids.itemsize),
                "rare_words": to_list_array(
                    tokens.take(rare_pos), rare_pos.searchsorted(bounds)
                ),
            }

    schema = "row_id long, doc_id long, ids binary, rare_words array<binary>"
    indexed = texts.withColumn("row_id", F.monotonically_increasing_id())
    return map_stream(indexed, encode_partition, schema, max_bytes=_BATCH_BYTES)


def _join_rare_word_ids(token_ids: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the packed id and index of each known ``rare`` word."""
    rare_word, word = F.col("used"), F.col("word")
    # Use between: an equality would add the word to the join key, and a hash sorts much faster.
    join_condition = (F.xxhash64(rare_word) == F.xxhash64(word)) & rare_word.between(
        word, word
    )
    rare_ids = (
        token_ids.select("row_id", F.posexplode("rare_words").alias("turn", "used"))
        .join(vocabulary.words, join_condition)
        .select("row_id", (F.shiftleft("id", _TURN_BITS) + F.col("turn")).alias("rare"))
        .repartition("row_id")
        .groupBy("row_id")
        .agg(F.collect_list("rare").alias("rare"))
    )
    return token_ids.join(rare_ids, "row_id", "left").select("doc_id", "ids", "rare")


def _compute_mean_weight_deltas(
    encoded: DataFrame, runs: IdRuns, maxent: Maxent, max_replicas: int
) -> Iterator[pa.RecordBatch]:
    """Train one model replica per task and yield the averaged weight deltas.

    Each row's average is weighted by how often each replica used it (following McDonald et al.,
    "Distributed Training Strategies for the Structured Perceptron", 2010). Every replica's learning
    rate is damped by the full ``prior_uses``, which would suppress updates for a rare word spread
    across many replicas. The mean is therefore rescaled as if the replicas shared a single prior.

    Training completes before the first batch is yielded. The deltas are as large as the model, so
    they are staged in shared storage and collected to the driver one small file at a time.
    """
    broadcast_model = _BroadcastModel(encoded.sparkSession, runs, maxent)
    shape = (_ROWS_PER_BLOCK, maxent.settings.width)
    schema = "block int, uses binary, change binary"

    def pack_deltas(block: int, uses: np.ndarray, delta: np.ndarray) -> Columns:
        active = delta[uses > 0]
        # Flush tiny values to zero before the cast, since underflowing conversions are very slow.
        active = (active * (np.abs(active) > _ROUNDS_TO_ZERO)).astype(np.float16)
        return {
            "block": [block],
            "uses": [uses.tobytes()],
            "change": [active.tobytes()],
        }

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        id_runs, base_model = broadcast_model.open()
        replica = base_model.trainable_copy()
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for batch in batches:
            replica.learn(id_runs.tokens(batch), rng)
        for block, start in enumerate(range(0, len(replica.uses), _ROWS_PER_BLOCK)):
            rows = slice(start, start + _ROWS_PER_BLOCK)
            uses = replica.uses[rows] - base_model.uses[rows]
            if uses.any():
                delta = np.log(replica.factors[rows]) - half_to_float32(
                    base_model.weights[rows]
                )
                yield pack_deltas(block, uses, delta)

    def average_deltas(
        batches: Iterator[pa.RecordBatch], prior: float
    ) -> Iterator[Columns]:
        stats = defaultdict(
            lambda: (*np.zeros((3, shape[0]), int), np.zeros(shape, np.float32))
        )
        for batch in batches:
            for block, rows, uses, delta in _unpack_weight_deltas(batch):
                n_replicas, total_uses, max_uses, weighted_sum = stats[block]
                n_replicas[rows] += 1
                total_uses[rows] += uses
                max_uses[rows] = np.maximum(max_uses[rows], uses)
                weighted_sum[rows] += delta * uses[:, None]
        for block, (n_replicas, total_uses, max_uses, weighted_sum) in stats.items():
            total_uses = np.maximum(total_uses, 1)
            scale = (
                np.sqrt((n_replicas * prior + total_uses) / (prior + total_uses))
                / total_uses
            )
            yield pack_deltas(block, max_uses, weighted_sum * scale[:, None])

    deltas = map_stream(
        encoded.coalesce(max_replicas), train_partition, schema, sized_by="ids"
    )
    stages = [(F.lit(0), [-(-maxent.weights.nbytes // _FETCH_BYTES)])]
    if max_replicas > _COPIES_PER_MEAN:
        # Two-stage aggregation bounds each task's input regardless of the number of replicas.
        stages.insert(0, (F.floor(F.spark_partition_id() / _COPIES_PER_MEAN), []))
    for (group_key, n_partitions), prior in zip(
        stages, (maxent.settings.prior_uses, 0)
    ):
        shuffled = deltas.withColumn("team", group_key).repartition(
            *n_partitions, "block", "team"
        )
        deltas = map_stream(
            shuffled, partial(average_deltas, prior=prior), schema, sized_by=None
        )
    with set_aside(deltas, "mean-changes") as mean_deltas:
        broadcast_model.destroy()
        reader = encoded.sparkSession.read.schema(schema)
        for file_uri in mean_deltas.inputFiles():
            yield from reader.parquet(unquote(file_uri)).toArrow().to_batches()


def _unpack_weight_deltas(
    blocks: pa.RecordBatch,
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each block's id with the indices, usage counts and weight deltas of its used rows."""
    for block in blocks.to_pylist():
        uses = np.frombuffer(block["uses"], np.int64)
        used_rows = np.flatnonzero(uses)
        delta = np.frombuffer(block["change"], np.float16).reshape(len(used_rows), -1)
        yield block["block"], used_rows, uses[used_rows], half_to_float32(delta)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily have Spark delete shuffle files when a query ends instead of waiting for GC."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def fit_language_model(
    docs: DataFrame,
    settings: MaxentSettings = MaxentSettings(),
    n_updates: int = 2,
    n_common: int = 2**18,
) -> LanguageModel:
    """Build a vocabulary from the documents and train the model for one epoch.

    Documents are hashed into ``n_updates`` buckets. Each task trains on its part of a bucket, and
    the mean weight delta is applied before the next bucket. The weights therefore depend slightly
    on input partitioning; the token counts do not. Up to ``n_common`` words of at most 64 bytes are
    broadcast to skip the join; this does not affect how the model treats them.

    Null texts are treated as empty, and duplicate rows are counted each time. With no documents,
    the model assigns probability 1 to every text.
    """
    spark = docs.sparkSession
    token_counts = count_tokens(docs)
    with _shuffle_cleanup(spark), set_aside(
        token_counts, "token-counts", lightly=True
    ) as counts:
        vocabulary = _build_vocabulary(counts, n_common)
    runs = vocabulary.runs
    n_tokens = int((runs.masses - 1) @ runs.sizes)
    maxent = Maxent(runs.masses, settings, runs.sizes)
    cores = spark.sparkContext.defaultParallelism
    n_replicas = cores * (n_tokens // (n_updates * cores * _TOKENS_PER_COPY) + 1)
    _release_freed_memory()
    for update in range(n_updates):
        texts = select_doc_texts(docs).filter(
            F.pmod(F.xxhash64("doc_id"), F.lit(n_updates)) == update
        )
        common_ids = _encode_common_words(texts, vocabulary)
        with _shuffle_cleanup(spark), set_aside(
            common_ids, "token-ids", lightly=True
        ) as token_ids:
            encoded = _join_rare_word_ids(token_ids, vocabulary)
            for batch in _compute_mean_weight_deltas(encoded, runs, maxent, n_replicas):
                for block, used_rows, uses, delta in _unpack_weight_deltas(batch):
                    rows = block * _ROWS_PER_BLOCK + used_rows
                    maxent.uses[rows] += uses
                    maxent.weights[rows] += delta
        _release_freed_memory()
    return LanguageModel(n_tokens, vocabulary, maxent)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.

    ``score`` is the log10 probability of the full text under the model, and ``base_score`` is the
    same under a unigram baseline with add-one smoothing. ``n_known`` counts in-vocabulary tokens.

    Produces one row per input row, including rows with null or duplicate ids. Null and empty texts
    contain only the end-of-text token, and long texts are not truncated. Extra columns are ignored,
    and empty input produces an empty DataFrame.
    """
    vocabulary = model.vocabulary
    broadcast_model = _BroadcastModel(docs.sparkSession, vocabulary.runs, model.maxent)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        runs, maxent = broadcast_model.open()
        unigram_log_probs = np.log10(runs.masses / (runs.masses @ runs.sizes))
        for batch in batches:
            tokens = runs.tokens(batch)
            starts = np.flatnonzero(tokens.places == 0)
            yield {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(starts, append=len(tokens.places)),
                "n_known": np.add.reduceat(tokens.outcomes != runs.unknown, starts),
                "base_score": np.add.reduceat(
                    unigram_log_probs[runs.of(tokens.outcomes)], starts
                ),
                "score": np.minimum(
                    np.add.reduceat(maxent.log10_probabilities(tokens), starts), 0
                ),
            }

    token_ids = stored(
        _encode_common_words(select_doc_texts(docs), vocabulary),
        "token-ids",
        lightly=True,
    )
    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    scores = map_stream(
        _join_rare_word_ids(token_ids, vocabulary),
        score_partition,
        schema,
        sized_by="ids",
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )
