"""Toxicity scoring with a convolutional classifier and per-language thresholds.

The classifier uses only the text as input. It is trained on a bounded sample of the labelled
documents, and the remaining labelled documents calibrate the thresholds. No text is shuffled.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.columns import any_of
from gustline.llm.batches import share, to_struct_array, make_text_udf, select_doc_texts
from gustline.llm.convnet import Convnet, ConvnetSettings, hash_words
from gustline.llm.words import reduce_windows
from gustline.operators.spreading import likely_in
from gustline.sources.scratch import stored

DEFAULT_THRESHOLD = 0.3

# Thresholds are multiples of 0.01.
_THRESHOLD_LEVELS = 100
# One of this many folds is always held out from training, so that calibration has data.
_CALIBRATION_FOLDS = 5
_MAX_LANGUAGES = 10_000
_TEXTS_PER_BATCH = 256


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier with ``thresholds`` for well-labelled languages; others use ``fallback``."""

    network: Convnet
    thresholds: Mapping[str, float]
    fallback: float

    def thresholds_of(self, languages: pa.Array) -> np.ndarray:
        """Return the minimum score that counts as toxic for each language."""
        indices = pc.index_in(
            languages, pa.array(list(self.thresholds), languages.type)
        )
        thresholds = np.array([*self.thresholds.values(), self.fallback])
        return thresholds[indices.fill_null(len(self.thresholds)).to_numpy()]


def _draw_stratified_sample(
    docs: DataFrame, labelled: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample ``doc_id``, ``label`` and ``text``, giving each label half the row and byte limits."""
    eligible = labelled.filter(F.pmod(F.hash("doc_id"), F.lit(_CALIBRATION_FOLDS)) != 0)
    id_hash = F.xxhash64("doc_id")
    n_bytes = F.octet_length("text")
    non_toxic, toxic = (
        eligible.filter(F.col("label") == label).orderBy(id_hash).limit(max_rows // 2)
        for label in (0, 1)
    )
    sampled = stored(
        select_doc_texts(docs)
        .fillna({"text": ""})
        .filter(n_bytes <= max_bytes // 2)
        .join(F.broadcast(non_toxic.union(toxic)), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text")),
        "toxicity-sample",
    )
    remaining_bytes = [max_bytes // 2] * 2
    cutoffs = {}
    for hash_value, label, size in sorted(
        sampled.select(id_hash, "label", n_bytes).collect()
    ):
        remaining_bytes[label] -= size
        if remaining_bytes[label] >= 0:
            cutoffs[label] = hash_value
    in_budget = (
        (F.col("label") == label) & (id_hash <= cutoff)
        for label, cutoff in cutoffs.items()
    )
    return sampled.filter(any_of(in_budget))


def _fit_network(
    sample: DataFrame, label_counts: Mapping[int, int], settings: ConvnetSettings
) -> Convnet:
    examples = {}
    for batch in batched(sample.toLocalIterator(), _TEXTS_PER_BATCH):
        word_ids, bounds = hash_words(pa.array([doc.text for doc in batch]), settings)
        for doc, doc_word_ids in zip(batch, np.split(word_ids, bounds[1:-1])):
            examples[doc.doc_id, doc.label] = doc_word_ids
    texts = [examples[key] for key in sorted(examples)]
    labels = np.array([label for _, label in sorted(examples)], np.int64)

    # Near-duplicates usually share a shingle MinHash. Weight each cluster as a single text;
    # otherwise every rare word in a heavily duplicated toxic text would look toxic.
    minhashes = [
        reduce_windows(ids[:, 0].astype(np.uint64), 3).min(initial=2**63)
        for ids in texts
    ]
    _, clusters, sizes = np.unique(
        np.array(minhashes), return_inverse=True, return_counts=True
    )
    prior_odds = label_counts.get(1, 0) / label_counts.get(0, 1)
    network = Convnet(settings)
    network.fit(texts, labels, 1 / sizes[clusters], prior_odds)
    return network


def calibrate_thresholds(
    scored: DataFrame, min_labels: int = 20, default: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Find the ``threshold`` that maximises F1 per ``lang``, given ``score`` and ``label`` columns.

    The row with a null ``lang`` holds the global threshold. A language needs at least
    ``min_labels`` rows of each label. Ties go to the threshold closest to ``default``.
    """
    level = F.least(
        F.floor(F.col("score") * _THRESHOLD_LEVELS), F.lit(_THRESHOLD_LEVELS - 1)
    ).alias("level")
    lang_groups = F.array_distinct(F.array(F.col("lang"), F.lit(None)))
    histogram = (
        scored.select(F.explode(lang_groups).alias("lang"), level, "label")
        .groupBy("lang", "level")
        .agg(F.sum("label").alias("n_toxic"), F.count("*").alias("n_all"))
    )
    cutoffs = F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_LEVELS - 1)))
    flagged = (F.col("level") >= F.col("cut")).cast("long")
    f1 = F.try_divide(
        2 * F.sum(flagged * F.col("n_toxic")),
        F.sum(flagged * F.col("n_all")) + F.sum("n_toxic"),
    )
    n_minority = F.least(F.sum("n_toxic"), F.sum("n_all") - F.sum("n_toxic"))
    sort_key = F.struct("f1", -F.abs(F.col("cut") - default * _THRESHOLD_LEVELS), "cut")
    return (
        histogram.withColumn("cut", cutoffs)
        .groupBy("lang", "cut")
        .agg(f1.alias("f1"), n_minority.alias("n_rarer"))
        .filter(F.col("n_rarer") >= min_labels)
        .groupBy("lang")
        .agg((F.max_by("cut", sort_key) / _THRESHOLD_LEVELS).alias("threshold"))
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: ConvnetSettings = ConvnetSettings(),
    max_sample_rows: int = 20_000,
    max_sample_bytes: int = 48 * 2**20,
    min_labels: int = 20,
) -> ToxicityModel:
    """Train on ``docs`` (``doc_id``, ``text``, ``lang``) and ``labels`` (``doc_id``, ``toxic``).

    The network is trained on the driver, using at most ``max_sample_rows`` untruncated texts and
    ``max_sample_bytes`` in total. Sampling is by id hash, so it is independent of partitioning.

    Null labels, null ids and labels without a matching document are ignored. A document with
    conflicting labels is treated as toxic. With no labels, the model flags nothing as toxic.
    """
    doc_labels = (
        labels.groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max(F.col("toxic").cast("boolean")).cast("int").alias("label"))
        .dropna()
    )
    labelled = stored(
        doc_labels.join(select_doc_texts(docs), "doc_id", "semi"), "toxicity-labels"
    )
    sample = _draw_stratified_sample(docs, labelled, max_sample_rows, max_sample_bytes)
    network = _fit_network(
        sample, dict(labelled.groupBy("label").count().collect()), settings
    )

    holdout = labelled.join(F.broadcast(sample.select("doc_id")), "doc_id", "anti")
    uncalibrated = ToxicityModel(network, {}, DEFAULT_THRESHOLD)
    candidates = likely_in(select_doc_texts(docs, "lang"), holdout, "doc_id")
    scored = score_toxicity(candidates, uncalibrated).join(holdout, "doc_id")
    thresholds = dict(
        calibrate_thresholds(scored, min_labels).limit(_MAX_LANGUAGES + 1).collect()
    )
    if len(thresholds) > _MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {_MAX_LANGUAGES} common values, so it names no language"
        )
    return ToxicityModel(network, thresholds, thresholds.pop(None, DEFAULT_THRESHOLD))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1), the per-language ``threshold`` and ``is_toxic`` to the documents.

    Texts are never truncated. A null text is scored as an empty string, and a null or unknown
    language uses the fallback threshold. Existing columns with these three names are replaced.
    """
    prediction = _predict_toxicity(docs, model)
    return docs.withColumns(
        {name: prediction[name] for name in ("score", "threshold", "is_toxic")}
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Keep the rows that score below their language's threshold, leaving columns unchanged."""
    return docs.filter(~_predict_toxicity(docs, model)["is_toxic"])


def _predict_toxicity(docs: DataFrame, model: ToxicityModel) -> Column:
    model_bc = share(docs.sparkSession, model)

    def predict_batch(texts: pa.Array, langs: pa.Array) -> pa.Array:
        scores = model_bc.value.network.scores(texts)
        thresholds = model_bc.value.thresholds_of(langs)
        return to_struct_array(
            score=scores, threshold=thresholds, is_toxic=scores >= thresholds
        )

    return_type = "struct<score: double, threshold: double, is_toxic: boolean>"
    input_cols = (F.col(name).cast("string") for name in ("text", "lang"))
    return make_text_udf(docs.sparkSession, predict_batch, return_type)(*input_cols)
