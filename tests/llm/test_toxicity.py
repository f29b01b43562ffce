import random

import numpy as np
import pyarrow as pa
import pytest

from gustline.llm import queries
from gustline.llm.convnet import Convnet, ConvnetSettings, hash_words
from gustline.llm.toxicity import (
    ToxicityModel,
    calibrate_thresholds,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    sorted_rows,
    documents,
    generate_text,
    with_conflicting_columns,
)

SMALL_SETTINGS = ConvnetSettings(n_buckets=2**16, n_steps=300)
LABELS_SCHEMA = "doc_id long, toxic int"

# Nonsense words used as placeholders for real insults.
INSULTS = ["zzgrump", "Wozzock", "quibblefart"]


def generate_text_with_words(seed, phrases):
    words = generate_text(seed, 60).split()
    for phrase in phrases:
        words.insert(random.Random(f"{seed}{phrase}").randrange(60), phrase)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text_with_words(n, [INSULTS[n % 3]] if n % 4 == 0 else []))
        for n in range(800)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(800)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (9999, 1),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, rows[4], (None, "x"), (7, None)]), "label", "rows"
    )
    return fit_toxicity_model(
        docs,
        with_conflicting_columns(spark.createDataFrame(labels, LABELS_SCHEMA), "text"),
        SMALL_SETTINGS,
    )


def test_gradients_match_finite_differences():
    network = Convnet(ConvnetSettings(n_buckets=64))
    texts = pa.array(["red green blue", "blue sky", "green grass grows"])
    labels = np.array([1, 0, 1])

    def compute_loss():
        scores = network.scores(texts)
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    dense_grads, embedding_indices, sparse_grads = network.gradients(
        *hash_words(texts, network.settings), labels
    )
    embedding_grads = np.zeros_like(network.embeddings)
    np.add.at(embedding_grads, embedding_indices, sparse_grads[..., None, :])
    # The last row is padding, which is never trained.
    parameters = (
        network.filters,
        network.output,
        network.bias,
        network.embeddings[:-1],
    )
    for weights, gradient in zip(parameters, (*dense_grads, embedding_grads[:-1])):
        for i in np.argsort(-np.abs(gradient), axis=None)[:3]:
            base_loss = compute_loss()
            weights.flat[i] += 1e-3
            assert (compute_loss() - base_loss) / 1e-3 == pytest.approx(
                gradient.flat[i], rel=0.03
            )
            weights.flat[i] -= 1e-3


def test_wide_filters_learn_toxic_phrase_made_of_benign_words():
    def make_dataset(seeds):
        texts = [
            generate_text_with_words(n, ["plum crate"] if n % 2 else ["crate", "plum"])
            for n in seeds
        ]
        return pa.array(texts), np.array(seeds) % 2

    texts, labels = make_dataset(range(2000))
    network = Convnet(ConvnetSettings(n_buckets=2**16))
    embedding_indices, offsets = hash_words(texts, network.settings)
    network.fit(
        np.split(embedding_indices, offsets[1:-1]), labels, np.ones(len(labels)), odds=1
    )
    texts, labels = make_dataset(range(2000, 2200))
    assert ((network.scores(texts) > 0.5) == labels).mean() > 0.9


def test_detects_single_insult_anywhere_in_long_text(spark, model):
    filler = "ba ko mi " * 20_000
    texts = [
        filler,
        f"zzgrump {filler}",
        f"{filler} WOZZOCK! {filler}",
        f"{filler} (quibblefart)",
    ]
    scored_df = score_toxicity(documents(spark, enumerate(texts), 1), model).orderBy(
        "doc_id"
    )
    assert [row.is_toxic for row in scored_df.collect()] == [False, True, True, True]


def test_edge_case_rows_are_scored_and_preserved(spark, model):
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (4, "one")]
    docs = with_conflicting_columns(
        documents(spark, [*clean_rows, (99, "you zzgrump")]), "score", "is_toxic"
    )
    scores = {row.doc_id: row.score for row in score_toxicity(docs, model).collect()}
    assert scores[0] == scores[1] and all(0 <= score <= 1 for score in scores.values())
    assert sorted_rows(drop_toxic(docs, model)) == sorted_rows(
        docs.filter("doc_id IS DISTINCT FROM 99")
    )


def test_calibrates_thresholds_per_language(spark):
    groups = [
        ("de", 0.62, 0.9, 30),
        ("fr", 0.02, 0.155, 30),
        ("es", 0.1, 0.8, 2),
        (None, 0, 1, 30),
    ]
    rows = [
        row
        for lang, clean_score, toxic_score, n_pairs in groups
        for row in [(lang, float(clean_score), 0), (lang, float(toxic_score), 1)]
        * n_pairs
    ]
    scored_df = spark.createDataFrame(rows, "lang string, score double, label int")
    assert dict(calibrate_thresholds(scored_df).collect()) == {
        "de": 0.63,
        "fr": 0.15,
        None: 0.15,
    }


def test_language_affects_threshold_but_not_score(spark, model):
    strict_model = ToxicityModel(model.network, {"de": 0.0}, fallback=0.9)
    docs = spark.createDataFrame(
        [("ba ko", lang) for lang in ("de", "xx", None)], "text string, lang string"
    )
    rows = score_toxicity(docs, strict_model).collect()
    assert len({row.score for row in rows}) == 1
    assert [(row.threshold, row.is_toxic) for row in rows] == [
        (0, True),
        (0.9, False),
        (0.9, False),
    ]


def test_training_sample_respects_row_and_byte_limits(spark, monkeypatch):
    sample_sizes = []
    monkeypatch.setattr(
        Convnet, "fit", lambda self, texts, *args: sample_sizes.append(len(texts))
    )
    docs = documents(spark, [(n, "w " * 50) for n in range(200)])
    labels_df = spark.createDataFrame([(n, n % 2) for n in range(200)], LABELS_SCHEMA)
    fit_toxicity_model(docs, labels_df, SMALL_SETTINGS, max_sample_rows=30)
    fit_toxicity_model(docs, labels_df, SMALL_SETTINGS, max_sample_bytes=1000)
    assert sample_sizes == [30, 10]


def test_model_fitted_without_labels_flags_nothing(spark):
    untrained_model = fit_toxicity_model(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA), SMALL_SETTINGS
    )
    assert score_toxicity(documents(spark, []), untrained_model).count() == 0
    assert drop_toxic(documents(spark, [(1, "zzgrump")]), untrained_model).count() == 1


def test_held_out_f1_score(spark, samples):
    labels_df = spark.read.parquet(f"{samples}/sf0.1/labels.parquet")
    scored_df = queries.toxicity_scores(spark, f"{samples}/sf0.1").filter("held_out")
    rows = scored_df.join(labels_df, "doc_id").collect()
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert 2 * true_positives / sum(row.predicted + row.toxic for row in rows) > 0.88
