import math
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gustline.llm import batches, language_model, maxent, queries
from gustline.llm.batches import ChunkedBroadcastArray
from gustline.llm.class_tree import RunIndex
from gustline.llm.language_model import fit_language_model, score_documents
from gustline.llm.maxent import Maxent, MaxentSettings, Tokens
from gustline.llm.word_index import Spans, WordIndex
from gustline.llm.words import sizes_to_bounds, mix, premix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)

SMALL_SETTINGS = MaxentSettings(width=4, rows_per_feature=1024, step_tokens=64)


def tokenize(text):
    return [*split_words(text, lower=True), None]


def fit_reference_unigram(training_texts):
    counts = Counter(token for text in training_texts for token in tokenize(text))
    total = counts.total() + len(counts) + 1

    def figures(text):
        seen = [counts[token] for token in tokenize(text)]
        score = sum(math.log10((count + 1) / total) for count in seen)
        return len(seen), sum(map(bool, seen)), pytest.approx(score)

    return figures, counts.total()


def as_tokens(sequence):
    return Tokens(np.array(sequence), np.array(sequence), np.arange(len(sequence)))


def test_probabilities_sum_to_one_after_any_history():
    model = Maxent(np.arange(1, 15), SMALL_SETTINGS)
    chance = np.random.default_rng(0)
    model.learn(as_tokens(chance.integers(0, 14, 3000) // 3 * 3), chance)
    for history in ([], [3], [0, 6], [13, 1, 2]):
        last = [
            model.log10_probabilities(as_tokens([*history, next_]))[-1]
            for next_ in range(14)
        ]
        assert sum(10**value for value in last) == pytest.approx(1, abs=1e-5)


def test_classes_nest_until_every_outcome_has_a_probability_of_its_own():
    masses = np.array([2, 900, 7, 3, 40, 1])
    sizes = np.array([130, 1, 21, 50, 3, 1])
    model = Maxent(masses, SMALL_SETTINGS, sizes)
    chance = np.random.default_rng(0)
    each = np.repeat(masses, sizes)

    def after(token):
        pairs = (as_tokens([token, next_]) for next_ in range(len(each)))
        return np.array([10 ** model.log10_probabilities(pair)[-1] for pair in pairs])

    assert after(5) == pytest.approx(each / each.sum(), rel=1e-5)
    model.learn(as_tokens([5, 77, 6, 78] * 200), chance)
    assert after(5).sum() == pytest.approx(1, abs=1e-5)
    assert (after(5).argmax(), after(6).argmax()) == (77, 78)


def test_the_table_of_weights_grows_with_the_corpus():
    small, large = (
        Maxent(np.full(100, mass), MaxentSettings()) for mass in (10, 10**6)
    )
    assert len(large.uses) > 2 * len(small.uses)


def test_only_the_skip_feature_sees_past_the_previous_token():
    chance = np.random.default_rng(1)
    keys = chance.integers(0, 4, 4000)
    noise = chance.integers(8, 16, 4000)
    tokens = as_tokens(np.stack([keys, noise, keys + 4], axis=1).ravel())

    def probability_of_echo(features):
        model = Maxent(np.ones(16), MaxentSettings(4, features, 1024, step_tokens=64))
        model.learn(tokens, chance)
        return 10 ** model.log10_probabilities(tokens)[2::3].mean()

    assert probability_of_echo(((1,),)) < 0.3
    assert probability_of_echo(((1,), (2,))) > 0.9


def test_counts_are_exact_for_odd_rows_and_words_beyond_the_broadcast(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 300),
        generate_text(2, 300),
        generate_text(3, 60_000),
    ]
    rows = [*enumerate(texts), (13, texts[13]), (None, "no id")]
    training = rows[::2]
    model = fit_language_model(documents(spark, training), SMALL_SETTINGS, n_common=20)
    scored = score_documents(
        with_conflicting_columns(documents(spark, rows), "row_id", "score", "word"),
        model,
    )
    figures, n_tokens = fit_reference_unigram([text for _, text in training])
    assert model.n_tokens == n_tokens
    results = scored.collect()
    assert Counter(row.doc_id for row in results) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in results:
        assert (row.n_tokens, row.n_known, row.base_score) == figures(
            dict(rows)[row.doc_id]
        )
        assert -math.inf < row.score < 0


def test_word_order_matters(spark):
    phrases = ["the red kite flew", "a cold wind rose", "some dark cloud came"]
    chance = random.Random(0)
    training = [(n, " ".join(chance.choices(phrases, k=30))) for n in range(60)]
    model = fit_language_model(
        documents(spark, training), MaxentSettings(step_tokens=64)
    )
    probes = documents(spark, [(0, "the red kite flew"), (1, "flew red the kite")])
    fluent, jumbled = score_documents(probes, model).orderBy("doc_id").collect()
    assert fluent.base_score == pytest.approx(jumbled.base_score)
    assert jumbled.score < jumbled.base_score < fluent.score - 2
    assert jumbled.score < fluent.score - 4


@pytest.mark.parametrize("broadcast", [{}, {"n_common": 20}])
def test_rare_words_that_end_alike_are_told_apart(spark, broadcast):
    # Made-up words: 2,100 frequent ones, and rarer ones that all have one count and one ending.
    frequent = " ".join(f"w{number}" for number in range(2100))
    seen = ["anation betion", "cotion dution", "elation w0 fition", "gotion w0 hution"]
    crossed = [
        "anation dution",
        "cotion betion",
        "elation w0 hution",
        "gotion w0 fition",
    ]
    training = documents(spark, enumerate([frequent] * 50 + seen * 40))
    model = fit_language_model(training, MaxentSettings(step_tokens=64), **broadcast)
    scored = score_documents(documents(spark, enumerate(seen + crossed)), model)
    rows = scored.orderBy("doc_id").collect()
    for right, wrong in zip(rows[:4], rows[4:]):
        assert right.base_score == pytest.approx(wrong.base_score)
        assert right.score > wrong.score + 1


def test_the_changes_of_the_weights_are_fetched_a_little_at_a_time(spark, monkeypatch):
    training = documents(
        spark, [(n, generate_text(n, 3000)) for n in range(8)]
    ).coalesce(1)
    settings = MaxentSettings(rows_per_feature=8192)
    at_once = fit_language_model(training, settings, n_updates=1).maxent
    to_arrow, fetched = type(training).toArrow, []

    def recorded(rows):
        table = to_arrow(rows)
        if "change" in table.column_names:
            fetched.append(table.nbytes)
        return table

    monkeypatch.setattr(type(training), "toArrow", recorded)
    monkeypatch.setattr(language_model, "_FETCH_BYTES", at_once.weights.nbytes // 8)
    in_parts = fit_language_model(training, settings, n_updates=1).maxent
    assert max(fetched) < sum(fetched) / 3
    assert at_once.weights.any() and np.array_equal(in_parts.weights, at_once.weights)


def test_a_task_holds_little_more_of_the_model_than_its_factors(
    spark, monkeypatch, tmp_path
):
    map_stream = language_model.map_stream

    def traced(rows, compute, *arguments, **options):
        def run(parts):
            tracemalloc.start()
            yield from compute(parts)
            (
                tmp_path / f"{compute.__name__}.{tracemalloc.get_traced_memory()[1]}"
            ).touch()
            tracemalloc.stop()

        return map_stream(
            rows, run if "ids" in rows.columns else compute, *arguments, **options
        )

    monkeypatch.setattr(language_model, "map_stream", traced)
    texts = documents(
        spark, [(n, generate_text(n, 50)) for n in range(8)], partitions=1
    )
    model = fit_language_model(texts, MaxentSettings(rows_per_feature=2**18))
    assert len(score_documents(texts, model).collect()) == 8
    for task in ("train", "score"):
        peak = max(int(note.suffix[1:]) for note in tmp_path.glob(f"{task}.*"))
        assert 1 < peak / model.maxent.factors.nbytes < 1.3


def test_shared_rows_are_read_in_any_slices_and_more_than_once(spark, monkeypatch):
    rows = np.arange(46).reshape(23, 2)
    monkeypatch.setattr(batches, "_SHARED_PART_BYTES", rows[:5].nbytes)
    shared = ChunkedBroadcastArray(spark, rows)
    spans = [slice(None), slice(0, 5), slice(4, 16), slice(20, 99), slice(6, 7)] * 2
    batches.ship_package(spark)
    read = spark.sparkContext.parallelize(spans, 2).map(
        lambda span: shared[span].tolist()
    )
    assert read.collect() == [rows[span].tolist() for span in spans]


def test_uses_are_counted_beyond_32_bits():
    model = Maxent(np.ones(4), SMALL_SETTINGS)
    chance = np.random.default_rng(0)
    model.uses += 2**31 - 150
    for _ in range(2):
        model.learn(as_tokens([1] * 100), chance)
    assert (model.uses.min(), model.uses.max()) == (2**31 - 150, 2**31 + 48)


def test_the_run_of_every_number_is_found_without_a_search():
    sizes = np.array([1, 62, 1, 1, 63, 200, 1, 55, 64])
    found = RunIndex(sizes_to_bounds(sizes)).of(np.arange(sizes.sum()))
    assert np.array_equal(found, np.repeat(np.arange(len(sizes)), sizes))


def test_hashing_many_steps_at_once_changes_no_weight_and_no_score(monkeypatch):
    tokens = as_tokens(np.random.default_rng(2).integers(0, 14, 3001) ** 2)

    def trained():
        model = Maxent(np.arange(1, 171), SMALL_SETTINGS)
        model.learn(tokens, np.random.default_rng(3))
        return model.factors, model.log10_probabilities(tokens)

    factors, scores = trained()
    monkeypatch.setattr(maxent, "_HASHED_TOKENS", SMALL_SETTINGS.step_tokens)
    stepwise_factors, stepwise_scores = trained()
    assert np.array_equal(factors, stepwise_factors)
    assert scores == pytest.approx(stepwise_scores)


def test_few_copies_are_averaged_in_one_step_to_the_weights_of_two(spark, monkeypatch):
    training = documents(
        spark, [(n, generate_text(n, 500)) for n in range(4)]
    ).coalesce(1)
    map_stream = language_model.map_stream
    n_means = Counter()

    def counted(rows, *arguments, **options):
        n_means[language_model._COPIES_PER_MEAN] += "team" in rows.columns
        return map_stream(rows, *arguments, **options)

    monkeypatch.setattr(language_model, "map_stream", counted)
    monkeypatch.setattr(language_model, "_TOKENS_PER_COPY", 500)
    in_one = fit_language_model(training, SMALL_SETTINGS, n_updates=1).maxent
    monkeypatch.setattr(language_model, "_COPIES_PER_MEAN", 1)
    in_two = fit_language_model(training, SMALL_SETTINGS, n_updates=1).maxent
    assert list(n_means.values()) == [1, 2]
    assert in_one.weights.any() and np.array_equal(in_one.weights, in_two.weights)


def test_rare_words_wait_for_their_ids_without_a_row_of_their_own(spark):
    texts = documents(spark, [(n, generate_text(n, 300)) for n in range(4)])
    vocabulary = language_model._build_vocabulary(
        language_model.count_tokens(texts), n_common=20
    )
    assert (
        language_model._encode_common_words(texts["doc_id", "text"], vocabulary).count()
        == 4
    )


@pytest.mark.parametrize("n_common", [0, 20])
def test_every_token_is_counted_and_numbered_across_batches(
    spark, monkeypatch, n_common
):
    monkeypatch.setattr(language_model, "_BATCH_BYTES", 500)
    texts = [*EDGE_CASE_TEXTS, *(generate_text(n, 200) for n in range(6))]
    training = documents(spark, enumerate(texts[::2])).coalesce(1)
    vocabulary = language_model._build_vocabulary(
        language_model.count_tokens(training), n_common
    )
    known = {
        bytes(row.word).decode() or None: row for row in vocabulary.words.collect()
    }
    counts = Counter(token for text in texts[::2] for token in tokenize(text))
    assert {word: row["count"] for word, row in known.items()} == counts

    begun = language_model._encode_common_words(
        documents(spark, enumerate(texts)), vocabulary
    )
    encoded = (
        language_model._join_rare_word_ids(begun, vocabulary)
        .toArrow()
        .sort_by("doc_id")
    )
    [batch] = encoded.combine_chunks().to_batches()
    ids = {word: row.id for word, row in known.items()}
    unknown = vocabulary.runs.unknown
    expected = [
        ids.get(token, unknown) for text in texts[1:] for token in tokenize(text)
    ]
    assert vocabulary.runs.tokens(batch[1:]).outcomes.tolist() == expected


@pytest.mark.parametrize("n_known", [0, 1, 255, 256, 3000])
def test_the_index_tells_apart_words_that_differ_in_any_byte_or_in_size(n_known):
    # Made-up words: runs of one byte, of zeros too, with another in each place.
    words = sorted(
        {
            (bytes([fill]) * place + bytes([other])).ljust(size, bytes([fill]))[:size]
            for size in range(34)
            for place in range(size + 1)
            for fill in (0, 97, 255)
            for other in (0, 15, 16, 98)
        }
    )
    known = random.Random(0).sample(words, n_known)
    bounds = sizes_to_bounds([*map(len, words)])
    index = WordIndex(pa.array(known, pa.binary()))
    found = index.find(Spans(b"".join(words), bounds[:-1], bounds[1:]))
    positions = {word: position for position, word in enumerate(known)}
    assert found.tolist() == [positions.get(word, n_known) for word in words]


def test_runs_are_found_among_too_many_numbers_to_list():
    sizes = np.array([1, 62, 70_000, 1, 64, 3])
    found = RunIndex(sizes_to_bounds(sizes)).of(np.arange(sizes.sum()))
    assert np.array_equal(found, np.repeat(np.arange(len(sizes)), sizes))


@pytest.mark.parametrize("span", [slice(0, 1), slice(0, 9), slice(1, 3), slice(6, 99)])
def test_features_that_share_their_hashing_see_only_their_own_text(span):
    features = ((1,), (1, 3), (3, 1), ())
    places = np.array([0, 1, 2, 3, 0, 0, 1, 2, 3])
    tokens = Tokens(np.arange(9), np.arange(9) % 2, places)

    def history(values, distances):
        code = np.ones(9, np.uint64)
        for distance in distances:
            earlier = np.where(places < distance, 0, np.roll(values, distance) + 1)
            code = mix(code, earlier.astype(np.uint64))
        return premix(code)[span]

    expected = [
        *(history(tokens.outcomes, own) for own in features),
        history(tokens.endings, [1]),
    ]
    model = Maxent(np.ones(9), MaxentSettings(4, features, 64))
    assert np.array_equal(model._histories(tokens, span), expected)


def test_empty_tables(spark):
    model = fit_language_model(documents(spark, []), SMALL_SETTINGS)
    assert score_documents(documents(spark, []), model).count() == 0
    row = score_documents(documents(spark, [(1, "never seen")]), model).first()
    assert tuple(row) == (1, 3, 0, 0.0, 0.0, 1.0)


def test_the_model_beats_the_unigram_on_held_out_documents(spark, samples):
    texts = dict(
        spark.read.parquet(f"{samples}/sf0.01/documents.parquet")[
            "doc_id", "text"
        ].collect()
    )
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    figures, n_tokens = fit_reference_unigram(
        [texts[doc_id] for doc_id in texts.keys() - held_out]
    )
    rows = queries.language_model_scores(spark, f"{samples}/sf0.01").collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.held_out, row.train_tokens) == (row.doc_id in held_out, n_tokens)
        assert (row.n_tokens, row.n_known, row.base_score) == figures(texts[row.doc_id])
    unseen = [row for row in rows if row.held_out]
    gain = sum(row.score - row.base_score for row in unseen) / sum(
        row.n_tokens for row in unseen
    )
    assert gain > 0.15
