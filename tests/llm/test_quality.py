import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gustline.llm import queries
from gustline.llm.quality import (
    RULES,
    QualityRule,
    drop_low_quality,
    evaluate_quality,
    plan_cascade,
)
from gustline.llm.text_measures import TextMetrics
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    sorted_rows,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
CLEAN_TEXT = generate_text(0, 240)

# One deliberately low-quality text for each rule.
LOW_QUALITY_TEXTS = {
    "too_few_words": generate_text(1, 49),
    "repeated_phrases": " ".join([generate_text(2, 40)] * 2),
    "repeated_lines": "\nmenu\n".join(CLEAN_TEXT.split("\n")) + "\nmenu" * 4,
    "one_word_dominates": CLEAN_TEXT.replace(" ", " buy "),
    "words_too_short": " ".join(word[:2] for word in CLEAN_TEXT.split()),
    "words_too_long": " ".join(word * 3 for word in CLEAN_TEXT.split()),
    "many_symbols": CLEAN_TEXT.replace(" ", "$$ "),
    "many_digits": CLEAN_TEXT.replace(" ", "1234 "),
    "few_words_with_letters": CLEAN_TEXT.replace("\n", " . , ; : !\n"),
    "shouting": CLEAN_TEXT.upper(),
    "bullet_list": "- " + CLEAN_TEXT.replace("\n", "\n• "),
    "teasers": CLEAN_TEXT.replace("\n", "...\n"),
    "placeholder": CLEAN_TEXT + " Lorem ipsum",
}


def brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.text("  \n\n\r\vab#é ", max_size=40), min_size=1, max_size=5
    )
)
def test_counts_match_brute_force(texts):
    metrics = TextMetrics(pa.array(texts, pa.string()))
    assert list(zip(*(getattr(metrics, name) for name in COUNT_COLUMNS))) == list(
        map(brute_force, texts)
    )


def test_each_rule_rejects_its_violation_and_accepts_clean_text():
    for rule in RULES:
        metrics = TextMetrics(
            pa.array([LOW_QUALITY_TEXTS[rule.name], CLEAN_TEXT, generate_text(1, 50)])
        )
        assert rule.rejects(metrics).tolist() == [True, False, False], rule.name


def test_rules_are_ordered_by_rejections_per_cost(spark):
    def make_rule(name, min_length, cost):
        def rejects(metrics):
            sum(range(cost))
            return np.array(
                [len(text) < min_length for text in metrics.texts.to_pylist()]
            )

        return QualityRule(name, rejects)

    rules = [
        make_rule("idle", 0, 10),
        make_rule("dear", 180, 5_000_000),
        make_rule("weak", 20, 50_000),
    ]
    docs_df = documents(spark, [(n, "x" * n) for n in range(200)], 1)
    cascade = plan_cascade(
        docs_df, [*rules, make_rule("sharp", 160, 50_000)], sample_rows=150
    )
    assert [rule.name for rule in cascade] == ["sharp", "weak", "dear", "idle"]


def test_later_rules_skip_rejected_documents(spark):
    def rejects_long_texts(metrics):
        assert (metrics.n_words >= 50).all()
        return metrics.n_words > 100

    docs_df = documents(
        spark, enumerate([None, "short", generate_text(1, 60), CLEAN_TEXT]), 1
    )
    results = evaluate_quality(
        docs_df, [RULES[0], QualityRule("long", rejects_long_texts)]
    ).collect()
    assert [row.rejected_by for row in results] == [
        "too_few_words",
        "too_few_words",
        None,
        "long",
    ]


def test_filtering_is_independent_of_rule_order_and_handles_edge_case_rows(spark):
    valid_rows = [
        (None, CLEAN_TEXT),
        (100, CLEAN_TEXT),
        (100, CLEAN_TEXT),
        (101, generate_text(4, 150_000)),
    ]
    rows = [*enumerate([*LOW_QUALITY_TEXTS.values(), *EDGE_CASE_TEXTS]), *valid_rows]
    docs_df = with_conflicting_columns(documents(spark, rows), "kept", "n_words")
    expected = sorted_rows(
        with_conflicting_columns(documents(spark, valid_rows), "kept", "n_words")
    )
    for cascade in (RULES, RULES[::-1], plan_cascade(docs_df)):
        assert sorted_rows(drop_low_quality(docs_df, cascade)) == expected
    metrics_df = evaluate_quality(docs_df, RULES, COUNT_COLUMNS).select(
        "doc_id", *COUNT_COLUMNS
    )
    assert sorted_rows(metrics_df) == sorted_rows(
        (doc_id, *brute_force(text)) for doc_id, text in rows
    )


def test_empty_table(spark):
    empty_df = documents(spark, [])
    assert plan_cascade(empty_df) == list(RULES)
    assert evaluate_quality(empty_df, RULES).collect() == []


def test_quality_results_agree_with_sample_labels(spark, samples):
    labels_df = spark.read.parquet(f"{samples}/sf0.1/labels.parquet")
    rows = (
        queries.quality_results(spark, f"{samples}/sf0.1")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert not any(row.kept for row in rows if row.base_failed)
    high_quality_kept, low_quality_kept = (
        [row.kept for row in rows if not row.base_failed and row.quality == n]
        for n in (1, 0)
    )
    assert np.mean(high_quality_kept) > 0.99 and np.mean(low_quality_kept) < 0.05
