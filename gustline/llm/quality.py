"""Rule-based filtering of low-quality documents, evaluated as a short-circuiting cascade.

Each rule only runs on texts that passed all earlier rules. The cheapest order depends on the corpus,
so the rules are first profiled on a sample and then sorted by rejections per second. The order
affects the cost and which rule a rejection is attributed to, but never whether a document passes.
"""

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.llm.batches import Columns, map_stream, to_struct_array, make_text_udf
from gustline.llm.text_measures import TextMetrics


@dataclass(frozen=True)
class QualityRule:
    """A named quality check. ``rejects`` returns a boolean mask of the failing texts in a batch."""

    name: str
    rejects: Callable[[TextMetrics], np.ndarray]


@dataclass(frozen=True)
class RuleProfile:
    """A rule's rejection rate and CPU time per document, measured on a sample."""

    rule: QualityRule
    rejected_share: float
    seconds: float

    @property
    def rejections_per_second(self) -> float:
        """Documents rejected per CPU second. Rules with higher values run earlier."""
        return self.rejected_share / max(self.seconds, 1e-12)


# Common heuristics for web text (based on Rae et al., 2021, and Raffel et al., 2020), excluding
# the English-specific ones. They assume a script that separates words with spaces.
RULES = (
    QualityRule("too_few_words", lambda metrics: metrics.n_words < 50),
    QualityRule(
        "repeated_phrases", lambda metrics: 2 * metrics.n_repeat_words > metrics.n_words
    ),
    QualityRule(
        "repeated_lines", lambda metrics: 2 * metrics.n_dup_lines > metrics.n_lines
    ),
    QualityRule(
        "one_word_dominates",
        lambda metrics: metrics.n_commonest_word > 0.3 * metrics.n_words,
    ),
    QualityRule(
        "words_too_short", lambda metrics: metrics.word_chars < 2.5 * metrics.n_words
    ),
    QualityRule(
        "words_too_long", lambda metrics: metrics.word_chars > 12 * metrics.n_words
    ),
    QualityRule(
        "many_symbols", lambda metrics: metrics.n_symbols > 0.05 * metrics.word_chars
    ),
    QualityRule(
        "many_digits",
        lambda metrics: metrics.count_bytes(b"0123456789") > 0.3 * metrics.word_chars,
    ),
    QualityRule(
        "few_words_with_letters",
        lambda metrics: metrics.count_words(r"\pL") < 0.8 * metrics.n_words,
    ),
    QualityRule(
        "shouting",
        lambda metrics: metrics.count_words(r"^\p{Lu}{2,}\pP*$")
        > 0.6 * metrics.n_words,
    ),
    QualityRule(
        "bullet_list",
        lambda metrics: metrics.count_lines(r"^\s*[-*•]\s") > 0.9 * metrics.n_lines,
    ),
    QualityRule(
        "teasers",
        lambda metrics: metrics.count_lines(r"(\.\.\.|…)\s*$")
        > 1 + 0.3 * metrics.n_lines,
    ),
    QualityRule("placeholder", lambda metrics: metrics.holds("[Ll]orem [Ii]psum")),
)


def profile_rules(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, sample_rows: int = 2000
) -> list[RuleProfile]:
    """Profile each rule independently on a random sample of about ``sample_rows`` documents."""

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            n_rejected, seconds = [], []
            for rule in rules:
                start_time = time.thread_time()
                n_rejected.append(int(rule.rejects(TextMetrics(batch["text"])).sum()))
                seconds.append(time.thread_time() - start_time)
            yield {
                "rule": range(len(rules)),
                "n_texts": [len(batch)] * len(rules),
                "n_rejected": n_rejected,
                "seconds": seconds,
            }

    texts = docs.select(F.col("text").cast("string").alias("text"))
    sample = texts.sample(min(sample_rows / max(docs.count(), 1), 1.0), seed=0)
    means = (
        map_stream(
            sample,
            profile_batches,
            "rule int, n_texts long, n_rejected long, seconds double",
        )
        .groupBy("rule")
        .agg(
            F.sum("n_rejected") / F.sum("n_texts"), F.sum("seconds") / F.sum("n_texts")
        )
    )
    stats_by_rule = {rule_index: stats for rule_index, *stats in means.collect()}
    return [
        RuleProfile(rule, *stats_by_rule.get(i, (0.0, 0.0)))
        for i, rule in enumerate(rules)
    ]


def plan_cascade(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, sample_rows: int = 2000
) -> list[QualityRule]:
    """Sort rules by descending rejections per second; those with no rejections by ascending cost."""
    profiles = profile_rules(docs, rules, sample_rows)
    profiles.sort(key=lambda profile: (-profile.rejections_per_second, profile.seconds))
    return [profile.rule for profile in profiles]


def _find_first_failed_rule(
    metrics: TextMetrics, cascade: Sequence[QualityRule]
) -> pa.Array:
    rejected_by = np.full(len(metrics.texts), None, object)
    remaining = np.arange(len(rejected_by))
    for rule in cascade:
        if not len(remaining):
            break
        rejected = rule.rejects(metrics)
        if rejected.any():
            rejected_by[remaining[rejected]] = rule.name
            remaining = remaining[~rejected]
            metrics = metrics.of_texts(~rejected)
    return pa.array(rejected_by, pa.string())


def evaluate_quality(
    docs: DataFrame, cascade: Sequence[QualityRule], metric_names: Sequence[str] = ()
) -> DataFrame:
    """Add a ``kept`` flag and a ``rejected_by`` column naming each document's first failed rule.

    ``metric_names`` lists :class:`TextMetrics` counts to add for every document, rejected or not.
    Existing columns with the same names are overwritten. Each row is evaluated independently on its
    full text. A null text is treated as empty, which fails the minimum word count.
    """

    def evaluate_batch(batch: pa.Array) -> pa.Array:
        metrics = TextMetrics(batch)
        metric_values = {name: getattr(metrics, name) for name in metric_names}
        rejected_by = _find_first_failed_rule(metrics, cascade)
        return to_struct_array(
            **metric_values, kept=rejected_by.is_null(), rejected_by=rejected_by
        )

    column_types = {
        **dict.fromkeys(metric_names, "long"),
        "kept": "boolean",
        "rejected_by": "string",
    }
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in column_types.items()
    )
    result = make_text_udf(docs.sparkSession, evaluate_batch, schema)(
        F.col("text").cast("string")
    )
    return docs.withColumns({name: result[name] for name in column_types})


def drop_low_quality(docs: DataFrame, cascade: Sequence[QualityRule]) -> DataFrame:
    """Filter to the rows that :func:`evaluate_quality` would keep, without modifying them."""

    def passes_all_rules(batch: pa.Array) -> pa.Array:
        return _find_first_failed_rule(TextMetrics(batch), cascade).is_null()

    quality_udf = make_text_udf(docs.sparkSession, passes_all_rules, "boolean")
    return docs.filter(quality_udf(F.col("text").cast("string")))
