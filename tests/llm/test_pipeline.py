import re

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from gustline.llm.corpus import resolve_tokenizer_path
from gustline.sources.scratch import stored
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    sorted_rows,
    write_corpus,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

LABELS_SCHEMA = "doc_id long, toxic int"


def test_each_stage_removes_only_its_target_content(spark, tmp_path):
    clean = {n: generate_text(n, 70) for n in range(300)} | {
        300: generate_text(300, 30_000)
    }
    # The synthetic word "zzgrump" is a placeholder for a toxic term.
    toxic = {n: generate_text(n, 70) + " zzgrump" for n in range(1000, 1100)}
    low_quality = dict(
        enumerate([*EDGE_CASE_TEXTS, clean[1].replace(" ", " | ")], 2000)
    )
    duplicates = {
        3000: clean[2],
        3001: clean[2].replace("ba", "BA"),
        3002: clean[300] + " more",
    }
    unique_text = generate_text(4000, 400)
    overlapping = {4000: f"{unique_text}\n{clean[3]}"}
    rows = [
        *(clean | toxic | low_quality | duplicates | overlapping).items(),
        (5, clean[5]),
    ]
    labels = [(n, int(n in toxic)) for n in clean | toxic if n % 10]
    corpus_dir = write_corpus(
        tmp_path, labels=spark.createDataFrame(labels, LABELS_SCHEMA)
    )

    docs_df = with_conflicting_columns(
        documents(spark, rows), "score", "kept", "fingerprint", "n_words", "piece"
    )
    expected_by_stage = [
        [*(clean | low_quality | duplicates | overlapping).items(), (5, clean[5])],
        [*(clean | duplicates | overlapping).items(), (5, clean[5])],
        (clean | overlapping).items(),
        (clean | {4000: unique_text}).items(),
    ]
    for (name, stage), expected_rows in zip(corpus_pipeline.STAGES, expected_by_stage):
        result_df = stored(stage(spark, docs_df, corpus_dir), name)
        assert result_df.dtypes == docs_df.dtypes
        assert sorted_rows(result_df["doc_id", "text", "n_chars"]) == sorted_rows(
            (doc_id, text, len(text or "")) for doc_id, text in expected_rows
        ), name
        docs_df = result_df
    plan_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir)
    assert sorted_rows(plan_df.filter("piece = 0").select("doc_id")) == sorted_rows(
        docs_df.select("doc_id")
    )


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.near_dedup, corpus_pipeline.substring_dedup]
)
def test_deduplication_shuffles_text_once(spark, samples, stage):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    corpus_dir = str(samples / "sf0.001")
    plan = get_physical_plan(
        stage(
            session, session.read.parquet(f"{corpus_dir}/documents.parquet"), corpus_dir
        )
    )
    exchanges = re.findall(r"^\(\d+\) Exchange\nInput .*", plan, re.MULTILINE)
    assert (
        sum(bool(re.search(r"\b(text|row)#", exchange)) for exchange in exchanges) == 1
    )


def test_empty_corpus_produces_empty_plan(spark, tmp_path):
    tables = {
        "documents": documents(spark, []),
        "labels": spark.createDataFrame([], LABELS_SCHEMA),
    }
    plan_df = corpus_pipeline.run(spark, write_corpus(tmp_path, **tables))
    assert plan_df.count() == 0 and plan_df.columns[-2:] == ["sequence_id", "offset"]


def test_interrupted_export_resumes_and_packs_rows_with_nulls_in_any_column(
    spark, tmp_path, monkeypatch
):
    valid_rows = [
        (n, generate_text(n, 60 + 400 * n), "en", "test", 1) for n in range(5)
    ]
    rows = [(*row[:i], None, *row[i + 1 :]) for i, row in enumerate(valid_rows)]
    docs_df = spark.createDataFrame([*rows, rows[2], (None,) * 5], DOCUMENTS_SCHEMA)
    labels_df = spark.createDataFrame([(None, 1), (2, None), (3, 0)], LABELS_SCHEMA)
    corpus_dir = write_corpus(tmp_path, documents=docs_df, labels=labels_df)
    output_dir = tmp_path / "output"
    stages = corpus_pipeline.STAGES

    def failing_stage(spark, docs_df, sf_dir):
        return docs_df.selectExpr(
            "assert_true(doc_id < 0, 'interrupted') IS NULL AS never"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:2], *[("near_dedup", failing_stage)] * 2]
    )
    with pytest.raises(Exception, match="interrupted"):
        corpus_pipeline.export(spark, corpus_dir, str(output_dir))
    fail_if_rerun = [(name, failing_stage) for name, _ in stages[:2]]
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*fail_if_rerun, *stages[2:]])
    stage_counts_df = corpus_pipeline.export(spark, corpus_dir, str(output_dir))
    assert [row.n_documents for row in stage_counts_df.collect()] == [7, 7, 5, 4, 4]

    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path("byte_bpe_50k.json")))
    expected = []
    for doc_id, text, *_ in (row for row in rows if row[1]):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        expected += [
            (doc_id, ids[max(end - 1024, 0) : end]) for end in range(len(ids), 0, -1024)
        ]
    assert sorted_rows(expected) == sorted_rows(
        (
            segment.doc_id,
            np.frombuffer(sequence.ids, "<u4")[segment.offset :][
                : segment.length
            ].tolist(),
        )
        for sequence in spark.read.parquet(str(output_dir / "sequences")).collect()
        for segment in sequence.segments
    )
