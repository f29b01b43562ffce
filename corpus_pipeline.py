"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage reads the previous stage's full output from Parquet in the shared directory, so losing
an executor only requires recomputing part of one stage. Every stage except the last preserves its
input columns, including any extra ones. Empty input produces empty output at every stage.
"""

import argparse
from collections.abc import Callable
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.corpus import read_table
from gustline.llm.packing import assemble_sequences, pack_pieces
from gustline.llm.quality import drop_low_quality, plan_cascade
from gustline.llm.queries import (
    SEQUENCE_TOKENS,
    packing_plan,
    train_toxicity_model,
    training_pieces,
)
from gustline.llm.simhash import drop_near_duplicates
from gustline.llm.substring_dedup import remove_repeated_passages
from gustline.llm.toxicity import drop_toxic
from gustline.session import build_session
from gustline.sources.files import StoragePath
from gustline.sources.scratch import stored


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using per-language thresholds. Null text is treated as empty."""
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs, plan_cascade(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages found in a lower-id document and update ``n_chars``. Keep emptied rows."""
    # Drop n_chars first: dropping it afterwards would shuffle the text a second time.
    deduped = remove_repeated_passages(
        docs.drop("n_chars"), window_words=50, report=False
    )
    return deduped.withColumn("n_chars", F.length("text")).to(docs.schema.toNullable())


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. Empty text yields only the EOS token."""
    return packing_plan(docs)


STAGES = [
    ("toxicity", toxicity),
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all ``STAGES`` to the documents in a corpus directory."""
    df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        df = stored(stage(spark, df, sf_dir), name)
    return df


def export(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Write the training data and return the document count after each cleaning stage.

    Each cleaning stage writes its output to a table under ``output_dir``, and ``sequences`` holds
    the packed token ids. Rerunning after an interruption reuses the completed tables and resumes
    from there, so use a new output directory if the corpus has changed.
    """

    def load_or_compute(name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Load a stage's table, writing it if needed. Keep partial output and retry at a new path."""
        for attempt in count(1):
            table = StoragePath(spark, output_dir) / (
                name if attempt == 1 else f"{name}-{attempt}"
            )
            if not table.exists():
                compute().write.parquet(table.path, compression="zstd")
            elif not (table / "_SUCCESS").exists():
                continue
            return spark.read.parquet(table.path)

    docs = read_table(spark, sf_dir, "documents")
    doc_counts = [("input", docs.count())]
    for name, stage in STAGES[:-1]:
        docs = load_or_compute(name, partial(stage, spark, docs, sf_dir))
        doc_counts.append((name, docs.count()))
    chunks = training_pieces(docs)
    load_or_compute(
        "sequences", lambda: assemble_sequences(pack_pieces(chunks, SEQUENCE_TOKENS))
    )
    return spark.createDataFrame(doc_counts, "stage string, n_documents long")


def main() -> None:
    """Run :func:`export` from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    parser.add_argument(
        "corpus_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output_dir", help="folder for the cleaned documents and the sequences"
    )
    args = parser.parse_args()
    export(build_session(args.local), args.corpus_dir, args.output_dir).show()


if __name__ == "__main__":
    main()
