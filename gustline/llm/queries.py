"""Named queries that run the operators over the full tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.batches import select_doc_texts
from gustline.llm.corpus import in_fold, read_table, resolve_tokenizer_path
from gustline.llm.language_model import fit_language_model, score_documents
from gustline.llm.licenses import scan_licenses
from gustline.llm.packing import pack_pieces
from gustline.llm.quality import evaluate_quality, plan_cascade
from gustline.llm.sentence_pieces import SentencePieceModel, encode_documents
from gustline.llm.simhash import find_near_duplicate_groups
from gustline.llm.substring_dedup import remove_repeated_passages
from gustline.llm.token_pieces import ByteLevelTokenizer, tokenize_into_pieces
from gustline.llm.toxicity import (
    DEFAULT_THRESHOLD,
    ToxicityModel,
    fit_toxicity_model,
    score_toxicity,
)
from gustline.llm.vector_search import build_index, find_nearest_vectors

SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability, with one of seven folds ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 7)
    model = fit_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on ``docs`` and the labels in ``data_dir``, holding out a quarter."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity_model(docs, labels.filter(~in_fold("doc_id", 4)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and apply both the default and the per-language threshold."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, train_toxicity_model(docs, data_dir)).select(
        "doc_id",
        in_fold("doc_id", 4).alias("held_out"),
        "score",
        (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "is_toxic",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's removed word count and remaining text hash."""
    deduplicated = remove_repeated_passages(
        select_doc_texts(read_table(spark, data_dir, "documents"))
    )
    normalized_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " "
    )
    digest = F.sha2(F.trim(normalized_text), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's SentencePiece ids and of the decoded text."""
    model = SentencePieceModel.load(resolve_tokenizer_path("piece_bpe_32k.model"))
    docs = read_table(spark, data_dir, "documents")
    return encode_documents(docs, model, add_eos=True, with_decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses each document mentions. The base columns cover exact phrase matches."""
    summary = scan_licenses(read_table(spark, data_dir, "documents")).summary()
    return summary.withColumnsRenamed(
        {"n_phrases": "n_base", "phrase_labels": "base_labels"}
    )


def training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents with byte-level BPE, split into pieces that fit a training sequence."""
    tokenizer = ByteLevelTokenizer(resolve_tokenizer_path("byte_bpe_50k.json"))
    return tokenize_into_pieces(docs, tokenizer, SEQUENCE_TOKENS, EOS_TOKEN_ID)


def packing_plan(docs: DataFrame) -> DataFrame:
    """Return each piece's sequence and offset, with its token ids replaced by a checksum."""
    pieces = training_pieces(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(pieces, SEQUENCE_TOKENS)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the :func:`packing_plan` for all documents."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = find_near_duplicate_groups(docs, shingle_words=3, max_distance=3)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, whether it fails on those alone, and the overall result."""
    docs = read_table(spark, data_dir, "documents")
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    base_failed = (F.col("n_words") < 50) | (
        100 * F.col("n_repeat_words") > 50 * F.col("n_words")
    )
    return evaluate_quality(docs, plan_cascade(docs), metric_names).select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept", "rejected_by"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbors of each vector whose id is divisible by 20, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % 20 == 0)
    return find_nearest_vectors(build_index(embeddings), queries, k=20)
