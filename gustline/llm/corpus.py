"""Shared helpers for corpus jobs: table loading, fold assignment and tokenizer paths."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.sources.inputs import input_path

HELD_OUT_FOLD = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``embeddings`` or ``conversations``."""
    return spark.read.parquet(input_path(data_dir, name))


def in_fold(id_column: str, n_folds: int, fold: int = HELD_OUT_FOLD) -> Column:
    """Check if the id string's CRC-32 modulo ``n_folds`` equals ``fold``. False for null ids."""
    return (F.crc32(F.col(id_column).cast("string")) % n_folds).eqNullSafe(fold)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
