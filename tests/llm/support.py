"""Helpers for building test documents. All texts are synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba ko mi ru ten sol an ve li dor é üm ña".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "one",
    "Two  Words\n",
    "ÉCOLE École école İstanbul straße",
    "no break space\u0085here\x1c\x00 end",
    "数据 处理 🙂🙂 ▁marked▁ ▁ �",
    "it's they'll 12345 3.14 <s> </s> <|endoftext|> <0x41>",
    "a a a a a a a a a a a a",
    "line\r\nline\r\nline\n\n \nline",
    "x" * 3000,
]


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text) if lower else text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def generate_text(seed: int, n_words: int) -> str:
    """Generate synthetic text with 12 words per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, n_words, 12)
    )


def documents(spark, rows, partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    data = [(doc_id, text, "en", "test", len(text or "")) for doc_id, text in rows]
    return spark.createDataFrame(
        spark.sparkContext.parallelize(data, partitions), DOCUMENTS_SCHEMA
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names, plus one whose name needs quoting."""
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in (*names, "odd.name"))
    )


def write_corpus(corpus_dir, **tables: DataFrame) -> str:
    """Write each table as Parquet under ``corpus_dir`` and return the directory path."""
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def sorted_rows(rows) -> list[tuple]:
    """Return the rows as a sorted list of tuples for order-independent comparison."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
