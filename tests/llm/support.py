"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string
import zlib

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  TWO\tthree",
    "ÉCOLE école no\u00a0break\u2003here \x00 🙂 İ",
    "1234 -- !!",
]


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def make_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's list index as its ``doc_id``."""
    return make_df(spark, {"doc_id": "bigint", "text": "string"}, enumerate(texts))


def read_sample_rows(sample_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist()


def in_fold(doc_id: int, fold_index: int, num_folds: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % num_folds == fold_index
