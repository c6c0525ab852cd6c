"""Small synthetic corpora and pure Python reference implementations of logic shared by all operators."""

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from barmill.frames import local_frame

# Synthetic edge cases: null and blank texts, whitespace variants, control characters and 2- to 4-byte characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two\twords\n",
    "nul\x00inside \x00 \x1c\x85 no\xa0break em\u2003space",
    "École ÉCOLE straße 漢字 😀😀 e\u0301",
    "x" * 50_000,
]
# Names that collide with the operators' intermediate and output columns.
CLASHING_NAMES = [
    "row",
    "size",
    "hash",
    "count",
    "doc",
    "origin",
    "spans",
    "cell",
    "site",
    "_salt",
    "_place",
    "a.b",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words_of(text: str | None) -> list[str]:
    return split_words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )


def make_random_text(seed: int, n_words: int, vocab_size: int = 100_000) -> str:
    """Generate random words. With the default vocabulary size, texts from different seeds have almost no overlap."""
    randrange = random.Random(seed).randrange
    return " ".join(f"w{randrange(vocab_size)}" for _ in range(n_words))


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    """Apply random word substitutions, insertions and deletions to `text`."""
    words, rng = text.split(), random.Random(seed)
    for _ in range(n_edits):
        pos, (n_deleted, n_inserted) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[pos : pos + n_deleted] = [f"new{rng.randrange(10**9)}"] * n_inserted
    return " ".join(words)


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return local_frame(spark, rows, StructType.fromDDL(schema)).coalesce(2)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, enumerate(texts), "doc_id long, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit(f"my {name}").alias(name) for name in CLASHING_NAMES])


def make_wide_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) rows, with extra columns to test name collisions."""
    return with_clashing_columns(table(spark, rows, "doc_id long, text string"))


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list[dict]:
    """Collect all rows as dicts sorted by `key`, nulls first."""
    return sorted(
        df.toArrow().to_pylist(),
        key=lambda row: (row[key] is not None, row[key], repr(row)),
    )
