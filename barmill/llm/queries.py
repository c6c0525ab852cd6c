"""Queries that run each operator with its production settings on the tables in a data directory.

The directory contains `<table>.parquet` for `documents`, `benchmark`, `pages` and `labels`.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    greatest,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    sha2,
    trim,
)

from barmill.llm.decontamination import find_leaks
from barmill.llm.jaccard_join import near_duplicate_classes
from barmill.llm.language_model import train_language_model
from barmill.llm.mixing import MixPlan, cycled_weights, plan_mix
from barmill.llm.repetition import measure_repetition
from barmill.llm.sharding import shard_hash_prefix, write_shards
from barmill.llm.substring_dedup import remove_duplicate_substrings
from barmill.llm.token_files import read_token_files, write_token_files
from barmill.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from barmill.llm.words import WHITESPACE_PATTERN
from barmill.storage import create_scratch_dir

URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
SHARD_BYTES = 16 << 20
MIX_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MIX_MAX_COPIES = 2
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, allowing edits to at most 20% of an item's words."""
    return find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, using URL rules or host reputation.

    A page whose path ends in the id of a labelled document inherits that document's outcome: it is bad if the
    document is toxic or low quality.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    doc_id = regexp_extract(
        "url", r"://[^/?#]*[^?#]*/(\d+)(?:\.\w+|/)?(?:[?#]|\z)", 1
    ).try_cast("long")
    is_bad = greatest(col("quality") == 0, col("toxic") == 1)
    labels = read_table(spark, data_dir, "labels").select("doc_id", is_bad.alias("bad"))
    outcomes = pages.select("url", doc_id.alias("doc_id")).join(labels, "doc_id")
    return classify_urls(pages, outcomes, URL_RULES).drop("url")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shards of at most 16 MiB of text, and return each document's location as read back."""
    path = f"{create_scratch_dir(spark, 'shards')}/documents"
    shards = write_shards(read_table(spark, data_dir, "documents"), path, SHARD_BYTES)
    prefix = shard_hash_prefix(col("shard"))
    return shards.select(
        "doc_id",
        "n_bytes",
        "shard",
        "page",
        prefix.alias("hash_prefix"),
        length(prefix).alias("depth"),
    )


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the corpus size, with round-robin source weights 3, 1, 2 and at most 2 copies per document."""
    return plan_mix(docs, cycled_weights(MIX_WEIGHTS), [MIX_BUDGET], MIX_MAX_COPIES)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words the standard mix samples from each document, along with its source's target."""
    return plan_standard_mix(read_table(spark, data_dir, "documents")).report(
        MIX_BUDGET
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the filter."""
    return measure_repetition(read_table(spark, data_dir, "documents"))


def encode_and_digest(
    docs: DataFrame, path: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, by default to scratch space, and read back each document's offset, length and CRC-32.

    The tokenizer is loaded from `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable.
    """
    spark = docs.sparkSession
    path = path or f"{create_scratch_dir(spark, 'tokens')}/documents"
    write_token_files(
        docs,
        path,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        END_ID,
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token ids, and read back each one's offset, length and checksum."""
    return encode_and_digest(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on 6/7 of the documents and score all of them, including the `held_out` split."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 7).eqNullSafe(2)
    model = train_language_model(docs.filter(~is_held_out))
    train_tokens = lit(model.vocabulary.tokens).cast("long").alias("train_tokens")
    scores = model.score(docs).withColumn("held_out", is_held_out)
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking those with Jaccard similarity of at least 0.9 on 3-word shingles."""
    return near_duplicate_classes(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans of 35+ words, and return each document's word counts and a hash of its remaining text."""
    deduped = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), window=35
    )
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), WHITESPACE_PATTERN, " ")
    )
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )
