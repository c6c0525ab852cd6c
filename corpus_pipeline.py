"""From raw documents to token files: filter, de-duplicate, decontaminate, mix and encode.

Each stage takes a SparkSession, the previous stage's output DataFrame, and the data directory. Stage outputs are
materialized as Parquet and read back to avoid recomputation.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from barmill.llm.decontamination import decontaminate
from barmill.llm.jaccard_join import drop_near_duplicates
from barmill.llm.queries import (
    MIX_BUDGET,
    encode_and_digest,
    read_table,
    plan_standard_mix,
)
from barmill.llm.repetition import drop_repetitive
from barmill.llm.workspace import stored, workspace
from barmill.session import start_session


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop very short or repetitive documents."""
    return drop_repetitive(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `sf_dir`."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document sampled twice produces two rows."""
    return plan_standard_mix(docs).apply(docs, MIX_BUDGET)


def token_output(
    spark: SparkSession, docs: DataFrame, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Write the token files, then read them back and return each document's offset, length and checksum."""
    return encode_and_digest(docs, path)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
    ("token_output", token_output),
]


def run(spark: SparkSession, sf_dir: str, token_path: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table. Write token files to `token_path`, or a scratch directory if unset."""
    *preprocessing_stages, (_, output_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with workspace(spark, "pipeline") as materialize:
        for _, stage in preprocessing_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return stored(output_stage(spark, docs, sf_dir, token_path))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("tokens", help="a new folder for the token files")
    args = parser.parse_args()
    run(start_session(), args.data, args.tokens).selectExpr(
        "count(*) AS documents", "sum(n_tokens) AS tokens"
    ).show()


if __name__ == "__main__":
    main()
