"""Integration tests for the corpus queries and pipeline, checked against reference SQL where possible."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when
from tokenizers import Tokenizer

import corpus_pipeline
from barmill.llm import queries
from barmill.sqlspec import statement
from tests.compare import assert_same_rows, connect_duckdb
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    apply_random_edits,
    make_random_text,
    table,
    with_clashing_columns,
)

DOCS_SCHEMA = "doc_id long, text string, source string"


def assert_matches_sql(actual, connection, name):
    expected = connection.sql(statement(name)).to_arrow_table()
    assert_same_rows(actual.select(*expected.column_names), expected)


@pytest.mark.parametrize(
    "query, name",
    [
        (queries.repetition_verdicts, "repetition_counts"),
        (queries.near_duplicates, "near_duplicates"),
        (queries.repeated_substrings, "repeated_substrings"),
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query, name):
    assert_matches_sql(query(spark, sample_dir), connect_duckdb(sample_dir), name)


def test_url_rules_match_reference_sql(spark, sample_dir):
    rule_verdict = when(col("rule").isNotNull(), col("verdict"))
    verdicts = queries.url_verdicts(spark, sample_dir).withColumn(
        "verdict", rule_verdict
    )
    assert_matches_sql(verdicts, connect_duckdb(sample_dir), "url_rule_matches")


def test_language_model_outperforms_baseline_on_held_out_documents(spark, sample_dir):
    scores = queries.language_model_scores(spark, sample_dir)
    connection = connect_duckdb(sample_dir)
    ids = [
        doc_id for [doc_id] in connection.sql("SELECT doc_id FROM documents").fetchall()
    ]
    connection.register(
        "folds",
        pa.table(
            {"doc_id": ids, "held_out": [zlib.crc32(b"%d" % n) % 7 == 2 for n in ids]}
        ),
    )
    assert_matches_sql(scores, connection, "unigram_scores")
    gains = [
        row["score"] - row["base_score"] for row in scores.filter("held_out").collect()
    ]
    assert sum(gains) > 0 and np.mean(np.array(gains) > 0) > 0.8


def write_input_tables(spark, folder, docs, benchmark_items):
    with_clashing_columns(table(spark, docs, DOCS_SCHEMA)).write.parquet(
        f"{folder}/documents.parquet"
    )
    table(spark, enumerate(benchmark_items), "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean = [
        (None, make_random_text(50, 100), "books"),
        *[
            (n, make_random_text(n, 100), "books" if n < 19 else None)
            for n in range(39)
        ],
    ]
    rejected_texts = [
        *EDGE_CASE_TEXTS,
        "spam and eggs " * 50,
        apply_random_edits(make_random_text(1, 100), 1, 0),
        f"{make_random_text(60, 80)} {make_random_text(61, 20)}",
    ]
    docs = (
        clean
        + clean[1:3]
        + [(100 + n, text, "books") for n, text in enumerate(rejected_texts)]
    )
    input_dir = write_input_tables(
        spark, tmp_path, docs, [make_random_text(61, 20), None]
    )
    rows = collect_sorted(
        corpus_pipeline.run(spark, input_dir, f"{tmp_path}/tokens"), "start"
    )

    # A 3:1 weighting would exceed the copy limit for books, so each book is sampled twice and the other documents once.
    expected = [doc for doc in clean for _ in range(2 if doc[2] else 1)]
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    token_ids = [
        np.array(tokenizer.encode(text, add_special_tokens=False).ids + [2], "<u4")
        for _, text, _ in expected
    ]
    assert [(row["doc_id"], row["ids_crc32"]) for row in rows] == [
        (doc[0], zlib.crc32(ids)) for doc, ids in zip(expected, token_ids)
    ]


def test_pipeline_returns_no_rows_for_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_input_tables(spark, tmp_path, [], [])
        ).collect()
        == []
    )
