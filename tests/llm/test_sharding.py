"""Tests for extendible-hash sharding against a recursive reference implementation."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit, xxhash64

from barmill.llm.sharding import assign_shards, write_shards
from barmill.operators import joins
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    table,
    with_clashing_columns,
)


def reference_shards(rows, limit, prefix=""):
    if sum(size for _, _, size in rows) <= limit or len(rows) == 1:
        return {doc_id: int("1" + prefix, 2) for doc_id, _, _ in rows}
    halves = [
        reference_shards(
            [row for row in rows if row[1].startswith(prefix + bit)],
            limit,
            prefix + bit,
        )
        for bit in "01"
    ]
    return halves[0] | halves[1]


@pytest.mark.parametrize("limit", [1000, 20_000, 10**9])
def test_splits_only_oversized_buckets(spark, limit):
    docs = documents(
        spark,
        EDGE_CASE_TEXTS + ["é" * (450 if n % 9 == 0 else n % 40) for n in range(600)],
    )
    rows = [
        (doc_id, f"{key_hash % 2**64:064b}", len((text or "").encode()))
        for doc_id, text, key_hash in docs.select("*", xxhash64("doc_id")).collect()
    ]
    sharded_rows = assign_shards(docs, limit).collect()
    assert {row["doc_id"]: row["shard"] for row in sharded_rows} == reference_shards(
        rows, limit
    )
    assert len(sharded_rows) == len(rows) and {row["page"] for row in sharded_rows} == {
        0
    }


@pytest.mark.parametrize(
    "broadcast_rows", [joins.BROADCAST_ROWS, 0], ids=["broadcast", "shuffled"]
)
def test_skewed_keys_overflow_into_pages_within_size_limit(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    rows = (
        [(1, "x" * 30)] * 100
        + [(None, "y" * (n % 50)) for n in range(100)]
        + [(n, "z" * 9) for n in range(2, 99)]
    )
    sharded_rows = assign_shards(
        table(spark, rows, "doc_id long, text string"), 200
    ).collect()
    assert Counter((row["doc_id"], row["text"]) for row in sharded_rows) == Counter(
        rows
    )
    page_bytes = Counter()
    for row in sharded_rows:
        page_bytes[row["shard"], row["page"]] += row["n_bytes"]
    assert max(page_bytes.values()) <= 200


def test_single_key_produces_one_shard_with_multiple_pages(spark):
    sharded_df = assign_shards(
        table(spark, [(7, "x" * 10)] * 9, "doc_id long, text string"), 30
    )
    assert Counter(sharded_df.select("shard", "page").collect()) == {
        (1, 0): 3,
        (1, 1): 3,
        (1, 2): 3,
    }


def test_large_shard_directory_does_not_shuffle_documents(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 100)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    sharded_df = assign_shards(
        spark.range(20_000).selectExpr("id AS doc_id", "'0123456789' AS text"), 200
    )
    assert (
        "hashpartitioning"
        not in sharded_df._jdf.queryExecution().executedPlan().toString()
    )
    rows_per_shard = Counter(sharded_df.select("shard").collect())
    assert rows_per_shard.total() == 20_000 and max(rows_per_shard.values()) <= 20


def test_writes_one_file_per_shard_and_preserves_columns(spark, tmp_path):
    docs = with_clashing_columns(
        documents(spark, [None, *["text " * 20] * 99])
    ).withColumn("shard", lit("old"))
    written_df = write_shards(docs, f"{tmp_path}/shards", 2000)
    assert collect_sorted(
        written_df.drop("n_bytes", "shard", "page")
    ) == collect_sorted(docs.drop("shard"))
    assert (
        len(written_df.inputFiles())
        == written_df.select("shard").distinct().count()
        > 4
    )


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert write_shards(documents(spark, []), f"{tmp_path}/shards", 100).collect() == []
