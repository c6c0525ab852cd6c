"""Tests for word tokenization, hashing, and helpers that share state between the driver and tasks."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from barmill.llm.arrays import binary_array, from_binary, merge_spans
from barmill.llm.sharing import SEGMENT_LENGTH, sum_partition_vectors
from barmill.llm.words import TokenizedTexts, count_words, slice_by_bytes
from barmill.llm.workspace import SHUFFLE_CLEANUP_CONF, workspace
from barmill.storage import exists
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted, documents, split_words

TEXTS = st.lists(
    st.none()
    | st.text("ab \n\x00é😀", max_size=40)
    | st.sampled_from(EDGE_CASE_TEXTS[:-1]),
    max_size=6,
)


@settings(deadline=None)
@given(TEXTS)
def test_words_and_window_hashes_match_reference_split(texts):
    tokenized = TokenizedTexts(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert tokenized.strings().to_pylist() == expected
    assert tokenized.counts.tolist() == [len(split_words(text)) for text in texts]
    for width in (1, 3):
        windows = [
            tuple(expected[i : i + width]) for i in range(len(expected) - width + 1)
        ]
        hashes = tokenized.hash_windows(width).tolist()
        assert (
            len(set(zip(windows, hashes, strict=True)))
            == len(set(windows))
            == len(set(hashes))
        )


def test_long_word_hash_depends_on_chunk_order():
    first, second, third = "a" * 8, "b" * 8, "c" * 8
    assert (
        len(
            set(
                TokenizedTexts(
                    pa.array([first + second + third, first + third + second])
                ).hashes
            )
        )
        == 2
    )


def test_slices_cover_every_row_once():
    texts = pa.array(EDGE_CASE_TEXTS * 3)
    assert [
        text
        for row_slice in slice_by_bytes(texts, 20)
        for text in texts[row_slice].to_pylist()
    ] == EDGE_CASE_TEXTS * 3


def test_merges_overlapping_spans():
    starts, ends = merge_spans(np.array([0, 1, 2, 9, 12]), np.array([9, 3, 5, 10, 13]))
    assert (starts.tolist(), ends.tolist()) == ([0, 9, 12], [9, 10, 13])


def test_decodes_sliced_binary_arrays():
    values, offsets = from_binary(
        binary_array(np.arange(6, dtype="<u2"), np.array([0, 1, 1, 4, 6]))[1:3], "<u2"
    )
    assert (values.tolist(), offsets.tolist()) == ([1, 2, 3], [0, 0, 3])


def test_spark_word_count_matches_reference_split(spark):
    counts_df = documents(spark, EDGE_CASE_TEXTS).select(
        "doc_id", count_words(col("text")).alias("n")
    )
    assert [row["n"] for row in collect_sorted(counts_df)] == [
        len(split_words(text)) for text in EDGE_CASE_TEXTS
    ]


def test_sums_vectors_across_partitions(spark):
    length = 2 * SEGMENT_LENGTH + 5

    def compute_histogram(batches):
        return sum(
            np.bincount(batch["id"].to_numpy() % length, minlength=length)
            for batch in batches
        )

    assert (
        sum_partition_vectors(
            spark.range(3 * length, numPartitions=5), compute_histogram, length
        )
        == 3
    ).all()


def test_workspace_deletes_files_and_restores_config_on_exit(spark):
    original_conf = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    with workspace(spark, "trial") as materialize:
        files = materialize(spark.range(10).repartition(2)).inputFiles()
        assert files and all(exists(spark, file) for file in files)
    assert not any(exists(spark, file) for file in files)
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == original_conf
