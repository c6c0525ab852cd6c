"""Lossless round-trip tests for the range coder and token files."""

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barmill.llm.range_coder import (
    ID_LIMIT,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from barmill.llm.token_files import read_token_files, write_token_files
from barmill.llm.tokenizing import Encoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    make_random_text,
    make_wide_documents,
)

# Synthetic texts that resemble the tokenizer's special tokens and markers.
TRICKY_TEXTS = [
    "a ~ b~ ~~ c",
    "x<|endoftext|>y <|startoftext|>",
    "it 's it's ΟΔΟΣ Σ \u0301a İ 123",
]
TRICKY_TEXTS += [
    "<|ENDOFTEXT|>. IT'S. a., b.\u0338 É. 1. E\u0301. 's! . a×! a÷, ß#$%&* é's a_ a' x\u0161. ÿ..."
]


def get_tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@settings(deadline=None, max_examples=30)
@given(st.lists(st.sampled_from([0, 1, 2, 70_000, ID_LIMIT - 1]), max_size=40))
def test_short_blocks_round_trip(ids):
    assert decode_block(encode_block(np.array(ids, np.uint32))).tolist() == ids


@pytest.mark.parametrize(
    "count, alphabet", [(512, 1), (513, 2), (100_001, 50), (300_000, ID_LIMIT)]
)
def test_long_blocks_round_trip(count, alphabet):
    ids = np.random.default_rng(count).integers(0, alphabet, count)
    assert (decode_block(encode_block(ids)) == ids).all()


def test_each_context_order_improves_compression():
    def measure_bits_per_id(ids):
        block = encode_block(ids.reshape(-1))
        assert (decode_block(block) == ids.reshape(-1)).all()
        return 8 * len(block) / ids.size

    rng = np.random.default_rng(0)
    first, second = rng.integers(0, 16, (2, 100_000))
    assert measure_bits_per_id(rng.geometric(0.5, 200_000)) < 2.3
    # Entropy is 5 and 5.6 bits per ID without context, and 2 and 2.7 with order-1 and order-2 context respectively.
    assert measure_bits_per_id(np.column_stack([first, 16 + first])) < 2.9
    assert (
        measure_bits_per_id(
            np.column_stack([first, 16 + second, 32 + (first + second) % 16])
        )
        < 4.2
    )


def test_detects_corrupt_and_truncated_blocks():
    block = encode_block(np.arange(40) % 7)
    # Flip a bit in each byte in turn, and truncate the block at every length.
    for offset in range(len(block)):
        for corrupt_block in (
            block[:offset] + bytes([block[offset] ^ 4]) + block[offset + 1 :],
            block[:offset],
        ):
            with pytest.raises(CorruptBlockError):
                decode_block(corrupt_block)


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_match_reference_tokenizer(name, by_word):
    encoder = Encoder(get_tokenizer_path(name))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    assert encoder.by_word == by_word

    @settings(deadline=None)
    @given(
        st.lists(
            st.text()
            | st.text("A'. ~s1\n\u0301Éé")
            | st.sampled_from(EDGE_CASE_TEXTS[:-1] + TRICKY_TEXTS)
        )
    )
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected

    assert_ids_match()


def test_token_files_contain_all_rows_ordered_by_doc_id(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *TRICKY_TEXTS,
        make_random_text(0, 30_000),
        *[make_random_text(seed, seed) for seed in range(60)],
    ]
    rows = [(None, "no id"), (-5, "twice"), (-5, "twice"), *enumerate(texts)]
    docs = make_wide_documents(spark, rows[::-1])
    write_token_files(
        docs, f"{tmp_path}/tokens", get_tokenizer_path(), end_id=2, block_ids=2000
    )

    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    start = 0
    for (doc_id, text), row in zip(
        rows,
        collect_sorted(read_token_files(spark, f"{tmp_path}/tokens"), "start"),
        strict=True,
    ):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert row == {
            "doc_id": doc_id,
            "start": start,
            "n_tokens": len(ids),
            "ids": np.array(ids, "<u4").tobytes(),
        }
        start += len(ids)
    assert spark.read.parquet(f"{tmp_path}/tokens/blocks").count() > 3


def test_empty_input_writes_empty_token_files(spark, tmp_path):
    write_token_files(
        documents(spark, []), f"{tmp_path}/tokens", get_tokenizer_path(), end_id=2
    )
    assert read_token_files(spark, f"{tmp_path}/tokens").collect() == []
