"""Tests for the FM-index and substring deduplication against brute-force window counts."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barmill.llm.fm_index import SEPARATOR, FmIndex, WaveletTree
from barmill.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    apply_random_edits,
    make_random_text,
    make_wide_documents,
    split_words,
)

PASSAGES = st.lists(
    st.lists(st.integers(1, 3), min_size=1, max_size=25), min_size=1, max_size=6
)


def concat_passages(passages):
    return np.array(
        [symbol for passage in passages for symbol in [*passage, SEPARATOR]]
    )


def reference_deduplicated_words(texts, window):
    docs = [split_words(text) for text in texts]
    counts = Counter(
        tuple(words[i : i + window])
        for words in docs
        for i in range(len(words) - window + 1)
    )
    for words in docs:
        starts = [
            i
            for i in range(len(words) - window + 1)
            if counts[tuple(words[i : i + window])] > 1
        ]
        removed = {i + offset for i in starts for offset in range(window)}
        yield [word for i, word in enumerate(words) if i not in removed]


def test_wavelet_tree_rank_is_correct_and_size_is_near_entropy():
    sequence = np.minimum(np.random.default_rng(0).zipf(1.5, 5000), 4000)
    tree = WaveletTree(sequence)
    symbols = sequence[:500]
    positions = np.arange(5000, 0, -10)
    expected = [
        np.count_nonzero(sequence[:position] == symbol)
        for symbol, position in zip(symbols, positions)
    ]
    assert tree.rank(symbols, positions[None])[0].tolist() == expected
    probabilities = np.unique(sequence, return_counts=True)[1] / len(sequence)
    assert (
        64 * len(tree.bits.words) / len(sequence)
        < 2 - (probabilities * np.log2(probabilities)).sum()
    )


@settings(deadline=None)
@given(PASSAGES, PASSAGES, st.integers(1, 8))
def test_matching_statistics_agree_with_brute_force_search(
    indexed, unindexed, min_length
):
    duplicate_mask = np.arange(len(indexed)) % 3 == 2
    counts = Counter()
    for passage, is_duplicated in zip(indexed, duplicate_mask):
        substrings = [
            tuple(passage[a:b]) for b in range(len(passage) + 1) for a in range(b)
        ]
        counts.update(substrings * (1 + is_duplicated))
    index = FmIndex(concat_passages(indexed), duplicate_mask)
    text = concat_passages(indexed + unindexed)
    starts = [
        next(a for a in range(b + 1) if a == b or counts[tuple(text[a:b])] > 1)
        for b in range(len(text))
    ]
    assert index.match_starts(text, np.arange(len(text))).tolist() == starts

    def get_window_ends(spans):
        return {
            end for first, last in spans for end in range(first + min_length, last + 1)
        }

    assert get_window_ends(
        zip(*index.long_matches(text, min_length))
    ) == get_window_ends(zip(starts, range(len(text))))


@pytest.mark.parametrize("window, crowd", [(35, 4096), (35, 3), (8, 2), (1, 4096)])
def test_removes_exactly_the_words_in_duplicate_windows(spark, window, crowd):
    shared = make_random_text(1, 60)
    texts = EDGE_CASE_TEXTS + [
        f"é{make_random_text(100 + n, n)}\n{shared}\t{make_random_text(200 + n, 40 - n)}"
        for n in range(41)
    ]
    texts += [f"{make_random_text(2, window)} x", f"y {make_random_text(2, window)}"]
    texts += [
        f"{make_random_text(3, window - 1)} x",
        f"y {make_random_text(3, window - 1)}",
    ]
    texts += [
        "la " * window,
        "li " * (window + 1),
        "do re mi " * 500,
        f"{make_random_text(4, 50)} and {make_random_text(4, 50)}",
    ]
    texts += [
        " ".join(
            (make_random_text(300 + period, period).split() * 40)[: window + period]
        )
        for period in range(1, 40)
    ]
    texts += [
        apply_random_edits(make_random_text(5, 300), 4, seed) for seed in range(12)
    ] + [make_random_text(seed, 80, 2) for seed in range(30)]
    texts += [
        make_random_text(6, 100),
        make_random_text(6, 100).replace(" ", " \n"),
        make_random_text(6, 100).upper(),
        f"{make_random_text(7, 90_000)} {shared}",
    ]
    rows = collect_sorted(
        remove_duplicate_substrings(
            documents(spark, texts), window, shard_bytes=5000, crowd=crowd
        )
    )
    for row, text, expected_words in zip(
        rows, texts, reference_deduplicated_words(texts, window), strict=True
    ):
        assert split_words(row["text"]) == expected_words
        assert (row["n_words"], row["n_removed"]) == (
            len(split_words(text)),
            len(split_words(text)) - len(expected_words),
        )
        assert row["n_removed"] or row["text"] == text


def test_preserves_whitespace_extra_columns_and_null_or_duplicate_ids(spark):
    rows = [
        (None, " keep\nthis a b c\tand\n"),
        (None, "a b c"),
        *[(1, "x y z !")] * 2,
        (1, "p q r"),
        (2, None),
    ]
    docs = make_wide_documents(spark, rows)
    result = collect_sorted(remove_duplicate_substrings(docs, window=3))
    assert [row["text"] for row in result] == [
        " keep\nthis and\n",
        "",
        "",
        "",
        "p q r",
        None,
    ]
    assert (
        result[0]["removed"] == [{"first": 2, "last": 5}]
        and result[0]["spans"] == "my spans"
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
