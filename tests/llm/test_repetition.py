"""Tests for the repetition filters against a pure Python reference implementation."""

from collections import Counter

import pytest

from barmill.llm.repetition import RepetitionRules, drop_repetitive, measure_repetition
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    make_random_text,
    make_wide_documents,
    split_words,
)


def reference_repetition_metrics(text):
    words = split_words(text)
    n_chars = max(sum(map(len, words)), 1)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    duplicate_lines = [
        line for line, count in Counter(lines).items() for _ in range(count - 1)
    ]

    def find_repeated_positions(n, include_first):
        ngrams = [tuple(words[pos : pos + n]) for pos in range(len(words) - n + 1)]
        counts = Counter(ngrams)
        first_pos = {ngram: pos for pos, ngram in reversed(list(enumerate(ngrams)))}
        starts = [
            pos
            for pos, ngram in enumerate(ngrams)
            if counts[ngram] > 1 and (include_first or first_pos[ngram] < pos)
        ]
        return {pos + offset for pos in starts for offset in range(n)}

    metrics = {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(duplicate_lines),
        "n_repeat_words": len(find_repeated_positions(8, True)),
        "dup_line_share": sum(
            len(word) for line in duplicate_lines for word in split_words(line)
        )
        / n_chars,
        "base_failed": len(words) < 20
        or 100 * len(find_repeated_positions(8, True)) > 30 * len(words),
    }
    for n in RepetitionRules().max_ngram_shares:
        metrics[f"dup_{n}gram_share"] = (
            sum(len(words[pos]) for pos in find_repeated_positions(n, False)) / n_chars
        )
    return metrics


def test_metrics_match_reference(spark):
    multiline_texts = [
        make_random_text(seed, 10 * seed, 3).replace(" w0 ", "\n").replace("w1", "é#")
        for seed in range(30)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *multiline_texts,
        "a\n\na\r\na\n \n \na ",
        "same text",
        "same text",
        make_random_text(1, 120_000, 6),
    ]
    for row, text in zip(
        collect_sorted(measure_repetition(documents(spark, texts))), texts, strict=True
    ):
        expected = reference_repetition_metrics(text)
        assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_keeps_clean_text_and_rejects_short_or_repetitive_text(spark):
    at_threshold = (
        f"{make_random_text(1, 15)} {make_random_text(2, 70)} {make_random_text(1, 15)}"
    )
    valid_texts = [
        make_random_text(0, 20),
        make_random_text(3, 5000, 2000),
        at_threshold,
    ]
    repeated_words = " ".join(
        f"{word} " * 7 for word in make_random_text(4, 30).split()
    )
    repeated_lines = "".join(
        f"click here now\n{make_random_text(seed, 3)}\n" for seed in range(20)
    )
    rejected_texts = [
        make_random_text(0, 19),
        f"{make_random_text(1, 15)} {make_random_text(2, 69)} {make_random_text(1, 15)}",
        repeated_words,
        repeated_lines,
        None,
    ]
    actual = collect_sorted(
        measure_repetition(documents(spark, valid_texts + rejected_texts))
    )
    assert [row["kept"] for row in actual] == [True] * 3 + [False] * 5
    assert [row["base_failed"] for row in actual[3:]] == [
        True,
        True,
        False,
        False,
        True,
    ]


def test_preserves_valid_rows_with_null_ids_duplicates_and_extra_columns(spark):
    valid_rows = [
        (None, make_random_text(1, 30)),
        (1, make_random_text(2, 30)),
        (1, make_random_text(2, 30)),
    ]
    docs, expected = (
        make_wide_documents(spark, rows)
        for rows in (valid_rows + [(2, "")], valid_rows)
    )
    assert collect_sorted(drop_repetitive(docs)) == collect_sorted(expected)


def test_empty_input_returns_no_rows(spark):
    assert measure_repetition(documents(spark, [])).collect() == []
