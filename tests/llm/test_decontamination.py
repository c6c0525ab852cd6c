"""Tests for pigeonhole-filtered fuzzy matching against a dynamic programming edit distance reference."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barmill.llm.decontamination import find_closest_match, decontaminate, find_leaks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    apply_random_edits,
    make_random_text,
    table,
    make_wide_documents,
)

ITEMS_SCHEMA = "item_id long, text string"


def reference_best_match(pattern, text):
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, symbol in enumerate(text, 1):
        prev_column, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    prev_column[row] + (pattern_symbol != symbol),
                    prev_column[row + 1] + 1,
                    column[row] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


@settings(deadline=None)
@given(st.text("abc", min_size=1, max_size=150), st.text("abc", max_size=200))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert find_closest_match(pattern, text) == reference_best_match(pattern, text)


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_finds_exactly_the_matches_within_max_edit_distance(spark, block_bytes):
    items = [
        make_random_text(seed, length, 4)
        for seed, length in enumerate([1, 4, 5, 9, 10, 14, 25, 70])
    ] + [make_random_text(9, 40)]
    texts = [make_random_text(100 + seed, 60, 4) for seed in range(10)] + items
    texts += [
        f"{make_random_text(seed, seed % 7)} {apply_random_edits(item, len(item.split()) // 5 + seed % 3, seed)} {make_random_text(seed, seed % 2)}"
        for item in items[2:]
        for seed in range(9)
    ]
    expected = {
        (doc_id, item_id, len(item.split()), *match)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (match := reference_best_match(item.split(), text.split()))[0]
        <= len(item.split()) // 5
    }
    actual = find_leaks(
        documents(spark, texts),
        table(spark, enumerate(items), ITEMS_SCHEMA),
        block_bytes=block_bytes,
    )
    assert sorted(map(tuple, actual.collect())) == sorted(expected)


def test_finds_leaks_regardless_of_case_punctuation_and_position(spark):
    # A synthetic benchmark question.
    item = "Which café, on the river's left bank, opened first in 1902?"
    variant = "WHICH  CAFE\u0301 — on the river’s\nleft bank opened ﬁrst in １９０２!!"
    halves = ["Which café, on the river's", "left bank, opened first in 1902?"]
    docs = documents(
        spark,
        [variant, f"{make_random_text(1, 200_000)} {item}", *halves, *EDGE_CASE_TEXTS],
    )
    items = table(
        spark, [(7, item), (7, item), (8, None), (9, ""), (10, "?!")], ITEMS_SCHEMA
    )
    assert [
        (row["doc_id"], row["item_id"], row["distance"])
        for row in collect_sorted(find_leaks(docs, items))
    ] == [
        (0, 7, 0),
        (1, 7, 0),
    ]


def test_preserves_uncontaminated_rows(spark):
    clean = [
        (None, make_random_text(1, 30)),
        (1, None),
        (2, ""),
        (3, make_random_text(2, 30)),
        (3, make_random_text(2, 30)),
    ]
    contaminated = [(None, make_random_text(5, 30)), (3, make_random_text(6, 30))]
    docs, expected = (
        make_wide_documents(spark, rows) for rows in (clean + contaminated, clean)
    )
    items = table(
        spark,
        [(None, make_random_text(5, 20)), (1, make_random_text(6, 20))],
        ITEMS_SCHEMA,
    )
    assert (
        collect_sorted(decontaminate(docs, items))
        == collect_sorted(decontaminate(docs, items, block_bytes=150))
        == collect_sorted(expected)
    )


def test_handles_empty_inputs(spark):
    docs = documents(spark, ["some text"])
    assert decontaminate(docs, table(spark, [], ITEMS_SCHEMA)).count() == 1
    assert (
        find_leaks(
            documents(spark, []), table(spark, [(1, "some text")], ITEMS_SCHEMA)
        ).collect()
        == []
    )
