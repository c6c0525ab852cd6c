"""Tests for the grouped prefix-filter Jaccard join against a brute-force all-pairs reference."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from barmill.llm import jaccard_join, tiles
from barmill.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_classes,
    similar_sets,
)
from barmill.operators import joins
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    apply_random_edits,
    lower_words_of,
    make_random_text,
    make_wide_documents,
)


def reference_shingle_sets(texts, width):
    return [
        {
            tuple(words[pos : pos + width])
            for pos in range(max(len(words) - width + 1, bool(words)))
        }
        for words in map(lower_words_of, texts)
    ]


def reference_components(texts, width, threshold):
    sets, labels = reference_shingle_sets(texts, width), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            sets[a]
            and labels[a] != labels[b]
            and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
        ):
            low, high = sorted([labels[a], labels[b]])
            labels = [low if label == high else label for label in labels]
    return [
        {"doc_id": n, "n_shingles": len(sets[n]), "component_id": labels[n]}
        for n in range(len(texts))
    ]


@pytest.mark.parametrize(
    "width, threshold, portion", [(3, 0.9, 64), (5, 0.8, 2), (1, 0.75, 2)]
)
def test_clusters_match_brute_force(spark, monkeypatch, width, threshold, portion):
    monkeypatch.setattr(jaccard_join, "PORTION", portion)
    edit_chain = [make_random_text(1, 120)]
    for seed in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], 1, seed))
    variants = [
        apply_random_edits(make_random_text(2, 150), 1 + seed % 3, seed)
        for seed in range(80)
    ]
    # These texts share their rarest shingles, so many have the same prefix and set size despite being dissimilar.
    same_prefix = [
        f"{make_random_text(3, 40)} {make_random_text(10 + a, 40)} {make_random_text(10 + b, 40)}"
        for a in range(4)
        for b in range(4)
    ]
    boilerplate = [
        f"{make_random_text(100 + seed, 3)} {make_random_text(10 + seed % 4, 40)}"
        for seed in range(120)
    ]
    short_texts = [make_random_text(seed, 1 + seed % 12, 14) for seed in range(150)]
    texts = (
        EDGE_CASE_TEXTS * 2
        + ["TWO words", "two words two"]
        + edit_chain
        + variants
        + same_prefix
        + boilerplate
    )
    texts += (
        short_texts
        + [
            make_random_text(4, 30_000),
            apply_random_edits(make_random_text(4, 30_000), 200, 0),
        ]
        + [make_random_text(5, 50)] * 100
    )
    random.Random(0).shuffle(texts)
    actual = collect_sorted(
        near_duplicate_classes(documents(spark, texts), width, threshold)
    )
    assert actual == reference_components(texts, width, Fraction(str(threshold)))


def test_links_and_link_counts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(tiles, "TILE_ROWS", 3)
    variants = [
        apply_random_edits(make_random_text(1, 60), 1 + seed % 4, seed)
        for seed in range(40)
    ]
    # These texts share their rarest shingles, so they form a single prefix group.
    same_prefix = [
        f"{make_random_text(2, 20)} {make_random_text(3, 30)} {make_random_text(10 + i, 2)}"
        for i in range(8)
    ]
    common = [
        f"{make_random_text(3, 30)} {make_random_text(10 + i, 2)}" for i in range(8)
    ] * 12
    texts = (
        EDGE_CASE_TEXTS * 2
        + variants
        + variants[:5]
        + same_prefix
        + common
        + [make_random_text(seed, 5, 4) for seed in range(60)]
    )
    random.Random(0).shuffle(texts)
    sets = reference_shingle_sets(texts, 2)
    overlaps = {
        (a, b): (len(x & y), len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if x
    }
    similarities = {
        pair: n_shared / n_union
        for pair, (n_shared, n_union) in overlaps.items()
        if 5 * n_shared >= 4 * n_union
    }

    actual = similar_sets(documents(spark, texts), 2, 0.8)
    expected_links = [
        (*pair, jaccard)
        for pair, jaccard in similarities.items()
        if all(sets.index(sets[n]) == n for n in pair)
    ]
    assert (
        sorted(actual.links.select("doc_a", "doc_b", "similarity").collect())
        == expected_links
    )
    n_links = Counter(n for pair in similarities for n in pair)
    components = reference_components(texts, 2, Fraction(4, 5))
    assert collect_sorted(actual.per_document()) == [
        row | {"n_links": n_links[row["doc_id"]]} for row in components
    ]


def test_counts_links_per_row_with_null_and_duplicate_ids(spark):
    text = make_random_text(1, 100)
    near_duplicate = make_random_text(1, 99)
    unrelated = make_random_text(2, 100)
    rows = [
        (None, text),
        (1, text),
        (1, text),
        (1, near_duplicate),
        (1, unrelated),
        (2, unrelated),
        (3, None),
    ]
    actual = (
        similar_sets(make_wide_documents(spark, rows))
        .per_document()
        .select("doc_id", "component_id", "n_links")
    )
    assert Counter(actual.collect()) == {
        (None, None, 0): 1,
        (1, 1, 2): 3,
        (1, 1, 1): 1,
        (2, 1, 1): 1,
        (3, 3, 0): 1,
    }


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        make_random_text(1, 12),
        make_random_text(1, 11),
        make_random_text(2, 11),
        make_random_text(2, 10),
    ]
    actual = collect_sorted(near_duplicate_classes(documents(spark, texts), 3, 0.9))
    assert [(row["n_shingles"], row["component_id"]) for row in actual] == [
        (10, 0),
        (9, 0),
        (9, 2),
        (8, 3),
    ]


def test_links_similar_group_members_that_do_not_match_the_representative(spark):
    rare = make_random_text(1, 10)
    common_a = make_random_text(2, 20)
    common_b = make_random_text(3, 19)
    group = [f"{rare} {common_a}", f"{rare} {common_b} x", f"{rare} {common_b} y"]
    actual = collect_sorted(
        near_duplicate_classes(
            documents(spark, group + [f"{common_a} {common_b} x y"] * 20), 1, 0.8
        )
    )
    assert [row["component_id"] for row in actual] == [0, 1, 1] + [3] * 20


@pytest.mark.parametrize(
    "broadcast_rows", [joins.BROADCAST_ROWS, 0], ids=["broadcast", "shuffled"]
)
def test_deduplication_preserves_one_row_per_cluster(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    text_a = "a " + make_random_text(1, 60)
    text_b = "b " + make_random_text(2, 60)
    retained = [
        (None, text_a),
        (None, text_a),
        (1, text_a),
        (4, None),
        (5, None),
        (6, ""),
        (7, make_random_text(3, 60)),
    ]
    dropped = [
        (1, text_a),
        (1, text_b),
        (2, apply_random_edits(text_b, 1, 0)),
        (3, text_a.upper()),
        (7, make_random_text(3, 60)),
    ]
    docs, expected = (
        make_wide_documents(spark, rows) for rows in (dropped + retained, retained)
    )
    assert collect_sorted(drop_near_duplicates(docs)) == collect_sorted(expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
    assert similar_sets(documents(spark, [])).per_document().collect() == []
