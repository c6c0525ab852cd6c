"""Tests for source mixing against an iterative water-filling reference and hash-ordered sampling."""

from collections import Counter, defaultdict

import pytest

from barmill.llm.mixing import cycled_weights, named_weights, plan_mix
from tests.llm.corpus import collect_sorted, table, with_clashing_columns

DOCS_SCHEMA = "doc_id long, text string, source string"
BUDGETS = (0.1, 0.8, 1.5, 3.0)
# Document count per source, with sources in code point order and null last.
SOURCE_SIZES = {"Z": 5, "a": 9000, "b": 300, "c": 2500, "é": 40, "😀": 700, None: 1500}


def reference_targets(sizes, weights, total, max_copies):
    targets, uncapped = {}, set(sizes)
    while uncapped:
        size_per_weight = (total - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        capped = {
            source
            for source in uncapped
            if size_per_weight * weights[source] > max_copies * sizes[source]
        }
        if not capped:
            return targets | {
                source: size_per_weight * weights[source] for source in uncapped
            }
        targets |= {source: max_copies * sizes[source] for source in capped}
        uncapped -= capped
    return targets


@pytest.fixture(scope="module")
def plan(spark):
    sources = [source for source, count in SOURCE_SIZES.items() for _ in range(count)]
    rows = [
        (n, "word " * (n * 7 % 31) or None, source) for n, source in enumerate(sources)
    ]
    return plan_mix(
        table(spark, rows, DOCS_SCHEMA),
        cycled_weights([3, 1, 2]),
        BUDGETS,
        max_copies=2,
    )


@pytest.mark.parametrize("budget", BUDGETS)
def test_hash_ordered_sampling_approximates_each_source_target(plan, budget):
    hashes = dict(plan.documents.select("doc_id", "hash").collect())
    by_source = defaultdict(list)
    for row in sorted(
        collect_sorted(plan.report(budget)), key=lambda row: hashes[row["doc_id"]]
    ):
        by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in rows) for source, rows in by_source.items()
    }
    targets = reference_targets(
        sizes, dict(zip(SOURCE_SIZES, [3, 1, 2] * 3)), budget * sum(sizes.values()), 2
    )
    for source, rows in by_source.items():
        copies = [row["copies"] for row in rows]
        assert (len(rows), rows[0]["source_size"]) == (
            SOURCE_SIZES[source],
            sizes[source],
        )
        assert rows[0]["target"] == pytest.approx(targets[source])
        assert abs(sum(row["taken"] for row in rows) - targets[source]) <= 15
        assert copies == sorted(copies, reverse=True) and copies[0] <= min(
            2, copies[-1] + 1
        )


def test_smaller_mixes_are_subsets_of_larger_mixes(plan):
    copies = [
        [row["copies"] for row in collect_sorted(plan.report(budget))]
        for budget in BUDGETS
    ]
    assert all(list(counts) == sorted(counts) for counts in zip(*copies))


def test_upsampling_copies_entire_rows_including_nulls_and_duplicates(spark):
    sampled = [
        (None, "a b", "web"),
        (1, "c", "web"),
        (1, "c", "web"),
        (2, None, "web"),
        (3, "d " * 100_000, None),
    ]
    excluded = [(4, "", "blank"), (5, "e f", "unwanted")]
    docs = with_clashing_columns(table(spark, sampled + excluded, DOCS_SCHEMA))
    mixed_df = plan_mix(
        docs, named_weights({"web": 1, None: 1, "blank": 1}), [5], max_copies=2
    ).apply(docs, 5)
    assert mixed_df.columns == docs.columns
    assert Counter(row[:3] for row in mixed_df.collect()) == Counter(sampled * 2)


def test_empty_input_returns_no_rows(spark):
    docs = table(spark, [], DOCS_SCHEMA)
    assert plan_mix(docs, cycled_weights([1]), [1]).apply(docs, 1).collect() == []
