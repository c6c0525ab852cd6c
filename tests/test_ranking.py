"""Test distributed running totals and connected components against single-machine reference results."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from barmill.frames import local_frame
from barmill.operators.components import connected_components
from barmill.operators.ranking import compute_rank_ranges, with_running_totals
from barmill.schema import LONG, STRING, columns
from tests.builders import rows
from tests.compare import assert_same_rows


def test_running_totals_across_range_partitions_match_window_function(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    records = [
        (rng.choice(["hot"] * 8 + ["cold", None]), i, rng.randint(-5, 5))
        for i in range(2000)
    ]
    df = local_frame(spark, records, columns(group=STRING, id=LONG, amount=LONG))
    order = [desc("amount"), "id"]
    window = Window.partitionBy("group")
    expected_df = df.withColumns(
        {
            "running_amount": F.sum("amount").over(window.orderBy(*order)),
            "total_amount": F.sum("amount").over(window),
        }
    )
    assert_same_rows(
        with_running_totals(df, ["group"], order, amount=col("amount")), expected_df
    )


def test_tied_values_share_rank_range(spark):
    df = local_frame(
        spark,
        [("a", value) for value in (7, 3, 7, 7, 9)],
        columns(group=STRING, value=LONG),
    )
    ranks_df = compute_rank_ranges(df, ["group"], "value")
    assert rows(ranks_df, "value", "first_rank", "last_rank", "group_size") == [
        (3, 1, 1, 5),
        (7, 2, 4, 5),
        (9, 5, 5, 5),
    ]


def reference_component_roots(edges):
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )


def make_mixed_graph():
    """Build a graph with a shuffled 200-node path, a 100-leaf star, random edges, a self-loop and a duplicate edge."""
    rng = random.Random(2)
    path_nodes = rng.sample(range(200), 200)
    star_edges = [(399, leaf) for leaf in range(299, 399)]
    random_edges = [
        (rng.randrange(500, 600), rng.randrange(500, 600)) for _ in range(70)
    ]
    return [
        *zip(path_nodes, path_nodes[1:]),
        *star_edges,
        *random_edges,
        (700, 700),
        (701, 702),
        (702, 701),
    ]


@pytest.mark.parametrize("edges", [[], make_mixed_graph()], ids=["empty", "mixed"])
def test_connected_components_match_reference(spark, edges):
    edges_df = local_frame(spark, edges, columns(one=LONG, two=LONG))
    assert rows(
        connected_components(edges_df), "node", "root"
    ) == reference_component_roots(edges)
