"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of iterations grows
with the logarithm of a component's size rather than with its diameter, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from barmill.operators.joins import prepare_for_skew_join
from barmill.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its component. Roots have no row of their own.

    `edges` must have two columns of the same orderable type. Neighbours are only aggregated and joined, never
    collected into adjacency lists, so the edges of a high-degree node can be split across tasks.
    """
    links = materialize(_canonicalize_edges(edges))
    while not _is_star_forest(links):
        links = materialize(_small_star(_large_star(links)))
    return links.withColumnRenamed("other", "root")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger `node` to the smaller `other`, dropping self-loops and duplicates."""
    oriented = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("other")
    )
    return oriented.filter(col("node") != col("other")).distinct()


def _min_neighbours(links: DataFrame) -> DataFrame:
    return prepare_for_skew_join(
        links.groupBy("node").agg(F.min("other").alias("least"))
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(links).withColumnRenamed("node", "other")
    return links.join(min_neighbours, "other", "left").select(
        "node", coalesce("least", "other").alias("other")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = links.join(_min_neighbours(links), "node")
    source_node = when(col("other") == col("least"), col("node")).otherwise(
        col("other")
    )
    return joined.select(
        source_node.alias("node"), col("least").alias("other")
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Check whether every node with an edge to a smaller node has degree 1."""
    endpoints = links.select(
        posexplode(array("other", "node")).alias("points_down", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("points_down").alias("points_down"), count("*").alias("edges")
    )
    return degrees.filter((col("points_down") == 1) & (col("edges") > 1)).isEmpty()
