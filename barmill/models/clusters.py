"""Cluster securities by trading activity, volume and volatility."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    desc,
    floor,
    least,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
    transform,
    when,
    zip_with,
)

from barmill.functions.statistics import steady_mean, has_multiple_values
from barmill.operators.ranking import with_running_totals
from barmill.storage import materialize

FEATURES = ["activity", "log_volume", "volatility"]
SCALED_FEATURES = [f"standard_{name}" for name in FEATURES]

# K-means has converged once at most this fraction of securities would be reassigned.
CONVERGENCE_THRESHOLD = 0.02
# Squared distances below this are treated as floating-point error.
DISTANCE_EPSILON = 1e-20

Point = list[float]


def build_trading_features(candles: DataFrame, min_returns: int = 10) -> DataFrame:
    """Compute clustering features for each security with at least `min_returns` usable returns."""
    features = candles.groupBy("isin").agg(
        log(avg("bars")).alias("activity"),
        steady_mean(log1p("volume")).alias("log_volume"),
        stddev_pop("usable_return").alias("volatility"),
        count("usable_return").alias("returns"),
    )
    return features.filter(col("returns") >= min_returns).drop("returns")


def cluster_securities(features: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Add `cluster_no` to the output of `build_trading_features` using k-means on the standardized features.

    Clusters are initialized from equal-sized activity buckets rather than random centroids, so the result doesn't
    depend on a seed or on partitioning. Each iteration lowers the sum of squared distances, so the result
    improves on those buckets.
    """
    points = _standardize(materialize(_assign_initial_clusters(features, num_clusters)))
    assignment = col("first_cluster")
    centroids, _ = _update_centroids(points, assignment, assignment)
    while centroids:
        # Reinitialize an empty cluster at the point farthest from its nearest centroid.
        replacement_centroids = (
            _find_farthest_point(points, centroids)
            if len(centroids) < num_clusters
            else []
        )
        new_assignment = _nearest_centroid(centroids + replacement_centroids)[
            "cluster_no"
        ]
        centroids, reassigned_fraction = _update_centroids(
            points, assignment, new_assignment
        )
        if reassigned_fraction <= CONVERGENCE_THRESHOLD and not replacement_centroids:
            break
        assignment = new_assignment
    return points.select("isin", *FEATURES, assignment.alias("cluster_no"))


def _assign_initial_clusters(features: DataFrame, num_clusters: int) -> DataFrame:
    """Add `first_cluster` by splitting rows into near-equal activity buckets, larger buckets first, like `ntile`."""
    single_group = features.withColumn("everyone", lit(0))
    ranked = with_running_totals(
        single_group, ["everyone"], ["activity", "isin"], rank=lit(1)
    )
    base_size = floor(col("total_rank") / num_clusters)
    remainder = col("total_rank") % num_clusters
    bucket_ends = [
        i * base_size + least(remainder, lit(i)) for i in range(1, num_clusters)
    ]
    bucket = sum(
        ((col("running_rank") > end).cast("int") for end in bucket_ends), lit(0)
    )
    return ranked.select(*features.columns, bucket.alias("first_cluster"))


def _standardize(points: DataFrame) -> DataFrame:
    stats = points.agg(
        *[
            array(avg(name), when(has_multiple_values(name), stddev_pop(name)))
            for name in FEATURES
        ]
    )
    return points.withColumns(
        {
            scaled_name: (col(name) - mean) / stddev if stddev else lit(0.0)
            for scaled_name, name, (mean, stddev) in zip(
                SCALED_FEATURES, FEATURES, stats.first()
            )
        }
    )


def _nearest_centroid(centroids: list[Point]) -> Column:
    """Return a struct with the squared `distance` to the nearest centroid and its `cluster_no`."""
    point = array(*SCALED_FEATURES)

    def compute_distance(centroid: Column, cluster_no: Column) -> Column:
        squared_diffs = zip_with(point, centroid, lambda x, y: (x - y) * (x - y))
        distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
        return struct(distance.alias("distance"), cluster_no.alias("cluster_no"))

    return array_min(transform(lit(centroids), compute_distance))


def _update_centroids(
    points: DataFrame, old_assignment: Column, new_assignment: Column
) -> tuple[list[Point], float]:
    """Return the centroids under `new_assignment` and the fraction of points that changed cluster."""
    clusters = sorted(
        points.withColumns({"old": old_assignment, "new": new_assignment})
        .groupBy("new")
        .agg(
            array(*map(avg, SCALED_FEATURES)).alias("centre"),
            count("*").alias("size"),
            count_if(col("old") != col("new")).alias("moved"),
        )
        .collect()
    )
    reassigned_fraction = sum(cluster.moved for cluster in clusters) / max(
        1, sum(cluster.size for cluster in clusters)
    )
    return [cluster.centre for cluster in clusters], reassigned_fraction


def _find_farthest_point(points: DataFrame, centroids: list[Point]) -> list[Point]:
    """Return a list with the point farthest from its nearest centroid, or `[]` if every point lies on a centroid."""
    candidates = points.withColumn(
        "distance", _nearest_centroid(centroids)["distance"]
    ).filter(col("distance") > DISTANCE_EPSILON)
    return [
        list(row)
        for row in candidates.orderBy(desc("distance"), "isin")
        .select(*SCALED_FEATURES)
        .take(1)
    ]
