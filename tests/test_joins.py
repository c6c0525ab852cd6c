"""Tests for joins against a lookup table that is too large to broadcast."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from barmill.operators.joins import BROADCAST_ROWS, join_lookup


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with skewed join keys: a third are 0, a third are null and the rest are unique."""
    join_key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id"))
    return spark.range(0, 30_000, numPartitions=32).select(join_key.alias("key"), "id")


@pytest.fixture
def lookup(spark):
    return spark.range(0, 30_000, 2).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, lookup, how):
    salted_df = join_lookup(skewed, lookup, BROADCAST_ROWS + 1, ["key"], how)
    unsalted_df = skewed.join(lookup, "key", how)
    assert salted_df.columns == unsalted_df.columns and Counter(
        salted_df.collect()
    ) == Counter(unsalted_df.collect())


def test_hot_and_null_keys_are_distributed_across_partitions(skewed, lookup, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    joined_df = join_lookup(skewed, lookup, BROADCAST_ROWS + 1, ["key"], "left")
    key_partition_counts = Counter(
        joined_df.select("key", spark_partition_id()).collect()
    )
    assert max(key_partition_counts.values()) < 10_000 / 3


def test_empty_input_returns_no_rows(skewed, lookup):
    assert (
        join_lookup(
            skewed.limit(0), lookup, BROADCAST_ROWS + 1, ["key"], "left"
        ).collect()
        == []
    )
