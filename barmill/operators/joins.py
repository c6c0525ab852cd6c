"""Helpers for joins on skewed keys."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from barmill.storage import materialize

# Broadcast threshold in rows, for tables of keys or file paths: a few tens of megabytes.
BROADCAST_ROWS = 200_000
# A key is hot if it holds more than 1 / MAX_HOT_KEYS of the rows, so there are always fewer hot keys than this.
MAX_HOT_KEYS = 10_000
# The number of salt buckets a key would get if it held every row.
SALT_BUCKETS = 2 * MAX_HOT_KEYS


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    num_lookup_rows: int,
    key: Sequence[str],
    how: str,
) -> DataFrame:
    """Join `rows`, which may be skewed on `key`, to a narrow lookup table with `num_lookup_rows` rows.

    A small lookup table is broadcast. Otherwise keys are counted, and rows with a hot or null key are salted by
    input partition ID. Only the lookup rows for hot keys are replicated across salt buckets.
    """
    key = list(key)
    if num_lookup_rows <= BROADCAST_ROWS:
        return rows.join(broadcast(lookup), key, how)
    hot_keys = broadcast(_find_hot_keys(rows, key))
    num_buckets = coalesce("_ways", lit(1))
    salted_lookup = lookup.join(hot_keys, key, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    )
    has_null_key = reduce(or_, [col(name).isNull() for name in key])
    salt = spark_partition_id() % when(has_null_key, SALT_BUCKETS).otherwise(
        num_buckets
    )
    salted_rows = rows.join(hot_keys, key, "left").withColumn("_salt", salt)
    return (
        salted_rows.drop("_ways")
        .join(salted_lookup.drop("_ways").hint("shuffle_hash"), [*key, "_salt"], how)
        .drop("_salt")
    )


def _find_hot_keys(rows: DataFrame, key: list[str]) -> DataFrame:
    """Return the hot keys, each with a salt bucket count (`_ways`) proportional to its row count."""
    key_counts = materialize(rows.groupBy(*key).agg(count("*").alias("_rows")))
    row_fraction = col("_rows") / (key_counts.agg(F.sum("_rows")).first()[0] or 1)
    return key_counts.filter(row_fraction > 1 / MAX_HOT_KEYS).select(
        *key, ceil(row_fraction * SALT_BUCKETS).cast("int").alias("_ways")
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow, materialized table and add a broadcast hint if it is small enough. Larger tables are shuffled."""
    return broadcast(df) if df.count() <= BROADCAST_ROWS else df


def prepare_for_skew_join(aggregate: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it back to skewed rows on its grouping key.

    Adaptive query execution (AQE) splits skewed partitions only if both join sides come directly from a shuffle. An
    aggregate is already partitioned by its key, so Spark would not add one. The extra shuffle is on the small side
    and also gives Spark accurate size statistics.
    """
    return aggregate.hint("rebalance")
