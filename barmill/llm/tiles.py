"""A salted equi-join for keys that are skewed on both sides."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from barmill.operators.joins import prepare_for_skew_join

TILE_ROWS = 1024


def tiled_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join two materialized DataFrames in tiles of about `TILE_ROWS` rows per side.

    A key with few rows fits in one tile and is not replicated. The tiles of a hot key go to different tasks, so
    no single task processes all of its rows. Null keys never match.
    """
    sides = {"_left": left, "_right": right}
    salt_counts = [
        df.groupBy(key).agg(ceil(count("*") / TILE_ROWS).alias(side))
        for side, df in sides.items()
    ]
    tile_grid = prepare_for_skew_join(salt_counts[0].join(salt_counts[1], key))
    # An explicit partition count stops AQE from coalescing partitions that have small input but large output.
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def salt_and_replicate(side: str, other_side: str) -> DataFrame:
        salt = pmod(xxhash64(*sides[side].columns), col(side))
        salted = sides[side].join(tile_grid, key).withColumn(side, salt)
        replicated = salted.withColumn(
            other_side, explode(sequence(lit(0), col(other_side) - 1))
        )
        return replicated.repartition(n_partitions, key, *sides)

    return (
        salt_and_replicate("_left", "_right")
        .join(salt_and_replicate("_right", "_left"), [key, *sides])
        .drop(*sides)
    )
