"""Limit input split size so that each task can sort its bars in memory.

A bar takes about 17 bytes in Parquet and over 200 in a sort. Spark's default 128 MB split therefore holds seven
million bars, which spill to disk in the sort before deduplication or a partitioned write.
"""

import re
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from barmill.frames import empty_frame
from barmill.session import setting

SPLIT_BYTES = 16 << 20
# The number of small files packed into one task under Spark's defaults.
FILES_PER_SPLIT = 32


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Cap the split size at `SPLIT_BYTES` for scans executed within the context."""
    with ExitStack() as stack:
        for key, size in _get_small_split_conf(spark).items():
            stack.enter_context(setting(spark, key, size))
        yield


def read_in_small_splits(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Return a DataFrame bound to `spark` that always scans with small splits, without changing the session config.

    Spark has no per-read split size option, but a scan uses the split size of the session that opened its files.
    """
    read_session = spark.newSession()
    for key, value in [
        *(spark.conf.getAll.items() - read_session.conf.getAll.items()),
        *_get_small_split_conf(spark).items(),
    ]:
        read_session.conf.set(key, value)
    df = read_fn(read_session)
    # Bind the result to the original session: a union inherits the session of its left operand.
    return empty_frame(spark, df.schema).union(df)


def _get_small_split_conf(spark: SparkSession) -> dict[str, int]:
    """Return the config overrides for small splits, omitting settings already at or below the limit."""
    limits = {
        "spark.sql.files.maxPartitionBytes": SPLIT_BYTES,
        "spark.sql.files.openCostInBytes": SPLIT_BYTES // FILES_PER_SPLIT,
    }
    return {
        key: size
        for key, size in limits.items()
        if size < _parse_byte_size(spark.conf.get(key))
    }


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit)
