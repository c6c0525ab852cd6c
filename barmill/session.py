"""SparkSession setup for the CLI. The library itself works with any session passed to it."""

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # AQE uses runtime statistics to size output files and split skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Long-running streams checkpoint in every batch; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With per-session class loaders, executors make a network request for each class referenced by generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Loads and streaming batches repeatedly use more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

LOCAL_SPARK_CONF = {
    "spark.sql.shuffle.partitions": str(os.cpu_count() or 1),
    # Listing a few thousand local folders on the driver is faster than scheduling a job for it.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    # Local files are cheap to open, so even a small table is worth splitting across all cores.
    "spark.sql.files.openCostInBytes": "512k",
}


def start_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to `spark-submit`."""
    conf = dict(SPARK_CONF)
    if master:
        conf["spark.master"] = master
        if master.startswith("local"):
            conf |= LOCAL_SPARK_CONF
    return (
        SparkSession.builder.appName("barmill")
        .config(map=conf | dict(overrides or {}))
        .getOrCreate()
    )


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session config, for settings that have no per-read or per-write option."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)
