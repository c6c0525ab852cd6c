"""Base classes and helpers for streaming jobs: table storage, checkpointing and query startup."""

from abc import ABC, abstractmethod
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from barmill.plans.compaction import compact
from barmill.session import setting
from barmill.sources.lake import Lake
from barmill.sources.splits import small_splits
from barmill.sources.table import Table, get_table
from barmill.sources.watch import create_file_stream_reader

# Streaming appends trigger compaction once a partition has this many more files than its row count requires.
SPARE_FILES = 16


def stream_lake(lake: Lake, files_per_batch: int | None = None) -> DataFrame:
    """Return a stream of lake bars that reads each new Parquet file once."""
    schema = lake.bars.schema
    return (
        create_file_stream_reader(lake.spark, files_per_batch)
        .schema(schema)
        .parquet(lake.bars.path)
        .to(schema)
    )


class StreamJob(ABC):
    """Base class for a resumable streaming job that stores its tables and checkpoint under `root`.

    Spark replays the last batch after a crash, so `write_batch` must be idempotent.
    """

    name: str
    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = f"{root.rstrip('/')}/{self.name}"

    def table(self, name: str, schema: StructType, *partition_by: str) -> Table:
        """Return a table stored under this job's root directory."""
        return get_table(self.spark, self.root, name, schema, *partition_by)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations. The output is passed to `write_batch`."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every `interval` (e.g. `1 minute`). If unset, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.write_batch)
        )
        return (
            writer.option("checkpointLocation", f"{self.root}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, blocking until the query terminates."""
        with small_splits(stream_df.sparkSession):
            self.start(stream_df).awaitTermination()


class AggregatingJob(StreamJob):
    """A job whose `transform` runs a stateful aggregation across `state_stores` state store partitions.

    Every batch writes to each store, so aim for about a million state rows per store. The checkpoint fixes the
    number of stores on the first run.
    """

    def __init__(self, spark: SparkSession, root: str, state_stores: int):
        super().__init__(spark, root)
        self.state_stores = state_stores

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        # A streaming query copies the session config at startup and opens one state store per shuffle partition.
        with setting(
            stream_df.sparkSession, "spark.sql.shuffle.partitions", self.state_stores
        ):
            return super().start(stream_df, interval)


def append_idempotent(
    table: Table, df: DataFrame, batch_id: int, *, rebalance: bool = True
) -> None:
    """Append a batch to a table partitioned by `batch_id`. A retry overwrites the previous attempt."""
    table.replace_partitions(with_batch_id(df, batch_id), rebalance=rebalance)


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    """Add a `batch_id` column identifying the batch that writes the rows."""
    return df.withColumn("batch_id", lit(batch_id).cast("long"))


def append_and_compact(
    table: Table, df: DataFrame, partitions: Collection, *, rebalance: bool = True
) -> None:
    """Append `df`, whose rows belong to `partitions`, then compact any of those partitions with too many files."""
    table.append(df, rebalance=rebalance)
    compact(table, partitions=partitions, spare_files=SPARE_FILES)
