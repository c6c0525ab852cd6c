"""File source reader for Structured Streaming."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# By default Spark ignores files modified more than a week before the newest file, which could skip
# late deliveries.
MAX_FILE_AGE = "36500d"


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a reader that reads each new file once, regardless of age. Files must appear atomically (e.g. rename)."""
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
