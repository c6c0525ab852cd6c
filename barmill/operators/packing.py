"""Compressed columnar shuffle for large groups of rows that don't need to be compared during the shuffle."""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice, pairwise

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructType

BATCHES_PER_BLOCK = 6


def shuffle_compressed(
    df: DataFrame, group: str, num_partitions: int | None = None
) -> DataFrame:
    """Repartition so that rows with the same value in the `group` column are contiguous in one partition.

    Rows are shuffled as compressed columnar blocks, which take well under half the bytes of a row-based shuffle.
    The output has `num_partitions` partitions (by default, as many as the input), with at least one per core.
    """
    spark = df.sparkSession
    block_schema = StructType([df.schema[group]]).add("_block", BinaryType())
    blocks = df.sortWithinPartitions(group).mapInArrow(
        partial(_compress_batches, group), block_schema
    )
    # Use an explicit partition count, or Spark would coalesce partitions by their compressed size.
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        blocks.rdd.getNumPartitions() if num_partitions is None else num_partitions,
    )
    return (
        blocks.repartition(num_partitions, group)
        .sortWithinPartitions(group)
        .mapInArrow(_decompress_batches, df.schema)
    )


def split_batches_by_key(
    batches: Iterator[pa.RecordBatch], key_column: str
) -> Iterator[pa.RecordBatch]:
    """Split each batch wherever the value of `key_column` changes."""
    for batch in batches:
        for start, end in pairwise(
            [0, *pc.run_end_encode(batch[key_column]).run_ends.to_pylist()]
        ):
            yield batch.slice(start, end - start)


def _compress_batches(
    group: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, group_batches in groupby(
        split_batches_by_key(batches, group), lambda batch: batch[group][0].as_py()
    ):
        while chunk := list(islice(group_batches, BATCHES_PER_BLOCK)):
            block = pa.BufferOutputStream()
            pq.write_table(
                pa.Table.from_batches(chunk),
                block,
                compression="zstd",
                write_statistics=False,
            )
            yield pa.record_batch(
                {
                    group: chunk[0][group].take([0]),
                    "_block": [block.getvalue().to_pybytes()],
                }
            )


def _decompress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch["_block"]:
            yield from pq.ParquetFile(pa.BufferReader(block.as_buffer())).iter_batches(
                use_threads=False
            )
