"""Write and read a corpus as compressed token ids, ordered by `doc_id`.

A token directory contains two Parquet tables. Both use Spark's standard commit protocol, so a lost executor leaves
no partial files:

- `blocks`: one row per `range_coder` block, with the `doc_ids` and `lengths` of its documents, which are never split.
  Blocks within a `part` (partition) are ordered by `offset`, the number of preceding token ids in that partition.
- `parts`: the global token offset of each partition. It is written last.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    make_valid_utf8,
    spark_partition_id,
    xxhash64,
)

from barmill.llm.arrays import binary_array, sizes_to_offsets, from_binary, list_array
from barmill.llm.range_coder import CorruptBlockError, decode_block, encode_block
from barmill.llm.sharing import broadcast_object
from barmill.llm.tokenizing import TOKEN_ID_DTYPE, Encoder
from barmill.llm.words import slice_by_bytes
from barmill.llm.workspace import write_table
from barmill.operators.joins import broadcast_if_small
from barmill.operators.ranking import with_running_totals

BLOCKS_SCHEMA = (
    "part int, offset long, doc_ids array<long>, lengths array<long>, block binary"
)
PARTS_SCHEMA = "part int, ids_before long"
BLOCK_IDS = 1 << 21
SLICE_BYTES = 2 << 20


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    block_ids: int = BLOCK_IDS,
) -> None:
    """Tokenize each text in full, append `end_id`, and write the token ids to a new token directory.

    A null or empty text encodes to just `end_id`. Every row is written, ordered by `doc_id` (nulls first) and then
    by text hash. A block is flushed at the first document boundary where it holds at least `block_ids` ids.
    """
    spark = docs.sparkSession
    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    # The input partition id only breaks ties between identical rows, preventing skew without changing the token order.
    sort_keys = [col("doc_id"), xxhash64("text"), col("reader")]
    ordered = (
        texts.withColumn("reader", spark_partition_id())
        .orderBy(*sort_keys)
        .drop("reader")
    )
    encode = partial(
        _encode_partition,
        broadcast_object(spark, Encoder(tokenizer_file)),
        end_id,
        block_ids,
    )
    write_table(
        ordered.mapInArrow(encode, BLOCKS_SCHEMA), f"{path}/blocks", compression="none"
    )

    lengths = (
        spark.read.schema(BLOCKS_SCHEMA)
        .parquet(f"{path}/blocks")
        .select("part", explode("lengths").alias("ids"))
    )
    partition_sizes = lengths.groupBy(lit(0).alias("all"), "part").agg(
        F.sum("ids").alias("ids")
    )
    running_totals = with_running_totals(
        partition_sizes, ["all"], ["part"], ids=col("ids")
    )
    write_table(
        running_totals.select(
            "part", (col("running_ids") - col("ids")).alias("ids_before")
        ),
        f"{path}/parts",
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` holds little-endian 32-bit integers. A corrupt block fails the job.
    """
    blocks = spark.read.schema(BLOCKS_SCHEMA).parquet(f"{path}/blocks")
    parts = spark.read.schema(PARTS_SCHEMA).parquet(f"{path}/parts")
    joined = blocks.join(broadcast_if_small(parts), "part").withColumn(
        "start", col("ids_before") + col("offset")
    )
    return joined.mapInArrow(
        _decode_blocks, "doc_id long, start long, n_tokens long, ids binary"
    )


def _encode_partition(
    encoder: Broadcast, end_id: int, block_ids: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    offset = 0
    for documents in _batch_into_blocks(_tokenize(encoder, end_id, batches), block_ids):
        ids, bounds = from_binary(documents["ids"], TOKEN_ID_DTYPE)
        # Otherwise Arrow's pool retains the memory freed after tokenization while NumPy allocates more for the coder.
        pa.default_memory_pool().release_unused()
        single_row_bounds = np.array([0, len(documents)])
        yield pa.record_batch(
            {
                "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "offset": pa.array([offset], pa.int64()),
                "doc_ids": list_array(documents["doc_id"], single_row_bounds),
                "lengths": list_array(np.diff(bounds), single_row_bounds),
                "block": pa.array([encode_block(ids)]),
            }
        )
        offset += len(ids)


def _tokenize(
    encoder: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], SLICE_BYTES):
            ids, bounds = encoder.value.encode(batch["text"][row_slice])
            ids_with_eos = binary_array(
                np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"][row_slice], "ids": ids_with_eos}
            )


def _batch_into_blocks(
    batches: Iterator[pa.RecordBatch], block_ids: int
) -> Iterator[pa.RecordBatch]:
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while (
            n_docs := np.searchsorted(
                from_binary(buffer["ids"], TOKEN_ID_DTYPE)[1], block_ids
            )
        ) <= len(buffer):
            yield buffer[:n_docs]
            buffer = buffer[n_docs:]
    if buffer:
        yield buffer


def _decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, lengths, block in zip(
            batch["start"], batch["doc_ids"], batch["lengths"], batch["block"]
        ):
            ids = decode_block(block.as_py())
            bounds = sizes_to_offsets(lengths.values.to_numpy())
            if bounds[-1] != len(ids):
                raise CorruptBlockError(
                    "The documents' lengths don't add up to their block"
                )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "start": start.as_py() + bounds[:-1],
                    "n_tokens": lengths.values,
                    "ids": binary_array(ids, bounds),
                }
            )
