"""Transfer fixed-size state, such as an index, a sketch or a model, between the driver and executors."""

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

# Vectors are split into segments of this many elements so that tasks can sum them in parallel.
SEGMENT_LENGTH = 1 << 14


class _SelfContainedPickle:
    """Unpickles to the wrapped object, even on executors that don't have this package installed."""

    def __init__(self, value: object):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self.pickled,)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size. Each Python worker deserializes it once and caches it across tasks."""
    return spark.sparkContext.broadcast(_SelfContainedPickle(value))


def sum_partition_vectors(
    df: DataFrame,
    aggregate_partition: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    length: int,
) -> np.ndarray:
    """Sum the vectors of size `length` that `aggregate_partition` computes from each partition's batches.

    Segments are summed on the executors, so the driver collects one vector regardless of the partition count.
    Partial vectors are shuffled in single precision and summed in double precision.
    """

    def emit_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = aggregate_partition(batches).astype(np.float32, copy=False)
        yield _serialize_segments(
            {
                start: vector[start : start + SEGMENT_LENGTH]
                for start in range(0, length, SEGMENT_LENGTH)
            }
        )

    def sum_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, values in _deserialize_segments(batch, np.float32, length):
                totals[start] = np.add(totals.get(start, 0), values, dtype=np.float64)
        yield _serialize_segments(totals)

    schema = "start long, packed binary"
    summed = (
        df.mapInArrow(emit_segments, schema)
        .repartition("start")
        .mapInArrow(sum_segments, schema)
    )
    total = np.zeros(length)
    for start, values in _deserialize_segments(summed.toArrow(), np.float64, length):
        total[start : start + SEGMENT_LENGTH] = values
    return total


def _serialize_segments(segments: dict[int, np.ndarray]) -> pa.RecordBatch:
    compressed = {
        start: pa.compress(values, "zstd", asbytes=True)
        for start, values in segments.items()
        if values.any()
    }
    columns = {
        "start": pa.array(list(compressed), pa.int64()),
        "packed": pa.array(list(compressed.values()), pa.binary()),
    }
    return pa.record_batch(columns)


def _deserialize_segments(
    batch: pa.RecordBatch | pa.Table, dtype: type, length: int
) -> Iterator[tuple[int, np.ndarray]]:
    for start, compressed in zip(batch["start"].to_pylist(), batch["packed"]):
        size = min(SEGMENT_LENGTH, length - start) * np.dtype(dtype).itemsize
        yield start, np.frombuffer(
            pa.decompress(compressed.as_buffer(), size, "zstd"), dtype
        )
