"""Split a corpus into shards under a byte limit with extendible hashing (Fagin et al., 1979), using DataFrames.

A bucket holds the documents that share a hash prefix. Only oversized buckets are split on the next bit, so when
the corpus grows, all other shard assignments stay stable. A bucket's id is its prefix with a leading 1 bit:
bucket 1 is the root, and bucket b splits into 2b and 2b + 1.

The directory holds one byte per cell (hash prefix): the local depth of the cell's bucket. For 100 TB in 16 MiB
shards that is 64 MiB, small enough to broadcast, so shards are assigned without shuffling the documents.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    call_function,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    flatten,
    floor,
    get,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    substr,
    transform,
    xxhash64,
)

from barmill.llm.columns import pack_rows, unpack_rows
from barmill.llm.workspace import stored, workspace, write_table
from barmill.operators.joins import (
    broadcast_if_small,
    prepare_for_skew_join,
    join_lookup,
)
from barmill.operators.ranking import with_running_totals

HASH_BITS = 62
# Extra hash bits used in each pass over the sizes, beyond what uniformly distributed data would need.
SPARE_BITS = 3
# Each directory row is a segment of 2 ** SEGMENT_BITS cells, so `broadcast_if_small` broadcasts up to about 100 MB.
SEGMENT_BITS = 9
# Added to the local depth in the directory entries of a bucket that needs overflow pages.
OVERFLOWS = 64


def assign_shards(
    docs: DataFrame, max_bytes: int, key: str = "doc_id", size: Column | None = None
) -> DataFrame:
    """Add `n_bytes`, `shard` and `page` to every row, so that no page of a shard exceeds `max_bytes`.

    `size` defaults to the UTF-8 length of the row's text; null counts as 0. A single row above the limit gets
    its own shard. Rows with the same key, including null, share a hash and can't be split across shards: if
    together they exceed the limit, they go to overflow pages of their shard. All other rows get page 0.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    hash_with_sentinel = shiftrightunsigned(xxhash64(key), 64 - HASH_BITS).bitwiseOR(
        1 << HASH_BITS
    )
    size = coalesce(
        (octet_length("text") if size is None else size).cast("long"), lit(0)
    )
    df = pack_rows(docs, hash=hash_with_sentinel, n_bytes=size)
    with workspace(docs.sparkSession, "sharding") as store:
        directory = dict(
            _build_directory(store(df.select("hash", "n_bytes")), max_bytes)
        )

    df = df.withColumn("entry", lit(None).cast("byte"))
    for depth, cells in directory.items():
        segment, slot = _segment_and_slot(_cell(depth))
        joined = df.withColumn("segment", segment).join(
            broadcast_if_small(_pack_segments(cells)), "segment", "left"
        )
        df = joined.withColumn("entry", coalesce("entry", get("entries", slot))).select(
            *df.columns
        )
    df = df.withColumn(
        "shard",
        call_function("shiftright", "hash", HASH_BITS - col("entry") % OVERFLOWS),
    )

    sharded = df.withColumn("page", lit(0).cast("long"))
    is_overflow = col("entry") >= OVERFLOWS
    buckets = (
        reduce(DataFrame.union, directory.values())
        .filter(_is_overflowing())
        .select("bucket.*")
    )
    if not buckets.isEmpty():
        sharded = sharded.filter(~is_overflow).unionByName(
            _assign_overflow_pages(df.filter(is_overflow), buckets, max_bytes)
        )
    return unpack_rows(sharded, "n_bytes", "shard", "page")


def write_shards(
    docs: DataFrame, path: str, max_bytes: int, key: str = "doc_id"
) -> DataFrame:
    """Write one Parquet file per shard and page, partitioned as `shard_page=<shard>-<page>`, and read them back."""
    sharded = assign_shards(docs, max_bytes, key).withColumn(
        "shard_page", concat_ws("-", "shard", "page")
    )
    write_table(sharded.repartition("shard_page"), path, folders="shard_page")
    return (
        docs.sparkSession.read.schema(sharded.schema).parquet(path).drop("shard_page")
    )


def shard_hash_prefix(shard: Column) -> Column:
    """Return the hash prefix shared by a shard's documents as a bit string. Its length is the local depth."""
    return substr(F.bin(shard), lit(2))


def _cell(depth: int) -> Column:
    return shiftright("hash", HASH_BITS - depth)


def _segment_and_slot(cell: Column) -> tuple[Column, Column]:
    return shiftright(cell, SEGMENT_BITS), cell.bitwiseAND(
        (1 << SEGMENT_BITS) - 1
    ).cast("int")


def _is_overflowing() -> Column:
    return col("bucket.is_too_large") & (col("bucket.n_rows") > 1)


def _pack_segments(cells: DataFrame) -> DataFrame:
    """Pack a directory level into one `entries` array per `segment`. A null entry defers to the next level.

    Slots of empty cells are never used, so they are backfilled with the next entry.
    """
    segment, slot = _segment_and_slot(col("cell"))
    entry = (
        length(shard_hash_prefix(col("bucket.shard")))
        + OVERFLOWS * _is_overflowing().cast("int")
    ).cast("byte")
    occupied = sort_array(
        collect_list(struct(slot.alias("slot"), entry.alias("entry")))
    )
    segments = cells.groupBy(segment.alias("segment")).agg(occupied.alias("occupied"))

    def backfill_slots(cell: Column, index: Column) -> Column:
        previous_slot = coalesce(get("occupied", index - 1)["slot"], lit(-1))
        return array_repeat(cell["entry"], cell["slot"] - previous_slot)

    return stored(
        segments.select(
            "segment", flatten(transform("occupied", backfill_slots)).alias("entries")
        )
    )


def _build_directory(
    sizes: DataFrame, max_bytes: int
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each directory level as its depth and a DataFrame mapping each occupied `cell` to its `bucket`.

    One level is usually enough. Cells that are still too large have no bucket and get a deeper level built from only
    their rows, so a few large documents with similar hashes don't repeatedly double the whole directory.
    """
    min_depth = 0
    largest_cell_bytes = sizes.agg(F.sum("n_bytes")).first()[0] or 0
    while largest_cell_bytes is not None:
        depth = min(
            min_depth + (largest_cell_bytes // max_bytes).bit_length() + SPARE_BITS,
            HASH_BITS,
        )
        cells = stored(_assign_buckets(sizes, min_depth, depth, max_bytes))
        yield depth, cells

        unassigned = cells.filter(col("bucket").isNull())
        min_depth = depth
        largest_cell_bytes = unassigned.agg(F.max("n_bytes")).first()[0]
        if largest_cell_bytes is not None:
            sizes = sizes.withColumn("cell", _cell(depth)).join(
                broadcast_if_small(unassigned), "cell", "left_semi"
            )


def _assign_buckets(
    sizes: DataFrame, min_depth: int, depth: int, max_bytes: int
) -> DataFrame:
    """Assign each cell to the shallowest enclosing bucket that needs no split, or null if there is none."""
    aggregations = [
        F.sum("n_bytes").alias("n_bytes"),
        F.sum("n_rows").alias("n_rows"),
        F.max("largest_row").alias("largest_row"),
        F.min("least_hash").alias("least_hash"),
        F.max("greatest_hash").alias("greatest_hash"),
    ]
    row_stats = {"n_rows": lit(1), "largest_row": col("n_bytes")}
    row_stats |= {"least_hash": col("hash"), "greatest_hash": col("hash")}
    cells = (
        sizes.withColumns(row_stats)
        .groupBy(_cell(depth).alias("cell"))
        .agg(*aggregations)
    )
    prefixes = cells.withColumn(
        "shard",
        explode(
            array(
                *[shiftright("cell", shift) for shift in range(depth - min_depth + 1)]
            )
        ),
    )

    bucket_stats = (
        prefixes.groupBy("shard")
        .agg(*aggregations)
        .withColumn("is_too_large", col("n_bytes") > max_bytes)
    )
    eligible = bucket_stats.filter(
        ~col("is_too_large") | (col("least_hash") == col("greatest_hash"))
    )
    buckets = eligible.select(
        "shard",
        struct("shard", "is_too_large", "n_rows", "largest_row").alias("bucket"),
    )
    candidates = prefixes.select("cell", "n_bytes", "shard").join(
        prepare_for_skew_join(buckets), "shard", "left"
    )
    return candidates.groupBy("cell", "n_bytes").agg(F.min("bucket").alias("bucket"))


def _assign_overflow_pages(
    df: DataFrame, buckets: DataFrame, max_bytes: int
) -> DataFrame:
    """Assign the rows of overflowing buckets to pages, deriving rows per page from each bucket's largest row.

    Rows are numbered per range partition, so a heavily skewed key is spread across many tasks.
    """
    with_tiebreaker = stored(df.withColumn("tiebreak", monotonically_increasing_id()))
    numbered = with_running_totals(
        with_tiebreaker, ["shard"], ["n_bytes", "tiebreak"], place=lit(1)
    )
    max_row_sizes = stored(buckets.select("shard", "largest_row").distinct())
    numbered = join_lookup(
        numbered, max_row_sizes, max_row_sizes.count(), ["shard"], "inner"
    )
    rows_per_page = greatest(floor(max_bytes / col("largest_row")), lit(1))
    return numbered.select(
        *df.columns, floor((col("running_place") - 1) / rows_per_page).alias("page")
    )
