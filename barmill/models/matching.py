"""Blocked top-k similarity search that avoids materializing a row per pair of securities.

Query securities (`seeker` in column names) and candidates are hashed into blocks. Each tile scores one query block
against one candidate block with matrix products and emits only the top k matches per query, so task memory is
bounded by the block size and the output is linear in the number of blocks.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, explode, lit, pmod, sequence, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from barmill.operators.ranking import top_n_per_group
from barmill.schema import DOUBLE, LONG, STRING, columns
from barmill.series.histories import Histories

# A block-by-block score matrix takes 32 MB.
BLOCK_SIZE = 2048
# Gives a task runtime of about one minute.
TILES_PER_TASK = 128

MATCHES_SCHEMA = columns(isin=STRING, peer_isin=STRING, score=DOUBLE, common_days=LONG)

Scorer = Callable[[np.ndarray, np.ndarray], np.ndarray]
"""Symmetric function that scores all row pairs of two securities-by-days matrices. NaN marks a missing value."""


def block_count(num_securities: int, block_size: int) -> int:
    """Return the number of blocks needed to hold `num_securities`, at least 1."""
    return max(1, math.ceil(num_securities / block_size))


def top_k_all_pairs(
    histories: DataFrame, num_blocks: int, scorer: Scorer, k: int
) -> DataFrame:
    """Return the top `k` peers of each packed history. Each block pair is scored once and used in both directions."""
    single_cell = histories.withColumns(
        {
            "cell": lit(0),
            "seeker_blocks": lit(num_blocks),
            "candidate_blocks": lit(num_blocks),
        }
    )
    tiles = _replicate_to_tiles(single_cell, single_cell).where(
        col("row") <= col("column")
    )
    flagged_tiles = tiles.withColumn("is_mutual", col("row") < col("column"))
    return _top_k_across_tiles(
        flagged_tiles, num_blocks * (num_blocks + 1) // 2, scorer, k
    )


def top_k_in_cells(
    queries: DataFrame, candidates: DataFrame, num_tiles: int, scorer: Scorer, k: int
) -> DataFrame:
    """Return the top `k` peers of each query security among the candidates in its cells.

    Both inputs are packed histories with a `cell` column and that cell's `seeker_blocks` and `candidate_blocks`
    counts. `num_tiles` is the sum of their products over all cells. A query may probe several cells; each
    candidate belongs to exactly one.
    """
    return _top_k_across_tiles(
        _replicate_to_tiles(queries, candidates).withColumn("is_mutual", lit(False)),
        num_tiles,
        scorer,
        k,
    )


def _replicate_to_tiles(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Within each cell, replicate queries to every tile in their row and candidates to every tile in their column."""

    def hash_to_block(num_blocks_col: str) -> Column:
        return pmod(xxhash64("isin"), num_blocks_col).cast("int")

    def explode_blocks(num_blocks_col: str) -> Column:
        return explode(sequence(lit(0), col(num_blocks_col) - 1))

    def assign_tiles(
        df: DataFrame, is_query: bool, row: Column, column: Column
    ) -> DataFrame:
        history_cols = ["isin", "days", "values", lit(is_query).alias("is_seeker")]
        return df.select(
            "cell", row.alias("row"), column.alias("column"), *history_cols
        )

    tiled_queries = assign_tiles(
        queries,
        True,
        hash_to_block("seeker_blocks"),
        explode_blocks("candidate_blocks"),
    )
    return tiled_queries.union(
        assign_tiles(
            candidates,
            False,
            explode_blocks("seeker_blocks"),
            hash_to_block("candidate_blocks"),
        )
    )


def _top_k_across_tiles(
    tiles: DataFrame, num_tiles: int, scorer: Scorer, k: int
) -> DataFrame:
    def match_tile(tile: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _match_tile(tile.sort_by("isin"), scorer, k),
            to_arrow_schema(MATCHES_SCHEMA),
        )

    # Tiles are small but CPU-intensive, so base the partition count on the number of tiles rather than data size.
    num_cores = tiles.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(min(num_tiles, 4 * num_cores), num_tiles // TILES_PER_TASK)
    tile_key = ["cell", "row", "column"]
    matches = (
        tiles.repartition(num_partitions, *tile_key)
        .groupBy(*tile_key)
        .applyInArrow(match_tile, MATCHES_SCHEMA)
    )
    return top_n_per_group(matches, ["isin"], [desc("score"), "peer_isin"], k)


def _match_tile(tile: pa.Table, scorer: Scorer, k: int) -> Iterator[pa.RecordBatch]:
    is_query = tile["is_seeker"].to_numpy()
    queries = Histories.of(tile.filter(is_query))
    candidates = Histories.of(tile.filter(~is_query))
    if not queries or not candidates:
        return
    calendar = np.union1d(queries.days, candidates.days)
    scores = scorer(
        queries.on_calendar(calendar, np.nan), candidates.on_calendar(calendar, np.nan)
    )
    scores[np.isnan(scores)] = -np.inf
    _mask_self_matches(scores, queries, candidates)
    if tile["is_mutual"][0].as_py():
        yield from _extract_top_k(scores.T.copy(), candidates, queries, calendar, k)
    yield from _extract_top_k(scores, queries, candidates, calendar, k)


def _mask_self_matches(
    scores: np.ndarray, queries: Histories, candidates: Histories
) -> None:
    """Set each security's score against itself to -inf, in place."""
    _, query_indices, candidate_indices = np.intersect1d(
        queries.isins, candidates.isins, return_indices=True
    )
    scores[query_indices, candidate_indices] = -np.inf


def _extract_top_k(
    scores: np.ndarray,
    queries: Histories,
    candidates: Histories,
    calendar: np.ndarray,
    k: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the top `k` matches per row, one batch per rank, overwriting the extracted scores with -inf."""
    query_mask, candidate_mask = (
        np.isfinite(side.on_calendar(calendar, np.nan))
        for side in (queries, candidates)
    )
    for _ in range(k):
        # Candidates are sorted and argmax returns the first maximum, so ties go to the smallest ISIN.
        best_indices = scores.argmax(axis=1)
        rows = np.flatnonzero(
            scores[np.arange(len(best_indices)), best_indices] > -np.inf
        )
        peers = best_indices[rows]
        common_days = (query_mask[rows] & candidate_mask[peers]).sum(axis=1)
        match_arrays = [
            queries.isins.take(rows),
            candidates.isins.take(peers),
            scores[rows, peers],
            common_days,
        ]
        yield pa.record_batch(match_arrays, schema=to_arrow_schema(MATCHES_SCHEMA))
        scores[rows, peers] = -np.inf
