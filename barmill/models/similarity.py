"""Approximate nearest-neighbour search over return profiles, using an inverted file (IVF) index.

Profiles are clustered into cells around centroids, and each security probes only its nearest cells. The number of
probes needed depends on the data, so it is increased for all securities until the improvement becomes negligible.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, desc, lit

from barmill.frames import empty_frame, local_frame
from barmill.models.matching import (
    BLOCK_SIZE,
    MATCHES_SCHEMA,
    top_k_in_cells,
    block_count,
)
from barmill.models.profiles import (
    collect_calendar,
    build_return_profiles,
    sum_batch_matrices,
)
from barmill.operators.ranking import top_n_per_group
from barmill.schema import INT, LONG, columns
from barmill.series.histories import Histories
from barmill.storage import materialize

# Training stops when an iteration improves the mean profile-to-centroid similarity by less than this.
TRAINING_TOLERANCE = 0.005


@dataclass(frozen=True)
class IvfIndex:
    """IVF index of unit-norm centroids over a calendar, with about sqrt(n) centroids for n securities."""

    calendar: np.ndarray
    centres: np.ndarray

    def placed(self, profiles: DataFrame, start: int, stop: int) -> DataFrame:
        """Assign each profile to its nearest cells with zero-based rank in [`start`, `stop`), one row per `cell`."""

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                similarities = (
                    Histories.of(batch).on_calendar(self.calendar) @ self.centres.T
                )
                for cell_ids in np.argsort(-similarities, axis=1, kind="stable").T[
                    start:stop
                ]:
                    yield batch.append_column("cell", pa.array(cell_ids))

        return profiles.mapInArrow(assign_cells, columns(profiles.schema, cell=LONG))


def find_similar_peers(
    candles: DataFrame,
    k: int = 10,
    max_loss: float = 0.015,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each security's `k` approximate nearest neighbours by return profile, with exact cosine similarities.

    The number of probed cells doubles until every security has enough peers and the remaining doublings would
    improve mean similarity by at most `max_loss` in total, even if each gained as much as the last one.
    """
    profiles = materialize(build_return_profiles(candles))
    num_securities = profiles.count()
    top_matches = empty_frame(candles.sparkSession, columns(MATCHES_SCHEMA, place=INT))
    if num_expected := num_securities * min(k, num_securities - 1):
        index = _train_index(profiles, num_securities)
        candidates = materialize(index.placed(profiles, 0, 1))
        num_cells = len(index.centres)
        candidate_counts = _cell_sizes(candidates)
        num_probed = 0
        total_score = 0.0
        while num_probed < num_cells:
            probe_limit = min(max(2 * num_probed, 1), num_cells)
            new_matches = _search(
                index.placed(profiles, num_probed, probe_limit),
                candidates,
                candidate_counts,
                k,
                block_size,
            )
            merged_matches = (
                top_matches.union(new_matches)
                .drop("place")
                .dropDuplicates(["isin", "peer_isin"])
            )
            top_matches = materialize(
                top_n_per_group(
                    merged_matches, ["isin"], [desc("score"), "peer_isin"], k
                )
            )
            # Shift scores by 1 so that a missing peer counts as -1, the minimum cosine similarity.
            num_matches, new_total_score = top_matches.agg(
                count("*"), coalesce(F.sum(col("score") + 1), lit(0.0))
            ).first()
            gain = (new_total_score - total_score) / num_expected
            total_score = new_total_score
            num_probed = probe_limit
            if (
                num_matches == num_expected
                and gain * math.log2(num_cells / probe_limit) <= max_loss
            ):
                break
    return top_matches.select(
        "isin", "peer_isin", "place", col("score").alias("similarity")
    )


def _train_index(profiles: DataFrame, num_securities: int) -> IvfIndex:
    """Train the index with randomly initialized spherical k-means. Each iteration runs a distributed sum per cell."""
    calendar = collect_calendar(profiles)
    num_cells = math.isqrt(num_securities)
    centres = np.random.default_rng(0).standard_normal((num_cells, len(calendar)))
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    mean_similarity, gain = 0.0, math.inf
    while gain >= TRAINING_TOLERANCE:
        sums = sum_batch_matrices(
            profiles, calendar, partial(_sums_by_cell, centres), num_cells
        )
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.divide(sums, norms, out=centres.copy(), where=norms > 0)
        mean_similarity, gain = (
            norms.sum() / num_securities,
            norms.sum() / num_securities - mean_similarity,
        )
    return IvfIndex(calendar, centres[(norms[:, 0] > 0) | (np.arange(num_cells) == 0)])


def _sums_by_cell(centres: np.ndarray, profiles: np.ndarray) -> np.ndarray:
    sums = np.zeros_like(centres)
    np.add.at(sums, (profiles @ centres.T).argmax(axis=1), profiles)
    return sums


def _cell_sizes(assignments: DataFrame) -> dict[int, int]:
    return dict(assignments.groupBy("cell").count().collect())


def _search(
    queries: DataFrame,
    candidates: DataFrame,
    candidate_counts: dict[int, int],
    k: int,
    block_size: int,
) -> DataFrame:
    """Return each query's top `k` peers in the cells it probes. Larger cells are split into more blocks."""
    block_counts = [
        (
            cell,
            block_count(num_queries, block_size),
            block_count(candidate_counts.get(cell, 0), block_size),
        )
        for cell, num_queries in _cell_sizes(queries).items()
    ]
    # Small enough to broadcast: one row per cell.
    layout = broadcast(
        local_frame(
            queries.sparkSession,
            block_counts,
            columns(cell=LONG, seeker_blocks=INT, candidate_blocks=INT),
        )
    )
    num_tiles = sum(
        query_blocks * candidate_blocks
        for _, query_blocks, candidate_blocks in block_counts
    )
    return top_k_in_cells(
        queries.join(layout, "cell"),
        candidates.join(layout, "cell"),
        num_tiles,
        _dot_products,
        k,
    )


def _dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.nan_to_num(left) @ np.nan_to_num(right).T
