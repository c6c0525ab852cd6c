"""Test correlated peers, similarity search and common factors against dense NumPy reference results."""

from itertools import permutations

import numpy as np
import pandas as pd
import pytest

from barmill.models import queries, similarity
from barmill.models.correlation import find_correlated_peers
from barmill.models.factors import compute_common_factors
from barmill.schema import DATE, DOUBLE, STRING, columns
from tests.builders import make_df, isin, rows
from tests.compare import run_reference_sql

RETURNS_SCHEMA = columns(isin=STRING, trade_date=DATE, usable_return=DOUBLE)


def make_returns_pdf(matrix: np.ndarray) -> pd.DataFrame:
    """Label a securities-by-days matrix with ISINs and dates. NaN marks a day without a usable return."""
    days = pd.date_range("2022-01-03", periods=matrix.shape[1]).date
    return pd.DataFrame(matrix, [isin(i) for i in range(len(matrix))], days)


def make_candles_df(spark, returns: pd.DataFrame):
    records = [
        {
            "isin": security,
            "trade_date": day,
            "usable_return": None if np.isnan(value) else value,
        }
        for security, history in returns.iterrows()
        for day, value in history.items()
    ]
    return make_df(spark, records, RETURNS_SCHEMA)


@pytest.fixture(scope="module")
def folder_returns(data_dir):
    return run_reference_sql(data_dir, "daily_ohlcv").pivot(
        index="isin", columns="trade_date", values="usable_return"
    )


@pytest.fixture(scope="module")
def awkward_returns():
    rng = np.random.default_rng(11)
    matrix = rng.normal(0, 0.02, (30, 60)) + rng.normal(0, 0.01, 60)
    matrix[rng.random(matrix.shape) < 0.35] = np.nan
    matrix[0] = 0.01
    matrix[1] = matrix[2] = matrix[3]
    # On the days that overlap with security 6, security 4 has zero variance and security 5 near-zero variance.
    matrix[4] = [0.1] * 30 + [-0.1] * 30
    matrix[5] = matrix[4] + rng.normal(0, 1e-7, 60)
    matrix[6] = [*rng.normal(0, 0.02, 25), *[np.nan] * 35]
    matrix[7, 19:] = np.nan
    return make_returns_pdf(matrix)


def assert_top_correlations(actual_df, returns: pd.DataFrame, top_k: int):
    histories = dict(zip(returns.index, returns.to_numpy()))
    exact = {}
    for left, right in permutations(histories, 2):
        overlap_mask = ~np.isnan(histories[left] + histories[right])
        x = histories[left][overlap_mask]
        y = histories[right][overlap_mask]
        if len(x) >= 20 and np.ptp(x) and np.ptp(y):
            exact.setdefault(left, {})[right] = (len(x), np.corrcoef(x, y)[0, 1])

    peers_by_security = dict(
        list(actual_df.toArrow().to_pandas().sort_values("place").groupby("isin"))
    )
    assert peers_by_security.keys() == exact.keys()
    for security, top_peers in peers_by_security.items():
        expected_scores = sorted(
            (score for _, score in exact[security].values()), reverse=True
        )[:top_k]
        assert list(top_peers.correlation) == pytest.approx(expected_scores, abs=1e-9)
        assert (
            list(top_peers.place) == list(range(1, len(top_peers) + 1))
            and top_peers.peer_isin.is_unique
        )
        for peer in top_peers.itertuples():
            assert (peer.common_days, peer.correlation) == pytest.approx(
                exact[security][peer.peer_isin], abs=1e-9
            )


def test_correlated_peers_match_exact_top_k(spark, data_dir, folder_returns):
    assert_top_correlations(
        queries.most_correlated_peers(spark, data_dir), folder_returns, 3
    )


@pytest.mark.parametrize("count", [3, 30])
def test_correlated_peers_are_exact_across_blocks_and_zero_variance_periods(
    spark, awkward_returns, count
):
    actual_df = find_correlated_peers(
        make_candles_df(spark, awkward_returns), count, block_size=4
    )
    assert_top_correlations(actual_df, awkward_returns, count)


def compute_return_profiles(returns: pd.DataFrame) -> pd.DataFrame:
    eligible = returns[
        (returns.count(axis=1) >= 20) & (returns.nunique(axis=1) > 1)
    ].dropna(axis=1, how="all")
    demeaned = eligible.sub(eligible.mean(axis=1), axis=0).fillna(0)
    return demeaned.div(np.linalg.norm(demeaned, axis=1), axis=0)


def compute_similarity_loss(actual_df, returns: pd.DataFrame) -> float:
    """Validate the result's structure and scores, and return the mean similarity gap to the exact top 10."""
    profiles = compute_return_profiles(returns)
    exact = profiles.to_numpy() @ profiles.to_numpy().T
    top_k = min(10, len(profiles) - 1)
    np.fill_diagonal(exact, -np.inf)
    peers = actual_df.toArrow().to_pandas().sort_values(["isin", "place"])
    assert list(peers.place) == list(range(1, top_k + 1)) * len(profiles)
    assert not peers.duplicated(["isin", "peer_isin"]).any()
    assert not (peers.groupby("isin").similarity.diff() > 0).any()
    pair_indices = profiles.index.get_indexer(
        peers["isin"]
    ), profiles.index.get_indexer(peers.peer_isin)
    np.testing.assert_allclose(peers.similarity, exact[pair_indices], atol=1e-9)
    return np.sort(exact)[:, -top_k:].mean() - peers.similarity.mean()


def test_ivf_index_approximates_exact_search(spark, data_dir, folder_returns):
    assert (
        compute_similarity_loss(
            queries.similar_securities(spark, data_dir), folder_returns
        )
        < 0.015
    )


def test_ivf_index_returns_all_peers_for_small_input(spark, awkward_returns):
    subset = awkward_returns.iloc[:9]
    assert (
        compute_similarity_loss(
            similarity.find_similar_peers(make_candles_df(spark, subset), block_size=1),
            subset,
        )
        < 1e-9
    )


@pytest.mark.parametrize(
    ("sector_strength", "most_cells"), [(3.0, 2), (0.0, 30)], ids=["sectors", "noise"]
)
def test_ivf_index_probes_only_as_many_cells_as_needed(
    spark, monkeypatch, sector_strength, most_cells
):
    rng = np.random.default_rng(4)
    sector_returns = rng.normal(size=(20, 40))[rng.integers(20, size=900)]
    matrix = 0.01 * (sector_strength * sector_returns + rng.normal(size=(900, 40)))
    matrix[:300] = matrix[0]
    returns = make_returns_pdf(matrix)
    probe_counts = []
    original_placed = similarity.IvfIndex.placed

    def spy_on_placed(index, profiles, first, last):
        probe_counts.append(last)
        return original_placed(index, profiles, first, last)

    monkeypatch.setattr(similarity.IvfIndex, "placed", spy_on_placed)
    assert (
        compute_similarity_loss(
            similarity.find_similar_peers(
                make_candles_df(spark, returns), block_size=128
            ),
            returns,
        )
        < 0.03
    )
    # The final doubling only confirms that the previous probe count was sufficient.
    assert probe_counts[-2] <= most_cells


def assert_leading_factors(actual_df, returns: pd.DataFrame, num_factors: int):
    profiles = compute_return_profiles(returns)
    _, singular_values, factors = np.linalg.svd(profiles, full_matrices=False)
    assert rows(actual_df) == [
        (
            i + 1,
            day,
            pytest.approx(score, abs=1e-7),
            pytest.approx(singular_values[i] ** 2 / len(profiles)),
        )
        for i, factor in enumerate(factors[:num_factors])
        for day, score in zip(
            profiles.columns, factor * np.sign(factor[np.abs(factor).argmax()])
        )
    ]


def test_factors_match_svd(spark, data_dir, folder_returns):
    assert_leading_factors(queries.return_factors(spark, data_dir), folder_returns, 3)


def test_factors_handle_gaps_duplicate_series_and_zero_variance_periods(
    spark, awkward_returns
):
    assert_leading_factors(
        compute_common_factors(make_candles_df(spark, awkward_returns)),
        awkward_returns,
        3,
    )


def test_factors_with_zero_explained_variance_are_dropped(spark, awkward_returns):
    duplicated_returns = awkward_returns.iloc[:4]
    assert_leading_factors(
        compute_common_factors(make_candles_df(spark, duplicated_returns)),
        duplicated_returns,
        1,
    )
