"""Compare sketches, iterative solvers and recurrences with brute-force results on the same tables."""

import math

import numpy as np
import pandas as pd
import pytest

from quotelake.models.risk_parity import risk_parity_weights
from quotelake.queries.index import QUERIES
from tests.support import run_sql, values


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def centred(data_dir):
    """Mean-centred daily returns for 2026, with one column per eligible ticker and NaN for missing days."""
    returns = run_sql(
        data_dir, "SELECT ticker, date, change FROM daily_returns WHERE year = 2026"
    )
    pivoted_pdf = returns.to_pandas().pivot(
        index="date", columns="ticker", values="change"
    )
    pivoted_pdf = pivoted_pdf.loc[
        :, (pivoted_pdf.count() >= 20) & (pivoted_pdf.nunique() > 1)
    ]
    return pivoted_pdf - pivoted_pdf.mean()


@pytest.fixture(scope="module")
def similarities(centred):
    unit_vectors = centred.fillna(0) / np.sqrt((centred**2).sum())
    return unit_vectors.T @ unit_vectors


def fetch_rows(data_dir, query):
    return [tuple(row.values()) for row in run_sql(data_dir, query).to_pylist()]


def assert_equal_risk_contributions(vectors, weights):
    covariance = vectors @ vectors.T
    contributions = weights * (
        (0.9 * covariance + 0.1 * np.diag(covariance.diagonal())) @ weights
    )
    assert weights.min() > 0 and weights.sum() == pytest.approx(1)
    np.testing.assert_allclose(contributions, contributions.mean(), rtol=1e-9)


@pytest.mark.parametrize("sliced", [False, True])
def test_exponential_indicators_match_recurrence_formulas(
    spark, data_dir, request, sliced
):
    if sliced:
        request.getfixturevalue("tiny_pieces")
    expected, state = [], {}
    closes = fetch_rows(
        data_dir, "SELECT ticker, close FROM quotes ORDER BY ticker, timestamp"
    )
    for ticker, close in closes:
        ema_7, ema_30, variance = close, close, None
        if ticker in state:
            previous_close, ema_7, ema_30, variance = state[ticker]
            squared_return = (close / previous_close - 1) ** 2
            ema_7 = ema_7 + (close - ema_7) * 2 / 8
            ema_30 = ema_30 + (close - ema_30) * 2 / 31
            variance = (
                squared_return
                if variance is None
                else 0.94 * variance + 0.06 * squared_return
            )
        state[ticker] = (close, ema_7, ema_30, variance)
        expected.append(
            (ema_7, ema_30, None if variance is None else math.sqrt(variance))
        )
    result_df = QUERIES["exponential_indicators"](spark, data_dir)
    actual = values(
        result_df, "ema_7", "ema_30", "ewma_volatility", order=["ticker", "timestamp"]
    )
    assert [row[2] is None for row in actual] == [row[2] is None for row in expected]
    np.testing.assert_allclose(
        np.array(actual, float), np.array(expected, float), rtol=1e-11
    )


def test_factor_loadings_match_leading_eigenvector(spark, data_dir, similarities):
    eigenvalues, eigenvectors = np.linalg.eigh(similarities)
    tickers, loadings, explained_variance_ratios = zip(
        *values(QUERIES["market_factor_loadings"](spark, data_dir))
    )
    assert list(tickers) == list(similarities.index)
    np.testing.assert_allclose(
        loadings, eigenvectors[:, -1] * np.sign(eigenvectors[:, -1].sum()), atol=1e-10
    )
    np.testing.assert_allclose(
        explained_variance_ratios, eigenvalues[-1] / len(tickers)
    )


def test_similar_tickers_match_exact_nearest_neighbors(spark, data_dir, similarities):
    actual = values(QUERIES["approx_similar_tickers"](spark, data_dir))
    assert len(actual) == 5 * len(similarities)
    for ticker, rank, neighbor, similarity in actual:
        ranked_similarities = (
            similarities[ticker].drop(ticker).sort_values(ascending=False)
        )
        assert (
            similarity
            == pytest.approx(ranked_similarities[neighbor])
            == ranked_similarities.iloc[rank - 1]
        )


def test_watchlist_members_have_equal_risk_contributions(spark, data_dir, centred):
    weights_pdf = pd.DataFrame(values(QUERIES["risk_parity_weights"](spark, data_dir)))
    members = [
        row
        for row in fetch_rows(data_dir, "SELECT * FROM members")
        if row[1] in centred
    ]
    assert list(zip(weights_pdf[0], weights_pdf[1])) == sorted(members)
    vectors = centred.fillna(0) / np.sqrt(centred.count() - 1)
    for _, holdings in weights_pdf.groupby(0):
        assert_equal_risk_contributions(
            vectors[holdings[1]].to_numpy().T, holdings[2].to_numpy()
        )


@pytest.mark.parametrize(
    "task_assets", [50, 1000], ids=["over many tasks", "in one task"]
)
def test_risk_parity_with_more_assets_than_days(spark, task_assets):
    rng = np.random.default_rng(10)
    large_portfolio = rng.normal(size=(300, 12)) + rng.normal(size=12) * rng.uniform(
        -1, 2, size=(300, 1)
    )
    portfolios = [
        large_portfolio,
        np.array([large_portfolio[0], -large_portfolio[0], 3 * large_portfolio[0]]),
        large_portfolio[:1],
    ]
    rows = [
        (portfolio_id, f"{i:03}", list(range(12)), (row / norm).tolist(), float(norm))
        for portfolio_id, vectors in enumerate(portfolios)
        for i, (row, norm) in enumerate(zip(vectors, np.linalg.norm(vectors, axis=1)))
    ]
    vector_schema = "positions array<int>, values array<double>"
    schema = f"portfolio long, asset string, {vector_schema}, volatility double"
    actual = values(
        risk_parity_weights(
            spark.createDataFrame(rows, schema), 12, task_assets=task_assets
        )
    )
    for portfolio_id, vectors in enumerate(portfolios):
        assert_equal_risk_contributions(
            vectors,
            np.array(
                [
                    weight
                    for row_portfolio_id, _, weight in actual
                    if row_portfolio_id == portfolio_id
                ]
            ),
        )


def test_active_ticker_estimates_are_within_tolerance(spark, data_dir):
    exact_counts_sql = " UNION ALL ".join(
        f"SELECT '{unit}' AS unit, date_trunc('{unit}', date)::DATE, count(*), count(DISTINCT ticker)"
        " FROM quotes GROUP BY ALL"
        for unit in ("day", "month", "year")
    )
    expected = [
        (*row[:3], pytest.approx(row[3], rel=0.03))
        for row in sorted(fetch_rows(data_dir, exact_counts_sql))
    ]
    assert values(QUERIES["approx_active_tickers"](spark, data_dir)) == expected


def test_hot_keys_match_exact_counts(spark, data_dir):
    counts = fetch_rows(
        data_dir,
        "SELECT year(arrived_at) AS y, month(arrived_at) AS m, ticker, count(*) AS n,"
        " (sum(n) OVER (PARTITION BY y, m))::BIGINT"
        " FROM standardized_of_raw_quotes WHERE ticker <> '' GROUP BY 1, 2, 3",
    )
    expected = sorted(row for row in counts if row[3] >= 0.015 * row[4])
    assert values(QUERIES["approx_hot_keys"](spark, data_dir)) == expected


def test_compaction_counts(spark, data_dir):
    expected = fetch_rows(
        data_dir,
        "SELECT timezone('UTC', delivered_at)::DATE, count(DISTINCT file_path), count(document),"
        " coalesce(sum(strlen(document)), 0), count(text) - count(document)"
        " FROM raw_files LEFT JOIN pieces USING (file_path, delivered_at) GROUP BY 1 ORDER BY 1",
    )
    actual = values(QUERIES["compact_raw_zone"](spark, data_dir))
    assert [row[:5] for row in actual] == expected
    assert all(
        min(records, 1) <= files_out <= files_in
        for _, files_in, records, *_, files_out in actual
    )
