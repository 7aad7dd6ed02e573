"""Test model accuracy on held-out data and on synthetic series with known ground truth."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotelake.models import anomalies, forecasts, regimes, sectors, segments
from quotelake.plans.cleaning import clean_quotes, build_quote_timeline
from quotelake.plans.daily import daily_closes, daily_returns, build_return_vectors
from quotelake.queries import inputs, learning
from tests.support import (
    assert_same_rows,
    timestamp_at,
    create_input_df,
    make_quote,
    run_sql,
    values,
)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.1"


def create_returns_df(spark, returns_by_ticker):
    rows = [
        (ticker, date(2026, 1, 1) + timedelta(days=day), float(value))
        for ticker, returns in returns_by_ticker.items()
        for day, value in enumerate(returns)
    ]
    return spark.createDataFrame(rows, "ticker string, date date, return double")


def test_volatility_forecast_outperforms_naive_baseline(spark, data_dir):
    result = learning.forecast_volatility(spark, data_dir).toArrow()
    holdout_sql = """
        SELECT ticker, date, stddev_samp(change) OVER ahead AS actual,
            stddev_samp(change) OVER (days ROWS 6 PRECEDING) AS naive
        FROM daily_returns
        WINDOW days AS (PARTITION BY ticker ORDER BY date),
            ahead AS (days ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING)
        QUALIFY row_number() OVER days >= 30 AND count(*) OVER ahead = 7 AND date >= DATE '2026-07-01'
    """
    assert_same_rows(result.drop_columns("predicted"), run_sql(data_dir, holdout_sql))
    pdf = result.to_pandas()
    assert (pdf.predicted - pdf.actual).abs().mean() < 0.9 * (
        pdf.naive - pdf.actual
    ).abs().mean()
    assert pdf.predicted.rank().corr(pdf.actual.rank()) > 0.3


def test_volatility_forecast_has_no_lookahead_bias(spark, data_root):
    returns_df = inputs.load_daily_returns(spark, f"{data_root}/sf0.01")
    is_future = F.col("date") > date(2026, 9, 1)
    perturbed_df = returns_df.withColumn(
        "return", F.col("return") * F.when(is_future, 9).otherwise(1)
    )
    original_forecast_df, perturbed_forecast_df = (
        forecasts.forecast_volatility(df, learning.TRAINING_CUTOFF)
        .where(~is_future)
        .drop("actual")
        for df in (returns_df, perturbed_df)
    )
    assert_same_rows(original_forecast_df, perturbed_forecast_df)


@pytest.mark.parametrize(
    "cutoff", [date(2026, 1, 1), date(2026, 6, 1)], ids=["untrained", "trained"]
)
def test_forecasts_near_zero_volatility_for_flat_series(spark, cutoff):
    forecast_df = forecasts.forecast_volatility(
        create_returns_df(spark, {"FLAT": [0] * 200}), cutoff
    )
    assert 0 <= max(values(forecast_df, "predicted")) < 1e-3


def test_volatility_and_risk_models_fit_on_ten_training_samples(spark):
    returns_df = create_returns_df(
        spark, {"A": [0.01 * (-1) ** day for day in range(46)] + [0.5, -0.5] * 30}
    )
    forecast_df = forecasts.forecast_volatility(returns_df, date(2026, 2, 16))
    assert values(forecast_df, "predicted")[-1] == pytest.approx(0.0107, abs=0.001)

    closes = [10 + step**2 / 100 for step in range(12)] + [10.0, 40.0] * 3
    rows = [
        make_quote(1440 * day + i, close=close)
        for day in (0, 1)
        for i, close in enumerate(closes)
    ]
    quotes_df = build_quote_timeline(create_input_df(spark, "raw_quotes", rows))
    forecast_df = forecasts.forecast_high_risk(quotes_df, date(2026, 3, 14))
    assert len(set(values(forecast_df, "probability"))) > 1


def test_risk_probability_defaults_to_half_without_training_data(spark):
    quotes_df = build_quote_timeline(
        create_input_df(spark, "raw_quotes", [make_quote(i) for i in range(10)])
    )
    forecast_df = forecasts.forecast_high_risk(quotes_df, date(2026, 1, 1))
    assert values(forecast_df, "label", "probability") == [(0, 0.5)] * 2


def test_segments_converge_to_compact_clusters(spark, data_dir):
    result = learning.segment_tickers(spark, data_dir).toArrow()
    profiles_sql = """
        SELECT * FROM (SELECT ticker, ln(avg(close)) AS log_price, ln(avg(volume)) AS log_volume
            FROM quotes GROUP BY ALL)
        JOIN (SELECT ticker, ln(stddev_samp(change)) AS log_volatility FROM daily_returns
            GROUP BY ALL HAVING count(*) >= 20 AND min(change) < max(change)) USING (ticker)
    """
    assert_same_rows(result.drop_columns("segment"), run_sql(data_dir, profiles_sql))
    pdf = result.to_pandas()
    scaled_features = pdf[list(segments.FEATURES)].apply(
        lambda column: (column - column.mean()) / column.std()
    )
    centroids = scaled_features.groupby(pdf.segment).mean().to_numpy()
    squared_distances = ((scaled_features.to_numpy()[:, None] - centroids) ** 2).sum(
        axis=2
    )
    assert sorted(set(pdf.segment)) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == pdf.segment).mean() >= 0.99
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.55 * (scaled_features**2).to_numpy().sum()
    )


def test_profiles_and_vectors_exclude_ticker_with_variance_overflow(spark):
    rows = [
        make_quote(
            day, day * 24 * 60, ticker=ticker, close=peak if day == 9 else 10.0 + day
        )
        for ticker, peak in {"SOUND": 1e6, "ABSURD": 1e300}.items()
        for day in range(30)
    ]
    raw_df = create_input_df(spark, "raw_quotes", rows)
    assert values(segments.build_ticker_profiles(clean_quotes(raw_df)), "ticker") == [
        "SOUND"
    ]
    assert values(
        build_return_vectors(daily_returns(daily_closes(raw_df)), 2026), "ticker"
    ) == ["SOUND"]


def test_sector_inference_outperforms_majority_class_baseline(spark, data_dir):
    result = learning.infer_missing_sector(spark, data_dir).toArrow()
    labels_sql = """
        SELECT ticker, arg_max(upper(trim(sector)), timestamp)
            FILTER (upper(trim(sector)) NOT IN ('', 'UNKNOWN')) AS known_sector
        FROM quotes GROUP BY ALL HAVING count(DISTINCT date) > 60
    """
    assert_same_rows(
        result.drop_columns("predicted_sector"), run_sql(data_dir, labels_sql)
    )
    labeled_pdf = result.to_pandas().dropna(subset="known_sector")
    baseline_accuracy = labeled_pdf.known_sector.value_counts(normalize=True).max()
    assert result["predicted_sector"].null_count == 0
    assert (
        labeled_pdf.predicted_sector == labeled_pdf.known_sector
    ).mean() > baseline_accuracy + 0.3


def test_incorrect_or_singleton_label_does_not_leak_into_own_prediction(spark):
    rng = np.random.default_rng(11)
    factors = dict(zip("AB", rng.normal(size=(2, 120))))
    returns_by_ticker = {
        f"{sector}{i}": factors[sector] + rng.normal(size=120) / 2
        for sector in "AB"
        for i in range(6)
    }
    labels = {ticker: ticker[0] for ticker in returns_by_ticker} | {
        "A0": "B",
        "A1": None,
        "C": "LONE",
    }
    inferred_df = sectors.infer_sectors(
        create_returns_df(spark, returns_by_ticker | {"C": rng.normal(size=120)}),
        spark.createDataFrame(
            list(labels.items()), "ticker string, known_sector string"
        ),
    )
    predicted = dict(values(inferred_df, "ticker", "predicted_sector"))
    assert predicted.pop("C") in "AB"
    assert predicted == {ticker: ticker[0] for ticker in returns_by_ticker}


def test_regime_model_detects_injected_turbulent_periods(spark):
    rng = np.random.default_rng(12)
    is_turbulent = np.repeat([False, True, False, True], [90, 40, 90, 30])
    switching_returns = rng.normal(size=250) * np.where(is_turbulent, 0.04, 0.01)
    switching_returns[::7] = 0
    returns_by_ticker = {
        "SWITCH": switching_returns,
        "STEADY": rng.normal(size=200) / 100,
        "FLAT": [0] * 50,
        "ONE": [0.5],
    }
    regimes_pdf = (
        regimes.volatility_regimes(create_returns_df(spark, returns_by_ticker))
        .toPandas()
        .sort_values("date")
    )
    switching_pdf = regimes_pdf[regimes_pdf.ticker == "SWITCH"]
    control_pdf = regimes_pdf[regimes_pdf.ticker != "SWITCH"]
    assert len(regimes_pdf) == 501
    assert ((switching_pdf.regime == regimes.TURBULENT) == is_turbulent).mean() > 0.95
    assert sorted(set(switching_pdf.regime_volatility)) == pytest.approx(
        [0.01, 0.04], rel=0.3
    )
    assert set(control_pdf.regime) == {regimes.CALM}


def test_regimes_are_independent_of_other_tickers(spark):
    rng = np.random.default_rng(13)
    short_series = {"SHORT": rng.normal(size=60) * np.repeat([0.01, 0.05], 30)}
    multi_ticker_df = regimes.volatility_regimes(
        create_returns_df(spark, short_series | {"LONG": rng.normal(size=300)})
    )
    single_ticker_df = regimes.volatility_regimes(
        create_returns_df(spark, short_series)
    )
    assert_same_rows(multi_ticker_df.where("ticker = 'SHORT'"), single_ticker_df)


def test_flags_injected_anomalies_and_reports_main_feature(spark):
    rng = np.random.default_rng(14)
    closes = 100 * np.exp(np.cumsum(rng.normal(size=400) / 2000))
    closes[100:] *= 3
    rows = [
        make_quote(
            i,
            close=close,
            high=10 + rng.uniform(0.01, 0.02),
            low=10.0,
            volume=rng.integers(900, 1100),
        )
        for i, close in enumerate(closes)
    ]
    rows[150]["high"], rows[200]["volume"], rows[250]["arrived_at"] = (
        15.0,
        10**6,
        timestamp_at(days=3),
    )
    rows += [make_quote(400, ticker="ALONE", high=None)]
    scores_df = anomalies.anomaly_scores(
        build_quote_timeline(create_input_df(spark, "raw_quotes", rows))
    )
    assert values(scores_df.where("is_anomaly"), "timestamp", "main_feature") == [
        (timestamp_at(100), "move"),
        (timestamp_at(150), "range"),
        (timestamp_at(200), "volume"),
        (timestamp_at(250), "delay"),
    ]
    assert values(scores_df.where("ticker = 'ALONE'"), "anomaly_score") == [0.0]


def test_anomaly_scores_are_finite_for_extreme_values(spark):
    rows = [make_quote(i) for i in range(50)]
    rows += [
        make_quote(50, timestamp="2999-12-31T00:00:00Z"),
        make_quote(51, open=1e-300, high=-1e300),
    ]
    scores_df = anomalies.anomaly_scores(
        build_quote_timeline(create_input_df(spark, "raw_quotes", rows))
    )
    assert np.isfinite(values(scores_df, "anomaly_score")).all()
    assert values(scores_df.where("is_anomaly"), "main_feature") == ["delay", "range"]
