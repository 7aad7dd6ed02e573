"""Queries that train models on the quote history and use them to score it."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from quotelake.models import anomalies, forecasts, regimes, sectors, segments
from quotelake.queries import inputs

TRAINING_CUTOFF = datetime.date(2026, 7, 1)


def forecast_volatility(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = TRAINING_CUTOFF
) -> DataFrame:
    """Return the forecast and realized volatility of the next seven daily returns."""
    return forecasts.forecast_volatility(
        inputs.load_daily_returns(spark, data_dir), cutoff
    )


def forecast_high_risk(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability of an ELEVATED or HIGH risk tier seven quotes ahead."""
    return forecasts.forecast_high_risk(
        inputs.load_quote_timeline(spark, data_dir), cutoff
    )


def segment_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster similar tickers into four segments."""
    return segments.segment_tickers(inputs.load_clean_quotes(spark, data_dir))


def infer_missing_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each ticker's sector from its daily returns."""
    labels_df = sectors.get_latest_known_sectors(
        inputs.load_clean_quotes(spark, data_dir)
    )
    return sectors.infer_sectors(inputs.load_daily_returns(spark, data_dir), labels_df)


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each ticker's daily volatility regime as calm or turbulent."""
    return regimes.volatility_regimes(inputs.load_daily_returns(spark, data_dir))


def quote_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each quote relative to its ticker's history."""
    return anomalies.anomaly_scores(inputs.load_quote_timeline(spark, data_dir))
