"""Risk queries for individual tickers and watchlists."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.plans import risk, watchlists
from quotelake.queries import inputs
from quotelake.queries.inputs import YEAR


def return_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily value at risk (VaR) from return volatility."""
    return risk.return_var(inputs.load_daily_returns(spark, data_dir))


def return_var_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers whose return-based VaR is breached too often or too rarely."""
    return risk.return_var_coverage(inputs.load_daily_returns(spark, data_dir))


def var_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the curated VaR by measuring how often it was breached."""
    return risk.var_backtest(inputs.load_curated_quotes(spark, data_dir))


def historical_var(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Compute historical VaR and expected shortfall from a year's realized returns."""
    return risk.historical_var(inputs.load_daily_returns(spark, data_dir), year)


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's maximum drawdown and its recovery."""
    return risk.max_drawdown(inputs.load_quote_timeline(spark, data_dir))


def risk_tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute risk tier transition frequencies per sector."""
    return risk.risk_tier_transitions(inputs.load_quote_timeline(spark, data_dir))


def high_risk_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group high-risk quotes into episodes."""
    return risk.high_risk_episodes(inputs.load_quote_timeline(spark, data_dir))


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quote coverage and freshness for watchlist tickers."""
    return watchlists.coverage(
        inputs.load_watchlist_members(spark, data_dir),
        inputs.load_clean_quotes(spark, data_dir),
    )


def watchlist_risk(spark: SparkSession, data_dir: str, year: int = YEAR) -> DataFrame:
    """Compute the risk of each watchlist as an equal-weighted portfolio."""
    return watchlists.equal_weight_risk(
        *_load_members_and_returns(spark, data_dir), year
    )


def watchlist_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return correlations between tickers that share a watchlist."""
    return watchlists.correlations(*_load_members_and_returns(spark, data_dir))


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group watchlist tickers with correlated returns."""
    return watchlists.comovement_groups(*_load_members_and_returns(spark, data_dir))


def risk_parity_weights(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Compute weights that equalize risk contributions within each watchlist."""
    return watchlists.risk_parity_weights(
        *_load_members_and_returns(spark, data_dir), year
    )


def _load_members_and_returns(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return inputs.load_watchlist_members(spark, data_dir), inputs.load_daily_returns(
        spark, data_dir
    )
