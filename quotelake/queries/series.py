"""Per-ticker time series queries for bars, indicators and signals."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.plans import bars, daily, indicators, trends
from quotelake.queries import inputs
from quotelake.sources.tables import load


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate minute bars into daily bars."""
    return bars.daily_bars(load(spark, data_dir, "minute_bars"))


def filled_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill minute bars to a regular one-minute interval."""
    return bars.forward_fill_minute_bars(load(spark, data_dir, "minute_bars"))


def daily_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute indicators and the risk tier from daily closes."""
    return daily.daily_indicators(inputs.load_daily_closes(spark, data_dir))


def trailing_week_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics over a trailing seven-day window for each quote."""
    return indicators.trailing_indicators(inputs.load_quote_timeline(spark, data_dir))


def exponential_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponentially weighted moving averages and volatility for each quote."""
    return indicators.exponential_indicators(
        inputs.load_quote_timeline(spark, data_dir)
    )


def yearly_range_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new 52-week highs and lows."""
    return daily.yearly_range_breakouts(inputs.load_daily_closes(spark, data_dir))


def golden_crosses(
    spark: SparkSession, data_dir: str, year: int = inputs.YEAR
) -> DataFrame:
    """Find crossovers of the short and long moving averages."""
    return trends.golden_crosses(inputs.load_quote_timeline(spark, data_dir), year)


def signal_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure price changes after each trend signal."""
    return trends.signal_outcomes(inputs.load_quote_timeline(spark, data_dir))


def crossover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the golden-cross strategy against buy-and-hold for each ticker."""
    return trends.crossover_backtest(inputs.load_daily_closes(spark, data_dir))
