"""Queries that run the streaming jobs to completion over the input tables."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.plans.watchlists import alert_summary
from quotelake.queries import inputs
from quotelake.streaming import indicators, windows
from quotelake.streaming.bar_check import check_against_bars
from quotelake.streaming.cleaning import clean_messages
from quotelake.streaming.latest import latest_prices
from quotelake.streaming.running import Until
from quotelake.workspace import new_shared_path


def stream_clean_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's acceptance status and rejection reason, if any."""
    record_feed = inputs.create_feed(spark, data_dir, "stream_records")
    return clean_messages(
        record_feed, new_shared_path(spark, "clean-stream"), Until.ENDED
    )


def stream_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling indicators for each quote, excluding late arrivals."""
    quote_feed = inputs.create_quote_replay_feed(spark, data_dir)
    return indicators.indicators(
        quote_feed, new_shared_path(spark, "indicators"), Until.ENDED
    )


def stream_watchlist_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volatility alerts per watchlist."""
    quote_feed = inputs.create_quote_replay_feed(spark, data_dir)
    alerts_df = indicators.alerts(
        quote_feed, new_shared_path(spark, "alerts"), Until.ENDED
    )
    return alert_summary(inputs.load_watchlist_members(spark, data_dir), alerts_df)


def stream_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quotes into five-minute candles per ticker."""
    quote_feed = inputs.create_quote_replay_feed(spark, data_dir)
    return windows.candles(quote_feed, new_shared_path(spark, "candles"), Until.ENDED)


def stream_sector_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sector activity over a one-hour window that slides every fifteen minutes."""
    quote_feed = inputs.create_quote_replay_feed(spark, data_dir)
    return windows.sector_activity(
        quote_feed, new_shared_path(spark, "sector-activity"), Until.ENDED
    )


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session windows in which each ticker's feed was active."""
    quote_feed = inputs.create_quote_replay_feed(spark, data_dir)
    return windows.feed_sessions(
        quote_feed, new_shared_path(spark, "sessions"), Until.ENDED
    )


def stream_latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quote and previous close for each ticker."""
    quote_feed = inputs.create_feed(spark, data_dir, "raw_quotes")
    return latest_prices(
        quote_feed, new_shared_path(spark, "latest-prices"), Until.CAUGHT_UP
    )


def stream_quote_bar_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each quote against the price range of its minute bar."""
    quote_feed, bar_feed = (
        inputs.create_feed(spark, data_dir, table)
        for table in ("raw_quotes", "minute_bars")
    )
    return check_against_bars(
        quote_feed, bar_feed, new_shared_path(spark, "bar-check"), Until.ENDED
    )
